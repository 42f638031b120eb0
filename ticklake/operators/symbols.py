"""Watchlist normalization, feed channel subscriptions and symbol filters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    left,
    length,
    lit,
    pmod,
    sort_array,
    trim,
    when,
    xxhash64,
)

from ticklake import schemas
from ticklake.functions.labels import CHANNEL_SUFFIX, channel_name, upper_case
from ticklake.operators.lookup import join_lookup

# A short in-memory list, or a DataFrame of any size with a `symbol` column.
Symbols = Sequence[str] | DataFrame

# Maximum number of symbols in a pushed-down IN filter, which lets a scan prune partitions and row groups.
MAX_PUSHDOWN_SYMBOLS = 100


def normalize_watchlist(spark: SparkSession, watchlist: Symbols) -> DataFrame:
    """Uppercase watchlist entries to match stored symbols, then deduplicate. Whitespace is not trimmed."""
    if not isinstance(watchlist, DataFrame):
        watchlist = spark.createDataFrame(
            [(entry,) for entry in _listed(watchlist)], schemas.WATCHLIST
        )
    return watchlist.select(upper_case(col("symbol")).alias("symbol")).distinct()


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows that exactly match one of the given symbols."""
    if isinstance(symbols, DataFrame):
        return join_lookup(
            df, symbols.select("symbol").distinct(), how="left_semi"
        ).select(df.columns)
    # The first predicate is pushed down. A database may ignore case or trailing spaces, so Spark also compares bytes.
    symbol, names = col("symbol"), _listed(symbols)
    return df.filter(
        symbol.isin(names)
        & symbol.cast("binary").isin([name.encode() for name in names])
    )


def collect_symbols_if_small(symbols: Symbols) -> Symbols:
    """Return a DataFrame's distinct symbols as a list if at most `MAX_PUSHDOWN_SYMBOLS`, otherwise as a DataFrame."""
    if not isinstance(symbols, DataFrame):
        return _listed(symbols)
    distinct_symbols = symbols.select("symbol").dropna().distinct()
    collected = (
        distinct_symbols.limit(MAX_PUSHDOWN_SYMBOLS + 1).toArrow()["symbol"].to_pylist()
    )
    return collected if len(collected) <= MAX_PUSHDOWN_SYMBOLS else distinct_symbols


def push_down_symbol_filter(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Apply a pushdown filter if `symbols` is a list or small enough to collect; otherwise return all rows."""
    resolved_symbols = collect_symbols_if_small(symbols)
    return (
        df
        if isinstance(resolved_symbols, DataFrame)
        else df.filter(col("symbol").isin(resolved_symbols))
    )


def filter_by_watchlist(df: DataFrame, watchlist: Symbols) -> DataFrame:
    """Return rows whose symbol exactly matches a normalized watchlist entry."""
    if isinstance(watchlist, DataFrame):
        return filter_symbols(df, normalize_watchlist(df.sparkSession, watchlist))
    return filter_symbols(df, [entry.upper() for entry in _listed(watchlist)])


def watchlist_coverage(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report the ingestion status of each symbol on the topic or the watchlist.

    A watched symbol is 'landed' if it has ticks and 'silent' otherwise. Ingestion drops all other symbols:
    they are 'misspelt' if they differ from a watched symbol (`meant`) only by case or padding, else 'unwatched'.
    """
    tick_counts = (
        ticks.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("n_records"))
    )
    is_watched = col("is_watched").isNotNull()
    n_records = coalesce("n_records", lit(0))
    status = (
        when(is_watched & (n_records > 0), "landed")
        .when(is_watched, "silent")
        .when(col("meant").isNotNull(), "misspelt")
        .otherwise("unwatched")
    )
    normalized_symbol = when(~is_watched, upper_case(trim("symbol")))
    return (
        tick_counts.join(
            watchlist.withColumn("is_watched", lit(True)), "symbol", "full"
        )
        .join(
            watchlist.selectExpr("symbol AS meant"),
            normalized_symbol == col("meant"),
            "left",
        )
        .select("symbol", status.alias("status"), "meant", n_records.alias("n_records"))
    )


def map_symbols_to_channels(watchlist: DataFrame) -> DataFrame:
    """Map each normalized symbol to its trade feed channel."""
    return watchlist.select("symbol", channel_name(col("symbol")).alias("channel"))


def write_subscription(channels: DataFrame, path: str) -> None:
    """Write the subscription string, all distinct channels joined by '/', to a new directory.

    The string is split across part files so that no task has to hold all of it. Concatenate them in
    filename order to read it back.
    """
    channel = col("channel")
    first_channel = channels.agg(F.min(channel)).first()[0]
    fragment = concat(
        when(channel == first_channel, "").otherwise("/"),
        left(channel, length(channel) - len(CHANNEL_SUFFIX)),
    )
    # The text writer ends every row with a line separator, so use the channel suffix as that separator.
    channels.select(channel).distinct().orderBy(channel).select(fragment).write.text(
        path, lineSep=CHANNEL_SUFFIX
    )


def build_subscriptions(channels: DataFrame, per_subscription: int) -> DataFrame:
    """Hash channels into subscription strings of about `per_subscription` channels each, one per connection."""
    n_connections = max(1, math.ceil(channels.count() / per_subscription))
    return (
        channels.groupBy(
            pmod(xxhash64("channel"), lit(n_connections)).alias("connection")
        )
        .agg(array_join(sort_array(collect_set("channel")), "/").alias("subscription"))
        .select("subscription")
    )


def _listed(symbols: Sequence[str]) -> list[str]:
    if isinstance(symbols, str):
        raise TypeError(f"give a list of symbols, not the single text {symbols!r}")
    return list(symbols)
