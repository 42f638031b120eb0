"""Build chart candles from ticks.

Chart candles differ from standard OHLC candles in three ways. Each opens at the previous close, so prices
are continuous. An empty bucket produces a flat candle, so there are no time gaps. The first priced bucket
has no previous close, so it produces no candle.

All window functions run on non-empty buckets; gaps are filled last.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from ticklake.functions.clock import bucket_start, epoch_ms, floor_to
from ticklake.operators.lookup import join_lookup
from ticklake.operators.series import (
    repartition_by_symbol,
    densify_buckets,
    symbol_time_window,
    cumulative_window,
    with_next_time,
)
from ticklake.operators.ticks import tick_order, filter_timestamped_ticks, union_bronze

OHLC_COLUMNS = ("open", "high", "low", "close")


def ohlc_buckets(ticks: DataFrame, seconds: int, **extra: Column) -> DataFrame:
    """Compute standard OHLC values and any `extra` aggregates for each non-empty bucket.

    Rows with a null price count toward `n_rows` and still produce a bucket, so its prices may all be null.
    `closed_at` is the sort key of the last priced tick, which lets `merge_buckets` combine buckets later.
    """
    priced_order = when(col("price").isNotNull(), tick_order())
    return (
        filter_timestamped_ticks(ticks)
        .groupBy(bucket_start("ts", seconds).alias("time"), "symbol")
        .agg(
            min_by("price", priced_order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", priced_order).alias("close"),
            count("*").alias("n_rows"),
            F.max(priced_order).alias("closed_at"),
            *(aggregate.alias(name) for name, aggregate in extra.items()),
        )
    )


def merge_buckets(buckets: DataFrame, **extra: Column) -> DataFrame:
    """Combine buckets that share a symbol and `time`, as if their ticks had been bucketed together."""
    return buckets.groupBy("time", "symbol").agg(
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "closed_at").alias("close"),
        F.max("closed_at").alias("closed_at"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


def roll_up_buckets(buckets: DataFrame, seconds: int) -> DataFrame:
    """Roll buckets up to a longer interval, which must be a multiple of the input interval."""
    return merge_buckets(buckets.withColumn("time", floor_to(col("time"), seconds)))


def forward_fill_close(buckets: DataFrame) -> DataFrame:
    """Forward-fill null closes with the symbol's last non-null close."""
    return buckets.withColumn(
        "close", last("close", ignorenulls=True).over(cumulative_window())
    )


def set_open_from_previous_close(
    buckets: DataFrame, keep_first: bool = False
) -> DataFrame:
    """Set each open to the previous close. The first priced bucket's open is null unless `keep_first` is set."""
    prev_close = lag("close").over(symbol_time_window())
    return buckets.withColumn(
        "open", coalesce(prev_close, "open") if keep_first else prev_close
    )


def extend_high_low(buckets: DataFrame) -> DataFrame:
    """Extend the high-low range to include the open and close."""
    return buckets.withColumns(
        {"high": greatest(*OHLC_COLUMNS), "low": least(*OHLC_COLUMNS)}
    )


def forward_fill_candles(dense_buckets: DataFrame) -> DataFrame:
    """Set all OHLC values of each `filled` bucket to the forward-filled close."""
    filled_ohlc = {
        name: when(col("filled"), col("close")).otherwise(col(name))
        for name in OHLC_COLUMNS
    }
    return dense_buckets.withColumns(filled_ohlc)


def select_candle_columns(candles: DataFrame, *extra: str) -> DataFrame:
    """Drop candles with a null open and select the chart columns plus `extra`."""
    return candles.filter(col("open").isNotNull()).select(
        "symbol", "time", *OHLC_COLUMNS, *extra
    )


def build_sparse_candles(buckets: DataFrame, keep_first: bool = False) -> DataFrame:
    """Convert non-empty buckets to chart candles, adding the next non-empty bucket's time as `next_time`."""
    candles = set_open_from_previous_close(
        forward_fill_close(repartition_by_symbol(buckets)), keep_first
    )
    return extend_high_low(with_next_time(candles))


def fill_gaps(sparse_candles: DataFrame, seconds: int) -> DataFrame:
    """Add a flat candle for every empty bucket and return the final chart candles."""
    return select_candle_columns(
        forward_fill_candles(densify_buckets(sparse_candles, seconds, spread=True))
    )


def build_candles_from_buckets(buckets: DataFrame, seconds: int) -> DataFrame:
    """Build a candle for every bucket after a symbol's first priced bucket, through its last non-empty bucket."""
    return fill_gaps(build_sparse_candles(buckets), seconds)


def build_gap_filled_candles(ticks: DataFrame, seconds: int) -> DataFrame:
    """Build a candle for every bucket after a symbol's first priced bucket, through the bucket of its last tick."""
    return build_candles_from_buckets(ohlc_buckets(ticks, seconds), seconds)


def get_latest_candles(ticks: DataFrame, seconds: int) -> DataFrame:
    """Return the latest candle for each symbol without gap-filling its history."""
    return select_candle_columns(
        build_sparse_candles(ohlc_buckets(ticks, seconds)).filter(
            col("next_time").isNull()
        )
    )


def build_candles_with_gap_limit(
    ticks: DataFrame, seconds: int, max_gap: int
) -> DataFrame:
    """Build candles from the first priced bucket onward, leaving gaps longer than `max_gap` buckets unfilled."""
    sparse_candles = build_sparse_candles(ohlc_buckets(ticks, seconds), keep_first=True)
    return select_candle_columns(
        forward_fill_candles(densify_buckets(sparse_candles, seconds, max_gap)),
        "filled",
    )


def build_candles_between(
    ticks: DataFrame, seconds: int, start: datetime, end: datetime
) -> DataFrame:
    """Build the same candles as `build_gap_filled_candles`, restricted to times in [`start`, `end`).

    Earlier ticks are collapsed into one bucket, as they still determine the first open. Later ticks only indicate
    that the range must be filled to its end, so their prices are not read. Only the requested range is gap-filled.
    """
    start_time, end_time = (
        -(-epoch_ms(bound) // (1000 * seconds)) * seconds for bound in (start, end)
    )
    is_later = col("ts") >= timestamp_seconds(lit(end_time))
    clamped_ticks = ticks.filter(~is_later).withColumns(
        {
            "seq": tick_order(),
            "ts": greatest("ts", timestamp_seconds(lit(start_time - seconds))),
        }
    )
    end_markers = (
        ticks.filter(is_later)
        .select("symbol")
        .distinct()
        .withColumn("time", lit(max(start_time, end_time)))
    )
    candles = build_candles_from_buckets(
        union_bronze(ohlc_buckets(clamped_ticks, seconds), end_markers), seconds
    )
    return candles.filter((col("time") >= start_time) & (col("time") < end_time))


def build_mergeable_buckets(
    ticks: DataFrame, seconds: int, is_later: bool
) -> DataFrame:
    """Build buckets that can be merged with those from a source with independent sequence numbers.

    On equal timestamps, ticks with `is_later` set sort after the others, regardless of `seq`.
    """
    closed_at = struct("closed_at.ts", lit(is_later).alias("is_later"), "closed_at.seq")
    return ohlc_buckets(ticks, seconds).select(
        "symbol",
        "time",
        "high",
        "low",
        "close",
        when(col("close").isNotNull(), closed_at).alias("closed_at"),
    )


def get_refresh_start_times(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return `since`, the earliest bucket time a refresh needs, for each symbol with stored and incoming buckets.

    This is the last priced bucket before the first incoming one, falling back to the symbol's earliest bucket.
    """
    first_incoming = incoming.groupBy("symbol").agg(
        F.min("time").alias("first_arrived")
    )
    is_prior_close = col("close").isNotNull() & (col("time") < col("first_arrived"))
    since = coalesce(
        F.max(when(is_prior_close, col("time"))), F.min(least("time", "first_arrived"))
    )
    return (
        join_lookup(stored.select("symbol", "time", "close"), first_incoming)
        .groupBy("symbol")
        .agg(since.alias("since"))
    )


def recompute_affected_candles(
    stored: DataFrame, incoming: DataFrame, seconds: int
) -> DataFrame:
    """Merge stored and incoming buckets and rebuild candles, starting at the first that may have changed."""
    flagged_buckets = union_bronze(stored, incoming.withColumn("is_new", lit(True)))
    buckets = merge_buckets(flagged_buckets, is_new=bool_or("is_new"))
    # Look one row ahead: a new last bucket can create a gap, which is filled from the preceding row.
    lookahead_window = symbol_time_window().rowsBetween(Window.unboundedPreceding, 1)
    sparse_candles = build_sparse_candles(buckets).withColumn(
        "touched", bool_or("is_new").over(lookahead_window)
    )
    return fill_gaps(sparse_candles.filter("touched"), seconds)


def get_changed_candles(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return recomputed candles that are new ('insert') or differ from the stored prices ('update')."""
    stored_prices = stored.select(
        "symbol", "time", struct(*OHLC_COLUMNS).alias("before")
    )
    return (
        recomputed.join(stored_prices, ["time", "symbol"], "left")
        .filter(~col("before").eqNullSafe(struct(*OHLC_COLUMNS)))
        .withColumn(
            "change_type", when(col("before").isNull(), "insert").otherwise("update")
        )
        .select("symbol", "time", *OHLC_COLUMNS, "change_type")
    )
