"""Base transformations of raw tick history that the other operators build on.

Ticks are ordered by timestamp. Ties put backfilled rows (null `seq`) first, then follow arrival order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from ticklake.functions.amounts import finite, is_positive
from ticklake.functions.clock import utc_day
from ticklake.operators import ordered

TICK_ORDER = ("ts", "seq")
SILVER_COLUMNS = ("ts", "price", "volume", "symbol")
SILVER_ORDER = ("day", "symbol", "ts")

_MIN_SEQ = -(2**63)


def tick_order() -> Column:
    """Return the sort key for a symbol's ticks, for use with `min_by` and `max_by`."""
    return struct(*TICK_ORDER)


def arrival_order() -> Column:
    """Return a numeric tiebreaker for ticks with the same timestamp."""
    return coalesce("seq", lit(_MIN_SEQ))


def union_bronze(*dfs: DataFrame) -> DataFrame:
    """Union tick DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a timestamp and replace non-finite prices with null."""
    return ticks.filter(col("ts").isNotNull()).withColumn("price", finite(col("price")))


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a timestamp and a finite, positive price. Invalid volumes are replaced with 0."""
    volume = when(is_positive(col("volume")), col("volume")).otherwise(0.0)
    return ticks.filter(col("ts").isNotNull() & is_positive(col("price"))).withColumn(
        "volume", volume
    )


def nullify_non_finite_amounts(ticks: DataFrame) -> DataFrame:
    """Replace non-finite prices and volumes with null."""
    return ticks.withColumns(
        {name: finite(col(name)) for name in _amount_columns(ticks)}
    )


def select_silver_columns(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the Silver columns present in `ticks`, in schema order, followed by `extra_columns`."""
    return ticks.select(
        *(name for name in SILVER_COLUMNS if name in ticks.columns), *extra_columns
    )


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks into Silver rows, keeping the first per symbol and timestamp regardless of price.

    Null timestamps are treated as equal. Partial aggregation collapses any number of duplicates before the shuffle.
    """
    first_values = (
        min_by(name, arrival_order()).alias(name) for name in _amount_columns(ticks)
    )
    return nullify_non_finite_amounts(
        select_silver_columns(
            ticks.groupBy("ts", "symbol").agg(count("*"), *first_values)
        )
    )


def dedup_and_sort(ticks: DataFrame, total_rows: int | None = None) -> DataFrame:
    """Deduplicate as `dedup_ticks` does, add the UTC `day` and sort by `SILVER_ORDER` for writing.

    A global sort produces few, evenly sized, non-overlapping files, even when data is skewed by symbol or day.
    """
    return nullify_non_finite_amounts(
        ordered.dedup_in_order(
            ticks.withColumn("day", utc_day("ts")), SILVER_ORDER, ["seq"], total_rows
        )
    )


def high_water_marks(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest timestamp as `last_ts`, or null if none of its ticks has one."""
    return ticks.groupBy("symbol").agg(F.max("ts").alias("last_ts"))


def sort_by_time(ticks: DataFrame) -> DataFrame:
    """Sort ticks by symbol and `TICK_ORDER`, null timestamps last, and add a per-symbol `row_no`."""
    flagged = ticks.withColumn("is_untimed", col("ts").isNull())
    return ordered.scan_in_order(
        flagged, ["is_untimed", *TICK_ORDER], row_no=ordered.row_number()
    ).drop("is_untimed")


def get_new_ticks(ticks: DataFrame, stored_ticks: DataFrame) -> DataFrame:
    """Return the first delivery of each tick not already stored, matching on its values rather than `seq`.

    Reads `ticks` twice: its time range is computed first to prune the scan of the much larger stored history.
    """
    dedup_keys = ["symbol", "event_time", "price", "volume"]
    earliest, latest = ticks.agg(F.min("event_time"), F.max("event_time")).first()
    in_range_or_null = (
        col("event_time").between(earliest, latest) | col("event_time").isNull()
    )
    candidates = ticks.select(*dedup_keys, "seq", lit(False).alias("is_stored"))
    existing = stored_ticks.filter(in_range_or_null).select(
        *dedup_keys, lit(True).alias("is_stored")
    )
    return (
        union_bronze(candidates, existing)
        .groupBy(dedup_keys)
        .agg(F.min("seq").alias("seq"), bool_or("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
        .select("seq", "symbol", "price", "volume", "event_time")
    )


def _amount_columns(ticks: DataFrame) -> list[str]:
    return [name for name in ("price", "volume") if name in ticks.columns]
