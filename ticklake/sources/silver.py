"""Silver: one row per symbol and timestamp, partitioned by day, with files sorted by symbol and time."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_micros

from ticklake import schemas
from ticklake.functions.clock import utc_day
from ticklake.operators.symbols import push_down_symbol_filter
from ticklake.operators.ticks import (
    SILVER_ORDER,
    dedup_and_sort,
    dedup_ticks,
    select_silver_columns,
)
from ticklake.sources.tables import Table, filter_parts_by_day
from ticklake.sources.versions import Version

# A batch covering more days than this is treated as large, and its days are read in full.
_MAX_TIME_RANGES = 64
# Spark overflows when it pushes down a timestamp near the limits of its range.
_MAX_PUSHDOWN_MICROS = 2**62


class ExtendResult(NamedTuple):
    """Result of `Silver.extend`: the affected days, their existing rows, and the appended rows."""

    days: set[int]
    before: DataFrame
    added: DataFrame


class Silver(Table):
    """A lake's deduplicated history. Rows with a null timestamp have their own partition, ordered after all days."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SILVER, utc_day("ts"))

    def rebuild(
        self,
        ticks: DataFrame,
        tick_count: int | None = None,
        base: Version | None = None,
    ) -> DataFrame:
        """Overwrite Silver with the first tick per symbol and timestamp, and return the stored rows.

        Pass `tick_count`, if known, to avoid counting the ticks.
        """
        base = base or self.version()
        return self.replace(
            select_silver_columns(dedup_and_sort(ticks, tick_count), "day"), base=base
        )

    def extend(self, ticks: DataFrame) -> ExtendResult:
        """Append the first tick for each new (symbol, ts) key, skipping null `ts`. `ticks` is read several times."""
        ticks = ticks.filter(col("ts").isNotNull())
        base = self.version()
        time_filters = _build_time_range_filters(ticks)
        existing_df = self._content(filter_parts_by_day(base.parts, time_filters))
        if not time_filters:
            return ExtendResult(set(), existing_df, existing_df)
        return ExtendResult(
            set(time_filters),
            existing_df,
            self.append(
                self._packed(get_new_silver_rows(ticks, existing_df, time_filters)),
                base=base,
            ),
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_day("ts")).orderBy(*SILVER_ORDER)


def get_new_silver_rows(
    ticks: DataFrame, existing_df: DataFrame, time_filters: dict[int, Column]
) -> DataFrame:
    """Return Silver rows for the (symbol, ts) keys in `ticks` that are not in `existing_df`.

    The ticks' time ranges, and their symbols if there are few, are pushed down to the scan of existing rows. A semi
    join finds the matching rows first, so Spark can broadcast a small batch instead of shuffling all existing rows.
    """
    join_keys = ["ts", "symbol"]
    deduped_df = dedup_ticks(ticks)
    candidates_df = (
        existing_df.filter(reduce(or_, time_filters.values()))
        if len(time_filters) <= _MAX_TIME_RANGES
        else existing_df
    )
    matched_df = push_down_symbol_filter(candidates_df, ticks).join(
        deduped_df, join_keys, "left_semi"
    )
    return select_silver_columns(deduped_df.join(matched_df, join_keys, "left_anti"))


def _build_time_range_filters(ticks: DataFrame) -> dict[int, Column]:
    """Map each day in `ticks` to a predicate that `ts` is between that day's first and last tick."""
    micros = unix_micros("ts")

    def build_range_filter(*bounds: int) -> Column:
        may_overflow = max(map(abs, bounds)) > _MAX_PUSHDOWN_MICROS
        return (
            lit(True)
            if may_overflow
            else col("ts").between(*(timestamp_micros(lit(bound)) for bound in bounds))
        )

    daily_bounds = (
        ticks.groupBy(unix_date(utc_day("ts")))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    return {day: build_range_filter(*bounds) for day, *bounds in daily_bounds}
