"""Skew-resistant window computations that avoid processing an entire group, such as a symbol, in one task.

With a window partitioned only by symbol, a symbol with a third of all ticks would be sorted by a single task.
This module range-partitions rows into evenly sized slices by sort key, which handles hot symbols, minutes and
timestamps alike. The window runs within each slice, and groups that span multiple slices combine the result
with partial aggregates from the preceding slices. Results do not depend on the slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    rand,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from ticklake.functions.barrier import pushdown_barrier

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 20_000

_DRAWS_PER_SLICE = 200
_MAX_DRAWS = 500_000
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


@dataclass(frozen=True)
class Scan:
    """A running aggregate (prefix scan) that can be computed per slice.

    `within` computes the running value within a slice, and `summary` aggregates a whole slice. `across` aggregates
    the summaries of the preceding slices, and `combine` merges that prefix with the result of `within`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return Scan(
        within=F.row_number().over,
        summary=count("*"),
        across=F.sum,
        combine=lambda local, prefix: local + coalesce(prefix, lit(0)),
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the sum up to and including the current row. `value` must not be null."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=F.sum(value),
        across=F.sum,
        combine=lambda local, prefix: local + coalesce(prefix, lit(0)),
    )


def running_max(value: Column) -> Scan:
    """Return a scan for the maximum up to and including the current row."""
    return Scan(
        lambda window: F.max(value).over(_cumulative_window(window, 0)),
        F.max(value),
        F.max,
        greatest,
    )


def running_min(value: Column) -> Scan:
    """Return a scan for the minimum up to and including the current row."""
    return Scan(
        lambda window: F.min(value).over(_cumulative_window(window, 0)),
        F.min(value),
        F.min,
        least,
    )


def last_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        summary=max_by(value, when(value.isNotNull(), col("position"))),
        across=lambda summary: last(summary, ignorenulls=True),
        combine=coalesce,
    )


class RangeSlices:
    """A DataFrame range-partitioned into evenly sized slices, sorted by the `by` columns and then by `order`.

    The first `by` column is the group key and must not be null when using `scan`. Nulls sort first. Each boundary
    is the `position` (a struct of the sort columns) of the last row in a slice. Sampling the boundaries reads the
    sort columns once, and the rows are also counted unless `total` is given, so the input must be deterministic and
    should be materialized or cheap to compute. `size` is the target number of rows per slice; reduce it for wide
    rows. If row widths vary widely, pass a `weight` column; `size` and `total` are then measured in its units.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = ("symbol",),
        size: int | None = None,
        total: int | None = None,
        weight: str | None = None,
    ):
        self._columns = df.columns
        self._by = by
        self._order = order
        self._kind = df.select(*by, *order).schema.simpleString()
        if total is None:
            total = (
                df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
            )
        self._cuts = _sample_slice_boundaries(
            df, [*by, *order], size or ROWS_PER_SLICE, total, weight
        )
        self._ends = self._listed([boundary.json for boundary in self._cuts])
        keyed = df.withColumn("position", struct(*by, *order).cast(self._kind))
        self._numbered = _with_slice(keyed, self._ends, len(self._cuts))
        self.window = Window.partitionBy(*by, "slice").orderBy(*order)
        self.cut_before = get(self._ends, col("slice") - 1)

    def rows(self, where: Column | str = "true") -> DataFrame:
        """Return the rows with their `slice` ID, one slice per partition. `where` is applied before the shuffle."""
        return self._dealt(self._numbered.filter(where))

    def scan(self, **scans: Scan) -> DataFrame:
        """Add a column for each scan, computed per group. Rows are shuffled once and returned sorted."""
        local_scans = self.rows().withColumns(
            {name: scan.within(self.window) for name, scan in scans.items()}
        )
        # The broadcast side has at most 2 * MAX_SLICES rows, regardless of input size.
        joined = local_scans.join(
            broadcast(self._carried(scans)), [self._by[0], "slice"], "left"
        )
        scan_cols = (
            scan.combine(col(name), col("carried")[name]).alias(name)
            for name, scan in scans.items()
        )
        return joined.sortWithinPartitions(*self._by, "slice", *self._order).select(
            *self._columns, *scan_cols
        )

    def with_neighbours(self, value: Column) -> DataFrame:
        """Add `before` and `after`, the lag and lead of `value` within each group (null at the group's edges).

        Boundary rows are replicated to the adjacent slices, so only one shuffle is needed.
        """
        first_rows = (
            self._numbered.groupBy("slice")
            .agg(to_json(F.min("position"), _EXACT_JSON))
            .collect()
        )
        lower_bounds = self._listed([position for _, position in sorted(first_rows)])
        source_slice = col("home")
        position = col("position")
        target_slices = array(
            source_slice,
            when(
                (source_slice > 0) & (position == get(lower_bounds, source_slice)),
                source_slice - 1,
            ),
            when(position == get(self._ends, source_slice), source_slice + 1),
        )
        source_rows = self._numbered.withColumnRenamed("slice", "home")
        window = self.window.orderBy(*self._order, "tie")
        return (
            self._dealt(
                source_rows.withColumn("slice", explode(array_compact(target_slices)))
            )
            .withColumns({"shown": value, "tie": xxhash64(value)})
            .withColumns(
                {
                    "before": lag("shown").over(window),
                    "after": lead("shown").over(window),
                }
            )
            .filter(source_slice == col("slice"))
            .select(*self._columns, "before", "after")
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute per-slice prefix aggregates for groups that span slices: at most two rows per boundary."""
        group_key = self._by[0]
        summaries = (
            self._numbered.filter(
                col(group_key)
                .cast("string")
                .isin({boundary.group for boundary in self._cuts})
            )
            .groupBy("slice", group_key)
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        )
        prefix_window = _cumulative_window(
            Window.partitionBy(group_key).orderBy("slice"), -1
        )
        prefix_cols = (
            scan.across(col(name)).over(prefix_window).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(
            group_key, "slice", struct(*prefix_cols).alias("carried")
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.drop("position").repartitionById(len(self._cuts) + 1, "slice")

    def _listed(self, json_positions: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(json_positions)}]"), f"array<{self._kind}>", _EXACT_JSON
        )


def scan_in_order(
    df: DataFrame, order: Sequence[str], at_most: int | None = None, **scans: Scan
) -> DataFrame:
    """Add a column for each scan, computed per symbol.

    Counting a filtered DataFrame takes an extra pass. To skip it, set `at_most` to a tight upper bound on the row
    count, such as the unfiltered count available from the Parquet footers.
    """
    return RangeSlices(df, order, total=at_most).scan(**scans)


def with_previous(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `previous`, a struct of the `order` columns from the symbol's previous row (null for its first row)."""
    slices = RangeSlices(df, order)
    prev_boundary = when(
        slices.cut_before["symbol"] == col("symbol"),
        slices.cut_before.dropFields("symbol"),
    )
    return slices.rows().withColumn(
        "previous", coalesce(lag(struct(*order)).over(slices.window), prev_boundary)
    )


def null_safe_equals(other: Column, columns: Sequence[str]) -> Column:
    """Check that the struct `other` is non-null and matches the current row on `columns`, treating nulls as equal."""
    return reduce(
        and_, (other[name].eqNullSafe(col(name)) for name in columns), other.isNotNull()
    )


def dedup_in_order(
    df: DataFrame,
    key: Sequence[str],
    tiebreakers: Sequence[str],
    total: int | None = None,
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `tiebreakers`. A single shuffle both deduplicates and sorts.

    A row whose key matches the previous slice boundary is a known duplicate, so most duplicates of a hot key are
    dropped before the shuffle. Pass the row count as `total`, if known, to skip counting.
    """
    *by, last_key = key
    slices = RangeSlices(df, [last_key, *tiebreakers], by, total=total)
    is_duplicate = (
        lag(last_key).over(slices.window).eqNullSafe(col(last_key))
        & lag("slice").over(slices.window).isNotNull()
    )
    return (
        slices.rows(where=~null_safe_equals(slices.cut_before, key))
        .withColumn("is_repeat", is_duplicate)
        .filter(~col("is_repeat"))
        .sortWithinPartitions(*by, "slice", last_key)
        .select(df.columns)
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _sample_slice_boundaries(
    df: DataFrame, sort_cols: list[str], size: int, total: int, weight: str | None
) -> list[Row]:
    """Pick distinct boundaries that split the rows into roughly equal slices, using a bounded random sample."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_slices = min(MAX_SLICES, max(parallelism, math.ceil(total / size)))
    sample_size = min(_MAX_DRAWS, n_slices * _DRAWS_PER_SLICE)
    fraction = sample_size / max(sample_size, total)
    if weight is None:
        sample = df.select(sort_cols).sample(fraction, seed=0)
    else:
        sample = (
            df.select(*sort_cols, weight)
            .filter(rand(0) < fraction * col(weight))
            .drop(weight)
        )
    keys = (
        sample.orderBy(sort_cols)
        .select(
            col(sort_cols[0]).cast("string").alias("group"),
            to_json(struct("*"), _EXACT_JSON).alias("json"),
        )
        .take(2 * sample_size)
    )
    return (
        list(dict.fromkeys(keys[len(keys) * i // n_slices] for i in range(1, n_slices)))
        if keys
        else []
    )


def _with_slice(df: DataFrame, boundaries: Column, n_boundaries: int) -> DataFrame:
    """Add `slice`, the number of boundaries before the row's `position`, using binary search."""
    search_state = df.withColumn("passed", lit(0))
    for power in reversed(range(n_boundaries.bit_length())):
        probe_index = col("passed") + 2**power
        is_before = try_element_at(boundaries, probe_index) < col("position")
        search_state = search_state.withColumn(
            "passed", when(is_before, probe_index).otherwise(col("passed"))
        )
    # Block predicate pushdown: inlining the search steps into a filter would grow the expression exponentially.
    return search_state.select(*df.columns, pushdown_barrier(slice=col("passed")))
