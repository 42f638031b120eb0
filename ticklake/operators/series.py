"""Time series with one row per symbol and time bucket.

Ticks are aggregated into buckets first, so the length of a series is bounded by its time range rather than by
trading activity. Windows can therefore be partitioned by symbol without skew from hot symbols.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    sequence,
    when,
)

from ticklake.functions.clock import bucket_start, floor_to
from ticklake.operators.ticks import tick_order
from ticklake.session import get_shuffle_partitions

SeriesBatch = dict[str, np.ndarray]
BatchProcessor = Callable[[SeriesBatch], SeriesBatch]

_BUCKETS_PER_ARRAY = 4_096


def symbol_time_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending time."""
    return Window.partitionBy("symbol").orderBy("time")


def cumulative_window() -> WindowSpec:
    """Return a window over a symbol's buckets up to and including the current row."""
    return symbol_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def repartition_by_symbol(buckets: DataFrame) -> DataFrame:
    """Repartition by symbol so that downstream windows and recurrences reuse the same partitioning."""
    return buckets.repartition("symbol")


def with_next_time(buckets: DataFrame) -> DataFrame:
    """Add `next_time`, the start of the symbol's next non-empty bucket (null for its last bucket)."""
    return buckets.withColumn("next_time", lead("time").over(symbol_time_window()))


def densify_buckets(
    buckets: DataFrame, seconds, max_gap: int | None = None, spread: bool = False
) -> DataFrame:
    """Forward-fill each row into the empty buckets before its `next_time`, flagging the new rows as `filled`.

    Gaps longer than `max_gap` buckets are left unfilled. Gaps are exploded in two steps, into chunks and then
    buckets, to keep arrays small even for a gap of decades. If no window follows, set `spread` to repartition the
    chunks between the steps, so that a long gap is distributed across tasks.
    """
    step = lit(seconds).cast("bigint")
    fill_end = coalesce(col("next_time") - step, col("time"))
    if max_gap is not None:
        fill_end = when(fill_end - col("time") > step * max_gap, col("time")).otherwise(
            fill_end
        )
    stride = step * _BUCKETS_PER_ARRAY
    chunk_end = least(col("piece") + stride - step, col("last"))
    chunks = buckets.withColumn("last", fill_end).withColumn(
        "piece", explode(sequence("time", "last", stride))
    )
    if spread:
        # Set the partition count explicitly, since AQE would size this stage by its small pre-explode input.
        chunks = chunks.repartition(
            get_shuffle_partitions(buckets.sparkSession),
            "symbol",
            floor_to(col("piece"), stride),
        )
    return (
        chunks.withColumn("bucket", explode(sequence("piece", chunk_end, step)))
        .withColumns({"filled": col("bucket") > col("time"), "time": col("bucket")})
        .drop("last", "piece", "bucket", "next_time")
    )


def bucket_closes(trades: DataFrame, seconds: int) -> DataFrame:
    """Return the closing price of each non-empty bucket."""
    return trades.groupBy(bucket_start("ts", seconds).alias("time"), "symbol").agg(
        max_by("price", tick_order()).alias("close")
    )


def dense_closes(
    trades: DataFrame, seconds: int, reach: int | None = None, spread: bool = False
) -> DataFrame:
    """Return `close` and `prev_close` for every bucket from a symbol's first trade to its last.

    Empty buckets are forward-filled with the last price. `prev_close` is null in the first bucket. If `reach` is set,
    only the first `reach` empty buckets of each gap are returned. `spread` is passed to `densify_buckets`.
    """
    sparse = with_next_time(repartition_by_symbol(bucket_closes(trades, seconds)))
    sparse = sparse.withColumn("prev_close", lag("close").over(symbol_time_window()))
    if reach is not None:
        next_time = col("next_time")
        max_next_time = col("time") + (reach + 1) * seconds
        sparse = sparse.withColumn(
            "next_time",
            when(next_time > max_next_time, max_next_time).otherwise(next_time),
        )
    dense = densify_buckets(sparse, seconds, spread=spread)
    prev_close = when(col("filled"), col("close")).otherwise(col("prev_close"))
    return dense.select("symbol", "time", "close", prev_close.alias("prev_close"))


def close_changes(
    trades: DataFrame, seconds: int, reach: int | None = None, spread: bool = False
) -> DataFrame:
    """Return `dense_closes` with a `log_return` column, excluding each symbol's first bucket."""
    return (
        dense_closes(trades, seconds, reach, spread)
        .where(col("prev_close").isNotNull())
        .withColumn("log_return", log(col("close") / col("prev_close")))
    )


def apply_recurrence(
    series: DataFrame, processor_factory: Callable[[], BatchProcessor], schema: str
) -> DataFrame:
    """Apply a recurrence that window functions cannot express to each symbol's buckets in time order.

    Spark handles partitioning and sorting. Each symbol gets a new stateful processor, which receives its
    numeric columns one Arrow batch at a time, so a full series never has to fit in memory.
    The result contains `symbol` and the columns returned by the processor, as declared in `schema`.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_symbol = None
        processor = processor_factory()
        for batch in filter(len, batches):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
                if name != "symbol"
            }
            symbol_runs = pc.run_end_encode(batch["symbol"])
            run_ends = symbol_runs.run_ends.to_pylist()
            results = []
            for symbol, start, end in zip(
                symbol_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                if symbol != current_symbol:
                    current_symbol = symbol
                    processor = processor_factory()
                results.append(
                    processor(
                        {name: values[start:end] for name, values in columns.items()}
                    )
                )
            run_indices = np.repeat(
                np.arange(len(results)), [len(result["time"]) for result in results]
            )
            output_columns = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            yield pa.record_batch(
                {"symbol": symbol_runs.values.take(run_indices), **output_columns}
            )

    return series.sortWithinPartitions("symbol", "time").mapInArrow(
        process_partition, f"symbol string, {schema}"
    )


def with_exponential_averages(
    series: DataFrame, **ema_specs: tuple[str, float]
) -> DataFrame:
    """Add exponential moving averages (EMAs), each specified as `name=(source column, smoothing factor)`.

    Each EMA is seeded with its source's first value and is never reset. It can be used as the source of a later
    EMA. `series` must already be partitioned by symbol (see `repartition_by_symbol`).
    """

    def create_processor() -> BatchProcessor:
        last_ema = dict.fromkeys(ema_specs, np.empty(0))

        def compute_emas(batch: SeriesBatch) -> SeriesBatch:
            for name, (source, alpha) in ema_specs.items():
                values = pd.Series(np.concatenate([last_ema[name], batch[source]]))
                batch[name] = (
                    values.ewm(alpha=alpha, adjust=False)
                    .mean()
                    .to_numpy()[len(last_ema[name]) :]
                )
                last_ema[name] = batch[name][-1:]
            return batch

        return compute_emas

    input_fields = [
        f"{name} {dtype}" for name, dtype in series.dtypes if name != "symbol"
    ]
    return apply_recurrence(
        series,
        create_processor,
        ", ".join(input_fields + [f"{name} double" for name in ema_specs]),
    )
