"""Jobs that serve and store chart candles."""

from collections.abc import Iterable
from contextlib import ExitStack
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ticklake.folders import materialize
from ticklake.functions.clock import DEFAULT_INTERVAL, INTERVALS, interval_seconds
from ticklake.operators import candles, live
from ticklake.operators.lookup import Lookup
from ticklake.operators.series import repartition_by_symbol
from ticklake.operators.symbols import Symbols, collect_symbols_if_small, filter_symbols
from ticklake.session import JobThreadPool
from ticklake.sources.lake import Lake


def get_candle_history(
    lake: Lake,
    symbols: Symbols | None = None,
    interval: str | None = DEFAULT_INTERVAL,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Return gap-filled candles for `symbols` (default: all), with `latest` prices applied to the end of each series.

    An unknown interval falls back to the default. Symbols without readable history produce no candles.
    """
    ticks = lake.bronze.read(symbols)
    seconds = interval_seconds(interval)
    if latest is None:
        return candles.build_gap_filled_candles(ticks, seconds)
    return live.candles_with_live_price(ticks, latest, seconds)


def store_candles(lake: Lake, intervals: Iterable[str] = tuple(INTERVALS)) -> DataFrame:
    """Rebuild the candle tables for `intervals` (default: all) and return the candles with their `interval_label`.

    Bronze is scanned once. Each interval's buckets are rolled up from the next shorter interval while that
    interval's candles are being written. The buckets are also stored for use by `refresh_candles`.

    Rolled-up buckets are partitioned by symbol and persisted to executor disk until the job ends, so their windows and
    later roll-ups share one shuffle. The shortest interval has too many buckets per symbol, so it is re-read instead.
    """

    def write_candles(buckets: DataFrame, label: str) -> DataFrame:
        seconds = interval_seconds(label)
        stored_candles = lake.candles(seconds).replace(
            candles.build_candles_from_buckets(buckets, seconds)
        )
        return stored_candles.withColumn("interval_label", lit(label))

    buckets, futures = None, []
    with ExitStack() as cleanup, JobThreadPool(lake.spark) as pool:
        for seconds, label in sorted(
            {interval_seconds(label): label for label in intervals}.items()
        ):
            bucket_table = lake.buckets(seconds)
            if buckets is None:
                buckets = bucket_table.replace(
                    candles.build_mergeable_buckets(
                        lake.bronze.read(), seconds, is_later=False
                    )
                )
            else:
                # Sort by time so that a refresh can skip the older data in each file.
                buckets = repartition_by_symbol(
                    candles.roll_up_buckets(buckets, seconds)
                ).sortWithinPartitions("time", "symbol")
                buckets.persist(StorageLevel.DISK_ONLY)
                cleanup.callback(buckets.unpersist)
                bucket_table.replace(buckets)
            futures.append(pool.submit(write_candles, buckets, label))
    return reduce(DataFrame.unionByName, (future.result() for future in futures))


def refresh_candles(
    lake: Lake, ticks: DataFrame, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """Upsert and return the candles changed by new and late-arriving `ticks` since `store_candles`.

    Bronze is not rescanned. Stored buckets and candles are read only for the incoming symbols, starting just
    before each one's earliest tick. Ticks for symbols without stored history are ignored, and reapplying the
    same ticks is a no-op.
    """
    seconds = interval_seconds(interval)
    candle_table = lake.candles(seconds)
    bucket_table = lake.buckets(seconds)
    new_buckets = materialize(
        candles.build_mergeable_buckets(ticks, seconds, is_later=True)
    )
    stored_buckets = bucket_table.read()
    stored_candles = candle_table.read()
    if isinstance(symbols := collect_symbols_if_small(new_buckets), list):
        stored_buckets = filter_symbols(stored_buckets, symbols)
        stored_candles = filter_symbols(stored_candles, symbols)
    start_times = Lookup(candles.get_refresh_start_times(stored_buckets, new_buckets))
    min_start_time = start_times.table.agg(F.min("since")).first()[0]

    def filter_to_refresh_range(df: DataFrame) -> DataFrame:
        return (
            start_times.join(df.filter(col("time") >= min_start_time))
            .filter("time >= since")
            .select(df.columns)
        )

    new_buckets = bucket_table.add(filter_to_refresh_range(new_buckets))
    affected_candles = candles.recompute_affected_candles(
        filter_to_refresh_range(stored_buckets), new_buckets, seconds
    )
    changes = materialize(
        candles.get_changed_candles(
            affected_candles, filter_to_refresh_range(stored_candles)
        )
    )
    candle_table.upsert(changes.drop("change_type"))
    return changes
