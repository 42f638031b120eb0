"""Spark session setup. Results do not depend on the session time zone or ANSI mode."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the library relies on, applied to any session that does not set them explicitly.
RUNTIME_DEFAULTS = {
    # Unlike Spark's default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON with duplicate keys is still valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Recurring jobs such as streams generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults wherever the session has no explicit setting."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("ticklake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)(?:i?b)?", threshold).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


class JobThreadPool(ThreadPoolExecutor):
    """Thread pool that runs independent Spark jobs concurrently in the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        # Create a wrapper per call, because calls through the same wrapper share mutable job properties.
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
