"""Snapshot source: a directory of lake inputs, each a Parquet file or directory named NAME.parquet."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticklake import folders, schemas
from ticklake.session import configure
from ticklake.sources.history_files import read_history
from ticklake.sources.lake import Lake
from ticklake.sources.topic import read_folder_stream

# When the snapshot was taken. Jobs that run on the snapshot use this as the current time.
SNAPSHOT_TIME = datetime(2025, 1, 8, tzinfo=UTC)

TABLES = {
    "watchlist": schemas.WATCHLIST,
    "feed_messages": schemas.FEED_MESSAGE,
    "topic_records": schemas.TOPIC_RECORD,
    "bronze_ticks": schemas.BRONZE,
    "bronze_backfill": schemas.BRONZE_BACKFILL,
    "kline_pages": schemas.KLINE_PAGE,
    "daily_stats": schemas.GOLD,
    "history_requests": schemas.HISTORY_REQUEST,
    "chat_requests": schemas.CHAT_REQUEST,
    "chat_logs": schemas.CHAT_LOG,
}

_HISTORY_TABLES = ("bronze_ticks", "bronze_backfill")


class Snapshot:
    """Read-only access to a snapshot's tables, with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self._folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame. Bronze timestamps may use any time unit."""
        if table_name in _HISTORY_TABLES:
            return self._history([table_name]).select(
                schemas.empty_dataframe(self.spark, TABLES[table_name]).columns
            )
        return self.spark.read.schema(TABLES[table_name]).parquet(
            folders.escape_glob_path(self.path(table_name))
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame, starting from the beginning."""
        self._present([table_name])
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        pattern = f"{folders.escape_glob_path(self._folder)}/{{{table_name}.parquet}}"
        return read_folder_stream(self.spark, pattern, TABLES[table_name])

    def bronze(self) -> DataFrame:
        """Return the union of streamed and backfilled history."""
        return self._history(_HISTORY_TABLES)

    def gold(self) -> DataFrame:
        """Return the Gold table written by previous runs, or an empty DataFrame before the first run."""
        table_exists = folders.exists(self.spark, self.path("daily_stats"))
        return (
            self.table("daily_stats")
            if table_exists
            else schemas.empty_dataframe(self.spark, schemas.GOLD)
        )

    def empty_lake(self) -> Lake:
        """Create an empty lake in a scratch directory."""
        return Lake(self.spark, folders.create_scratch_folder(self.spark))

    def lake(self, *table_names: str) -> Lake:
        """Create a scratch lake with Bronze seeded from the given tables (all history tables by default)."""
        return Lake(
            self.spark,
            folders.create_scratch_folder(self.spark),
            [self.path(name) for name in table_names or _HISTORY_TABLES],
        )

    def _history(self, table_names: Sequence[str]) -> DataFrame:
        return read_history(self.spark, self._present(table_names), strict=True).drop(
            "source_file"
        )

    def _present(self, table_names: Sequence[str]) -> list[str]:
        paths = [self.path(name) for name in table_names]
        for path in paths:
            if not folders.exists(self.spark, path):
                raise FileNotFoundError(path)
        return paths
