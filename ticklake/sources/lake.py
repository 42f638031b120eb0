"""Table layout under the lake root, which may be any URI that Spark can write to."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticklake import folders, schemas
from ticklake.operators.candles import merge_buckets
from ticklake.session import configure
from ticklake.sources.bronze import Bronze
from ticklake.sources.bronze_areas import DEFAULT_SHARDS
from ticklake.sources.silver import Silver
from ticklake.sources.tables import KeyedTable, MergeOnReadTable, Table, discover_tables


class Lake:
    """The tables of one lake.

    `adopted` lists external history files and directories, which are read in place as part of Bronze. `shards` is
    the number of symbol shards per day for new Bronze rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopted: Sequence[str] = (),
        shards: int = DEFAULT_SHARDS,
    ):
        self.spark = configure(spark)
        self.root = root = root.rstrip("/")
        self.bronze = Bronze(spark, f"{root}/bronze", adopted, shards)
        self.silver = Silver(spark, f"{root}/silver")
        self.gold = KeyedTable(
            spark, f"{root}/gold/daily_stats", schemas.GOLD, schemas.GOLD_KEY
        )
        self.gold_history = KeyedTable(
            spark, f"{root}/gold/history", schemas.GOLD_HISTORY, schemas.GOLD_KEY
        )
        self.day_moments = KeyedTable(
            spark, f"{root}/gold/day_moments", schemas.DAY_MOMENTS, ("symbol", "day")
        )
        self.chat_log = Table(spark, f"{root}/chat_log", schemas.LOGGED_REQUEST)

    def candles(self, interval_seconds: int) -> KeyedTable:
        """Return the candle table for the given interval."""
        return KeyedTable(
            self.spark,
            f"{self.root}/candles/{interval_seconds}s",
            schemas.CANDLE,
            ("time", "symbol"),
        )

    def buckets(self, interval_seconds: int) -> MergeOnReadTable:
        """Return the table of partial aggregates used to update an interval's candles without reading Bronze."""
        return MergeOnReadTable(
            self.spark,
            f"{self.root}/buckets/{interval_seconds}s",
            schemas.STORED_BUCKET,
            merge_buckets,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report, export or quarantine table with `df` and return the stored rows."""
        return self.saved(name, df.schema.toDDL()).replace(df)

    def saved(self, name: str, schema: str) -> Table:
        """Return the named report, export or quarantine table."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    def superseded(self) -> list[str]:
        """List obsolete directories and files. The library never deletes them; a retention job may."""
        areas = ("silver", "gold", "candles", "buckets", "views", "reports", "exports")
        tables = (
            table
            for area in areas
            for table in discover_tables(self.spark, f"{self.root}/{area}")
        )
        return [path for table in (self.bronze, *tables) for path in table.superseded()]

    def stream_run(self, job_name: str) -> str:
        """Get or create a streaming job's run ID, which lasts as long as its checkpoint.

        Batch IDs restart when the checkpoint is lost, and a sink skips any batch ID it has already seen.
        Sinks therefore namespace their writes by run ID, and a fresh start gets a new directory.
        """
        run_ids = folders.list_child_names(
            self.spark, f"{self.root}/progress/{job_name}"
        )
        if run_ids:
            return run_ids[0]
        run_id = uuid.uuid4().hex
        folders.make_folder(self.spark, f"{self.root}/progress/{job_name}/{run_id}")
        return run_id

    def progress(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location."""
        return f"{self.root}/progress/{job_name}/{self.stream_run(job_name)}"
