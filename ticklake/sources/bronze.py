"""Bronze: the raw, append-only tick history."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from ticklake import folders, schemas
from ticklake.functions.clock import day_number, utc_day
from ticklake.operators.symbols import Symbols, collect_symbols_if_small, filter_symbols
from ticklake.operators.ticks import high_water_marks, union_bronze
from ticklake.sources.bronze_areas import BronzeArea, LiveArea, prune_shards
from ticklake.sources.history_files import (
    build_file_report,
    read_history,
    with_source_file,
)
from ticklake.sources.tables import Days, group_parts_by_day, filter_parts_by_day
from ticklake.sources.versions import Version


class Bronze:
    """A lake's raw tick history. Each writer type has its own area, and `read` unions them.

    `adopted` lists external history files and directories, which are read in place and never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, adopted: Sequence[str], shards: int
    ):
        self.spark = spark
        self.migrated = BronzeArea(spark, f"{path}/migrated", shards)
        self.backfilled = BronzeArea(spark, f"{path}/backfill", shards)
        self.replayed = BronzeArea(spark, f"{path}/replay", shards)
        self.live = LiveArea(spark, f"{path}/live", shards)
        self._areas = {
            "stored": self.migrated,
            "backfill": self.backfilled,
            "replay": self.replayed,
            "live": self.live,
        }
        self._adopted = adopted

    def read(
        self,
        symbols: Symbols | None = None,
        days: Collection[date] | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Read ticks with their `origin`, optionally filtered to the given symbols and UTC days.

        Unreadable files are skipped, or fail the job if `strict`. The result is empty if the lake has no history.
        """
        adopted_df = read_history(self.spark, self._adopted, strict=strict).withColumn(
            "origin", lit("stored")
        )
        if days is not None:
            adopted_df = adopted_df.filter(utc_day("ts").isin(list(days)))
            days = set(map(day_number, days))
        return self._ticks(
            [adopted_df, *self._scans(self.versions(), days, strict)], symbols
        )

    def versions(self) -> dict[str, Version]:
        """Return the current version of each managed area, keyed by origin."""
        return {origin: area.version() for origin, area in self._areas.items()}

    def read_parts(self, versions: Mapping[str, Version], strict: bool) -> DataFrame:
        """Read the ticks in the parts referenced by `versions`."""
        return self._ticks(self._scans(versions, strict=strict))

    def high_water_marks(self, watchlist: DataFrame) -> DataFrame:
        """Return the latest timestamp (`last_ts`) of each `watchlist` symbol that has one; others may be included.

        Days are scanned newest first, in batches that double in size, until every symbol is found. Once only a few
        symbols remain, the scan is pruned to their shards and row groups.
        """
        versions = self.versions()
        days = sorted(
            {
                day
                for version in versions.values()
                for day in group_parts_by_day(version.parts)
            }
            - {None},
            reverse=True,
        )
        marks, missing, n_days = [], watchlist, 1
        while days and (symbols := collect_symbols_if_small(missing)) != []:
            ticks = self._ticks(
                self._scans(versions, days[:n_days]),
                symbols if isinstance(symbols, list) else None,
            )
            marks.append(
                folders.materialize(high_water_marks(ticks).toDF("symbol", "ts"))
            )
            missing = missing.join(marks[-1], "symbol", "left_anti")
            days = days[n_days:]
            n_days = 2 * n_days
        adopted_df = read_history(self.spark, self._adopted).select("symbol", "ts")
        return high_water_marks(union_bronze(adopted_df, *marks))

    def unreadable_files(
        self, versions: Mapping[str, Version] | None = None
    ) -> DataFrame:
        """Report files in `versions`, or in all of Bronze, that yield no rows or fewer than their footer row count."""
        adopted_df = read_history(self.spark, () if versions else self._adopted)
        area_scans = map(with_source_file, self._scans(versions or self.versions()))
        df = union_bronze(adopted_df, *area_scans).select(adopted_df.columns)
        return build_file_report(df, df).filter("NOT is_whole").drop("is_whole")

    def stream_writer(self, ticks: DataFrame, run_id: str) -> DataStreamWriter:
        """Build an exactly-once sink for a tick stream. A typical micro-batch writes one file per day and shard."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            base = self.live.version()
            tag = f"{run_id}:{batch_id}"
            if not base.has(tag):
                self.live.append(batch_df, tag, base)

        return ticks.writeStream.foreachBatch(write_batch)

    def superseded(self) -> list[str]:
        """List the obsolete paths left by compactions and aborted writes."""
        return [path for area in self._areas.values() for path in area.superseded()]

    def _scans(
        self,
        versions: Mapping[str, Version],
        days: Days | None = None,
        strict: bool = False,
    ) -> list[DataFrame]:
        return [
            self._areas[origin].scan(parts, strict).withColumn("origin", lit(origin))
            for origin, version in versions.items()
            if (parts := filter_parts_by_day(version.parts, days))
        ]

    def _ticks(
        self, scans: list[DataFrame], symbols: Symbols | None = None
    ) -> DataFrame:
        empty_df = schemas.empty_dataframe(
            self.spark, f"{schemas.BRONZE}, origin string"
        )
        ticks = union_bronze(
            empty_df,
            *(prune_shards(scan, symbols).select(empty_df.columns) for scan in scans),
        )
        return ticks if symbols is None else filter_symbols(ticks, symbols)
