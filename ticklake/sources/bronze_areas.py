"""The tables that make up Bronze.

Rows are partitioned by UTC day, then sharded by symbol. Reading one day lists only that day's partitions. Reading
one symbol opens only its shard and skips row groups that do not contain it. A write produces a bounded number of
files regardless of symbol cardinality. Partition paths also record the shard count used at write time, so it can
be increased as the lake grows without rewriting existing data.
"""

import math
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    exists,
    from_json,
    lit,
    regexp_extract,
    xxhash64,
)

from ticklake import folders, schemas
from ticklake.functions.clock import DAY, day_number, utc_day
from ticklake.operators.lookup import Lookup, join_lookup
from ticklake.operators.symbols import Symbols
from ticklake.operators.ticks import TICK_ORDER, union_bronze
from ticklake.sources.history_files import (
    build_file_report,
    rename_sources,
    count_rows_by_file,
    list_source_files,
    with_source_file,
)
from ticklake.sources.tables import Table, group_parts_by_day
from ticklake.sources.versions import ConcurrentWriteError, Version

DEFAULT_SHARDS = 4
DEFAULT_FILE_BYTES = 256 << 20

_PARTITION_COLUMNS = {"day": "date", "shards": "int", "shard": "int"}
_MERGED_PREFIX = "merged-"


class BronzeArea(Table):
    """A Bronze table that one type of job appends to."""

    def __init__(self, spark: SparkSession, path: str, shards: int):
        super().__init__(
            spark, path, f"{schemas.BRONZE}, source_file string", utc_day("ts")
        )
        self._folder_columns = _PARTITION_COLUMNS
        self._shards = shards

    def append(
        self, df: DataFrame, tag: str = "", base: Version | None = None
    ) -> DataFrame:
        """Append ticks and return them as stored. Empty input writes no files."""
        return super().append(self._packed(df), tag, base).select(df.columns)

    def copy_files(self, df: DataFrame) -> DataFrame:
        """Ingest each new, fully readable `source_file` and return a report on the new files.

        A file that yields fewer rows than its footer row count is skipped entirely, so a later call can retry it.
        """
        base = self.version()
        ingested_files = Lookup(
            self._scan(list(base.parts)).select("source_file").distinct(),
            ["source_file"],
        )
        pending_df = ingested_files.join(df, "left_anti")
        parts, report = self._stage_whole_files(
            pending_df,
            lambda ticks: self._stage(self._packed(ticks), base),
            self._content,
            lambda staged_parts: build_file_report(
                df, self._content(staged_parts).select("source_file")
            ),
        )
        self._publish(parts, "", base)
        return ingested_files.join(report, "left_anti")

    def scan(self, parts: Sequence[str], strict: bool) -> DataFrame:
        """Read the given parts, including their partition columns."""
        return self._scan(parts, ignoreCorruptFiles=not strict)

    @staticmethod
    def _stage_whole_files(
        df: DataFrame,
        stage: Callable[[DataFrame], list[str]],
        read_staged: Callable[[list[str]], DataFrame],
        build_report: Callable[[list[str]], DataFrame],
    ) -> tuple[list[str], DataFrame]:
        """Stage `df`, excluding rows from partially read files. Return the staged parts and a file report."""
        parts = stage(df)
        report = folders.materialize(build_report(parts))
        partial_files = report.filter("NOT is_whole AND read_rows > 0").select(
            "source_file"
        )
        if not partial_files.isEmpty():
            parts = stage(
                join_lookup(
                    read_staged(parts), partial_files, ["source_file"], "left_anti"
                )
            )
        return parts, report

    def _packed(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort so that each partition is written by one task, or by several only if it is large."""
        return self._sorted(self._placed(df).hint("rebalance", "day", "shard"))

    def _placed(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumns({"day": self._day, "shards": lit(self._shards)})
        return dated_df.withColumn("shard", _shard_id(col("symbol")))

    @staticmethod
    def _sorted(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(
            *_PARTITION_COLUMNS,
            "symbol",
            *(name for name in TICK_ORDER if name in df.columns),
        )


class LiveArea(BronzeArea):
    """Bronze table for streaming writes. Batches do not depend on stored data, so compaction can run concurrently."""

    def merge_small_files(
        self, first_open_day: date, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> DataFrame:
        """Compact each day before `first_open_day` into files of about `file_bytes` and return a per-file report.

        Days with no new rows since their last compaction are skipped, as are compacted parts of at least `file_bytes`.
        Files that cannot be fully read stay in the table unchanged. The report has `source_file, day, footer_rows,
        read_rows, is_whole`, plus whether the file was in the table before (`was_there`) and after (`is_there`).
        """
        base = self.version()
        cutoff = day_number(first_open_day)
        closed_days = (
            parts
            for day, parts in group_parts_by_day(base.parts).items()
            if day is not None and day < cutoff
        )
        candidates = [
            part
            for parts in closed_days
            if not all(map(_is_merged, parts))
            for part in parts
        ]
        part_sizes = {
            part: folders.size_in_bytes(self.spark, f"{self.path}/{part}")
            for part in candidates
        }
        to_merge = {
            part: size
            for part, size in part_sizes.items()
            if not _is_merged(part) or size < file_bytes
        }
        if not to_merge:
            return schemas.empty_dataframe(self.spark, schemas.MERGED_FILE)
        merged, report, written = self._stage_merged(to_merge, file_bytes, base)
        corrupt_paths = [
            unquote(row.source_file) for row in report.filter("NOT is_whole").collect()
        ]
        self._publish(
            [*merged, *(path[path.rindex("/commit=") + 1 :] for path in corrupt_paths)],
            "",
            base,
            replacing=to_merge,
        )
        return union_bronze(
            report.withColumns({"was_there": lit(True), "is_there": ~col("is_whole")}),
            self._present_files(merged, was_there=False, written=written),
            self._present_files(
                [part for part in candidates if part not in to_merge], was_there=True
            ),
        ).withColumn(
            "day", regexp_extract("source_file", r".*/day=([-+\d]+)/", 1).cast("date")
        )

    def _stage_merged(
        self, part_sizes: dict[str, int], file_bytes: int, base: Version
    ) -> tuple[list[str], DataFrame, DataFrame]:
        """Stage compacted parts. Return them, a report on the input files, and the output's `_written_counts`.

        Input and output files are each counted once; the counts are reused for sizing, validation and reporting.
        Source paths are replaced by numeric IDs, because a path would take more space in the sort than the tick itself.
        """
        df = with_source_file(self.scan(list(part_sizes), strict=False)).drop("commit")
        footer_counts = folders.materialize(count_rows_by_file(df, *_PARTITION_COLUMNS))
        partitions = (
            footer_counts.groupBy("shards", _partition_hash().alias("key"))
            .agg(F.sum("n_rows").alias("n_rows"))
            .collect()
        )
        rows_per_file = math.ceil(
            sum(p.n_rows for p in partitions)
            * file_bytes
            / max(file_bytes, sum(part_sizes.values()))
        )
        path_to_id = {
            path: str(file_id)
            for file_id, path in enumerate(sorted(list_source_files(df)))
        }
        id_to_path = {file_id: path for path, file_id in path_to_id.items()}

        def stage(ticks: DataFrame) -> list[str]:
            # Output partition row counts match the input unless a file was excluded or the shard count has changed.
            can_reuse_counts = ticks is df and all(
                p.shards == self._shards for p in partitions
            )
            counts = {p.key: p.n_rows for p in partitions} if can_reuse_counts else None
            balanced_df = _repartition_for_write(
                self._placed(rename_sources(ticks, path_to_id)), rows_per_file, counts
            )
            return self._stage(
                self._sorted(balanced_df),
                base,
                _MERGED_PREFIX,
                maxRecordsPerFile=2 * rows_per_file,
            )

        def read_staged(parts: list[str]) -> DataFrame:
            return rename_sources(self._content(parts), id_to_path)

        def build_report(parts: list[str]) -> DataFrame:
            return build_file_report(
                df,
                rename_sources(get_written_counts(*parts), id_to_path),
                footer_counts,
            )

        get_written_counts = cache(self._written_counts)
        merged, report = self._stage_whole_files(df, stage, read_staged, build_report)
        return merged, report, get_written_counts(*merged)

    def _written_counts(self, *parts: str) -> DataFrame:
        """Count rows (`n_rows`) by `merged_file` and `source_file`. Fails if any file cannot be fully read."""
        merged_file = col("_metadata.file_path") if parts else lit(None).cast("string")
        return folders.materialize(
            count_rows_by_file(
                self._scan(parts).withColumn("merged_file", merged_file), "merged_file"
            )
        )

    def _present_files(
        self, parts: Sequence[str], was_there: bool, written: DataFrame | None = None
    ) -> DataFrame:
        """Build a file report for `parts`, skipping the scan if `written` provides their `_written_counts`."""
        if not parts:
            return schemas.empty_dataframe(self.spark, schemas.MERGED_FILE)
        if written is None:
            files_df = with_source_file(self.scan(parts, strict=False)).select(
                "source_file"
            )
            report = build_file_report(files_df, count_rows_by_file(files_df))
        else:
            report = written.groupBy(col("merged_file").alias("source_file")).agg(
                F.sum("n_rows").alias("footer_rows"),
                F.sum("n_rows").alias("read_rows"),
                lit(True).alias("is_whole"),
            )
        return report.withColumns({"was_there": lit(was_there), "is_there": lit(True)})

    def _is_settled(self, commit: str, current: Version) -> bool:
        """Check the commit's age only, since a compaction may still be running while the stream adds versions."""
        return folders.age_in_seconds(self.spark, f"{self.path}/{commit}") > DAY

    def _publish(
        self,
        parts: Sequence[str],
        tag: str,
        base: Version,
        replacing: Collection[str] = (),
    ) -> None:
        """Commit, rebasing on concurrent writes unless they replaced the same parts or used the same writer ID."""
        writer = tag.rpartition(":")[0]
        while True:
            try:
                return super()._publish(parts, tag, base, replacing)
            except ConcurrentWriteError:
                previous, base = base, self.version()
                has_conflict = base.tags.get(writer) != previous.tags.get(
                    writer
                ) or not base.parts.keys() >= set(replacing)
                if has_conflict or base.number == previous.number:
                    raise


def _repartition_for_write(
    df: DataFrame, rows_per_file: int, counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Repartition so that no task gets much more than `rows_per_file` rows, regardless of day or symbol skew.

    A shard partition that fits in one file gets its own task. Larger ones are range-partitioned, even within a symbol.
    `counts` maps each `_partition_hash` to its row count; if omitted, it is computed in an extra pass.
    """
    partition_key = _partition_hash()
    if counts is None:
        counts = dict(df.groupBy(partition_key).count().collect())
    small_keys = [key for key, count in counts.items() if count <= rows_per_file]
    n_ranges = math.ceil(
        sum(count / rows_per_file for count in counts.values() if count > rows_per_file)
    )
    tasks = pa.table(
        {
            "folder": pa.array(small_keys, pa.int64()),
            "task": pa.array(range(len(small_keys)), pa.int32()),
        }
    )
    assigned_df = df.join(
        broadcast(df.sparkSession.createDataFrame(tasks)),
        partition_key == col("folder"),
        "left",
    )
    is_large = col("task").isNull() if n_ranges else lit(False)
    small_df = assigned_df.filter(~is_large).repartitionById(
        max(1, len(small_keys)), "task"
    )
    large_df = assigned_df.filter(is_large).repartitionByRange(
        max(1, n_ranges), "day", "shard", "symbol", *TICK_ORDER
    )
    return small_df.union(large_df).select(df.columns)


def _partition_hash() -> Column:
    return xxhash64("day", "shard")


def _is_merged(part: str) -> bool:
    """Return whether compaction produced the part or left it in place as a corrupt file."""
    return _MERGED_PREFIX in part or "/shard=" in part


def _shard_id(symbol: Column) -> Column:
    return (crc32(symbol.cast("binary")) % col("shards")).cast("int")


def prune_shards(df: DataFrame, symbols: Symbols | None) -> DataFrame:
    """Prune a scan to the shard partitions that can contain `symbols`, if given as a sequence."""
    if "shard" in df.columns and isinstance(symbols, Sequence):
        checksums = from_json(
            lit(str([zlib.crc32(symbol.encode()) for symbol in symbols])),
            "array<bigint>",
        )
        return df.filter(
            exists(checksums, lambda checksum: checksum % col("shards") == col("shard"))
        )
    return df
