"""Versioned Parquet tables with atomic, crash-safe writes.

Plain Parquet has no transactions: an interrupted overwrite loses rows, and a retried append duplicates
them. Each write is therefore staged in a new directory, which becomes visible to readers only when the next
table version references it. Existing data is never modified or deleted. If two jobs write concurrently, the
second to commit fails.
"""

import re
import uuid
from collections.abc import Callable, Collection, Container, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from ticklake import folders
from ticklake.functions.clock import day_number
from ticklake.schemas import empty_dataframe
from ticklake.sources.versions import ConcurrentWriteError, Version, CommitLog

# Number of small parts a frequently appended table can accumulate before compaction.
MAX_COMMITS = 60

# UTC days since the Unix epoch. None selects rows with a null timestamp.
Days = Container[int | None]


class Table:
    """A table made up of the last overwrite and all later appends. Each write adds one part, or one per day.

    If `day`, a date expression, is given, rows are partitioned by day. A `tag` identifies a write as
    'writer:step' or just 'step', and the table records the latest tag for each writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._day = day
        self._folder_columns = {} if day is None else {"day": "date"}
        self._versions = CommitLog(spark, f"{path}/_versions")

    def version(self) -> Version:
        """Return the latest committed version."""
        return self._versions.latest()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, listing only the partitions for `days` if given. Empty before the first write."""
        return self._content(filter_parts_by_day(self.version().parts, days))

    def append(
        self, df: DataFrame, tag: str = "", base: Version | None = None
    ) -> DataFrame:
        """Append rows atomically and return them as stored. `base` is the version they were derived from."""
        return self._write(df, tag, base or self.version())

    def replace(
        self, df: DataFrame, tag: str = "", base: Version | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, clear all earlier tags, and return the rows as stored."""
        base = base or self.version()
        return self._write(df, tag, base._replace(tags={}), replacing=base.parts)

    def has(self, tag: str) -> bool:
        """Return whether `tag` matches its writer's last committed write."""
        return self.version().has(tag)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def fold(self, max_commits: int = MAX_COMMITS) -> None:
        """Compact each day's newest parts into one when small parts accumulate, to keep reads fast.

        An older part is skipped until the newer parts together reach its size, so a stream does
        not repeatedly rewrite its entire history.
        """
        base = self.version()
        parts_by_day = group_parts_by_day(base.parts)
        if len(base.parts) - len(parts_by_day) < max_commits:
            return
        parts_to_compact = []
        for parts in (parts for parts in parts_by_day.values() if len(parts) > 1):
            sizes = [
                folders.size_in_bytes(self.spark, f"{self.path}/{part}")
                for part in parts
            ]
            while len(parts) > 2 and sizes[0] > sum(sizes[1:]):
                parts, sizes = parts[1:], sizes[1:]
            parts_to_compact += parts
        self._write(
            self._packed(self._content(parts_to_compact)),
            "",
            base,
            replacing=parts_to_compact,
        )

    def superseded(self) -> list[str]:
        """Return the paths left by overwritten, compacted and aborted writes, which a retention job may expire."""
        current_version = self.version()
        parent_dirs = {
            part.rsplit("/", depth)[0]
            for part in current_version.parts
            for depth in range(1, part.count("/") + 1)
        }

        def find_unreferenced_paths(part: str) -> Iterator[str]:
            if part in parent_dirs:
                for name in folders.list_child_names(self.spark, f"{self.path}/{part}"):
                    yield from find_unreferenced_paths(f"{part}/{name}")
            elif part not in current_version.parts:
                yield f"{self.path}/{part}"

        commit_dirs = (
            name
            for name in folders.list_child_names(self.spark, self.path)
            if name.startswith("commit=")
        )
        finalized_dirs = [
            name for name in commit_dirs if self._is_settled(name, current_version)
        ]
        return [
            path for name in finalized_dirs for path in find_unreferenced_paths(name)
        ] + self._versions.superseded()

    def _is_settled(self, commit_dir: str, current_version: Version) -> bool:
        """Return whether a write has either committed or can no longer commit."""
        return int(re.search(r"\d+", commit_dir)[0]) <= current_version.number

    def _content(self, parts: Sequence[str]) -> DataFrame:
        return self._scan(parts).drop("commit", *self._folder_columns)

    def _packed(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid writing many small files."""
        if self._day is None:
            return df.hint("rebalance")
        return df.withColumn("day", self._day).hint("rebalance", "day")

    def _scan(self, parts: Sequence[str], **options) -> DataFrame:
        partition_fields = (
            f"{name} {data_type}"
            for name, data_type in {**self._folder_columns, "commit": "string"}.items()
        )
        schema = StructType.fromDDL(", ".join([self.schema, *partition_fields]))
        if not parts:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(basePath=self.path, **options)
        return reader.parquet(
            *(folders.escape_glob_path(f"{self.path}/{part}") for part in parts)
        ).select(schema.names)

    def _write(
        self, df: DataFrame, tag: str, base: Version, replacing: Collection[str] = ()
    ) -> DataFrame:
        parts = self._stage(df, base)
        self._publish(parts, tag, base, replacing)
        return self._content(parts)

    def _stage(
        self, df: DataFrame, base: Version, commit_type: str = "", **options
    ) -> list[str]:
        """Write rows to a new, uncommitted directory and return its parts."""
        commit_dir = (
            f"commit={base.number + 1:010d}_{commit_type}{uuid.uuid4().hex[:8]}"
        )
        output_df = (
            df
            if self._day is None or "day" in df.columns
            else df.withColumn("day", self._day)
        )
        writer = output_df.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*self._folder_columns).parquet(f"{self.path}/{commit_dir}")
        if self._day is None:
            return [commit_dir]
        child_names = folders.list_child_names(self.spark, f"{self.path}/{commit_dir}")
        return [
            f"{commit_dir}/{name}" for name in child_names if name.startswith("day=")
        ]

    def _publish(
        self,
        parts: Sequence[str],
        tag: str,
        base: Version,
        replacing: Collection[str] = (),
    ) -> None:
        version_number = base.number + 1
        replaced_parts = set(replacing)
        retained_parts = {
            part: added_in
            for part, added_in in base.parts.items()
            if part not in replaced_parts
        }
        writer_id, _, step = tag.rpartition(":")
        version = Version(
            version_number,
            retained_parts | dict.fromkeys(parts, version_number),
            base.tags | ({writer_id: step} if tag else {}),
        )
        if self.version().number != base.number or not self._versions.add(version):
            raise ConcurrentWriteError(
                f"another job wrote to {self.path} meanwhile; run this one again once that is done"
            )


class MergeOnReadTable(Table):
    """A table of partial results combined by `merge` at read time, so write cost depends only on the new rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        day: Column | None = None,
    ):
        super().__init__(spark, path, schema, day)
        self._merge = merge

    def add(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append a pre-merged batch, compact if needed, and return the rows as stored."""
        appended_df = self.append(df if self._day is None else self._packed(df), tag)
        self.fold()
        return appended_df

    def _content(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, merging only the days that have more than one."""
        part_groups = group_parts_by_day(parts).values()
        single_part_df = super()._content(
            [day_parts[0] for day_parts in part_groups if len(day_parts) == 1]
        )
        parts_to_merge = [
            part
            for day_parts in part_groups
            if len(day_parts) > 1
            for part in day_parts
        ]
        return (
            single_part_df.union(
                self._merge(self._scan(parts_to_merge)).select(single_part_df.columns)
            )
            if parts_to_merge
            else single_part_df
        )


class KeyedTable(MergeOnReadTable):
    """A table with one row per key and last-write-wins semantics."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema, self._newest_per_key)
        self._key = key

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Update rows with matching keys and insert the rest. Keys must be unique within `df`."""
        return self.add(df, tag)

    def _newest_per_key(self, parts: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("commit"))
        )
        return parts.withColumn("age", recency_rank).filter("age = 1").drop("age")


def group_parts_by_day(parts: Collection[str]) -> dict[int | None, list[str]]:
    """Group parts by the day partition in their path, preserving order."""
    parts_by_day = {}
    for part in parts:
        day_match = re.search(r"/day=([-+\d]+)", part)
        parts_by_day.setdefault(
            day_number(day_match[1]) if day_match else None, []
        ).append(part)
    return parts_by_day


def filter_parts_by_day(parts: Collection[str], days: Days | None) -> list[str]:
    """Return the parts for the given days, or all parts if `days` is None."""
    return [
        part
        for day, day_parts in group_parts_by_day(parts).items()
        if days is None or day in days
        for part in day_parts
    ]


def discover_tables(spark: SparkSession, path: str) -> Iterator[Table]:
    """Recursively yield the tables at or below `path`, for maintenance tasks that need no schema."""
    child_names = (
        folders.list_child_names(spark, path) if folders.is_folder(spark, path) else []
    )
    if "_versions" in child_names:
        yield Table(spark, path, schema="")
    else:
        for name in child_names:
            yield from discover_tables(spark, f"{path}/{name}")
