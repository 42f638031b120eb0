"""Tests for bronze day partitioning, compaction and partially readable files. All corruption is simulated."""

import re
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, rand

from tests.builders import (
    DAY,
    NAN,
    at,
    backfilled,
    corrupt_last_rows,
    get_parquet_mtimes,
    make_df,
    rows,
    tick,
    make_ticks_df,
)
from tests.streams import FileStreamSource, uncommit_last_batch
from ticklake import Lake, folders, schemas
from ticklake.jobs import upkeep
from ticklake.plans import backfilling, charts, layers
from ticklake.sources.bronze_areas import DEFAULT_SHARDS, LiveArea
from ticklake.sources.topic import read_folder_stream
from ticklake.sources.versions import ConcurrentWriteError
from ticklake.streaming import ingest

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))

BATCH = [
    (0, 1.0),
    (0, 1.0),
    (1, NAN, ""),
    (DAY, None, "a "),
    (2 * DAY, 2.0),
    (None, 3.0),
]


def dump_bronze_rows(lake: Lake) -> str:
    return str(rows(lake.bronze.read()))


def list_active_files(lake: Lake, day: str) -> list[str]:
    return sorted(
        file for file in lake.bronze.read().inputFiles() if f"day={day}" in file
    )


def count_rows_per_task(lake: Lake) -> list[int]:
    """Return sorted row counts per write task, using the task ID in each file name. Assumes a single compaction run."""
    rows_by_task = Counter()
    for path in get_parquet_mtimes(f"{lake.root}/bronze"):
        if "_merged-" in str(path):
            rows_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return sorted(rows_by_task.values())


@pytest.fixture
def landed(lake) -> Lake:
    for _ in range(3):
        lake.bronze.live.append(make_ticks_df(*BATCH))
    return lake


def test_batch_writes_one_file_per_day_and_shard_regardless_of_input_partitions(
    spark, lake, tmp_path
):
    source = FileStreamSource(tmp_path / "arrivals", schemas.BRONZE)
    for _ in range(12):
        source.deliver(
            *(tick(day * DAY, 1.0, f"S{n}") for day in (0, 1) for n in range(30))
        )
    upkeep.import_history(
        lake, read_folder_stream(spark, str(source.folder), schemas.BRONZE)
    )
    assert (
        len(get_parquet_mtimes(lake.root)) == 2 * DEFAULT_SHARDS
        and lake.bronze.read().count() == 720
    )


def test_single_day_read_prunes_other_partitions(landed):
    day_df = landed.bronze.read(days=[SECOND])
    assert rows(day_df, "symbol") == [("a ",)] * 3 and sorted(
        day_df.inputFiles()
    ) == list_active_files(landed, "2025-01-02")


def test_compaction_preserves_rows_and_rewrites_only_closed_days_with_new_rows(landed):
    rows_before = dump_bronze_rows(landed)
    open_partition_files = list_active_files(landed, "2025-01-03") + list_active_files(
        landed, "_"
    )
    assert rows(upkeep.merge_small_files(landed, THIRD)) == [
        (FIRST, 6, 9, 2, 9, 0),
        (SECOND, 3, 3, 1, 3, 0),
    ]
    assert (
        dump_bronze_rows(landed) == rows_before
        and rows(landed.bronze.read([""]), "seq") == [(3,)] * 3
    )

    first_day_files = list_active_files(landed, "2025-01-01")
    assert rows(upkeep.merge_small_files(landed, THIRD)) == []
    landed.bronze.live.append(make_ticks_df((DAY, 5.0, "a ")))
    assert rows(upkeep.merge_small_files(landed, THIRD)) == [(SECOND, 2, 4, 1, 4, 0)]
    assert {*first_day_files, *open_partition_files} < set(
        landed.bronze.read().inputFiles()
    )


def test_compaction_writes_target_size_files_and_skips_full_ones(spark, lake):
    ticks_df = spark.range(60_000).select(
        col("id").alias("seq"),
        lit("HOT").alias("symbol"),
        rand(1).alias("price"),
        lit(at(0)).alias("ts"),
    )
    lake.bronze.live.append(ticks_df)
    upkeep.merge_small_files(lake, THIRD, file_bytes=100_000)
    compacted_files = list_active_files(lake, "2025-01-01")
    assert all(
        50_000 < Path(file.removeprefix("file://")).stat().st_size < 200_000
        for file in compacted_files
    )

    lake.bronze.live.append(make_ticks_df((1, 1.0)))
    assert rows(
        upkeep.merge_small_files(lake, THIRD, file_bytes=100_000),
        "rows_before",
        "rows_after",
    ) == [(60_001, 60_001)]
    assert set(compacted_files) < set(list_active_files(lake, "2025-01-01"))


def test_compaction_uses_one_task_per_day_and_shard(lake):
    for _ in range(2):
        lake.bronze.live.append(
            make_ticks_df((0, 1.0, None), *((0, 1.0, f"S{n}") for n in range(30)))
        )
    rows_before = dump_bronze_rows(lake)
    assert rows(upkeep.merge_small_files(lake, THIRD), "files_after", "rows_after") == [
        (DEFAULT_SHARDS + 1, 62)
    ]
    assert (
        len(count_rows_per_task(lake)) == DEFAULT_SHARDS + 1
        and dump_bronze_rows(lake) == rows_before
    )


def test_compaction_splits_skewed_day_across_tasks_despite_many_small_partitions(
    spark, lake
):
    skewed_day_df = spark.range(60_000).select(
        col("id").alias("seq"),
        lit("HOT").alias("symbol"),
        rand(1).alias("price"),
        lit(at(0)).alias("ts"),
    )
    lake.bronze.live.append(skewed_day_df)
    lake.bronze.live.append(make_ticks_df(*((-day * DAY, 1.0) for day in range(1, 21))))
    upkeep.merge_small_files(lake, THIRD, file_bytes=100_000)
    rows_per_task = count_rows_per_task(lake)
    assert rows_per_task[:20] == [1] * 20 and all(
        5_000 < count < 15_000 for count in rows_per_task[20:]
    )
    assert sum(rows_per_task) == lake.bronze.read().count() == 60_020


def test_compaction_excludes_file_paths_from_sort_input(landed, monkeypatch):
    original_sort = LiveArea._sorted
    sort_input_rows = []
    monkeypatch.setattr(
        LiveArea,
        "_sorted",
        staticmethod(lambda df: sort_input_rows.extend(rows(df)) or original_sort(df)),
    )
    upkeep.merge_small_files(landed, THIRD)
    assert len(sort_input_rows) == 12 and ".parquet" not in str(sort_input_rows)


def test_compaction_reports_every_file_and_preserves_duplicate_and_edge_case_rows(lake):
    for _ in range(2):
        lake.bronze.live.append(
            make_ticks_df(*BATCH, (0, None, None), (-700_000 * DAY, 1.0))
        )
    rows_before = dump_bronze_rows(lake)
    files_before = set(get_parquet_mtimes(lake.root))
    report_df = lake.bronze.live.merge_small_files(THIRD)
    closed_partition_files = [
        path
        for path in get_parquet_mtimes(lake.root)
        if not re.search("day=(2025-01-03|_)", str(path))
    ]
    assert rows(report_df.drop("day")) == sorted(
        (
            f"file:{path}",
            *[pq.read_metadata(path).num_rows] * 2,
            True,
            path in files_before,
            path not in files_before,
        )
        for path in closed_partition_files
    )
    assert dump_bronze_rows(lake) == rows_before


def test_compaction_into_more_shards_uses_one_task_per_new_shard(spark, lake):
    Lake(spark, lake.root, shards=1).bronze.live.append(
        make_ticks_df(*((0, 1.0, f"S{n}") for n in range(30)))
    )
    assert rows(upkeep.merge_small_files(lake, THIRD)) == [
        (FIRST, 1, 30, DEFAULT_SHARDS, 30, 0)
    ]
    assert len(count_rows_per_task(lake)) == DEFAULT_SHARDS and rows(
        lake.bronze.read(["S7"]), "seq"
    ) == [(8,)]


def test_compaction_leaves_sole_unreadable_file_in_place(lake):
    lake.bronze.live.append(make_ticks_df((0, 1.0)))
    [corrupt_path] = get_parquet_mtimes(lake.root)
    # Simulate a corrupt Parquet file.
    corrupt_path.write_bytes(b"no footer")
    assert rows(upkeep.merge_small_files(lake, THIRD)) == [(FIRST, 1, 0, 1, 0, 1)]
    assert list_active_files(lake, "2025-01-01") == [f"file://{corrupt_path}"]


def test_compaction_tolerates_crash_and_concurrent_ingest_but_rejects_concurrent_compaction(
    lake, tmp_path, monkeypatch
):
    source = FileStreamSource(tmp_path / "arrivals", schemas.BRONZE)
    original_stage = LiveArea._stage

    def ingest_batch() -> None:
        source.deliver(tick(0, 1.0))
        upkeep.import_history(lake, source.stream())

    def compact_with_hook(after_stage) -> None:
        def stage_with_hook(*args, **kwargs):
            monkeypatch.undo()
            staged_parts = original_stage(*args, **kwargs)
            after_stage()
            return staged_parts

        monkeypatch.setattr(LiveArea, "_stage", stage_with_hook)
        lake.bronze.live.merge_small_files(THIRD)

    ingest_batch()
    with pytest.raises(ZeroDivisionError):
        compact_with_hook(lambda: 1 / 0)
    compact_with_hook(ingest_batch)
    with pytest.raises(ConcurrentWriteError):
        compact_with_hook(lambda: lake.bronze.live.merge_small_files(THIRD))
    uncommit_last_batch(lake.progress("import"))
    ingest_batch()
    assert rows(lake.bronze.read(), "seq") == [(1,), (2,), (3,)]


def test_partially_read_file_is_reported_and_survives_compaction_and_retention(
    landed, monkeypatch, caplog
):
    corrupt_path = next(
        path
        for path in get_parquet_mtimes(landed.root)
        if len(pq.ParquetFile(path).read()) == 2
    )
    rows_before = dump_bronze_rows(landed)
    intact_bytes = corrupt_last_rows(corrupt_path)
    assert rows(upkeep.merge_small_files(landed, SECOND)) == [(FIRST, 6, 8, 3, 8, 1)]
    assert rows(
        landed.saved("reports/unmerged_files", schemas.DAMAGED_FILE).read()
    ) == [(f"file:{corrupt_path}", 2, 1)]
    assert (
        "1 files could not be read in full" in caplog.text and landed.superseded() == []
    )

    monkeypatch.setattr(folders, "age_in_seconds", lambda *_: 2 * DAY)
    for path in map(Path, landed.superseded()):
        shutil.rmtree(path)
    corrupt_path.write_bytes(intact_bytes)
    assert dump_bronze_rows(landed) == rows_before and len(
        get_parquet_mtimes(f"{landed.root}/bronze")
    ) == len(landed.bronze.read().inputFiles())


def test_partially_read_legacy_file_is_fully_migrated_on_retry(lake, tmp_path):
    for symbol in "AB":
        pq.write_table(
            backfilled(*((60 * n, 1.0, symbol) for n in range(30))).toArrow(),
            tmp_path / f"history_{symbol}.parquet",
        )
    corrupt_path = tmp_path / "history_A.parquet"
    intact_bytes = corrupt_last_rows(corrupt_path)
    assert rows(upkeep.migrate_legacy_files(lake, str(tmp_path))) == [
        (f"file:{corrupt_path}", 30, 15)
    ]
    assert rows(lake.bronze.read().groupBy("symbol").count()) == [("B", 30)]

    corrupt_path.write_bytes(intact_bytes)
    assert rows(upkeep.migrate_legacy_files(lake, str(tmp_path))) == []
    assert rows(lake.bronze.read().groupBy("symbol").count()) == [("A", 30), ("B", 30)]


def test_high_water_marks_scan_only_as_far_back_as_watchlist_symbols_require(lake):
    lake.bronze.live.append(
        make_ticks_df(
            *((day * DAY, 1.0) for day in range(9)),
            (7 * DAY, 1.0, "THIN"),
            (0, 1.0, "OLD"),
        )
    )
    # Add sentinel ticks with later timestamps to the oldest partition; they would change the result if scanned.
    for path in (
        path for path in get_parquet_mtimes(lake.root) if "day=2025-01-01" in path.parts
    ):
        pq.write_table(
            make_ticks_df((99 * DAY, 1.0), (99 * DAY, 1.0, "THIN")).toArrow(),
            path.with_name("planted.parquet"),
        )
    watchlist_df = make_df(schemas.WATCHLIST, zip(["A", "THIN", "OLD", "UNSEEN"]))
    assert rows(lake.bronze.high_water_marks(watchlist_df)) == [
        ("A", at(8 * DAY)),
        ("OLD", at(0)),
        ("THIN", at(7 * DAY)),
    ]


@pytest.mark.parametrize(
    "query",
    [
        layers.compact_bronze_to_silver,
        charts.candle_history,
        backfilling.backfill_resume_points,
    ],
)
def test_nanosecond_timestamps_produce_same_results(spark, snapshots, tmp_path, query):
    snapshot_dir = snapshots / "sf0.001"
    for table_name in ("bronze_ticks", "topic_records", "watchlist"):
        (tmp_path / f"{table_name}.parquet").symlink_to(
            snapshot_dir / f"{table_name}.parquet"
        )
    table = pq.read_table(snapshot_dir / "bronze_backfill.parquet")
    nanosecond_table = table.drop_columns("ts").append_column(
        "ts", table["ts"].cast(pa.timestamp("ns", "UTC"))
    )
    pq.write_table(nanosecond_table, tmp_path / "bronze_backfill.parquet")
    assert rows(query(spark, str(tmp_path))) == rows(query(spark, str(snapshot_dir)))
