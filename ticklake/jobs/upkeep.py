"""Bronze maintenance jobs: small-file compaction, recovery, migration, export and quarantine."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ticklake.folders import materialize
from ticklake.functions.clock import to_event_timestamp
from ticklake.operators import feed, quality
from ticklake.operators.symbols import Symbols, filter_by_watchlist
from ticklake.operators.ticks import sort_by_time, union_bronze, get_new_ticks
from ticklake.sources.bronze_areas import DEFAULT_FILE_BYTES
from ticklake.sources.history_files import read_history
from ticklake.sources.lake import Lake
from ticklake.streaming.runner import CATCH_UP, StreamJob, run_streams

log = logging.getLogger(__name__)

# Matches legacy history files (one file per symbol).
LEGACY_FILE_GLOB = "history_*.parquet"


def merge_small_files(
    lake: Lake, first_open_day: date, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the streamed files for days before `first_open_day`, preserving every row. Safe to run during ingestion.

    Returns the before and after file and row counts for each compacted day. Files that cannot be fully read are
    left in place and listed in 'reports/unmerged_files'.
    """
    files = materialize(lake.bronze.live.merge_small_files(first_open_day, file_bytes))
    _report_corrupt_files(
        lake, "reports/unmerged_files", files.drop("was_there", "is_there")
    )
    count_columns = [
        count.alias(f"{metric}_{phase}")
        for phase, file_exists in (
            ("before", col("was_there")),
            ("after", col("is_there")),
        )
        for metric, count in (
            ("files", count_if(file_exists)),
            ("rows", F.sum(when(file_exists, col("read_rows")))),
        )
    ]
    return lake.save(
        "reports/merge",
        files.groupBy("day").agg(
            *count_columns, count_if(~col("is_whole")).alias("unreadable_files")
        ),
    )


def replay_topic(lake: Lake, records: DataFrame, watchlist: Symbols) -> DataFrame:
    """Replay retained topic records, appending and returning the watchlist ticks that are missing from Bronze.

    This recovers ticks that the streaming job missed after losing its checkpoint.
    """
    ticks = materialize(filter_by_watchlist(feed.decode_ticks(records), watchlist))
    base_version = lake.bronze.replayed.version()
    missing_ticks = get_new_ticks(ticks, lake.bronze.read())
    return lake.bronze.replayed.append(
        missing_ticks.withColumn("ts", to_event_timestamp(col("event_time"))),
        base=base_version,
    )


def migrate_legacy_files(lake: Lake, legacy_root: str) -> DataFrame:
    """Copy the legacy history files under `legacy_root` into Bronze, leaving the source files in place.

    Each file is migrated atomically, and a rerun picks up new or repaired files.
    Returns the files that could not be fully read, which are also listed in 'reports/unmigrated_files'.
    """
    files = lake.bronze.migrated.copy_files(
        read_history(lake.spark, [legacy_root], LEGACY_FILE_GLOB)
    )
    return _report_corrupt_files(lake, "reports/unmigrated_files", files)


def import_history(lake: Lake, *streams: DataFrame) -> None:
    """Import streams of external history files into Bronze. A rerun processes only new files."""
    writer = lake.bronze.stream_writer(
        union_bronze(*streams), lake.stream_run("import")
    )
    run_streams([StreamJob("import", writer, lake.progress("import"))], CATCH_UP)


def export_in_time_order(lake: Lake) -> DataFrame:
    """Export and return all of Bronze, sorted by symbol and time, with per-symbol row numbers."""
    sorted_ticks = sort_by_time(lake.bronze.read().drop("origin"))
    columns = ["symbol", "row_no", "ts", "price", "volume", "event_time", "seq"]
    return lake.save("exports/ticks_in_time_order", sorted_ticks.select(columns))


def quarantine_outliers(lake: Lake) -> DataFrame:
    """Write streamed trades with outlier prices to quarantine and return them."""
    streamed_trades = lake.bronze.read().filter(col("seq").isNotNull())
    return lake.save(
        "quarantine/price_outliers", quality.find_price_outliers(streamed_trades)
    )


def quarantine_records(lake: Lake, records: DataFrame) -> DataFrame:
    """Write topic records that do not decode to a quote to quarantine and return them."""
    return lake.save("quarantine/topic", feed.get_rejected_records(records))


def _report_corrupt_files(lake: Lake, report_path: str, files: DataFrame) -> DataFrame:
    corrupt_files = lake.save(
        report_path, files.filter("NOT is_whole").drop("is_whole")
    )
    if count := corrupt_files.count():
        log.warning(
            "%d files could not be read in full and were left as they are; see %s/%s",
            count,
            lake.root,
            report_path,
        )
    return corrupt_files
