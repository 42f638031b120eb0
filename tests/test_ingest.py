"""Tests for streaming ingestion across micro-batches, stops and restarts. The feed messages are synthetic."""

import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.builders import (
    at,
    backfilled,
    make_feed_message,
    make_page_body,
    pages,
    record,
    rows,
    tick,
)
from tests.streams import FileStreamSource, uncommit_last_batch
from ticklake import Lake, schemas
from ticklake.jobs import end_to_end, upkeep
from ticklake.sources.exchange import RecordedPages
from ticklake.sources.topic import FolderTopic
from ticklake.streaming import ingest
from ticklake.streaming.runner import CATCH_UP, StreamJob, run_streams


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(tmp_path / "topic", schemas.TOPIC_RECORD)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(tmp_path / "feed", schemas.FEED_MESSAGE)


def test_bronze_ingest_is_exactly_once_across_restarts(lake, topic):
    topic.deliver(record(10, 1.0), record(10, 1.0), record(11, 9.0, "UNWATCHED"))
    topic.deliver(record(None, 2.0, "B"), (b"\xff", at(0)))
    ingest.run_bronze_ingest(topic.stream(), lake, ["a", "b"], CATCH_UP)
    uncommit_last_batch(lake.progress("land"))
    topic.deliver(record(-1_000_000, 3.0))
    ingest.run_bronze_ingest(topic.stream(), lake, ["a", "b"], CATCH_UP)

    assert rows(lake.bronze.read(), "seq", "ts") == [
        (1, at(10)),
        (2, at(10)),
        (4, None),
        (6, at(-1_000_000)),
    ]
    assert rows(lake.bronze.read(["B"]), "price") == [(2.0,)]


def test_bronze_ingest_resumes_after_retention_deletes_unread_records(lake, topic):
    def fail_batch(*_):
        raise RuntimeError("stopped before the batch was read")

    expired_file = topic.deliver(record(1, 1.0))
    with pytest.raises(StreamingQueryException):
        run_streams(
            [
                StreamJob(
                    "land",
                    topic.stream().writeStream.foreachBatch(fail_batch),
                    lake.progress("land"),
                )
            ]
        )
    expired_file.unlink()
    topic.deliver(record(2, 2.0))
    ingest.run_bronze_ingest(topic.stream(), lake, None, CATCH_UP)
    assert rows(lake.bronze.read(), "price") == [(2.0,)]


def test_source_failure_stops_all_jobs_and_raises(spark, lake, topic, feed):
    topic.deliver(record(1, 1.0)).write_bytes(b"no longer a Parquet file")
    with pytest.raises(StreamingQueryException):
        run_streams(
            [
                ingest.build_bronze_ingest_job(topic.stream(), lake, ["a"]),
                ingest.build_quarantine_job(feed.stream(), lake),
            ]
        )
    assert spark.streams.active == []

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.run_bronze_ingest(
            FolderTopic(f"{topic.folder}-mistyped").subscribe(spark),
            lake,
            ["a"],
            CATCH_UP,
        )


def test_invalid_messages_are_logged_and_quarantined_without_stopping_ingest(
    lake, feed, caplog
):
    feed.deliver(("not json", at(0)), make_feed_message(1, 1.5), ("{}", at(0)))
    ingest.ingest(feed.stream(), lake, ["a"], interval=CATCH_UP)
    for job_name in ("publish", "land"):
        uncommit_last_batch(lake.progress(job_name))
    feed.deliver(make_feed_message(2, -2.5))
    ingest.ingest(feed.stream(), lake, ["a"], interval=CATCH_UP)
    run_streams([ingest.build_quarantine_job(feed.stream(), lake)], CATCH_UP)

    assert rows(lake.bronze.read(), "seq", "price") == [(2, 1.5), (4, -2.5)]
    assert rows(ingest.read_quarantine(lake)) == [
        (1, "not_object", "not json"),
        (3, "missing_field", "{}"),
    ]
    assert "'not_object': 1, 'bad_envelope': 0, 'missing_field': 1" in caplog.text


def test_folder_topic_rejects_publisher_with_different_checkpoint(
    spark, lake, feed, tmp_path
):
    shared_topic = FolderTopic(str(tmp_path / "shared"))
    for _ in range(2):
        ingest.build_publish_job(feed.stream(), lake, shared_topic)
    with pytest.raises(ValueError, match="other saved progress"):
        ingest.build_publish_job(
            feed.stream(), Lake(spark, str(tmp_path / "other lake")), shared_topic
        )


def test_trades_reach_bronze_while_streams_are_running(spark, lake, feed):
    default_topic = ingest.get_default_topic(lake)
    jobs = [
        ingest.build_publish_job(feed.stream(), lake, default_topic),
        ingest.build_bronze_ingest_job(default_topic.subscribe(spark), lake, ["a"]),
    ]
    queries = [job.start("100 milliseconds") for job in jobs]
    try:
        for expected_count in (1, 2):
            feed.deliver(make_feed_message(expected_count, 1.0))
            deadline = time.monotonic() + 120
            while lake.bronze.read().count() != expected_count:
                assert time.monotonic() < deadline and all(
                    query.isActive for query in queries
                )
    finally:
        for query in queries:
            query.stop()


def test_silver_ingest_drops_duplicates_regardless_of_lateness(lake, topic):
    topic.deliver(record(1, None), record(1, 9.0), record(None, 9.0))
    topic.deliver(record(10_000_000, 2.0))
    run_streams([ingest.build_silver_ingest_job(topic.stream(), lake, ["a"])], CATCH_UP)
    uncommit_last_batch(lake.progress("silver"))
    topic.deliver(record(1, 9.0), record(2, 3.0))
    run_streams([ingest.build_silver_ingest_job(topic.stream(), lake, ["a"])], CATCH_UP)
    lake.silver.fold(max_commits=1)
    assert rows(lake.silver.read(), "ts", "price") == [
        (at(1), None),
        (at(2), 3.0),
        (at(10_000_000), 2.0),
    ]


def test_startup_backfills_before_streaming_and_is_idempotent(lake, feed):
    lake.bronze.migrated.append(backfilled((0, 1.0)))
    exchange = RecordedPages(pages(("A", 0, make_page_body((0, 9), (60, 2), (120, 3)))))
    feed.deliver(make_feed_message(600, 4.0))
    end_to_end.backfill_then_stream(
        feed.stream(), lake, ["a"], at(600), exchange, interval=CATCH_UP
    )
    feed.deliver(make_feed_message(601, 5.0))
    for now in (at(600), at(9_000)):
        end_to_end.backfill_then_stream(
            feed.stream(), lake, ["a"], now, exchange, interval=CATCH_UP
        )

    expected_origins = ["stored", "backfill", "backfill", "live", "live"]
    assert rows(lake.bronze.read(), "price", "origin") == list(
        enumerate(expected_origins, 1)
    )


def test_redelivered_messages_do_not_change_stats(lake, feed):
    for _ in range(2):
        feed.deliver(
            make_feed_message(1, 1.0),
            make_feed_message(1, 9.0),
            make_feed_message(2, 3.0),
        )
        stats_df = end_to_end.feed_to_stats(feed.stream(), lake, ["a"], at(60))
        assert rows(stats_df) == [
            ("A", "2025-01-01", 3.0, 1.0, 2.0, pytest.approx(2**0.5))
        ]


def test_import_stores_state_under_lake_root_and_ingests_each_file_once(lake, tmp_path):
    history_source = FileStreamSource(tmp_path / "history", schemas.BRONZE)
    for seconds in (1, 2):
        history_source.deliver(tick(seconds, 1.0))
        upkeep.import_history(lake, history_source.stream())
    assert rows(lake.bronze.read(), "ts") == [(at(1),), (at(2),)]
    assert sorted(path.name for path in Path(lake.root).iterdir()) == [
        "bronze",
        "progress",
    ]
