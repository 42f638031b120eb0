"""Streaming ingestion of exchange messages through the topic into Bronze and Silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ticklake import schemas
from ticklake.operators import feed
from ticklake.operators.symbols import Symbols, filter_by_watchlist
from ticklake.sources.lake import Lake
from ticklake.sources.topic import FolderTopic, Topic
from ticklake.streaming.runner import BATCH_INTERVAL, StreamJob, run_streams


def get_default_topic(lake: Lake) -> FolderTopic:
    """Return the file-backed topic used when a lake has no broker."""
    return FolderTopic(f"{lake.root}/topic/{lake.stream_run('publish')}")


def build_publish_job(messages: DataFrame, lake: Lake, topic: Topic) -> StreamJob:
    """Build the job that publishes a feed's valid trades. Rejected messages are counted by reason and dropped."""
    reject_counts = (
        count_if(col("reason") == reason).alias(reason)
        for reason in feed.REJECT_REASONS
    )
    normalized_trades = feed.normalize_trades(messages).observe(
        "dropped messages", *reject_counts
    )
    records = feed.encode_ticks(feed.drop_bad_trades(normalized_trades))
    return StreamJob(
        "publish",
        topic.writer(records, lake.stream_run("publish")),
        lake.progress("publish"),
    )


def build_quarantine_job(messages: DataFrame, lake: Lake) -> StreamJob:
    """Build the job that quarantines messages dropped by the publisher, with their rejection reasons."""
    rejected_messages = feed.get_rejected_messages(feed.normalize_trades(messages))
    writer = rejected_messages.writeStream.format("parquet").option(
        "path", _quarantine_folder(lake)
    )
    return StreamJob("quarantine", writer, lake.progress("quarantine"))


def read_quarantine(lake: Lake) -> DataFrame:
    """Read the messages written by the quarantine job."""
    return lake.spark.read.schema(schemas.FEED_REJECT).parquet(_quarantine_folder(lake))


def build_bronze_ingest_job(
    records: DataFrame, lake: Lake, watchlist: Symbols | None
) -> StreamJob:
    """Build the job that appends topic records to Bronze, filtered by `watchlist` if given.

    A single query handles all symbols.
    """
    ticks = (
        feed.decode_ticks_with_symbol(records)
        if watchlist is None
        else filter_by_watchlist(feed.decode_ticks(records), watchlist)
    )
    writer = lake.bronze.stream_writer(
        _observe_out_of_range_times(ticks), lake.stream_run("land")
    )
    return StreamJob("land", writer, lake.progress("land"))


def build_silver_ingest_job(
    records: DataFrame, lake: Lake, watchlist: Symbols
) -> StreamJob:
    """Build the job that merges topic records for watchlist symbols into Silver.

    Records are deduplicated against Silver itself, so the job has no unbounded state, duplicates are
    detected however late they arrive, and batch replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            lake.silver.extend(batch_df)
            lake.silver.fold()
        finally:
            batch_df.unpersist()

    ticks = _observe_out_of_range_times(
        filter_by_watchlist(feed.decode_ticks(records), watchlist)
    )
    return StreamJob(
        "silver", ticks.writeStream.foreachBatch(merge_batch), lake.progress("silver")
    )


def run_bronze_ingest(
    records: DataFrame,
    lake: Lake,
    watchlist: Symbols | None,
    interval: str = BATCH_INTERVAL,
) -> None:
    """Stream topic records into Bronze. Raises if the source or a write fails."""
    run_streams([build_bronze_ingest_job(records, lake, watchlist)], interval)


def ingest(
    messages: DataFrame,
    lake: Lake,
    watchlist: Symbols,
    topic: Topic | None = None,
    interval: str = BATCH_INTERVAL,
) -> None:
    """Run the streaming pipeline: publish a feed to the topic and ingest the topic into Bronze.

    The first run reads the topic from the beginning to avoid missing records published before it subscribes.
    """
    topic = topic or get_default_topic(lake)
    publish_job = build_publish_job(messages, lake, topic)
    bronze_job = build_bronze_ingest_job(
        topic.subscribe(lake.spark, from_start=True), lake, watchlist
    )
    run_streams([publish_job, bronze_job], interval)


def _observe_out_of_range_times(ticks: DataFrame) -> DataFrame:
    is_out_of_range = col("event_time").isNotNull() & col("ts").isNull()
    return ticks.observe(
        "ticks whose time no timestamp holds",
        count_if(is_out_of_range).alias("untimed"),
    )


def _quarantine_folder(lake: Lake) -> str:
    return f"{lake.root}/quarantine/feed/{lake.stream_run('quarantine')}"
