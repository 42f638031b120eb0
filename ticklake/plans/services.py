"""Queries that integrate with an external service: a broker, an object store, a database or a model.

Services are configured through the Spark session. If a service is not configured, the same job runs against
a local fallback, which exercises the job logic but does not test the integration.
"""

import logging
import uuid
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from ticklake.jobs import compaction, upkeep
from ticklake.jobs.assistant import answer_requests
from ticklake.operators import chat, feed, live
from ticklake.plans import sql
from ticklake.plans.layers import NIGHTLY_COMPACTION_TO_GOLD_SQL
from ticklake.sources.database import (
    DatabaseChatLog,
    DatabaseGold,
    DatabaseTable,
    in_memory_database,
)
from ticklake.sources.hosted_model import hosted_model
from ticklake.sources.lake import Lake
from ticklake.sources.object_store import object_store_settings, configure_object_store
from ticklake.sources.snapshot import SNAPSHOT_TIME, Snapshot
from ticklake.sources.topic import KafkaTopic
from ticklake.streaming import ingest
from ticklake.streaming.runner import CATCH_UP

log = logging.getLogger(__name__)

LAKE_ROOT_SETTING = "spark.ticklake.lake.root"
STORE_ENDPOINT_SETTING = "spark.ticklake.store.endpoint"
STORE_KEY_SETTINGS = (
    "spark.ticklake.store.access.key",
    "spark.ticklake.store.secret.key",
)
KAFKA_SERVERS_SETTING = "spark.ticklake.kafka.servers"
KAFKA_TOPIC_SETTING = "spark.ticklake.kafka.topic"
DATABASE_URL_SETTING = "spark.ticklake.jdbc.url"
GOLD_TABLE_SETTING = "spark.ticklake.jdbc.goldTable"
CHAT_LOG_TABLE_SETTING = "spark.ticklake.jdbc.chatLogTable"
MODEL_URL_SETTING = "spark.ticklake.model.url"
MODEL_NAME_SETTING = "spark.ticklake.model.name"

Stored = TypeVar("Stored", bound=DatabaseTable)


def tail_broker_with_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest available Kafka records for all symbols into Bronze and return its live rows.

    The first run starts at the latest offset. Later runs on the same lake resume from the checkpoint and skip
    offsets deleted by retention, so a real broker requires a persistent lake root.
    Without a broker, the snapshot's retained records are ingested into a temporary lake.
    """
    snapshot = Snapshot(spark, data_dir)
    if servers := _get_service_setting(spark, KAFKA_SERVERS_SETTING):
        if not spark.conf.get(LAKE_ROOT_SETTING, None):
            raise ValueError(
                f"set {LAKE_ROOT_SETTING}: without saved progress, every run would skip all that came before it"
            )
        lake = _lake(snapshot)
        records = KafkaTopic(servers, spark.conf.get(KAFKA_TOPIC_SETTING)).subscribe(
            spark
        )
    else:
        lake = snapshot.empty_lake()
        records = snapshot.stream("topic_records")
    ingest.run_bronze_ingest(records, lake, watchlist=None, interval=CATCH_UP)
    return lake.bronze.read().filter("origin = 'live'").drop("origin")


TAIL_BROKER_WITH_LOST_OFFSETS_SQL = (
    f"WITH {sql.TOPIC} SELECT * FROM decoded WHERE symbol <> ''"
)


def lake_on_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full history into a lake on an object store, compact it and return row counts per symbol.

    The root, endpoint and credentials come from the session config. Falls back to a temporary lake if unset.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = _lake(snapshot)
    upkeep.import_history(
        lake, snapshot.stream("bronze_ticks"), snapshot.stream("bronze_backfill")
    )
    return compaction.compact_to_silver(lake)


LAKE_ON_OBJECT_STORE_SQL = f"""
WITH {sql.BRONZE} SELECT symbol, count(*) AS raw_rows, count(DISTINCT [ts]) AS clean_rows FROM raw GROUP BY symbol"""


def publish_gold_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly upsert into the database's Gold serving table and return its contents.

    The table is seeded from the snapshot's Gold only if it does not exist. The in-memory database fallback works
    only in local mode, because other processes cannot access it.
    """
    return _run_nightly_gold_upsert(Snapshot(spark, data_dir)).read()


PUBLISH_GOLD_TO_DATABASE_SQL = f"""
SELECT stat_date, symbol, {sql.finite_or_null("high_price")} AS high_price, {sql.finite_or_null("low_price")} AS low_price,
       {sql.finite_or_null("avg_price")} AS avg_price, {sql.finite_or_null("volatility")} AS volatility, updated_at
FROM ({NIGHTLY_COMPACTION_TO_GOLD_SQL})"""


def serve_stats_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested symbol's latest statistics from the database's Gold table, or nulls if it has none."""
    snapshot = Snapshot(spark, data_dir)
    requested_symbols = snapshot.table("history_requests").select("symbol").distinct()
    return requested_symbols.join(
        compaction.served_stats(_run_nightly_gold_upsert(snapshot), requested_symbols),
        "symbol",
        "left",
    )


SERVE_STATS_FROM_DATABASE_SQL = f"""
SELECT symbol, stat_date, high_price AS high, low_price AS low, avg_price AS avg, volatility
FROM (SELECT DISTINCT symbol FROM history_requests) LEFT JOIN ({PUBLISH_GOLD_TO_DATABASE_SQL}) USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, stat_date DESC) = 1"""


def chat_log_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer pending requests and return the full database chat log, which is seeded once from the snapshot.

    A real database requires a real model; otherwise stub responses would mark its requests as answered. If neither
    is configured, falls back to an in-memory database and a stub model that echoes its prompt.
    """
    snapshot = Snapshot(spark, data_dir)
    model = _get_chat_model(spark)
    if model is chat.STAND_IN_MODEL and spark.conf.get(DATABASE_URL_SETTING, None):
        raise ValueError(
            f"set {MODEL_URL_SETTING}: a stand-in's replies don't belong in a real chat log"
        )
    chat_log = _open_database_table(spark, DatabaseChatLog, CHAT_LOG_TABLE_SETTING)
    chat_log.seed(snapshot.table("chat_logs"))
    answer_requests(
        snapshot.empty_lake(),
        snapshot.table("chat_requests"),
        _get_latest_prices(snapshot),
        model,
        chat_log,
    )
    origin = when(col("request_id").isNull(), "stored").otherwise("new").alias("origin")
    return (
        chat_log.read()
        .select(origin, coalesce("request_id", "log_id").alias("source_id"), "*")
        .drop("request_id")
    )


def hosted_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer pending requests with a hosted model and return the resulting chat log entries.

    If no model is configured, performs a dry run with a stub that echoes its prompt and logs to a temporary lake.
    """
    snapshot = Snapshot(spark, data_dir)
    model = _get_chat_model(spark)
    lake = snapshot.empty_lake() if model is chat.STAND_IN_MODEL else _lake(snapshot)
    log_entries = answer_requests(
        lake, snapshot.table("chat_requests"), _get_latest_prices(snapshot), model
    )
    return log_entries.select(
        "request_id", "symbol_context", "message", "response", "model_used"
    )


def _get_service_setting(spark: SparkSession, setting: str) -> str | None:
    value = spark.conf.get(setting, None)
    if not value:
        log.warning("%s is not set, so a local stand-in is used", setting)
    return value


def _lake(data: Snapshot) -> Lake:
    spark = data.spark
    root = _get_service_setting(data.spark, LAKE_ROOT_SETTING)
    if endpoint := spark.conf.get(STORE_ENDPOINT_SETTING, None):
        if not root:
            raise ValueError(
                f"set {LAKE_ROOT_SETTING} to the lake's s3a:// root on {endpoint}"
            )
        credentials = (spark.conf.get(setting, None) for setting in STORE_KEY_SETTINGS)
        configure_object_store(
            spark,
            object_store_settings(
                endpoint, *credentials, bucket=urlsplit(root).hostname
            ),
        )
    return Lake(spark, root) if root else data.empty_lake()


def _open_database_table(
    spark: SparkSession, kind: type[Stored], name_setting: str
) -> Stored:
    if url := _get_service_setting(spark, DATABASE_URL_SETTING):
        return kind(spark, url, spark.conf.get(name_setting, None))
    # Dry runs share one in-memory database, so use a unique table name to isolate each run.
    return kind(
        spark, in_memory_database(spark), f"{kind.default_name}_{uuid.uuid4().hex[:8]}"
    )


def _run_nightly_gold_upsert(data: Snapshot) -> DatabaseGold:
    gold = _open_database_table(data.spark, DatabaseGold, GOLD_TABLE_SETTING)
    gold.seed(data.gold())
    compaction.compact(data.lake(), SNAPSHOT_TIME, gold)
    return gold


def _get_chat_model(spark: SparkSession) -> chat.TextModel:
    url = _get_service_setting(spark, MODEL_URL_SETTING)
    return (
        hosted_model(url, spark.conf.get(MODEL_NAME_SETTING))
        if url
        else chat.STAND_IN_MODEL
    )


def _get_latest_prices(data: Snapshot) -> DataFrame:
    return live.latest_ticks(feed.decode_quotes(data.table("topic_records")))
