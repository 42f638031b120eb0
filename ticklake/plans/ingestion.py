"""Queries for the streaming ingestion path from the exchange feed to the lake."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import end_to_end, upkeep
from ticklake.operators import feed, symbols
from ticklake.plans import sql
from ticklake.sources.snapshot import SNAPSHOT_TIME, Snapshot
from ticklake.streaming import ingest
from ticklake.streaming.runner import CATCH_UP, run_streams


def subscription_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the watchlist to normalized symbols and feed channels. Also write the subscription text."""
    snapshot = Snapshot(spark, data_dir)
    channels = symbols.map_symbols_to_channels(
        symbols.normalize_watchlist(spark, snapshot.table("watchlist"))
    )
    symbols.write_subscription(
        channels, f"{snapshot.empty_lake().root}/exports/subscription"
    )
    return channels


SUBSCRIPTION_CHANNELS_SQL = f"""
WITH {sql.WATCHED} SELECT symbol, lower(symbol) || '@aggTrade' AS channel FROM watched"""


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid trades from the feed to a topic as JSON and return the decoded records."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    topic = ingest.get_default_topic(lake)
    run_streams(
        [ingest.build_publish_job(snapshot.stream("feed_messages"), lake, topic)],
        CATCH_UP,
    )
    return feed.decode_ticks(topic.retained(spark)).drop("ts")


PUBLISH_TRADES_SQL = f"WITH {sql.FEED} SELECT * EXCLUDE (ts) FROM feed_ticks"


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed messages that are not valid trades, each with its first matching rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    run_streams(
        [ingest.build_quarantine_job(snapshot.stream("feed_messages"), lake)], CATCH_UP
    )
    return ingest.read_quarantine(lake)


FEED_REJECTS_SQL = f"""
WITH {sql.FEED}
SELECT seq,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(trade) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
            WHEN list_count(trade ->> ['$.s', '$.p', '$.q', '$.T']) < 4 THEN 'missing_field'
            ELSE 'bad_value' END AS reason,
       message
FROM feed ANTI JOIN feed_ticks USING (seq)"""


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into typed tick columns, keeping malformed records as rows of nulls."""
    return feed.decode_ticks(Snapshot(spark, data_dir).table("topic_records"))


DECODE_TOPIC_RECORDS_SQL = f"WITH {sql.TOPIC} SELECT * FROM decoded"


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine topic records that are not valid quotes, each with its first matching rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    return upkeep.quarantine_records(
        snapshot.empty_lake(), snapshot.table("topic_records")
    ).drop("payload")


TOPIC_REJECTS_SQL = f"""
WITH {sql.TOPIC}
SELECT seq,
       CASE WHEN symbol IS NULL AND coalesce(price, volume, event_time) IS NULL THEN 'unreadable'
            WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN isfinite(price) THEN 'no_time' ELSE 'no_price' END AS reason,
       symbol, sent_at
FROM decoded JOIN topic_records USING (seq) ANTI JOIN quotes USING (seq)"""


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols have no records, and which topic symbols are excluded from Bronze and why."""
    snapshot = Snapshot(spark, data_dir)
    watchlist = symbols.normalize_watchlist(spark, snapshot.table("watchlist"))
    return symbols.watchlist_coverage(
        feed.decode_ticks(snapshot.table("topic_records")), watchlist
    )


WATCHLIST_AUDIT_SQL = f"""
WITH {sql.WATCHED}, {sql.TOPIC}, counted AS (
    SELECT symbol, count(seq) AS n_records FROM decoded FULL JOIN watched USING (symbol)
    WHERE symbol IS NOT NULL GROUP BY symbol
), judged AS (
    SELECT *, CASE WHEN {sql.IS_WATCHED} THEN if(n_records > 0, 'landed', 'silent')
                   WHEN upper(trim(symbol, ' ')) IN (FROM watched) THEN 'misspelt' ELSE 'unwatched' END AS status
    FROM counted
)
SELECT symbol, status, CASE WHEN status = 'misspelt' THEN upper(trim(symbol, ' ')) END AS meant, n_records
FROM judged"""


def land_topic_in_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic records for watchlist symbols into Bronze and return the table."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    ingest.run_bronze_ingest(
        snapshot.stream("topic_records"), lake, snapshot.table("watchlist"), CATCH_UP
    )
    return lake.bronze.read().drop("origin")


LAND_TOPIC_IN_BRONZE_SQL = (
    f"WITH {sql.TOPIC} SELECT * FROM decoded WHERE {sql.IS_WATCHED}"
)


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize, publish, decode and write feed messages to Bronze, then return the table."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    ingest.ingest(
        snapshot.stream("feed_messages"),
        lake,
        snapshot.table("watchlist"),
        interval=CATCH_UP,
    )
    return lake.bronze.read().drop("origin")


INGEST_FEED_TO_BRONZE_SQL = (
    f"WITH {sql.FEED} SELECT * FROM feed_ticks WHERE {sql.IS_WATCHED}"
)


def stream_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic directly into Silver, deduplicating on ingest, and return the table."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    run_streams(
        [
            ingest.build_silver_ingest_job(
                snapshot.stream("topic_records"), lake, snapshot.table("watchlist")
            )
        ],
        CATCH_UP,
    )
    return lake.silver.read()


STREAM_TOPIC_TO_SILVER_SQL = f"""
WITH {sql.TOPIC}
SELECT ts, price, volume, symbol FROM decoded WHERE ts IS NOT NULL AND {sql.IS_WATCHED}
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq) = 1"""


def replay_topic_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay retained topic records into Bronze and return only the ticks that were not already stored."""
    snapshot = Snapshot(spark, data_dir)
    return upkeep.replay_topic(
        snapshot.lake("bronze_ticks"),
        snapshot.table("topic_records"),
        snapshot.table("watchlist"),
    )


REPLAY_TOPIC_INTO_BRONZE_SQL = f"""
WITH {sql.TOPIC}
SELECT min(seq) AS seq, symbol, price, volume, event_time, ts FROM decoded d
WHERE {sql.IS_WATCHED} AND NOT EXISTS (
    SELECT 1 FROM bronze_ticks b
    WHERE b.symbol = d.symbol AND b.event_time IS NOT DISTINCT FROM d.event_time
      AND b.price IS NOT DISTINCT FROM d.price AND b.volume IS NOT DISTINCT FROM d.volume
)
GROUP BY ALL"""


def feed_to_served_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw feed through Bronze, Silver and Gold in a new lake and return the served statistics."""
    snapshot = Snapshot(spark, data_dir)
    messages = snapshot.stream("feed_messages")
    watchlist = snapshot.table("watchlist")
    return end_to_end.feed_to_stats(
        messages, snapshot.empty_lake(), watchlist, SNAPSHOT_TIME
    )


FEED_TO_SERVED_STATS_SQL = f"""
WITH {sql.FEED}, kept AS (
    SELECT * FROM feed_ticks WHERE {sql.IS_WATCHED}
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY seq) = 1
)
SELECT symbol, stat_date, high_price AS high, low_price AS low, avg_price AS avg, volatility
FROM (SELECT symbol, {sql.utc_date("max(ts)")}::VARCHAR AS stat_date, {sql.PRICE_MEASURES} FROM kept GROUP BY 1)"""
