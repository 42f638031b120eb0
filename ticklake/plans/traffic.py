"""Queries over user traffic: chart requests and price assistant chats."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.assistant import answer_requests
from ticklake.operators import chat, feed, live, requests
from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot


def answer_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer pending chat requests with the stub model and return the rows appended to the chat log."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    lake.chat_log.append(snapshot.table("chat_logs"))
    latest_ticks = live.latest_ticks(
        feed.decode_quotes(snapshot.table("topic_records"))
    )
    return answer_requests(
        lake, snapshot.table("chat_requests"), latest_ticks, chat.STAND_IN_MODEL
    ).drop("logged_at")


def chat_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price as of the time each chat request was received."""
    snapshot = Snapshot(spark, data_dir)
    return requests.price_as_of(snapshot.table("chat_requests"), snapshot.bronze())


CHAT_PRICE_AS_OF_SQL = f"""
WITH {sql.BRONZE}, asked AS (
    SELECT DISTINCT request_id, coalesce(symbol, 'BTCUSDT') AS symbol, received_at FROM chat_requests
), prices AS (
    SELECT symbol, ts, {sql.LAST_PRICE} AS price FROM bronze WHERE price > 0 GROUP BY ALL
)
SELECT request_id, a.symbol, price, ts AS price_ts
FROM asked a ASOF LEFT JOIN prices p ON a.symbol = p.symbol AND received_at >= ts"""


def chat_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the assistant's daily usage and failures by symbol and model."""
    return chat.daily_usage(Snapshot(spark, data_dir).table("chat_logs"))


CHAT_USAGE_DAILY_SQL = f"""
SELECT {sql.utc_date("logged_at")} AS day, symbol_context, model_used, count(*) AS n_chats,
       count(*) FILTER (response = 'AI Error') AS n_errors,
       count(*) FILTER (coalesce(response, '') = '') AS n_empty,
       coalesce(sum(length(message)), 0)::BIGINT AS message_chars,
       coalesce(sum(length(response)) FILTER (response <> 'AI Error'), 0)::BIGINT AS response_chars
FROM chat_logs GROUP BY ALL"""


def replay_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the chart for each logged history request from the data as of the request time."""
    snapshot = Snapshot(spark, data_dir)
    return requests.replayed_charts(
        snapshot.table("history_requests"), snapshot.bronze()
    )


REPLAY_HISTORY_REQUESTS_SQL = f"""
WITH {sql.BRONZE}, {sql.HISTORY_REQUESTS}, seen AS (
    SELECT request_id, step, {sql.bucket_start("step", "max(ts)")} AS last_time,
           {sql.bucket_start("step", "min(ts) FILTER (price IS NOT NULL)")} AS first_time,
           max_by(price, (ts, seq IS NOT NULL, seq)) FILTER (price IS NOT NULL) AS last_close
    FROM calls c LEFT JOIN bronze b ON c.symbol = b.symbol AND ts <= requested_at GROUP BY 1, 2
)
SELECT request_id, step AS interval_seconds, coalesce((last_time - first_time) // step, 0) AS n_candles,
       CASE WHEN n_candles > 0 THEN last_time END AS last_time,
       CASE WHEN n_candles > 0 THEN last_close END AS last_close
FROM seen"""


def chart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's request count and potential cache hit rate, to show which are worth precomputing."""
    return requests.chart_demand(Snapshot(spark, data_dir).table("history_requests"))


CHART_DEMAND_SQL = f"""
WITH {sql.HISTORY_REQUESTS}
SELECT symbol, step AS interval_seconds, count(*) AS n_requests,
       count(DISTINCT {sql.bucket_start("step", "requested_at")}) AS n_builds, 1 - n_builds / n_requests AS cached_share
FROM calls GROUP BY 1, 2"""
