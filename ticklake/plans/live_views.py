"""Queries that stream a snapshot into a live view and return the view's contents."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot
from ticklake.streaming import views
from ticklake.streaming.alerts import PriceJumpAlerts
from ticklake.streaming.runner import CATCH_UP, run_streams


def _run_and_read_view(view_factory, data: Snapshot, table: str) -> DataFrame:
    view = view_factory(data.empty_lake())
    run_streams([view.follow(data.stream(table))], CATCH_UP)
    return view.read()


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest price per symbol, by arrival order, from the topic stream."""
    return _run_and_read_view(
        views.latest_prices, Snapshot(spark, data_dir), "topic_records"
    )


LATEST_PRICE_STREAM_SQL = (
    f"WITH {sql.TOPIC} SELECT symbol, price, event_time FROM latest"
)


def live_candle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain gap-filled 15-minute candles from the tick stream."""
    return _run_and_read_view(
        views.live_candles, Snapshot(spark, data_dir), "bronze_ticks"
    )


LIVE_CANDLE_STREAM_SQL = f"""
WITH {sql.BRONZE}, {sql.candles("(SELECT * FROM bronze WHERE seq IS NOT NULL)", 900)} SELECT * FROM candles"""


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cumulative price statistics per symbol without waiting for the nightly job."""
    return _run_and_read_view(
        views.running_stats, Snapshot(spark, data_dir), "bronze_ticks"
    )


STREAM_RUNNING_STATS_SQL = f"""
SELECT symbol, {sql.utc_date("max(ts)")}::VARCHAR AS stat_date, count(*) AS n_prices, {sql.PRICE_MEASURES}
FROM bronze_ticks WHERE ts IS NOT NULL AND isfinite(price) GROUP BY symbol"""


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a live price differs from the symbol's previous price by more than 2%."""
    return _run_and_read_view(
        PriceJumpAlerts, Snapshot(spark, data_dir), "topic_records"
    )


STREAM_PRICE_JUMP_ALERTS_SQL = f"""
WITH {sql.TOPIC}
SELECT seq, symbol, event_time, price, lag(price) OVER (PARTITION BY symbol ORDER BY seq) AS previous_price,
       CASE WHEN price > 1.02::DOUBLE * previous_price THEN 'up'
            WHEN price < 0.98::DOUBLE * previous_price THEN 'down' END AS direction
FROM quotes WHERE price > 0 QUALIFY direction IS NOT NULL"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ticks per symbol; a gap of over 30 minutes, such as an outage or halt, starts a new session."""
    return _run_and_read_view(
        views.activity_sessions, Snapshot(spark, data_dir), "bronze_ticks"
    )


STREAM_ACTIVITY_SESSIONS_SQL = """
WITH marked AS (
    SELECT symbol, ts, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) AS silence
    FROM bronze_ticks WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY symbol ORDER BY ts) AS stretch
    FROM marked
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks
FROM numbered GROUP BY symbol, stretch"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and VWAP per symbol over one-hour windows that slide every 15 minutes."""
    return _run_and_read_view(
        views.sliding_vwap, Snapshot(spark, data_dir), "bronze_ticks"
    )


STREAM_SLIDING_VWAP_SQL = f"""
WITH {sql.TRADES}
SELECT symbol, to_timestamp({sql.bucket_start(900)} - back) AS period_start, count(*) AS n_trades,
       sum(volume) AS volume, sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM (SELECT *, unnest([0, 900, 1800, 2700]) AS back FROM trades) GROUP BY 1, 2"""


def stream_chat_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed chat request to the preceding 15 minutes of its symbol's tick stream."""
    snapshot = Snapshot(spark, data_dir)
    context = views.ChatContext(snapshot.empty_lake())
    run_streams(
        context.follow(
            snapshot.stream("chat_requests"), snapshot.stream("bronze_ticks")
        ),
        CATCH_UP,
    )
    return context.read()


STREAM_CHAT_MARKET_CONTEXT_SQL = f"""
WITH {sql.TRADES}, asked AS (
    SELECT DISTINCT request_id, coalesce(symbol, 'BTCUSDT') AS symbol, {sql.bucket_start(60, "received_at")} AS time
    FROM chat_requests
)
SELECT request_id, a.symbol, count(price) AS n_trades, max(price) AS high, min(price) AS low,
       {sql.LAST_PRICE} AS close
FROM asked a LEFT JOIN trades t ON a.symbol = t.symbol AND {sql.bucket_start(60)} BETWEEN time - 900 AND time - 60
GROUP BY ALL"""
