"""Price chart queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import MINUTE, QUARTER_HOUR
from ticklake.jobs import charts
from ticklake.operators import activity, candles, feed, live
from ticklake.operators.ticks import dedup_ticks
from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot

ZOOMED_DAY = datetime(2025, 1, 4, tzinfo=UTC)


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled 15-minute candles for each symbol, with the live price applied to the last candle."""
    snapshot = Snapshot(spark, data_dir)
    latest_ticks = live.latest_ticks(
        feed.decode_quotes(snapshot.table("topic_records"))
    )
    return charts.get_candle_history(
        snapshot.lake(), interval="15m", latest=latest_ticks
    )


CANDLE_HISTORY_SQL = f"""
WITH {sql.BRONZE}, {sql.TOPIC}, {sql.candles("bronze", 900)}, ends AS (
    SELECT symbol, max(time) AS last_time, max_by(close, time) AS last_close FROM candles GROUP BY symbol
), live AS (
    SELECT symbol, {sql.bucket_start(900)} AS time, price, last_time, coalesce(last_close, price) AS start
    FROM latest LEFT JOIN ends USING (symbol) WHERE price > 0 AND symbol IN (SELECT symbol FROM bronze)
)
SELECT symbol, time, open, greatest(high, price) AS high, least(low, price) AS low,
       coalesce(price, close) AS close
FROM candles LEFT JOIN (SELECT * FROM live WHERE time = last_time) USING (symbol, time)
UNION ALL
SELECT symbol, time, start, greatest(start, price), least(start, price), price
FROM live WHERE last_time IS NULL OR time > last_time"""


def realtime_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's current quote: its last tick by arrival order among the retained topic records."""
    return live.realtime_quote(
        live.latest_ticks(
            feed.decode_quotes(Snapshot(spark, data_dir).table("topic_records"))
        )
    )


REALTIME_QUOTES_SQL = f"WITH {sql.TOPIC} SELECT symbol, event_time // 1000 AS time, price AS close FROM latest"


def live_chart_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest candle updated with the topic's quotes, plus its price label and direction."""
    snapshot = Snapshot(spark, data_dir)
    latest_candles = candles.get_latest_candles(snapshot.bronze(), QUARTER_HOUR)
    quotes = feed.decode_quotes(snapshot.table("topic_records"))
    return live.chart_header(
        live.patch_current_candle(latest_candles, quotes, QUARTER_HOUR)
    )


LIVE_CHART_HEADER_SQL = f"""
WITH {sql.BRONZE}, {sql.TOPIC}, {sql.candles("bronze", 900)}, quoted AS (
    SELECT symbol, {sql.bucket_start(900)} AS time, max(price) AS top, min(price) AS bottom,
           max_by(price, seq) AS last_quote
    FROM quotes GROUP BY ALL
), patched AS (
    SELECT symbol, time, open, greatest(high, top) AS high, least(low, bottom) AS low,
           coalesce(last_quote, close) AS close, coalesce(latest.price, close) AS shown,
           abs(round(shown::VARCHAR::DECIMAL(38, 20), 3) * 1000)::HUGEINT AS thousandths
    FROM candles LEFT JOIN quoted USING (symbol, time) LEFT JOIN latest USING (symbol)
    QUALIFY time = max(time) OVER (PARTITION BY symbol)
)
SELECT * EXCLUDE (thousandths), if(shown >= open, 'up', 'down') AS direction,
       symbol || ': $' || if(shown < 0, '-', '')
       || regexp_replace(format('{{:,}}.{{:03d}}', thousandths // 1000, thousandths % 1000), '0$', '') AS label
FROM patched"""


def ohlc_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standard one-minute OHLC candles from traded prices, without gap filling or opening at the prior close."""
    buckets = candles.ohlc_buckets(Snapshot(spark, data_dir).bronze(), MINUTE)
    return buckets.select("symbol", "time", *candles.OHLC_COLUMNS, "n_rows")


OHLC_BUCKETS_SQL = f"""
WITH {sql.BRONZE}
SELECT symbol, {sql.bucket_start(60)} AS time, {sql.FIRST_PRICE} AS open, max(price) AS high, min(price) AS low,
       {sql.LAST_PRICE} AS close, count(*) AS n_rows
FROM bronze GROUP BY ALL"""


def candles_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gap-filled candles for all five chart intervals and return the stored table."""
    stored_candles = charts.store_candles(Snapshot(spark, data_dir).lake())
    return stored_candles.select(
        "symbol", "interval_label", "time", *candles.OHLC_COLUMNS
    )


CANDLES_ALL_INTERVALS_SQL = " UNION ALL ".join(
    f"""(WITH {sql.BRONZE}, {sql.candles("bronze", seconds)}
    SELECT symbol, '{label}' AS interval_label, * EXCLUDE (symbol) FROM candles)"""
    for label, seconds in [
        ("1m", 60),
        ("15m", 900),
        ("1h", 3600),
        ("4h", 14400),
        ("1d", 86400),
    ]
)


def candles_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles for a single day, identical to the same range of the full history."""
    ticks = Snapshot(spark, data_dir).bronze()
    return candles.build_candles_between(
        ticks, MINUTE, ZOOMED_DAY, ZOOMED_DAY + timedelta(days=1)
    )


CANDLES_FOR_DATE_RANGE_SQL = f"""
WITH {sql.BRONZE}, {sql.candles("bronze", 60)}
SELECT * FROM candles WHERE time >= epoch(DATE '2025-01-04') AND time < epoch(DATE '2025-01-05')"""


def candles_with_gap_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute candles, keeping the first bucket and leaving gaps of over four hours unfilled."""
    return candles.build_candles_with_gap_limit(
        Snapshot(spark, data_dir).bronze(), QUARTER_HOUR, max_gap=16
    )


CANDLES_WITH_GAP_GUARD_SQL = f"""
WITH {sql.BRONZE}, {sql.candles("bronze", 900)}, runs AS (
    SELECT * REPLACE (coalesce(open, first_price) AS open),
           count(n_rows) OVER (PARTITION BY symbol ORDER BY time) AS run
    FROM candles_grid WHERE close IS NOT NULL
)
SELECT symbol, time, open, greatest(open, top) AS high, least(open, bottom) AS low, close,
       n_rows IS NULL AS filled
FROM runs QUALIFY NOT filled OR count(*) OVER (PARTITION BY symbol, run) - 1 <= 16"""


def refresh_candles_after_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored 15-minute candles from the topic's new and late ticks, and return the changed rows."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake("bronze_ticks")
    charts.store_candles(lake, ["15m"])
    return charts.refresh_candles(
        lake, feed.decode_quotes(snapshot.table("topic_records")), "15m"
    )


REFRESH_CANDLES_AFTER_LATE_TICKS_SQL = f"""
WITH {sql.TOPIC}, old_rows AS (
    SELECT symbol, ts, [0, seq] AS seq, {sql.finite_or_null("price")} AS price FROM bronze_ticks WHERE ts IS NOT NULL
), all_rows AS (
    SELECT * FROM old_rows
    UNION ALL SELECT symbol, ts, [1, seq], price FROM quotes SEMI JOIN old_rows USING (symbol)
), {sql.candles("old_rows", 900, "earlier")}, {sql.candles("all_rows", 900, "later")}
SELECT changed.*, if(earlier.time IS NULL, 'insert', 'update') AS change_type
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) changed LEFT JOIN earlier USING (symbol, time)"""


def volume_and_vwap_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, turnover and VWAP per 15-minute bucket of deduplicated history."""
    silver = dedup_ticks(Snapshot(spark, data_dir).bronze())
    return activity.with_vwap(activity.volume_buckets(silver, QUARTER_HOUR))


VOLUME_AND_VWAP_CANDLES_SQL = f"""
WITH {sql.BRONZE}, traded AS (
    SELECT symbol, ts, price, greatest(volume, 0) AS amount FROM silver WHERE ts IS NOT NULL AND price > 0
)
SELECT symbol, {sql.bucket_start(900)} AS time, count(*) AS n_rows, sum(amount) AS volume,
       sum(price * amount) AS turnover, turnover / nullif(volume, 0) AS vwap
FROM traded GROUP BY 1, 2"""


def tick_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tick bars of 100 trades each, sampling by trading activity rather than time."""
    return activity.tick_count_bars(Snapshot(spark, data_dir).table("bronze_ticks"))


TICK_COUNT_BARS_SQL = f"""
WITH {sql.TRADES}
SELECT symbol, bar_no, min(ts) AS start_ts, max(ts) AS end_ts, {sql.FIRST_PRICE} AS open, max(price) AS high,
       min(price) AS low, {sql.LAST_PRICE} AS close, sum(volume) AS volume, count(*) AS n_trades
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) - 1) // 100 AS bar_no FROM trades)
GROUP BY ALL"""


def downsample_for_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's trades with M4 aggregation, preserving the line on a chart 200 pixels wide."""
    return activity.downsample(Snapshot(spark, data_dir).table("bronze_ticks"))


DOWNSAMPLE_FOR_CHART_SQL = f"""
WITH {sql.TRADES}, slotted AS (
    SELECT *, (200 * (ms - min(ms) OVER whole) // (max(ms) OVER whole - min(ms) OVER whole + 1))::INT AS slot
    FROM (SELECT *, {sql.to_epoch_ms("ts")} AS ms FROM trades) WINDOW whole AS (PARTITION BY symbol)
)
SELECT seq, symbol, slot, ts, price FROM slotted
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, slot ORDER BY ts, seq),
    row_number() OVER (PARTITION BY symbol, slot ORDER BY ts DESC, seq DESC),
    row_number() OVER (PARTITION BY symbol, slot ORDER BY price, ts, seq),
    row_number() OVER (PARTITION BY symbol, slot ORDER BY price DESC, ts, seq)
)"""


def volume_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume profile across 20 price bands."""
    return activity.volume_profile(Snapshot(spark, data_dir).table("bronze_ticks"))


VOLUME_BY_PRICE_BAND_SQL = f"""
WITH {sql.TRADES}, ranges AS (SELECT symbol, min(price) AS low, max(price) AS high FROM trades GROUP BY 1)
SELECT symbol, if(high = low, 0, least(floor((price - low) / (high - low) * 20), 19))::INT AS band,
       min(price) AS min_price, max(price) AS max_price, count(*) AS n_trades, sum(volume) AS volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share
FROM trades JOIN ranges USING (symbol) GROUP BY 1, 2"""
