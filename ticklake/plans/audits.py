"""Data quality audit queries."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import QUARTER_HOUR
from ticklake.jobs import upkeep
from ticklake.operators import feed, quality
from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot


def compaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per symbol before and after deduplication, separating exact duplicates from distinct trades lost."""
    return quality.compaction_counts(Snapshot(spark, data_dir).bronze())


COMPACTION_COUNTS_SQL = f"""
WITH {sql.BRONZE}
SELECT symbol, raw_rows, clean_rows, raw_rows - differing AS repeats, differing - clean_rows AS collapsed_trades
FROM (
    SELECT symbol, count(*) AS raw_rows, count(DISTINCT [ts]) AS clean_rows,
           count(DISTINCT (ts, {sql.finite_or_null("price")}, {sql.finite_or_null("volume")})) AS differing
    FROM raw GROUP BY symbol
)"""


def approx_silver_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's row count after compaction, without running it."""
    return quality.estimate_silver_size(Snapshot(spark, data_dir).bronze())


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in ingested ticks per symbol and day."""
    return quality.quality_profile(Snapshot(spark, data_dir).table("bronze_ticks"))


BRONZE_QUALITY_PROFILE_SQL = f"""
SELECT symbol, {sql.utc_date()} AS day, count(*) AS n_rows,
       count(*) FILTER (price IS NULL OR NOT isfinite(price)) AS no_price,
       count(*) FILTER (isfinite(price) AND price <= 0) AS nonpositive_price,
       count(*) FILTER (volume IS NULL OR NOT isfinite(volume) OR volume < 0) AS bad_volume,
       count(*) - count(DISTINCT [ts]) AS repeated_ts, count(DISTINCT {sql.bucket_start(60)}) AS active_minutes
FROM bronze_ticks GROUP BY ALL"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interior gaps of three minutes or more per symbol, which the trailing backfill never fills."""
    return quality.find_history_gaps(Snapshot(spark, data_dir).bronze())


HISTORY_GAPS_SQL = f"""
WITH {sql.BRONZE}, pairs AS (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_start, ts AS gap_end FROM bronze
)
SELECT *, ({sql.bucket_start(60, "gap_end")} - {sql.bucket_start(60, "gap_start")}) // 60 - 1 AS missing_minutes
FROM pairs WHERE epoch_us(gap_end) - epoch_us(gap_start) >= 180000000"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide gaps of ten minutes or more, which indicate a lost connection rather than an inactive symbol."""
    return quality.find_feed_outages(Snapshot(spark, data_dir).table("bronze_ticks"))


FEED_OUTAGES_SQL = """
SELECT lag(ts) OVER (ORDER BY ts) AS outage_start, ts AS outage_end,
       (epoch_us(ts) - epoch_us(outage_start)) / 1e6 AS seconds
FROM bronze_ticks QUALIFY seconds >= 600"""


def dedup_effect_on_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15-minute buckets that would change if the chart read Silver instead of Bronze."""
    return quality.dedup_effect(Snapshot(spark, data_dir).bronze(), QUARTER_HOUR)


DEDUP_EFFECT_ON_CANDLES_SQL = f"""
WITH {sql.BRONZE}
SELECT * FROM (
    SELECT symbol, {sql.bucket_start(900)} AS time, max(price) AS bronze_high, min(price) AS bronze_low,
           {sql.LAST_PRICE} AS bronze_close
    FROM bronze GROUP BY ALL
) JOIN (
    SELECT symbol, {sql.bucket_start(900)} AS time, max(price) AS silver_high, min(price) AS silver_low,
           last(price ORDER BY ts) FILTER (price IS NOT NULL) AS silver_close
    FROM silver GROUP BY ALL
) USING (symbol, time)
WHERE [bronze_high, bronze_low, bronze_close] IS DISTINCT FROM [silver_high, silver_low, silver_close]"""


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lateness of out-of-order ticks per symbol."""
    return quality.lateness_report(Snapshot(spark, data_dir).table("bronze_ticks"))


LATE_TICK_REPORT_SQL = """
SELECT symbol, count(*) AS n_ticks, count(*) FILTER (late > 0) AS n_late,
       count(*) FILTER (late > 10000) AS over_10s, count(*) FILTER (late > 900000) AS over_15m,
       count(*) FILTER (late > 86400000) AS over_1d, max(late) AS max_late_ms
FROM (
    SELECT symbol, greatest(max(event_time) OVER earlier - event_time, 0) AS late
    FROM bronze_ticks WHERE event_time IS NOT NULL
    WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY symbol"""


def approx_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between a trade and its publication to the topic."""
    return quality.publish_lag(
        feed.decode_quotes(
            Snapshot(spark, data_dir).table("topic_records"), keep=("sent_at",)
        )
    )


def price_outlier_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades whose price deviates by more than 3% from the centered 11-trade rolling median."""
    return upkeep.quarantine_outliers(Snapshot(spark, data_dir).lake("bronze_ticks"))


PRICE_OUTLIER_TICKS_SQL = f"""
WITH {sql.TRADES}
SELECT seq, symbol, ts, price, median(price) OVER around AS local_median FROM trades
WINDOW around AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11
    AND price NOT BETWEEN 0.97::DOUBLE * local_median AND 1.03::DOUBLE * local_median"""


def gold_freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol's served statistics are current, stale, ahead of Bronze or missing."""
    snapshot = Snapshot(spark, data_dir)
    return quality.gold_freshness(snapshot.gold(), snapshot.bronze())


GOLD_FRESHNESS_AUDIT_SQL = f"""
WITH {sql.BRONZE}, {sql.SERVED_STATS}
SELECT symbol, stat_date AS served_date, bronze_date,
       CASE WHEN bronze_date IS NULL THEN 'no_history' WHEN stat_date IS NULL THEN 'missing'
            WHEN stat_date < bronze_date THEN 'stale' WHEN stat_date > bronze_date THEN 'ahead'
            ELSE 'current' END AS status,
       EXISTS (SELECT 1 FROM daily_stats d WHERE d.symbol = served.symbol AND d.stat_date > served.stat_date)
           AS shadowed
FROM served
FULL JOIN (SELECT symbol, {sql.utc_date("max(ts)")}::VARCHAR AS bronze_date FROM raw GROUP BY 1) USING (symbol)"""
