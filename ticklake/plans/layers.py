"""Queries for the Bronze, Silver and Gold layers and the statistics served from them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ticklake.folders import materialize
from ticklake.jobs import compaction, upkeep
from ticklake.operators import feed
from ticklake.operators.symbols import filter_by_watchlist
from ticklake.plans import sql
from ticklake.sources.snapshot import SNAPSHOT_TIME, Snapshot


def ticks_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's full raw history sorted by timestamp, with row numbers for replay."""
    return upkeep.export_in_time_order(Snapshot(spark, data_dir).lake())


TICKS_IN_TIME_ORDER_SQL = f"""
WITH {sql.BRONZE}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts NULLS LAST, seq NULLS FIRST) AS row_no,
       ts, price, volume, event_time, seq
FROM raw"""


def compact_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into Silver, keeping the first row per symbol and timestamp, and return Silver."""
    lake = Snapshot(spark, data_dir).lake()
    compaction.compact_to_silver(lake)
    return lake.silver.read()


COMPACT_BRONZE_TO_SILVER_SQL = f"WITH {sql.BRONZE} SELECT * FROM silver"


def incremental_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic ticks into an existing Silver table and return merge counts per affected symbol and day."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    lake.silver.rebuild(lake.bronze.read())
    incoming_ticks = filter_by_watchlist(
        feed.decode_quotes(snapshot.table("topic_records")), snapshot.table("watchlist")
    )
    return compaction.merge_into_silver(lake, materialize(incoming_ticks))


INCREMENTAL_SILVER_MERGE_SQL = f"""
WITH {sql.BRONZE}, {sql.TOPIC}, arrived AS (
    SELECT symbol, {sql.utc_date()} AS day, count(*) AS n_ticks,
           count(DISTINCT ts) FILTER (is_stored IS NULL) AS ticks_added
    FROM quotes LEFT JOIN (SELECT symbol, ts, true AS is_stored FROM silver) USING (symbol, ts)
    WHERE {sql.IS_WATCHED} GROUP BY ALL
), existing AS (
    SELECT symbol, {sql.utc_date()} AS day, count(*) AS n_rows FROM silver GROUP BY ALL
)
SELECT symbol, day, coalesce(n_rows, 0) AS rows_before, ticks_added, n_ticks - ticks_added AS ticks_ignored,
       rows_before + ticks_added AS rows_after
FROM arrived LEFT JOIN existing USING (symbol, day)"""


def nightly_compaction_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job to compact Bronze and upsert per-symbol statistics, then return Gold."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    lake.gold.replace(snapshot.gold())
    compaction.compact(lake, SNAPSHOT_TIME)
    return lake.gold.read()


NIGHTLY_COMPACTION_TO_GOLD_SQL = f"""
WITH {sql.BRONZE}, fresh AS (
    SELECT {sql.utc_date("max(ts)")}::VARCHAR AS stat_date, symbol, {sql.PRICE_MEASURES},
           {sql.from_epoch_ms(str(sql.NOW_MS))} AS updated_at
    FROM silver GROUP BY symbol HAVING count(ts) > 0
)
SELECT * FROM fresh UNION ALL SELECT * FROM daily_stats ANTI JOIN fresh USING (stat_date, symbol)"""


def incremental_gold_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic ticks into a compacted lake and return the served statistics.

    Only the affected days are rescanned, but the statistics still cover the full history.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    compaction.compact(lake, SNAPSHOT_TIME - timedelta(hours=1))
    incoming_ticks = filter_by_watchlist(
        feed.decode_quotes(snapshot.table("topic_records")), snapshot.table("watchlist")
    )
    compaction.compact_arrivals(lake, materialize(incoming_ticks), SNAPSHOT_TIME)
    return compaction.served_stats(lake.gold.read())


INCREMENTAL_GOLD_UPDATE_SQL = f"""
WITH {sql.BRONZE}, {sql.TOPIC}, merged AS (
    SELECT symbol, ts, price FROM silver
    UNION ALL
    SELECT symbol, ts, min_by(price, seq) FROM quotes ANTI JOIN silver USING (symbol, ts)
    WHERE ts IS NOT NULL AND {sql.IS_WATCHED} GROUP BY ALL
)
SELECT symbol, stat_date, high_price AS high, low_price AS low, avg_price AS avg, volatility
FROM (SELECT symbol, {sql.utc_date("max(ts)")}::VARCHAR AS stat_date, {sql.PRICE_MEASURES} FROM merged GROUP BY 1)
WHERE stat_date IS NOT NULL"""


def rebuild_gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold for every past day, as if each nightly run had processed complete data."""
    return compaction.rebuild_gold(Snapshot(spark, data_dir).lake())


REBUILD_GOLD_HISTORY_SQL = f"""
WITH {sql.BRONZE}, days AS (SELECT DISTINCT symbol, {sql.utc_date()} AS day FROM bronze)
SELECT day::VARCHAR AS stat_date, symbol, count(price) AS n_prices, {sql.PRICE_MEASURES}
FROM days JOIN silver USING (symbol) WHERE {sql.utc_date()} <= day GROUP BY ALL"""


def latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently written Gold statistics per symbol, or no rows if Gold does not exist yet."""
    return compaction.served_stats(Snapshot(spark, data_dir).gold()).drop("stat_date")


LATEST_STATS_SQL = f"WITH {sql.SERVED_STATS} SELECT * EXCLUDE (stat_date) FROM served"
