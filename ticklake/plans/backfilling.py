"""Backfill queries, run against recorded responses instead of the live exchange."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import QUARTER_HOUR, epoch_ms
from ticklake.jobs import backfill, end_to_end
from ticklake.operators import bars, paging, quality
from ticklake.operators.symbols import normalize_watchlist
from ticklake.operators.ticks import high_water_marks
from ticklake.plans import sql
from ticklake.plans.ingestion import INGEST_FEED_TO_BRONZE_SQL
from ticklake.sources.exchange import RecordedPages
from ticklake.sources.snapshot import SNAPSHOT_TIME, Snapshot
from ticklake.streaming.runner import CATCH_UP


def backfill_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched symbol's high-water mark and whether it needs a backfill."""
    snapshot = Snapshot(spark, data_dir)
    watchlist = normalize_watchlist(spark, snapshot.table("watchlist"))
    return paging.get_resume_points(
        watchlist, high_water_marks(snapshot.bronze()), epoch_ms(SNAPSHOT_TIME)
    )


BACKFILL_RESUME_POINTS_SQL = f"""
WITH {sql.WATCHED}, {sql.BRONZE}
SELECT symbol, max(ts) AS last_ts, coalesce({sql.to_epoch_ms("last_ts")} + 60000, 1735689600000) AS resume_ms,
       {sql.NOW_MS} - resume_ms >= 120000 AS stale,
       CASE WHEN stale THEN round_even(({sql.NOW_MS} - resume_ms) / 60000, 0)::BIGINT END AS gap_minutes
FROM watched LEFT JOIN raw USING (symbol) GROUP BY symbol"""


def backfill_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the page requests needed to fill each watched symbol's trailing gap."""
    stale_symbols = paging.filter_stale_symbols(backfill_resume_points(spark, data_dir))
    return paging.plan_backfill_pages(stale_symbols, epoch_ms(SNAPSHOT_TIME))


BACKFILL_PAGE_PLAN_SQL = f"""
SELECT symbol, (start_ms - resume_ms) // 60000000 AS page_no, start_ms,
       least(start_ms + 60000000, {sql.NOW_MS}) AS end_ms
FROM (
    SELECT *, unnest(range(resume_ms, {sql.NOW_MS}, 60000000)) AS start_ms
    FROM ({BACKFILL_RESUME_POINTS_SQL}) WHERE stale
)"""


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every watched symbol up to the snapshot time and return the rows added to Bronze."""
    snapshot = Snapshot(spark, data_dir)
    pages = RecordedPages(snapshot.table("kline_pages"))
    return backfill.backfill(
        snapshot.lake(), snapshot.table("watchlist"), SNAPSHOT_TIME, pages
    )


BACKFILL_HISTORY_SQL = f"""
WITH {sql.BARS}, taken AS (
    SELECT attempt_id, resume_ms FROM replies JOIN ({BACKFILL_RESUME_POINTS_SQL}) USING (symbol)
    WHERE stale AND start_ms > resume_ms - 60000000 AND start_ms < {sql.NOW_MS}
    QUALIFY min(coalesce(json_array_length(reply), 0)) OVER (PARTITION BY symbol ORDER BY start_ms) > 0
)
SELECT symbol, price, volume, ts FROM bars JOIN taken USING (attempt_id) WHERE epoch_ms(ts) >= resume_ms
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY start_ms, bar_no) = 1"""


def startup_sync_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the startup backfill, ingest the live feed, then summarize Bronze by symbol and origin."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    pages = RecordedPages(snapshot.table("kline_pages"))
    end_to_end.backfill_then_stream(
        snapshot.stream("feed_messages"),
        lake,
        snapshot.table("watchlist"),
        SNAPSHOT_TIME,
        pages,
        interval=CATCH_UP,
    )
    return quality.origin_summary(lake.bronze.read())


STARTUP_SYNC_THEN_STREAM_SQL = f"""
WITH {sql.BRONZE}
SELECT symbol, origin, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       min({sql.finite_or_null("price")}) AS low, max({sql.finite_or_null("price")}) AS high
FROM (
    SELECT symbol, ts, price, 'stored' AS origin FROM raw
    UNION ALL SELECT symbol, ts, price, 'backfill' FROM ({BACKFILL_HISTORY_SQL})
    UNION ALL SELECT symbol, ts, price, 'live' FROM ({INGEST_FEED_TO_BRONZE_SQL})
) GROUP BY ALL"""


def kline_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each recorded bar to a tick with its close price and volume, timestamped at its open time."""
    ticks = bars.klines_to_ticks(
        Snapshot(spark, data_dir).table("kline_pages"), keep_untimed=True
    )
    return ticks.select("attempt_id", "bar_no", "symbol", "price", "volume", "ts")


KLINE_TICKS_SQL = (
    f"WITH {sql.BARS} SELECT attempt_id, bar_no, symbol, price, volume, ts FROM bars"
)


def merge_fetched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored history with all fetched bars, one row per symbol and timestamp. Stored rows take precedence."""
    snapshot = Snapshot(spark, data_dir)
    return backfill.export_merged_history(
        snapshot.lake(), snapshot.table("kline_pages")
    )


MERGE_FETCHED_BARS_SQL = f"""
WITH {sql.BRONZE}, {sql.BARS}
SELECT symbol, ts, price, volume, 'stored' AS origin FROM silver
UNION ALL
SELECT symbol, ts, price, volume, 'fetched' FROM bars ANTI JOIN silver USING (symbol, ts)
QUALIFY {sql.IS_FIRST_BAR}"""


def repair_interior_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing minutes inside Bronze history with fetched bars and return the added rows."""
    snapshot = Snapshot(spark, data_dir)
    return backfill.repair_gaps(snapshot.lake(), snapshot.table("kline_pages"))


REPAIR_INTERIOR_GAPS_SQL = f"""
WITH {sql.BRONZE}, {sql.BARS}
SELECT symbol, ts, price, volume
FROM bars JOIN (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM bronze GROUP BY 1) USING (symbol)
WHERE price IS NOT NULL AND first_ts < ts AND ts < last_ts AND NOT EXISTS (
    SELECT 1 FROM bronze
    WHERE bronze.symbol = bars.symbol AND {sql.bucket_start(60, "bronze.ts")} = {sql.bucket_start(60, "bars.ts")}
)
QUALIFY {sql.IS_FIRST_BAR}"""


def full_range_candles_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fetched bars into 15-minute candles, preserving the OHLCV detail that backfilled ticks lose."""
    return bars.roll_up_bars(
        Snapshot(spark, data_dir).table("kline_pages"), QUARTER_HOUR
    )


FULL_RANGE_CANDLES_FROM_BARS_SQL = f"""
WITH {sql.BARS}
SELECT symbol, {sql.bucket_start(900)} AS time, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(price ORDER BY ts) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM (SELECT * FROM bars WHERE open + high + low + price + volume IS NOT NULL QUALIFY {sql.IS_FIRST_BAR})
GROUP BY ALL"""


def reconcile_bars_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each one-minute close from the exchange with the last ingested trade of that minute."""
    snapshot = Snapshot(spark, data_dir)
    return bars.reconcile(snapshot.table("kline_pages"), snapshot.table("bronze_ticks"))


RECONCILE_BARS_WITH_TICKS_SQL = f"""
WITH {sql.BARS}, {sql.TRADES}, closes AS (
    SELECT symbol, ts AS bar_ts, price AS bar_close FROM bars WHERE price IS NOT NULL QUALIFY {sql.IS_FIRST_BAR}
)
SELECT c.symbol, bar_ts, bar_close, {sql.LAST_PRICE} AS tick_close, count(price) AS n_trades,
       CASE WHEN n_trades = 0 THEN 'no_ticks'
            WHEN abs(tick_close - bar_close) <= 0.001::DOUBLE * bar_close THEN 'match'
            ELSE 'differs' END AS status
FROM closes c LEFT JOIN trades t ON c.symbol = t.symbol AND {sql.bucket_start(60, "bar_ts")} = {sql.bucket_start(60)}
GROUP BY 1, 2, 3"""


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the exchange later revised, meaning the stored versions may be incomplete."""
    return bars.find_revised_bars(Snapshot(spark, data_dir).table("kline_pages"))


REVISED_BARS_SQL = f"""
WITH {sql.BARS}
SELECT symbol, ts, count(*) AS n_fetches,
       first(price ORDER BY attempt_id, bar_no) AS first_close, last(price ORDER BY attempt_id, bar_no) AS last_close,
       first(volume ORDER BY attempt_id, bar_no) AS first_volume,
       last(volume ORDER BY attempt_id, bar_no) AS last_volume
FROM bars GROUP BY ALL HAVING [first_close, first_volume] IS DISTINCT FROM [last_close, last_volume]"""


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed bar requests per symbol and whether retries recovered them."""
    return paging.fetch_reliability(Snapshot(spark, data_dir).table("kline_pages"))


FETCH_RELIABILITY_SQL = f"""
WITH {sql.BARS}, pages AS (
    SELECT symbol, list(reply IS NOT NULL ORDER BY attempt_id) AS answers FROM attempts GROUP BY symbol, start_ms
)
SELECT symbol, count(*) AS n_pages, sum(len(answers))::BIGINT AS n_attempts,
       sum(len([answer FOR answer IN answers IF NOT answer]))::BIGINT AS n_failed,
       count(*) FILTER (list_position(answers, true) > 1) AS pages_saved,
       count(*) FILTER (NOT list_contains(answers, true)) AS pages_lost
FROM pages GROUP BY symbol"""


def backfill_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the pagination cursors of each recorded backfill to detect runs that stopped silently."""
    return paging.trace_cursor_chains(
        Snapshot(spark, data_dir).table("kline_pages"), epoch_ms(SNAPSHOT_TIME)
    )


BACKFILL_CURSOR_WALK_SQL = f"""
WITH RECURSIVE {sql.BARS}, cursors AS (
    SELECT symbol, start_ms, reply, {sql.json_integer("reply", "$[#-1][0]")} + 60000 AS next_ms FROM replies
), judged AS (
    SELECT symbol, start_ms, next_ms,
           CASE WHEN reply IS NULL THEN 'no_reply'
                WHEN json_type(reply) = 'ARRAY' AND json_array_length(reply) = 0 THEN 'empty'
                WHEN next_ms IS NULL OR next_ms <= start_ms THEN 'error'
                WHEN next_ms >= {sql.NOW_MS} THEN 'done'
                WHEN NOT EXISTS (SELECT 1 FROM replies r WHERE r.symbol = c.symbol AND r.start_ms = c.next_ms)
                THEN 'broken' END AS outcome
    FROM cursors c
), walks AS (
    SELECT symbol, start_ms, 1::BIGINT AS n_pages, start_ms AS last_start_ms, outcome, next_ms FROM judged p
    WHERE NOT EXISTS (
        SELECT 1 FROM judged q WHERE q.outcome IS NULL AND q.symbol = p.symbol AND q.next_ms = p.start_ms
    )
    UNION ALL
    SELECT w.symbol, w.start_ms, n_pages + 1, p.start_ms, p.outcome, p.next_ms
    FROM walks w JOIN judged p ON w.outcome IS NULL AND p.symbol = w.symbol AND p.start_ms = w.next_ms
)
SELECT * EXCLUDE (next_ms) FROM walks WHERE outcome IS NOT NULL"""
