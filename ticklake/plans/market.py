"""Market-wide analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.labels import DEFAULT_SYMBOL
from ticklake.operators import activity, feed, live, market, stats
from ticklake.operators.symbols import normalize_watchlist
from ticklake.plans import sql
from ticklake.sources.snapshot import SNAPSHOT_TIME, Snapshot

_CORRELATION = """CASE WHEN max(a.log_return) > min(a.log_return) AND max(b.log_return) > min(b.log_return)
    THEN corr(a.log_return, b.log_return) END AS correlation"""


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per watchlist symbol: live price, price 24 hours ago and served statistics."""
    snapshot = Snapshot(spark, data_dir)
    return market.build_overview(
        watched=normalize_watchlist(spark, snapshot.table("watchlist")),
        latest=live.latest_ticks(feed.decode_quotes(snapshot.table("topic_records"))),
        ticks=snapshot.table("bronze_ticks"),
        served=stats.latest_stats(snapshot.gold()),
        now=SNAPSHOT_TIME,
    )


MARKET_OVERVIEW_SQL = f"""
WITH {sql.WATCHED}, {sql.TOPIC}, {sql.TRADES}, {sql.SERVED_STATS}, day_ago AS (
    SELECT symbol, {sql.LAST_PRICE} AS day_ago_price FROM trades
    WHERE ts <= TIMESTAMPTZ '2025-01-07 00:00:00+00' GROUP BY symbol
)
SELECT symbol, price, day_ago_price, price / day_ago_price AS day_ratio, high, low, avg, volatility
FROM watched LEFT JOIN latest USING (symbol) LEFT JOIN day_ago USING (symbol)
LEFT JOIN served USING (symbol)"""


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(Snapshot(spark, data_dir).table("bronze_ticks"))


TOP_MOVERS_DAILY_SQL = f"""
WITH {sql.TRADES}, days AS (
    SELECT symbol, {sql.utc_date()} AS day, {sql.FIRST_PRICE} AS open, {sql.LAST_PRICE} AS close,
           close / open AS ratio, CASE WHEN ratio > 1 THEN 'gainer' WHEN ratio < 1 THEN 'loser' END AS side
    FROM trades GROUP BY 1, 2
)
SELECT day, side,
       row_number() OVER (PARTITION BY day, side ORDER BY if(ratio > 1, -ratio, ratio), symbol)::INT AS place,
       symbol, open, close, ratio
FROM days WHERE side IS NOT NULL QUALIFY place <= 10"""


def market_breadth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per hour and compute a chained equal-weight market index."""
    return market.breadth(Snapshot(spark, data_dir).table("bronze_ticks"))


MARKET_BREADTH_HOURLY_SQL = f"""
WITH {sql.log_returns_cte(3600)}
SELECT time, count(*) FILTER (close > open) AS n_rising, count(*) FILTER (close < open) AS n_falling,
       count(*) FILTER (close = open) AS n_flat, avg(close / open) AS mean_ratio,
       100 * product(mean_ratio) OVER (ORDER BY time) AS index_level
FROM returns GROUP BY time"""


def beta_to_default_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation to the default symbol from hourly returns."""
    return market.betas(Snapshot(spark, data_dir).table("bronze_ticks"), DEFAULT_SYMBOL)


BETA_TO_DEFAULT_SYMBOL_SQL = f"""
WITH {sql.log_returns_cte(3600)}
SELECT a.symbol, count(*) AS n_hours,
       covar_pop(a.log_return, b.log_return) / nullif(var_pop(b.log_return), 0) AS beta, {_CORRELATION}
FROM returns a JOIN returns b ON a.time = b.time AND b.symbol = 'BTCUSDT'
GROUP BY a.symbol HAVING n_hours >= 12"""


def return_correlation_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns for the top 100 symbols by trade count."""
    return market.top_correlations(Snapshot(spark, data_dir).table("bronze_ticks"))


RETURN_CORRELATION_TOP_SYMBOLS_SQL = f"""
WITH {sql.log_returns_cte(3600)}, busiest AS (
    SELECT * FROM returns
    WHERE symbol IN (SELECT symbol FROM trades GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 100)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours, {_CORRELATION}
FROM busiest a JOIN busiest b ON a.time = b.time AND a.symbol < b.symbol GROUP BY 1, 2 HAVING n_hours >= 12"""


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing 24-hour high, low and volume for every hour from its first trade to its last."""
    return activity.rolling_ticker(Snapshot(spark, data_dir).table("bronze_ticks"))


ROLLING_24H_TICKER_SQL = f"""
WITH {sql.TRADES}, {sql.candles("trades", 3600)}
SELECT g.symbol, time, count(price) AS n_trades, coalesce(sum(volume), 0) AS volume, max(price) AS high,
       min(price) AS low, close
FROM candles_grid g
LEFT JOIN trades t ON g.symbol = t.symbol AND {sql.bucket_start(3600)} BETWEEN time - 23 * 3600 AND time
GROUP BY ALL"""
