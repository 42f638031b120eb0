"""Queries for price statistics not covered by Gold's cumulative aggregates."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.folders import materialize
from ticklake.operators import stats
from ticklake.operators.ticks import dedup_and_sort
from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC, mean, exact median and standard deviation of prices per symbol and day."""
    silver = dedup_and_sort(Snapshot(spark, data_dir).bronze())
    return stats.daily_stats(materialize(silver.select("symbol", "ts", "price")))


DAILY_PRICE_STATS_SQL = f"""
WITH {sql.BRONZE}
SELECT * EXCLUDE (volatility), volatility FROM (
    SELECT symbol, {sql.utc_date()} AS day, count(*) AS n_prices, min_by(price, ts) AS open,
           max_by(price, ts) AS close, {sql.PRICE_MEASURES}, median(price) AS median_price
    FROM silver WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which is not biased by uneven tick frequency."""
    return stats.time_weighted_prices(Snapshot(spark, data_dir).bronze())


TIME_WEIGHTED_PRICE_SQL = f"""
WITH {sql.BRONZE}, holds AS (
    SELECT symbol, price, ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts, seq NULLS FIRST) AS next_ts
    FROM bronze WHERE price > 0
), days AS (
    SELECT *, unnest(generate_series({sql.bucket_start(86400)}, {sql.bucket_start(86400, "next_ts")}, 86400)) AS time
    FROM holds
), parts AS (
    SELECT symbol, price, {sql.utc_date("to_timestamp(time)")} AS day,
           least(epoch_us(next_ts), (time + 86400) * 1000000) - greatest(epoch_us(ts), time * 1000000) AS micros
    FROM days
)
SELECT symbol, day, sum(micros) / 1e6 AS seconds_held, sum(price * micros) / sum(micros) AS twap
FROM parts WHERE micros > 0 GROUP BY ALL"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per symbol, giving a range that is robust to bad ticks."""
    return stats.price_quantiles(Snapshot(spark, data_dir).bronze())


def approx_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximately the top 1% of each symbol's trades by notional value."""
    return stats.find_large_trades(Snapshot(spark, data_dir).table("bronze_ticks"))
