"""Queries for chart overlays and other technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import HOUR, MINUTE, QUARTER_HOUR
from ticklake.operators import indicators
from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands on 15-minute closes: the 20-period SMA plus or minus two standard deviations."""
    return indicators.moving_average_bands(
        Snapshot(spark, data_dir).table("bronze_ticks"), QUARTER_HOUR
    )


MOVING_AVERAGE_BANDS_SQL = f"""
WITH {sql.TRADES}, {sql.candles("trades", 900)}
SELECT symbol, time, close, list_avg(recent) AS sma, sma + 2 * list_stddev_pop(recent) AS upper_band,
       sma - 2 * list_stddev_pop(recent) AS lower_band
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY time ROWS 19 PRECEDING) AS recent
    FROM candles_grid
) WHERE place >= 20"""


def ema_and_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and its signal line on 15-minute closes."""
    return indicators.macd(
        Snapshot(spark, data_dir).table("bronze_ticks"), QUARTER_HOUR
    )


EMA_AND_MACD_SQL = f"""
WITH RECURSIVE {sql.TRADES}, {sql.candles("trades", 900)},
closes AS MATERIALIZED (SELECT symbol, time, close, place FROM candles_grid), averages AS (
    SELECT symbol, time, close, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd, 0::DOUBLE AS macd_signal
    FROM closes WHERE place = 1
    UNION ALL
    SELECT c.symbol, c.time, c.close, 2 / 13 * c.close + 11 / 13 * ema_12 AS fast,
           2 / 27 * c.close + 25 / 27 * ema_26 AS slow, fast - slow, 0.2 * (fast - slow) + 0.8 * macd_signal
    FROM averages a JOIN closes c ON c.symbol = a.symbol AND c.time = a.time + 900
)
SELECT * FROM averages"""


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) on hourly closes."""
    return indicators.relative_strength(
        Snapshot(spark, data_dir).table("bronze_ticks"), HOUR
    )


RELATIVE_STRENGTH_INDEX_SQL = f"""
WITH RECURSIVE {sql.TRADES}, {sql.candles("trades", 3600)}, moves AS MATERIALIZED (
    SELECT symbol, time, place, greatest(close - open, 0) AS gain, greatest(open - close, 0) AS loss
    FROM candles_grid WHERE place > 1
), averages AS (
    SELECT symbol, max(time) AS time, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE place <= 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.time, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM averages a JOIN moves m ON m.symbol = a.symbol AND m.time = a.time + 3600
)
SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi FROM averages"""


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly Heikin-Ashi candles, where each open depends recursively on all earlier candles."""
    return indicators.heikin_ashi(Snapshot(spark, data_dir).table("bronze_ticks"), HOUR)


HEIKIN_ASHI_CANDLES_SQL = f"""
WITH RECURSIVE {sql.TRADES}, {sql.candles("trades", 3600)}, hours AS MATERIALIZED (
    SELECT *, (first_price + top + bottom + last_price) / 4 AS close,
           row_number() OVER (PARTITION BY symbol ORDER BY time) AS place
    FROM candles_buckets
), smoothed AS (
    SELECT *, (first_price + last_price) / 2 AS open FROM hours WHERE place = 1
    UNION ALL
    SELECT h.*, (s.open + s.close) / 2
    FROM smoothed s JOIN hours h ON h.symbol = s.symbol AND h.place = s.place + 1
)
SELECT symbol, time, open, greatest(open, close, top) AS high, least(open, close, bottom) AS low, close
FROM smoothed"""


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alternating swing highs and lows where a symbol's price reversed by at least 2%."""
    return indicators.swing_points(
        Snapshot(spark, data_dir).table("bronze_ticks"), MINUTE
    )


def candle_direction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive up or down hourly candles for each symbol."""
    return indicators.direction_streaks(
        Snapshot(spark, data_dir).table("bronze_ticks"), HOUR
    )


CANDLE_DIRECTION_STREAKS_SQL = f"""
WITH {sql.TRADES}, {sql.candles("trades", 3600)}
SELECT symbol, min(time) AS start_time, max(time) AS end_time, direction, count(*) AS n_candles,
       min_by(open, time) AS open, max_by(close, time) AS close
FROM (
    SELECT *, if(close >= open, 'up', 'down') AS direction,
           time - 3600 * row_number() OVER (PARTITION BY symbol, direction ORDER BY time) AS streak
    FROM candles
) GROUP BY symbol, direction, streak"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility of 15-minute returns. Unlike Gold's, it is comparable across symbols."""
    return indicators.realized_volatility(
        Snapshot(spark, data_dir).table("bronze_ticks"), QUARTER_HOUR
    )


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.log_returns_cte(900)}
SELECT symbol, {sql.utc_date("to_timestamp(time)")} AS day, count(*) AS n_returns,
       sqrt(sum(log_return * log_return)) AS realized_vol, max(abs(log_return)) AS max_abs_return
FROM returns GROUP BY ALL"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown from individual trades."""
    return indicators.max_drawdown(Snapshot(spark, data_dir).table("bronze_ticks"))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.TRADES}, peaked AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS peak_price FROM trades
)
SELECT symbol, min(ts) OVER (PARTITION BY symbol, peak_price) AS peak_ts, peak_price, ts AS trough_ts,
       price AS trough_price, 1 - price / peak_price AS drawdown
FROM peaked QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak_price, ts, seq) = 1"""


def backtest_breakout_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy on each symbol's 15-minute closes, net of fees, against buy-and-hold."""
    return indicators.breakout_backtest(
        Snapshot(spark, data_dir).bronze(), QUARTER_HOUR
    )
