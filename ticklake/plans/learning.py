"""Machine learning queries over trading history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import forecasts
from ticklake.operators import models
from ticklake.operators.ticks import dedup_ticks
from ticklake.plans import sql
from ticklake.sources.snapshot import Snapshot

# Train/test cutoff: models are trained on data available before this time and evaluated on the rest.
TEST_START = datetime(2025, 1, 6, tzinfo=UTC)


def predict_candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next candle is up for each test hour. Also store model and baseline errors."""
    return forecasts.forecast_direction(
        Snapshot(spark, data_dir).lake("bronze_ticks"), TEST_START
    )


def forecast_hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-symbol linear regression of next-hour on current-hour volatility and evaluate it on the test set."""
    return models.fit_volatility_regressions(
        Snapshot(spark, data_dir).table("bronze_ticks"), TEST_START
    )


FORECAST_HOURLY_VOLATILITY_SQL = f"""
WITH {sql.log_returns_cte(900)}, hours AS (
    SELECT symbol, {sql.floor_to("time", 3600)} AS hour_start, sum(abs(log_return) ORDER BY time) AS volatility
    FROM returns GROUP BY ALL HAVING count(*) = 4
), examples AS (
    SELECT a.symbol, a.volatility AS x, b.volatility AS y, b.hour_start < epoch(DATE '2025-01-06') AS trains
    FROM hours a JOIN hours b ON a.symbol = b.symbol AND b.hour_start = a.hour_start + 3600
), lines AS (
    SELECT symbol, count(*) AS n_train, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM examples WHERE trains GROUP BY symbol HAVING n_train >= 24 AND max(x) > min(x)
)
SELECT symbol, n_train, count(*) FILTER (NOT trains) AS n_test, intercept, slope,
       sqrt(avg((y - intercept - slope * x) ** 2) FILTER (NOT trains)) AS test_rmse
FROM lines JOIN examples USING (symbol) GROUP BY ALL"""


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by trading activity, regularity and volatility."""
    return models.cluster_styles(
        models.compute_trading_style_features(
            Snapshot(spark, data_dir).table("bronze_ticks")
        )
    )


def detect_unusual_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each traded hour against the symbol's typical return, range and volume."""
    return models.score_hourly_anomalies(
        dedup_ticks(Snapshot(spark, data_dir).bronze())
    )
