"""Tests that compare sketch-based estimates with exact counts and ranks."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import rows
from tests.compare import connect_duckdb
from ticklake.operators import quality, stats
from ticklake.plans import audits, price_stats, sql


def query_values_by_key(snapshot_dir, query: str) -> dict:
    """Run a DuckDB query and group the values of its second column by its first column."""
    groups = defaultdict(list)
    for key, value in (
        connect_duckdb(snapshot_dir)
        .sql(f"WITH {sql.BRONZE}, {sql.TOPIC} {query}")
        .fetchall()
    ):
        groups[key].append(value)
    return groups


def assert_quantiles(estimates, quantiles, values) -> None:
    """Assert that each estimate occurs in `values` and has a rank error of at most 0.2%."""
    values, n = np.array(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + 0.002) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.002) * n - 1


@pytest.fixture(scope="module")
def long_history(spark):
    """Return ticks with enough distinct prices and partitions to force sketch compression and merging."""
    return spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, 'THIN', 'HOT') AS symbol",
        "timestamp_millis(id) AS ts",
        "exp(pmod(xxhash64(id), 100000) / 1e4) + id / 1e3 AS price",
    )


def test_price_quantiles(spark, awkward):
    prices_by_symbol = query_values_by_key(
        awkward, "SELECT symbol, price FROM raw WHERE isfinite(price)"
    )
    actual = rows(price_stats.approx_price_quantiles(spark, str(awkward)))
    assert [row[:2] for row in actual] == sorted(
        (symbol, len(values)) for symbol, values in prices_by_symbol.items()
    )
    for symbol, _, *estimates in actual:
        assert_quantiles(
            estimates, [0.01, 0.25, 0.5, 0.75, 0.99], prices_by_symbol[symbol]
        )


def test_price_quantiles_and_exact_median_on_long_history(long_history):
    prices_by_symbol = long_history.toArrow().to_pandas().groupby("symbol")["price"]
    for symbol, _, *estimates in rows(stats.price_quantiles(long_history)):
        assert_quantiles(
            estimates, [0.01, 0.25, 0.5, 0.75, 0.99], prices_by_symbol.get_group(symbol)
        )
    assert rows(stats.daily_stats(long_history), "symbol", "median_price") == list(
        prices_by_symbol.median().items()
    )


def test_publish_lag(spark, awkward):
    from_clause = "quotes JOIN topic_records USING (seq)"
    lags_by_hour = query_values_by_key(
        awkward,
        f"SELECT date_trunc('hour', sent_at), {sql.to_epoch_ms('sent_at')} - event_time FROM {from_clause}",
    )
    actual = rows(audits.approx_publish_lag(spark, str(awkward)))
    assert [row[:3] for row in actual] == sorted(
        (hour, len(values), max(values)) for hour, values in lags_by_hour.items()
    )
    for hour, _, _, *estimates in actual:
        assert_quantiles(estimates, [0.5, 0.95, 0.99], lags_by_hour[hour])


def test_large_trades_returns_exactly_the_trades_at_or_above_threshold(
    spark, awkward, as_if_large
):
    valid_predicate = (
        "isfinite(price) AND isfinite(volume) AND price > 0 AND volume > 0"
    )
    trades = query_values_by_key(
        awkward,
        f"SELECT symbol, (seq, price * volume) FROM bronze_ticks WHERE {valid_predicate}",
    )
    actual_df = price_stats.approx_large_trades(spark, str(awkward))
    thresholds = rows(actual_df.select("symbol", "threshold").distinct())
    assert [symbol for symbol, _ in thresholds] == sorted(trades)
    for symbol, threshold in thresholds:
        assert_quantiles(
            [threshold], [0.99], [notional for _, notional in trades[symbol]]
        )
    expected = [
        trade
        for symbol, threshold in thresholds
        for trade in trades[symbol]
        if trade[1] >= threshold
    ]
    assert rows(actual_df, "seq", "worth") == sorted(expected)


def test_silver_size(spark, awkward, long_history):
    timestamps_by_symbol = query_values_by_key(awkward, "SELECT symbol, ts FROM raw")
    expected_counts = {
        symbol: (len(values), len(set(values)))
        for symbol, values in timestamps_by_symbol.items()
    }
    expected_counts |= {"HOT": (360_000, 180_000), "THIN": (40_000, 20_000)}
    actual = rows(audits.approx_silver_size(spark, str(awkward)))
    actual += rows(quality.estimate_silver_size(long_history.union(long_history)))
    assert len(actual) == len(expected_counts)
    for symbol, raw_rows, estimate in actual:
        assert raw_rows == expected_counts[symbol][0] and 1 <= estimate <= raw_rows
        assert math.isclose(estimate, expected_counts[symbol][1], rel_tol=0.04)
