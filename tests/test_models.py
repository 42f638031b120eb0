"""Tests for results with no reference SQL, using reference implementations, injected patterns and holdout error."""

import math
import random
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.builders import DAY, NAN, START_SECONDS, at, rows, make_ticks_df
from tests.compare import assert_same_rows, connect_duckdb
from ticklake import Lake
from ticklake.jobs import forecasts
from ticklake.operators import indicators, models
from ticklake.operators.ticks import dedup_ticks
from ticklake.plans import learning, overlays, sql

HOUR = 3_600
EDGE_CASE_TICKS = [
    (None, 1.0, "S0"),
    (5, NAN, "S0"),
    (6, -1.0, "S0"),
    (7, None, "UNPRICED"),
    (8, 1.0, "SINGLE"),
]

DIRECTION_EXAMPLES_SQL = f"""
WITH {sql.TRADES}, {sql.candles("trades", HOUR)}
SELECT symbol, time, last_price >= before AS is_up, after >= last_price AS next_up
FROM candles_buckets
JOIN (SELECT symbol, time + 3600 AS time, last_price AS before FROM candles_buckets) USING (symbol, time)
JOIN (SELECT symbol, time - 3600 AS time, last_price AS after FROM candles_buckets) USING (symbol, time)
ORDER BY ALL"""

TRADING_STYLES_SQL = f"""
WITH {sql.TRADES}
SELECT symbol, ln(count(*)) AS log_trades, count(DISTINCT hours) / (max(hours) - min(hours) + 1) AS active_share,
       if(max(price) > min(price), stddev_pop(price) / avg(price), 0) AS spread
FROM (SELECT *, {sql.bucket_start(HOUR)} // 3600 AS hours FROM trades) GROUP BY symbol HAVING count(*) >= 10"""


def reference_swings(closes: list[tuple[int, float]]) -> list[tuple]:
    """Find swing points by brute force, scanning all closes since the last confirmed swing for the extreme."""
    swings, start = [], 0
    for i, (time, close) in enumerate(closes):
        kind, extreme_fn = ("trough", min) if len(swings) % 2 else ("peak", max)
        extreme_time, extreme_price = extreme_fn(
            closes[start : i + 1], key=lambda pair: pair[1]
        )
        if (
            close <= 0.98 * extreme_price
            if kind == "peak"
            else close >= 1.02 * extreme_price
        ):
            swings.append((extreme_time, kind, extreme_price, time))
            start = i
    return swings


def generate_trending_history(hours: int = 7 * 24) -> list[tuple]:
    """Generate hourly ticks for 12 symbols that keep their direction with 80% probability, plus edge cases."""
    rng = random.Random(2)
    ticks = list(EDGE_CASE_TICKS)
    for symbol_index in range(12):
        price, step = 1_000.0, 1
        for hour in range(hours):
            step = step if rng.random() < 0.8 else -step
            price += step
            ticks.append((hour * HOUR + 60, price, f"S{symbol_index}"))
    return ticks


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_swing_points_match_reference_implementation(spark, awkward, as_if_large):
    minute_closes_sql = f"WITH {sql.TRADES}, {sql.candles('trades', 60)} SELECT symbol, time, last_price FROM candles_buckets"
    expected = [
        (symbol, *swing)
        for symbol, symbol_rows in groupby(
            sorted(connect_duckdb(awkward).sql(minute_closes_sql).fetchall()),
            key=lambda row: row[0],
        )
        for swing in reference_swings([row[1:] for row in symbol_rows])
    ]
    assert len(expected) > 100
    assert rows(overlays.swing_points(spark, str(awkward))) == sorted(expected)


def test_exact_two_percent_reversal_confirms_earliest_tied_peak(spark):
    swings_df = indicators.swing_points(
        make_ticks_df((0, 100), (60, 100), (120, 98.01), (180, 98), (240, 99)), 60
    )
    assert rows(swings_df) == [("A", START_SECONDS, "peak", 100, START_SECONDS + 180)]


@pytest.mark.parametrize("name", ["awkward", "sf0.01"])
def test_direction_forecast_scores_full_holdout_no_worse_than_baseline(
    spark, awkward, snapshots, name
):
    snapshot_dir = awkward if name == "awkward" else snapshots / name
    examples = connect_duckdb(snapshot_dir).sql(DIRECTION_EXAMPLES_SQL).df()
    is_holdout = examples["time"] >= START_SECONDS + 5 * DAY - HOUR
    holdout = examples[is_holdout]
    predictions = rows(learning.predict_candle_direction(spark, str(snapshot_dir)))
    assert [row[:4] for row in predictions] == list(
        holdout.itertuples(index=False, name=None)
    )

    p_up = np.array([row[4] for row in predictions])
    assert ((0 <= p_up) & (p_up <= 1)).all()
    # The edge-case snapshot (`awkward`) has too few examples for a meaningful error estimate.
    if name != "awkward":
        baseline = holdout["is_up"].map(
            examples[~is_holdout].groupby("is_up")["next_up"].mean()
        )
        assert ((p_up - holdout["next_up"]) ** 2).mean() <= 1.02 * (
            (baseline - holdout["next_up"]) ** 2
        ).mean()


def test_direction_forecast_learns_trend_without_lookahead(spark):
    ticks = generate_trending_history()
    cutoff = 6 * DAY
    forecast = models.forecast_direction(make_ticks_df(*ticks), at(5 * DAY))
    assert forecast.error < 0.19 and forecast.error <= 1.02 * forecast.baseline_error

    altered_ticks = [
        (time, 1.0 if time and time >= cutoff else price, symbol)
        for time, price, symbol in ticks
    ]
    altered_forecast = models.forecast_direction(
        make_ticks_df(*altered_ticks), at(5 * DAY)
    )
    original_rows, altered_rows = (
        rows(result.scored.where(f"time < {START_SECONDS + cutoff}"))
        for result in (forecast, altered_forecast)
    )
    assert [row[4] for row in original_rows] == pytest.approx(
        [row[4] for row in altered_rows]
    )


@pytest.mark.parametrize(("split", "p_up"), [(0, 0.5), (10 * HOUR, 1.0)])
def test_direction_forecast_handles_empty_or_single_class_training_set(
    spark, split, p_up
):
    uptrend_df = make_ticks_df(*((hour * HOUR, 1.0 + hour) for hour in range(20)))
    assert set(
        rows(models.forecast_direction(uptrend_df, at(split)).scored, "p_up")
    ) == {(p_up,)}


@pytest.mark.parametrize("name", ["awkward", "sf0.01"])
def test_cluster_inertia_is_close_to_best_of_ten_reference_runs(
    spark, awkward, snapshots, name
):
    snapshot_dir = awkward if name == "awkward" else snapshots / name
    clustered = learning.cluster_symbols(spark, str(snapshot_dir)).toArrow()
    assert_same_rows(
        clustered.drop_columns("cluster_id"),
        connect_duckdb(snapshot_dir).sql(TRADING_STYLES_SQL).to_arrow_table(),
    )

    points, labels = (
        clustered.select(models.TRADING_STYLE_FEATURES).to_pandas().to_numpy(),
        clustered["cluster_id"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    assert (
        set(labels) <= set(range(5))
        and within_cluster_sum_of_squares(points, labels) <= 1.25 * best_inertia
    )


@pytest.mark.parametrize(
    ("counts", "n_clusters"), [([10], 1), ([10, 10], 1), ([10, 10, 30, 9], 2)]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, counts, n_clusters
):
    ticks_df = make_ticks_df(
        *(
            (second, 0.1, f"S{i}")
            for i, count in enumerate(counts)
            for second in range(count)
        )
    )
    assert (
        len(
            set(
                rows(
                    models.cluster_styles(
                        models.compute_trading_style_features(ticks_df)
                    ),
                    "cluster_id",
                )
            )
        )
        == n_clusters
    )


def test_detects_only_injected_anomalies_and_reports_their_cause(spark):
    rng = random.Random(4)
    ticks = list(EDGE_CASE_TICKS)
    # A move that is anomalous for the low-volatility symbol is normal for the high-volatility one.
    for symbol, volatility in {"S0": 0.001, "WILD": 0.03}.items():
        price = 100.0
        for hour in range(150):
            anomaly_type = (
                {40: "return", 80: "range", 120: "volume"}.get(hour)
                if symbol == "S0"
                else None
            )
            price *= 1.05 if anomaly_type == "return" else 1
            for trade_index in range(10):
                price *= math.exp(rng.gauss(0, volatility))
                spike = 1.05 if (anomaly_type, trade_index) == ("range", 5) else 1
                volume = rng.lognormvariate(0, 0.5) * (
                    30 if anomaly_type == "volume" else 1
                )
                ticks.append(
                    (hour * HOUR + 300 * trade_index, price * spike, symbol, volume)
                )

    scored_df = models.score_hourly_anomalies(dedup_ticks(make_ticks_df(*ticks)))
    assert scored_df.count() == 301 and rows(
        scored_df.where("score IS NULL"), "symbol"
    ) == [("SINGLE",)]
    assert rows(scored_df.where("is_unusual"), "symbol", "time", "cause") == [
        ("S0", START_SECONDS + hour * HOUR, cause)
        for hour, cause in [(40, "return"), (80, "range"), (120, "volume")]
    ]


def test_normal_ranges_of_thinly_traded_symbol_are_not_flagged(spark):
    rng, price, ticks = random.Random(6), 100.0, []
    for hour in range(150):
        for trade_index in range(rng.choice([1] * 9 + [3])):
            price *= math.exp(rng.gauss(0, 0.003))
            ticks.append((hour * HOUR + 60 * trade_index, price))
    assert (
        rows(
            models.score_hourly_anomalies(dedup_ticks(make_ticks_df(*ticks))).where(
                "is_unusual AND cause = 'range'"
            )
        )
        == []
    )


def test_anomaly_scores_match_reference_robust_z_scores(spark, awkward):
    scores = learning.detect_unusual_trading(spark, str(awkward)).toArrow().to_pandas()
    has_enough_history = scores.groupby("symbol")["time"].transform("size") >= 24
    assert (
        scores[~has_enough_history]["score"].isna().all()
        and not has_enough_history.all()
    )
    scores = scores[has_enough_history]
    assert (
        np.isfinite(scores["score"]).all()
        and (scores[scores["symbol"] == "FLAT"]["score"] == 0).all()
    )
    for _, symbol_scores in scores[scores["symbol"] != "FLAT"].groupby("symbol"):
        deviation = symbol_scores["log_return"] - symbol_scores["log_return"].median()
        assert list(symbol_scores["return_z"]) == pytest.approx(
            list(deviation / (1.4826 * deviation.abs().median()))
        )


def test_direction_forecast_errors_are_persisted_and_attached_as_column_metadata(
    spark, snapshots, tmp_path
):
    lake = Lake(
        spark,
        str(tmp_path),
        adopted=[str(snapshots / "sf0.01" / "bronze_ticks.parquet")],
    )
    scored_df = forecasts.forecast_direction(lake, learning.TEST_START)
    [stored_errors] = (
        lake.saved(
            forecasts.DIRECTION_ERRORS_PATH, "error double, baseline_error double"
        )
        .read()
        .collect()
    )
    assert scored_df.schema["p_up"].metadata == stored_errors.asDict()
    assert stored_errors.error == pytest.approx(
        np.mean(
            [
                (p_up - next_up) ** 2
                for p_up, next_up in rows(scored_df, "p_up", "next_up")
            ]
        )
    )


def test_breakout_backtest_matches_reference_implementation(spark):
    rng, expected, ticks = random.Random(8), [], []
    for symbol in "ABC":
        closes = [
            float(100 + offset) for offset in accumulate(rng.choices([-1, 0, 1], k=300))
        ]
        ticks += [(1_800 * i, close, symbol) for i, close in enumerate(closes)]
        for lookback in (1, 10, 50):
            equity = 1.0
            entry_price = None
            orders = 0
            wins = 0
            for i in range(lookback, len(closes)):
                close, window = closes[i], closes[i - lookback : i]
                equity *= close / window[-1] if entry_price else 1
                if close < min(window) if entry_price else close > max(window):
                    equity = equity * 0.999
                    orders = orders + 1
                    wins = wins + bool(entry_price and close > entry_price)
                    entry_price = None if entry_price else close
            expected.append(
                (
                    symbol,
                    lookback,
                    orders,
                    wins,
                    pytest.approx(equity),
                    closes[-1] / closes[0],
                )
            )
    assert (
        rows(indicators.breakout_backtest(make_ticks_df(*ticks), 900, (1, 10, 50)))
        == expected
    )
