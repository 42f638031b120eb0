"""Tests for compaction from Bronze to Silver and Gold."""

import statistics
import uuid
from datetime import date

import pytest
from pytest import approx

from tests.builders import (
    DAY,
    at,
    backfilled,
    make_df,
    rows,
    read_rows_in_file_order,
    make_ticks_df,
)
from ticklake import schemas
from ticklake.operators import stats
from ticklake.operators.ticks import dedup_ticks
from ticklake.plans import layers


def make_gold_df(*records: tuple[str, str, float, float]):
    """Build a Gold DataFrame from (date, symbol, value for all metrics, run time offset in seconds) tuples."""
    return make_df(
        schemas.GOLD,
        [
            (day, symbol, *[metric] * 4, at(run_offset))
            for day, symbol, metric, run_offset in records
        ],
    )


def test_dedup_selects_only_available_silver_columns(spark):
    assert dedup_ticks(make_ticks_df((5, 100)).drop("volume")).columns == [
        "ts",
        "price",
        "symbol",
    ]


def test_silver_files_are_sorted_by_time_per_symbol_with_nulls_last(lake):
    offsets = [None, *(7_919 * i % (3 * DAY) for i in range(300))]
    silver_df = lake.silver.rebuild(
        make_ticks_df(*((offset, 1.0, symbol) for offset in offsets for symbol in "BA"))
    )
    stored_rows = read_rows_in_file_order(silver_df)
    for symbol in "AB":
        assert [row["ts"] for row in stored_rows if row["symbol"] == symbol] == [
            *map(at, sorted(offsets[1:])),
            None,
        ]
    assert len(silver_df.inputFiles()) <= 4 + lake.spark.sparkContext.defaultParallelism


def test_volatility_is_numerically_stable_for_small_spread_at_high_price(spark):
    prices = [1e7 + 0.25 * (i % 3) for i in range(90)]
    ticks = [(DAY / 10 * i, price, "HIGH") for i, price in enumerate(prices)]
    ticks += [(DAY / 10 * i, 0.1, "FLAT") for i in range(90)]
    actual = rows(
        stats.symbol_stats(stats.day_moments(make_ticks_df(*ticks)), at(0)),
        "symbol",
        "volatility",
    )
    assert actual == [
        ("FLAT", 0.0),
        ("HIGH", approx(statistics.stdev(prices), rel=1e-9)),
    ]


def test_latest_stats_is_empty_when_snapshot_has_no_gold(spark, tmp_path):
    assert rows(layers.latest_stats(spark, str(tmp_path))) == []
