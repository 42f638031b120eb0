"""Tests that compare column expressions with expected values computed in Python."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import INF, NAN, make_df, with_sequence_ids, rows
from ticklake.functions import amounts, clock, labels

pytestmark = pytest.mark.usefixtures("spark")


def apply_column_function(column_fn, data_type: str, values: list) -> list:
    input_df = make_df(
        f"place int, value {data_type}", with_sequence_ids((value,) for value in values)
    )
    return [
        result for _, result in rows(input_df.select("place", column_fn(col("value"))))
    ]


def make_rounding_tie_prices() -> list[float]:
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10**digits)}5e-{scale}")
        for digits in range(13)
        for scale in (3, 4) * 60
    ]
    return [
        0.0,
        0.00003,
        999.9995,
        1e15,
        1e23,
        2.0**70,
        *ties,
        *(-price for price in ties),
    ]


def test_buckets_round_down_before_and_after_epoch():
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1970, 1, 1, 0, 15, tzinfo=UTC),
        None,
    ]
    assert apply_column_function(
        lambda ts: clock.bucket_start(ts, 900), "timestamp", timestamps
    ) == [-900, 900, None]
    assert apply_column_function(clock.utc_day, "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        None,
    ]
    assert apply_column_function(clock.date_label, "timestamp", timestamps) == [
        "1969-12-31",
        "1970-01-01",
        None,
    ]


def test_event_timestamp_keeps_milliseconds_and_is_null_when_out_of_range():
    timestamps = apply_column_function(
        clock.to_event_timestamp,
        "bigint",
        [1_735_689_600_123, 2**63 - 1, -(2**63), None],
    )
    assert timestamps == [datetime(2025, 1, 1, 0, 0, 0, 123_000, UTC), None, None, None]


def test_unknown_interval_defaults_to_fifteen_minutes():
    seconds_by_label = {
        "1m": 60,
        "15m": 900,
        "1h": 3600,
        "4h": 14400,
        "1d": 86400,
        "1H": 900,
        " 1m": 900,
        None: 900,
    }
    assert [clock.interval_seconds(label) for label in seconds_by_label] == list(
        seconds_by_label.values()
    )
    assert apply_column_function(
        clock.interval_seconds_of, "string", list(seconds_by_label)
    ) == list(seconds_by_label.values())


def test_non_finite_amounts_are_invalid():
    values = [1.5, 0.0, -2.0, NAN, INF, -INF, None]
    assert apply_column_function(amounts.finite, "double", values) == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert apply_column_function(amounts.is_positive, "double", values) == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]


def test_parse_amount_accepts_only_decimal_strings():
    valid = {"1.5": 1.5, " 2e-3\t": 0.002, "-.5": -0.5, "+7.": 7.0}
    invalid = [
        "",
        " ",
        ".",
        "1,000",
        "1 000",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1-2",
        "١",
        None,
    ]
    assert apply_column_function(
        amounts.parse_amount, "string", [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_price_label_rounds_shortest_decimal_repr_half_up():
    def format_expected_label(price: float) -> str:
        return f"A: ${Decimal(repr(price)).quantize(Decimal('0.001'), ROUND_HALF_UP):,}".removesuffix(
            "0"
        )

    prices = [price for price in make_rounding_tie_prices() if price <= 1e15]
    assert apply_column_function(
        lambda price: labels.price_label(lit("A"), price), "double", prices
    ) == list(map(format_expected_label, prices))


def test_flat_candle_direction_is_up():
    directions = apply_column_function(
        lambda close: labels.candle_direction(lit(2.0), close),
        "double",
        [1.0, 2.0, 3.0],
    )
    assert directions == ["down", "up", "up"]
