"""Epoch-based time arithmetic that keeps buckets and dates in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    map_from_arrays,
    pmod,
    timestamp_millis,
    try_element_at,
    unix_seconds,
    when,
)

# Durations in seconds.
MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

MINUTE_MS = 60_000
MICROS_PER_SECOND = 1_000_000

# Largest offset from the epoch, in milliseconds, that a timestamp can represent: about 292,000 years either way.
MAX_EPOCH_MS = (2**63 - 1) // 1000

# Chart interval labels and their durations in seconds.
INTERVALS = {"1m": 60, "15m": 900, "1h": 3_600, "4h": 14_400, "1d": 86_400}
DEFAULT_INTERVAL = "15m"


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to integer epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def day_number(day: date | str) -> int:
    """Convert a date to days since the epoch. Date strings may fall outside Python's supported year range."""
    return int(np.datetime64(day, "D").astype(int))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal with millisecond precision."""
    return timestamp_millis(lit(epoch_ms(dt)))


def to_event_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Values that would overflow become null instead of failing the job."""
    return when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), timestamp_millis(ms))


def interval_seconds(label: str | None) -> int:
    """Return a chart interval's duration in seconds, using the default interval for unknown labels."""
    return INTERVALS.get(label, INTERVALS[DEFAULT_INTERVAL])


def interval_seconds_of(label: Column) -> Column:
    """Map a column of interval labels to seconds, with the same fallback as `interval_seconds`."""
    seconds_by_label = map_from_arrays(
        lit(list(INTERVALS)), lit(list(INTERVALS.values()))
    )
    return coalesce(
        try_element_at(seconds_by_label, label), lit(INTERVALS[DEFAULT_INTERVAL])
    )


def trunc_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down."""
    return trunc_div(floor_to(value, divisor), divisor)


def bucket_start(ts: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the start of the time bucket containing a timestamp, in epoch seconds."""
    return floor_to(unix_seconds(ts), bucket_seconds)


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_seconds, DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_date(unix_seconds(ts))


def date_label(ts: Column | str) -> Column:
    """Format the UTC date of a timestamp as YYYY-MM-DD."""
    return utc_day(ts).cast("string")
