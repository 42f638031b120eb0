"""Parsing and validation of prices and volumes, and aggregates that stay exact on constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, stddev_samp, when

# A cast alone would also accept "1d" and "0x1p3".
_ONLY_DECIMAL_CHARACTERS = r"\A[0-9.eE+\-\s]*+\z"


def is_finite(amount: Column) -> Column:
    """Return whether the amount is neither NaN nor infinite. Plain comparisons allow Parquet predicate pushdown."""
    return (amount > -math.inf) & (amount < math.inf)


def is_positive(amount: Column) -> Column:
    """Return whether the amount is finite and positive. NaN is excluded because Spark orders it above infinity."""
    return (amount > 0) & (amount < math.inf)


def finite(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return when(is_finite(amount), amount)


def parse_amount(text: Column) -> Column:
    """Parse a string as a finite double, or return null. Exponents and surrounding whitespace are allowed."""
    number = text.try_cast("double")
    return when(
        text.rlike(_ONLY_DECIMAL_CHARACTERS) & (F.abs(number) < math.inf), number
    )


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value."""
    return F.max(value) > F.min(value)


def sample_stddev(value: Column | str) -> Column:
    """Return a group's sample standard deviation: null for a single value and exactly 0 for identical values.

    Spark's built-in accumulates floating-point error on identical values when merging partial aggregates.
    """
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )
