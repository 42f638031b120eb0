"""String expressions for display labels and identifiers sent to external systems."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    upper,
    when,
)

# The symbol used when none is specified, and the suffix of trade channel names.
DEFAULT_SYMBOL = "BTCUSDT"
CHANNEL_SUFFIX = "@aggTrade"


def upper_case(text: Column) -> Column:
    """Convert to uppercase. An ASCII fast path skips loading Spark's Unicode tables, saving seconds per executor."""
    return when(
        _is_ascii(text), translate(text, ascii_lowercase, ascii_uppercase)
    ).otherwise(upper(text))


def lower_case(text: Column) -> Column:
    """Convert to lowercase, with the same ASCII fast path as `upper_case`."""
    return when(
        _is_ascii(text), translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(lower(text))


def channel_name(symbol: Column) -> Column:
    """Return the name of the feed channel for a symbol's trades."""
    return concat(lower_case(symbol), lit(CHANNEL_SUFFIX))


def candle_direction(open_price: Column, close_price: Column) -> Column:
    """Return 'up' if the close is at or above the open, otherwise 'down'. A flat candle counts as 'up'."""
    return when(close_price >= open_price, "up").otherwise("down")


def price_label(symbol: Column, price: Column) -> Column:
    """Format the chart title, e.g. 'BTCUSDT: $1,234.50', with a third decimal place only if it is nonzero."""
    return regexp_replace(format_string("%s: $%,.3f", symbol, price), r"0\z", "")


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)
