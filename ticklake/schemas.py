"""Explicit schemas for all data read from storage or from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

WATCHLIST = "symbol string"
FEED_MESSAGE = "seq bigint, message string, received_at timestamp"
FEED_REJECT = "seq bigint, reason string, message string"
TOPIC_RECORD = "seq bigint, payload binary, sent_at timestamp"
PARTITION_RECORD = (
    "partition_id int, record_offset bigint, payload binary, sent_at timestamp"
)
KLINE_PAGE = "attempt_id bigint, symbol string, start_ms bigint, body string"

# `seq` is the arrival order. Backfilled rows have no `seq` or `event_time`.
BRONZE = "seq bigint, symbol string, price double, volume double, event_time bigint, ts timestamp"
BRONZE_BACKFILL = "symbol string, price double, volume double, ts timestamp"
SILVER = "ts timestamp, price double, volume double, symbol string"

PRICE_MEASURES = (
    "high_price double, low_price double, avg_price double, volatility double"
)
GOLD = f"stat_date string, symbol string, {PRICE_MEASURES}, updated_at timestamp"
GOLD_HISTORY = f"stat_date string, symbol string, n_prices bigint, {PRICE_MEASURES}"
GOLD_KEY = ("stat_date", "symbol")
RUNNING_STATS = f"symbol string, stat_date string, n_prices bigint, {PRICE_MEASURES}"
DAY_MOMENTS = "symbol string, day date, n_rows bigint, n bigint, high double, low double, mean double, variance double"

DAMAGED_FILE = "source_file string, footer_rows bigint, read_rows bigint"
MERGED_FILE = (
    f"{DAMAGED_FILE}, is_whole boolean, was_there boolean, is_there boolean, day date"
)

CANDLE = (
    "symbol string, time bigint, open double, high double, low double, close double"
)
LATEST_PRICE = "symbol string, price double, event_time bigint"
PARTITION_PRICE = (
    f"{LATEST_PRICE}, partition_id int, record_offset bigint, sent_at timestamp"
)
PRICE_ALERT = "seq bigint, symbol string, event_time bigint, price double, previous_price double, direction string"

# Mergeable partial aggregates of the ticks in a time bucket.
_BUCKET_PRICES = "symbol string, time bigint, high double, low double, close double"
PRICE_BUCKET = (
    f"{_BUCKET_PRICES}, n_rows bigint, closed_at struct<ts timestamp, seq bigint>"
)
STORED_BUCKET = (
    f"{_BUCKET_PRICES}, closed_at struct<ts timestamp, is_later boolean, seq bigint>"
)
VOLUME_BUCKET = (
    "symbol string, time bigint, n_rows bigint, volume double, turnover double"
)
ACTIVITY_SPAN = (
    "symbol string, time bigint, first_ts timestamp, last_ts timestamp, n_ticks bigint"
)

HISTORY_REQUEST = (
    "request_id bigint, symbol string, interval_label string, requested_at timestamp"
)
CHAT_REQUEST = "request_id bigint, message string, symbol string, received_at timestamp"
CHAT_QUESTION = "request_id bigint, symbol string, received_at timestamp"
CHAT_LOG = (
    "log_id bigint, user_id string, symbol_context string, message string, response string, "
    "model_used string, logged_at timestamp"
)
LOGGED_REQUEST = f"request_id bigint, {CHAT_LOG}"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    struct_type = schema if isinstance(schema, StructType) else f"struct<{schema}>"
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
