"""Parse the exchange's trade messages, and encode and decode the topic's tick records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    greatest,
    json_object_keys,
    least,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from ticklake.functions import strict_json
from ticklake.functions.amounts import finite, parse_amount
from ticklake.functions.barrier import pushdown_barrier
from ticklake.functions.clock import to_event_timestamp

# Trade fields: symbol, price, quantity and time in epoch ms. Amounts may be JSON strings or numbers.
TRADE_FIELDS = "s string, p string, q string, T bigint"
MESSAGE_FIELDS = f"{TRADE_FIELDS}, data struct<{TRADE_FIELDS}>"
PAYLOAD_FIELDS = "symbol string, price double, volume double, event_time bigint"

TICK_VALUE_COLUMNS = ("symbol", "price", "volume", "event_time")
REJECT_REASONS = ("not_object", "bad_envelope", "missing_field", "bad_value")


def unwrap_envelope(messages: DataFrame) -> DataFrame:
    """Add a `trade` column holding the message's `data` field if that key exists, otherwise the message itself.

    `is_object` distinguishes a message that is not a JSON object from one whose `data` is not an object.
    """
    message, body = col("message"), col("body")
    # Listing the keys requires a second parse, so only do it if the text could contain the key (possibly escaped).
    may_have_key = message.contains('"data"') | message.contains("\\u")
    has_no_envelope = ~(
        may_have_key & array_contains(json_object_keys(message), "data")
    )
    trade = when(body["data"].isNotNull(), body["data"]).when(
        has_no_envelope, body.dropFields("data")
    )
    return (
        messages.withColumn("parsed", strict_json.parse_object(message, MESSAGE_FIELDS))
        .withColumn("body", strict_json.object_fields(col("parsed"), message))
        .withColumns(
            {
                "trade": trade,
                "is_object": body.isNotNull(),
                "is_wrapped": body["data"].isNotNull(),
            }
        )
        .drop("parsed", "body")
    )


def normalize_trades(messages: DataFrame) -> DataFrame:
    """Parse each feed message into one row of tick values, with a reject `reason` if it is invalid."""

    def extract_trade_field(key: str) -> Column:
        return strict_json.extract_member(
            col("message"), when(col("is_wrapped"), f"data.{key}").otherwise(key)
        )

    trade = col("trade")
    has_time = trade["T"].isNotNull() | strict_json.is_present(extract_trade_field("T"))
    parsed_fields = pushdown_barrier(
        symbol=strict_json.as_string(trade["s"], extract_trade_field("s")),
        price=parse_amount(trade["p"]),
        volume=parse_amount(trade["q"]),
        event_time=trade["T"],
        is_object=col("is_object"),
        has_trade=trade.isNotNull(),
        has_fields=trade["s"].isNotNull()
        & trade["p"].isNotNull()
        & trade["q"].isNotNull()
        & has_time,
    )
    has_null_value = greatest(*(col(name).isNull() for name in TICK_VALUE_COLUMNS))
    reason = (
        when(~col("is_object"), "not_object")
        .when(~col("has_trade"), "bad_envelope")
        .when(~col("has_fields"), "missing_field")
        .when(has_null_value, "bad_value")
    )
    return (
        unwrap_envelope(messages)
        .select("seq", "message", parsed_fields)
        .select("seq", *TICK_VALUE_COLUMNS, reason.alias("reason"), "message")
    )


def drop_bad_trades(normalized: DataFrame) -> DataFrame:
    """Drop rejected messages and select the tick columns."""
    return normalized.filter(col("reason").isNull()).select("seq", *TICK_VALUE_COLUMNS)


def get_rejected_messages(normalized: DataFrame) -> DataFrame:
    """Return the messages that `drop_bad_trades` drops, with their reject reasons."""
    return normalized.filter(col("reason").isNotNull()).select(
        "seq", "reason", "message"
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize ticks to topic records with a UTF-8 JSON `payload` and `symbol` as the record key."""
    payload = to_json(struct(*TICK_VALUE_COLUMNS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )
    return ticks.select("seq", "symbol", payload.alias("payload"))


def decode_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each topic record into a Bronze row, passing through the columns in `keep`.

    Missing or wrongly typed fields are null. If the payload cannot be parsed, all decoded fields are null.
    """
    text, body = col("text"), col("body")
    parsed_fields = pushdown_barrier(
        symbol=strict_json.as_string(
            body["symbol"], strict_json.extract_member(text, lit("symbol"))
        ),
        price=body["price"],
        volume=body["volume"],
        event_time=body["event_time"],
    )
    return (
        records.withColumn("text", try_validate_utf8(col("payload").cast("string")))
        .withColumn("parsed", strict_json.parse_object(text, PAYLOAD_FIELDS))
        .withColumn("body", strict_json.object_fields(col("parsed"), text))
        .select("seq", parsed_fields, *keep)
        .withColumn("ts", to_event_timestamp(col("event_time")))
    )


def decode_ticks_with_symbol(records: DataFrame) -> DataFrame:
    """Decode topic records, keeping those with a non-empty symbol."""
    return decode_ticks(records).filter(col("symbol") != "")


def decode_quotes(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records, keeping those with a non-empty symbol, a finite price and an event time."""
    return decode_ticks(records, keep).filter(_quote_reject_reason().isNull())


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that `decode_quotes` drops, with a reject reason ('unreadable' if all fields are null)."""
    all_fields_null = least(*(col(name).isNull() for name in TICK_VALUE_COLUMNS))
    reason = when(all_fields_null, "unreadable").otherwise(_quote_reject_reason())
    return (
        decode_ticks(records, keep=("sent_at", "payload"))
        .select("seq", reason.alias("reason"), "symbol", "sent_at", "payload")
        .filter(col("reason").isNotNull())
    )


def _quote_reject_reason() -> Column:
    return (
        when(coalesce("symbol", lit("")) == "", "no_symbol")
        .when(finite(col("price")).isNull(), "no_price")
        .when(col("event_time").isNull(), "no_time")
    )
