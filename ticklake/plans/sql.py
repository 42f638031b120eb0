"""Shared fragments of the DuckDB reference SQL that defines the queries' expected results.

These are expressions and common table expressions (CTEs) over a snapshot's tables. They favor simplicity,
using windows over each symbol's full history and dense time grids, and share no code with the Spark implementation.
"""

NOW_MS = 1_736_294_400_000


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def floor_to(expr: str, step: int | str) -> str:
    """Return SQL that rounds an integer down to a multiple of `step`."""
    return f"({expr} - (({expr}) % {step} + {step}) % {step})"


def bucket_start(seconds: int | str, ts: str = "ts") -> str:
    """Return SQL for the start of a timestamp's bucket in epoch seconds."""
    return (
        f"({floor_to(f'epoch_us({ts})', f'({seconds} * 1000000::BIGINT)')} // 1000000)"
    )


def to_epoch_ms(ts: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({ts})', 1000)} // 1000)"


def utc_date(ts: str = "ts") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def from_epoch_ms(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"make_timestamptz({epoch_ms} * 1000)"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts a JSON field if it is a string, otherwise null."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def json_integer(document: str, path: str) -> str:
    """Return SQL that extracts a JSON field if it is an unquoted integer, otherwise null."""
    is_integer = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({document} ->> '{path}' AS BIGINT) END"
    )


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts a JSON field if it is an unquoted number, otherwise null."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast({document} ->> '{path}' AS DOUBLE) END"


def json_amount(document: str, path: str) -> str:
    """Return SQL that extracts a JSON field if it is a finite number (quoted or unquoted), otherwise null."""
    return finite_or_null(f"try_cast({document} ->> '{path}' AS DOUBLE)")


WATCHED = "watched AS (SELECT DISTINCT upper(symbol) AS symbol FROM watchlist)"
IS_WATCHED = "symbol IN (SELECT upper(symbol) FROM watchlist)"

FEED = f"""
documents AS (
    SELECT seq, message, CASE WHEN json_valid(message) THEN message::JSON END AS document FROM feed_messages
), unwrapped AS (
    SELECT *, CASE WHEN json_exists(document, '$.data') THEN document -> '$.data' ELSE document END AS trade
    FROM documents
), feed AS (
    SELECT *, {json_string("trade", "$.s")} AS symbol, {json_amount("trade", "$.p")} AS price,
           {json_amount("trade", "$.q")} AS volume, {json_integer("trade", "$.T")} AS event_time
    FROM unwrapped
), feed_ticks AS (
    SELECT seq, symbol, price, volume, event_time, {from_epoch_ms("event_time")} AS ts FROM feed
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND event_time IS NOT NULL
)"""

TOPIC = f"""
payloads AS (
    SELECT seq, sent_at, CASE WHEN json_valid(text) THEN text::JSON END AS document
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_records)
), decoded AS (
    SELECT seq, {json_string("document", "$.symbol")} AS symbol,
           {json_number("document", "$.price")} AS price, {json_number("document", "$.volume")} AS volume,
           {json_integer("document", "$.event_time")} AS event_time, {from_epoch_ms("event_time")} AS ts
    FROM payloads
), quotes AS (
    SELECT * FROM decoded WHERE symbol <> '' AND isfinite(price) AND event_time IS NOT NULL
), latest AS (
    SELECT * FROM quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1
)"""

BARS = f"""
attempts AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply FROM kline_pages
), replies AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (PARTITION BY symbol, start_ms ORDER BY reply IS NULL, attempt_id) = 1
), elements AS (
    SELECT attempt_id, symbol, start_ms, unnest(listed) AS bar, unnest(range(len(listed)))::INT AS bar_no
    FROM (SELECT *, json_extract(reply, '$[*]') AS listed FROM attempts WHERE json_type(reply) = 'ARRAY')
), bars AS (
    SELECT attempt_id, symbol, start_ms, bar_no, {from_epoch_ms(json_integer("bar", "$[0]"))} AS ts,
           {json_amount("bar", "$[1]")} AS open, {json_amount("bar", "$[2]")} AS high,
           {json_amount("bar", "$[3]")} AS low, {json_amount("bar", "$[4]")} AS price,
           {json_amount("bar", "$[5]")} AS volume
    FROM elements WHERE ts IS NOT NULL
)"""

IS_FIRST_BAR = (
    "row_number() OVER (PARTITION BY symbol, ts ORDER BY attempt_id, bar_no) = 1"
)

BRONZE = f"""
raw AS (
    SELECT * FROM bronze_ticks UNION ALL BY NAME SELECT * FROM bronze_backfill
), bronze AS (
    SELECT symbol, ts, seq, {finite_or_null("price")} AS price FROM raw WHERE ts IS NOT NULL
), silver AS (
    SELECT ts, {finite_or_null("price")} AS price, {finite_or_null("volume")} AS volume, symbol FROM raw
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq NULLS FIRST) = 1
)"""

TRADES = """
trades AS (
    SELECT symbol, ts, seq, price, CASE WHEN isfinite(volume) AND volume > 0 THEN volume ELSE 0 END AS volume
    FROM bronze_ticks WHERE ts IS NOT NULL AND isfinite(price) AND price > 0
)"""

SERVED_STATS = """
served AS (
    SELECT symbol, stat_date, high_price AS high, low_price AS low, avg_price AS avg, volatility
    FROM daily_stats
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, stat_date DESC) = 1
)"""

HISTORY_REQUESTS = """
calls AS (
    SELECT DISTINCT request_id, symbol, requested_at,
           CASE interval_label WHEN '1m' THEN 60 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400
                               WHEN '1d' THEN 86400 ELSE 900 END AS step
    FROM history_requests
)"""

FIRST_PRICE = "first(price ORDER BY ts, seq NULLS FIRST) FILTER (price IS NOT NULL)"
LAST_PRICE = "last(price ORDER BY ts, seq NULLS FIRST) FILTER (price IS NOT NULL)"

PRICE_MEASURES = """max(price) AS high_price, min(price) AS low_price, avg(price) AS avg_price,
    CASE WHEN count(price) > 1 AND max(price) = min(price) THEN 0 ELSE stddev_samp(price) END AS volatility"""


def candles(ticks: str, seconds: int, name: str = "candles") -> str:
    """Return CTEs for gap-filled candles (`name`) and all buckets, including each symbol's first (`name_grid`)."""
    return f"""
{name}_buckets AS (
    SELECT symbol, {bucket_start(seconds)} AS time, count(*) AS n_rows, max(price) AS top, min(price) AS bottom,
           {FIRST_PRICE} AS first_price, {LAST_PRICE} AS last_price
    FROM {ticks} GROUP BY ALL
), {name}_filled AS (
    SELECT *, last_value(last_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY time) AS close
    FROM (
        SELECT symbol, unnest(generate_series(min(time), max(time), {seconds})) AS time
        FROM {name}_buckets GROUP BY symbol
    ) LEFT JOIN {name}_buckets USING (symbol, time)
), {name}_grid AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY time) AS open,
           row_number() OVER (PARTITION BY symbol ORDER BY time) AS place
    FROM {name}_filled
), {name} AS (
    SELECT symbol, time, open, greatest(open, top) AS high, least(open, bottom) AS low, close
    FROM {name}_grid WHERE open IS NOT NULL
)"""


def log_returns_cte(seconds: int) -> str:
    """Return CTEs defining `returns`: the log return per time bucket, excluding each symbol's first bucket."""
    return f"""{TRADES}, {candles("trades", seconds)},
returns AS (SELECT *, ln(close / open) AS log_return FROM candles)"""
