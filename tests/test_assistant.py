"""Tests for the price assistant. All questions and responses are synthetic."""

import threading

import pytest

from tests.builders import START, make_df, rows
from tests.compare import connect_duckdb
from ticklake import schemas
from ticklake.plans import services, sql, traffic

EXISTING_CHAT_LOG = (
    40,
    "anonymous",
    "A",
    "earlier question",
    "earlier reply",
    "old",
    START,
)


def requests(*records: tuple):
    return make_df(schemas.CHAT_REQUEST, [(*request, START) for request in records])


def make_latest_prices_df(**latest_prices: float):
    return make_df(
        schemas.LATEST_PRICE,
        [(symbol, price, 0) for symbol, price in latest_prices.items()],
    )


@pytest.mark.parametrize(
    "query", [traffic.answer_chat_requests, services.hosted_model_replies]
)
def test_responses_match_reference_implementation(spark, awkward, as_if_large, query):
    conn = connect_duckdb(awkward)
    latest_prices = dict(
        conn.sql(f"WITH {sql.TOPIC} SELECT symbol, price FROM latest").fetchall()
    )
    expected = set()
    for request_id, message, requested_symbol, _ in conn.table(
        "chat_requests"
    ).fetchall():
        symbol = "BTCUSDT" if requested_symbol is None else requested_symbol
        prompt = f"Giá {symbol}: ${latest_prices.get(symbol, 0):,.2f}. User hỏi: {message}. Trả lời ngắn gọn."
        if message is not None:
            expected.add(
                (
                    request_id,
                    symbol,
                    message,
                    prompt if len(prompt) <= 500 else "AI Error",
                    "stand_in",
                )
            )

    chat_log_df = query(spark, str(awkward))
    assert rows(
        chat_log_df, "request_id", "symbol_context", "message", "response", "model_used"
    ) == sorted(expected)
