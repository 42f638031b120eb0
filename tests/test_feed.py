"""Tests for the feed and topic wire formats. All messages and payloads, including malformed ones, are synthetic."""

import random

import pytest

from tests.builders import (
    START,
    at,
    make_df,
    ms_at,
    with_sequence_ids,
    make_records_df,
    rows,
    settings,
)
from ticklake import schemas
from ticklake.operators import feed, symbols

pytestmark = pytest.mark.usefixtures("spark")

TRADE = '{"s":"A","p":"1.5","q":"2","T":7}'

VALID_MESSAGES = [
    TRADE,
    f'{{"stream":"a@aggTrade","data":{TRADE}}}',
    f'{{"s":"OUTER","p":"9","q":"9","T":9,"data":{TRADE}}}',
    f'{{"s":[],"T":"wrong","d\\u0061ta":{TRADE}}}',
    ' {\n"T" : 7, "q":2, "p":15e-1, "s":"\\u0041", "t":1, "P":"x", "S":null, "e":"data", "x":{"data":1}} ',
    '{"s":"first","s":"A","p":" 1.5 ","q":"0.2E1","T":7}',
]

# Suffixes that would break out of an enclosing JSON array or object.
JSON_INJECTION_SUFFIXES = [
    "]",
    "]}",
    '],"x":[1',
    ',{"x":[1',
    ',{"end_of_body":true}]',
    '],"end_of_body":true}',
    f'],"body":[{TRADE}',
]

REJECTED_MESSAGES = {
    "not_object": [
        None,
        "",
        "null",
        "7",
        f"[{TRADE}]",
        TRADE[:-1],
        TRADE + "x",
        TRADE * 2,
        f"{TRADE},{TRADE}",
    ]
    + [
        TRADE.replace('"', "'"),
        TRADE.replace("}", ",}"),
        TRADE.replace("7", "07"),
        f'{TRADE},"a":1',
    ]
    + [TRADE + suffix for suffix in JSON_INJECTION_SUFFIXES],
    "bad_envelope": [
        '{"data":null}',
        f'{{"data":[{TRADE}]}}',
        TRADE.replace("}", ',"data":"x"}'),
    ]
    + [TRADE.replace("}", ',"d\\u0061ta":null}')],
    "missing_field": [
        "{}",
        '{"data":{}}',
        TRADE.replace('"T"', '"t"'),
        TRADE.replace('"A"', "null"),
    ]
    + ['{"s":1,"p":"x","q":null,"T":1}'],
    "bad_value": [
        TRADE.replace('"A"', "1"),
        *(TRADE.replace("7", time) for time in ['"7"', "7.0", "7e0", "true"]),
    ]
    + [
        TRADE.replace('"1.5"', price)
        for price in ['"1,500"', '"NaN"', '""', "1e999", "true", "[1]", '{"p":1}']
    ],
}


def normalize_messages(messages: list[str | None]):
    return feed.normalize_trades(
        make_df(
            schemas.FEED_MESSAGE,
            with_sequence_ids((message, START) for message in messages),
        )
    )


def decode_payloads(*payloads: bytes | None) -> list[tuple]:
    ticks_df = feed.decode_ticks(
        make_df(
            schemas.TOPIC_RECORD,
            with_sequence_ids((payload, START) for payload in payloads),
        )
    )
    return [row[1:] for row in rows(ticks_df, "seq", *feed.TICK_VALUE_COLUMNS)]


def test_normalization_ignores_envelopes_key_order_and_extra_keys():
    ticks_df = feed.drop_bad_trades(normalize_messages(VALID_MESSAGES))
    assert rows(ticks_df) == with_sequence_ids(
        [("A", 1.5, 2.0, 7)] * len(VALID_MESSAGES)
    )


@pytest.mark.parametrize("reason", feed.REJECT_REASONS)
def test_invalid_message_is_rejected_with_first_matching_reason(reason):
    messages = REJECTED_MESSAGES[reason]
    assert rows(
        feed.get_rejected_messages(normalize_messages(messages))
    ) == with_sequence_ids((reason, message) for message in messages)
    assert rows(feed.drop_bad_trades(normalize_messages(messages))) == []


def test_type_mismatch_nulls_only_the_affected_field():
    assert decode_payloads(
        b'{"symbol":5,"price":1,"volume":2e0,"event_time":3}',
        b'{"symbol":" a","price":"1","volume":"NaN","event_time":3}',
        b'{"price":{"symbol":"B","volume":9},"symbol":"","volume":[2],"event_time":3.0}',
        b'{"Symbol":"A","price":true,"volume":2,"event_time":"3"}',
        b'{"symbol":"A","event_time":99999999999999999999,"price":1}',
    ) == [
        (None, 1.0, 2.0, 3),
        (" a", None, None, 3),
        ("", None, None, None),
        (None, None, 2.0, None),
        ("A", 1.0, None, None),
    ]


def test_malformed_payload_decodes_to_null_row():
    valid = b'{"symbol":"A","price":1,"volume":2,"event_time":3}'
    malformed = [
        None,
        b"",
        valid[:-1],
        valid[:24],
        valid + b"}",
        b"[" + valid + b"]",
        valid.replace(b"A", b"\xff"),
    ]
    assert decode_payloads(*malformed) == [(None,) * 4] * len(malformed)


def test_payload_with_trailing_content_decodes_to_null_row():
    payloads = [
        (body + suffix).encode()
        for body in ('{"symbol":"A"}', '{"symbol":"A","price":"x"}')
        for suffix in JSON_INJECTION_SUFFIXES
    ]
    assert decode_payloads(*payloads) == [(None,) * 4] * len(payloads)


def test_encode_decode_round_trip_preserves_values():
    rng = random.Random(3)
    symbol_names = ['quote " and \\', "", " pad ", "\n\t\0", "𝔸é"]
    input_rows = with_sequence_ids(
        (
            rng.choice(symbol_names),
            rng.random() * 10.0 ** rng.randrange(-300, 300),
            -rng.random(),
            rng.getrandbits(62),
        )
        for _ in range(500)
    )
    ticks_df = make_df(
        "seq bigint, symbol string, price double, volume double, event_time bigint",
        input_rows,
    )
    assert rows(feed.decode_ticks(feed.encode_ticks(ticks_df)).drop("ts")) == input_rows


def test_every_topic_record_is_either_decoded_or_rejected():
    topic_df = make_records_df(
        (1, 0.0), (1, 1.0, ""), (1, None), (None, 1.0), (None, None, None, None)
    )
    assert rows(feed.decode_quotes(topic_df)) == [(1, "A", 0.0, 1.0, ms_at(1), at(1))]
    assert rows(feed.get_rejected_records(topic_df), "seq", "reason") == [
        (2, "no_symbol"),
        (3, "no_price"),
        (4, "no_time"),
        (5, "unreadable"),
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_watchlist_filter_requires_exact_match_with_uppercased_entry(as_table):
    entries = ["a", "A", "straße", " b"]
    watchlist = (
        make_df(schemas.WATCHLIST, [(entry,) for entry in entries])
        if as_table
        else entries
    )
    symbols_df = make_df(
        "symbol string",
        [(symbol,) for symbol in ["A", "a", "A ", "STRASSE", "B", " B", None]],
    )
    assert rows(symbols.filter_by_watchlist(symbols_df, watchlist)) == [
        (" B",),
        ("A",),
        ("STRASSE",),
    ]


def test_watchlist_filter_rejects_bare_string():
    with pytest.raises(TypeError, match="list of symbols"):
        symbols.filter_by_watchlist(make_df("symbol string", []), "btcusdt")


@pytest.mark.parametrize("count", [0, 1, 4_000])
def test_subscription_part_files_concatenate_to_single_string(spark, tmp_path, count):
    entries = [f"{prefix}{i}" for i in range(count) for prefix in "sS"]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        symbols.write_subscription(
            symbols.map_symbols_to_channels(
                symbols.normalize_watchlist(spark, entries)
            ),
            str(tmp_path / "text"),
        )
    part_files = sorted(tmp_path.glob("text/part-*"))
    assert "".join(path.read_text() for path in part_files) == "/".join(
        sorted(f"s{i}@aggTrade" for i in range(count))
    )
    assert len(part_files) > 1 or count <= 1


def test_channels_are_split_across_subscriptions_when_size_is_set(spark):
    channels_df = symbols.map_symbols_to_channels(
        symbols.normalize_watchlist(spark, [f"s{i}" for i in range(100)])
    )
    subscriptions = [
        text
        for (text,) in rows(
            symbols.build_subscriptions(channels_df, per_subscription=20)
        )
    ]
    assert len(subscriptions) == 5
    assert sorted("/".join(subscriptions).split("/")) == sorted(
        f"s{i}@aggTrade" for i in range(100)
    )
