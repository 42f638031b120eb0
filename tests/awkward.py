"""Generate a snapshot of the edge cases the schemas allow. All rows, including chats, are synthetic test data.

The data is skewed: one hot symbol has most of the rows, and many of those share a timestamp. Timestamps include
bucket boundaries, sub-millisecond values and dates before 1970. Ids are sparse and some are negative.
"""

import json
import random
from pathlib import Path

from tests.builders import (
    DAY,
    INF,
    NAN,
    START_SECONDS,
    at,
    ms_at,
    record,
    tick,
    write_snapshot,
)

HOT = "BTCUSDT"
HOT_TIMESTAMP = 3 * DAY + 900
BEFORE_1970 = -START_SECONDS - 4_000

# The last two sort differently by code point than by UTF-16 code unit.
TRADED_SYMBOLS = [HOT, "ETH", "eth", "ETH ", "A/B=%*{c}'", "É", "Ｚ", "𝔸"]
WATCHED_SYMBOLS = [
    "btcusdt",
    "BtcUsdt",
    "eth",
    "é",
    "flat",
    "old",
    "notime",
    "noprice",
    "bars",
    "unseen",
    "𝔸",
]
BAD_AMOUNTS = [None, NAN, INF, -INF, 0.0, -3.5]

# Deliberately malformed or unusual payloads.
EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>",
    '{"a":',
    "{'a':1}",
    "{} {}",
    '{},"a":1',
]
EDGE_CASE_VALUES = [
    None,
    True,
    "",
    "abc",
    "1,000",
    "1d",
    "NaN",
    "Infinity",
    " 2.5 ",
    "1e3",
    "-0.5",
    12,
    1.5,
    [],
    {},
    [1],
]


def write_edge_case_snapshot(folder: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    history = _history(rng)
    return write_snapshot(
        folder,
        watchlist=[(symbol,) for symbol in WATCHED_SYMBOLS],
        feed_messages=_with_ids(rng, _generate_feed_messages(rng)),
        topic_records=_with_ids(rng, _generate_topic_records(rng, history)),
        bronze_ticks=_with_ids(rng, [tick(*values) for values in history]),
        bronze_backfill=_generate_backfill_rows(rng, history),
        kline_pages=_with_ids(rng, _generate_kline_pages(rng)),
        daily_stats=_generate_gold_rows(rng),
        history_requests=_with_duplicates(
            rng, _with_ids(rng, _generate_history_requests(rng, history))
        ),
        chat_requests=_with_duplicates(
            rng, _with_ids(rng, _generate_chat_requests(rng, history))
        ),
        chat_logs=_with_ids(rng, _generate_chat_logs(rng)),
    )


def _with_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-(2**61), 2**61), len(rows)), rows)
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, 20) + rows[:1] * (len(rows) // 2)


def _random_seconds(rng: random.Random, days: float = 7) -> float:
    quarter_hour = 900 * rng.randrange(1, int(96 * days))
    return quarter_hour + rng.choice(
        [0, 0, -0.000001, 0.0005, 0.001, 60, 180, round(rng.uniform(0, 900), 3)]
    )


def _random_amount(rng: random.Random, baseline: float) -> float | None:
    if rng.random() < 0.08:
        return rng.choice([*BAD_AMOUNTS, baseline * 10])
    return round(baseline * rng.uniform(0.97, 1.03), 1)


def _history(rng: random.Random) -> list[tuple]:
    symbols = rng.choices(TRADED_SYMBOLS, weights=[12, 4, 2, 1, 1, 1, 2, 2], k=3_000)
    events = [(_random_seconds(rng), symbol) for symbol in symbols] + [
        (HOT_TIMESTAMP, HOT)
    ] * 1_500
    events += [(None, symbol) for symbol in [HOT, "ETH", "NOTIME"] * 30]
    events += [(BEFORE_1970 + rng.uniform(0, 9_000), "OLD") for _ in range(80)]
    history = [
        (seconds, _random_amount(rng, 100), symbol, _random_amount(rng, 5))
        for seconds, symbol in events
    ]
    history += [(_random_seconds(rng), 0.1, "FLAT", 0.0) for _ in range(150)]
    history += [
        (_random_seconds(rng), rng.choice([None, NAN]), "NOPRICE", 1.0)
        for _ in range(10)
    ]
    history += [
        (900 * i, price, "EDGES", 1.0)
        for i, price in enumerate([None, NAN, 4, 5, None, INF])
    ]
    return [
        *history,
        (5, 2.0, "ONE", 1.0),
        (7 * DAY - 180, 1.0, "É", 1.0),
        (7 * DAY - 179.999, 1.0, "𝔸", 1.0),
    ]


def _generate_backfill_rows(rng: random.Random, history: list[tuple]) -> list[tuple]:
    keys = [
        (symbol, seconds)
        for seconds, _, symbol, _ in rng.sample(history, 200)
        if symbol != "FLAT"
    ]
    keys += [(HOT, None), *(("BARS", 60 * minute) for minute in range(40))]
    return [
        (symbol, _random_amount(rng, 100), _random_amount(rng, 5), at(seconds))
        for symbol, seconds in dict.fromkeys(keys)
    ]


def _maybe_corrupt_fields(rng: random.Random, fields: dict) -> dict:
    name = rng.choice(list(fields))
    other_fields = {key: value for key, value in fields.items() if key != name}
    variants = [
        other_fields,
        other_fields | {name.swapcase(): fields[name]},
        other_fields | {name: str(fields[name])},
    ]
    return (
        rng.choice(variants + [other_fields | {name: rng.choice(EDGE_CASE_VALUES)}] * 4)
        if rng.random() < 0.3
        else fields
    )


def _generate_feed_messages(rng: random.Random) -> list[tuple]:
    payloads = list(EDGE_CASE_JSON)
    for _ in range(900):
        seconds = rng.choice(
            [7 * DAY, 7 * DAY - 3_600 + _random_seconds(rng, days=0.2)]
        )
        fields = {
            "s": rng.choice(TRADED_SYMBOLS),
            "p": f"{rng.uniform(-1, 9):.8f}",
            "q": "2.5",
            "T": ms_at(seconds),
        }
        trade = {"e": "data", "E": 1, "t": 2, **_maybe_corrupt_fields(rng, fields)}
        variants = [
            trade,
            {"stream": "x", "data": trade},
            trade | {"data": rng.choice(EDGE_CASE_VALUES)},
        ]
        payload = json.dumps(
            rng.choices(variants, weights=[5, 10, 1])[0], indent=rng.choice([None, 1])
        )
        payloads.append(
            rng.choices(
                [payload, payload[:-1], payload + "x", f"[{payload}]"],
                weights=[40, 1, 1, 1],
            )[0]
        )
    return [(payload, at(7 * DAY)) for payload in payloads]


def _generate_topic_records(rng: random.Random, history: list[tuple]) -> list[tuple]:
    serializable_ticks = [
        values for values in history if not {values[1], values[3]} & {NAN, INF, -INF}
    ]
    records = [record(*values) for values in rng.sample(serializable_ticks, 300) * 2]
    records += [
        record(7 * DAY + 5_000, 3.0, symbol)
        for symbol in ["ONE", "NOTIME", "NOPRICE", "EDGES", "NEW", ""]
    ]
    for _ in range(900):
        seconds = 6 * DAY + _random_seconds(rng, days=1.02)
        price = rng.choice([0, -1, 1234.5675, 100, 102, 98, 101.25])
        fields = {
            "symbol": rng.choice(TRADED_SYMBOLS),
            "price": price,
            "volume": 2e-7,
            "event_time": ms_at(seconds),
        }
        fuzzed = _maybe_corrupt_fields(rng, fields)
        if fuzzed.get("event_time") != 12:
            records.append(
                (
                    json.dumps(fuzzed, ensure_ascii=rng.random() < 0.5).encode(),
                    at(seconds + rng.gauss(1, 2)),
                )
            )
    malformed = [text and text.encode() for text in EDGE_CASE_JSON if text != ""] + [
        b"",
        b'{"symbol": "\xff", "price": 1}',
    ]
    return records + [(payload, at(0)) for payload in malformed]


def _generate_kline_pages(rng: random.Random) -> list[tuple]:
    def generate_bar(seconds: float):
        values = [
            ms_at(seconds),
            *(str(round(rng.uniform(97, 103), 1)) for _ in range(5)),
            0,
            "0",
        ]
        if rng.random() < 0.15:
            values[rng.randrange(1, 6)] = rng.choice(EDGE_CASE_VALUES)
        malformed = [
            values[:5],
            None,
            5,
            {},
            [],
            [None, *values[1:]],
            [str(values[0]), *values[1:]],
            [1.5, *values[1:]],
        ]
        return rng.choice(malformed) if rng.random() < 0.08 else values

    attempts = []
    for symbol in [
        HOT,
        HOT,
        HOT,
        "ETH",
        "BARS",
        "UNSEEN",
        "NOTIME",
        "NOPRICE",
        "É",
        "𝔸",
    ]:
        start = rng.choice([0, 30, -60_000, 3_600])
        while start < 7 * DAY:
            last = 60 * ((start + rng.choice([59_940, 59_940, 30_000])) // 60)
            times = sorted(
                900 * rng.randrange(start // 900, last // 900) for _ in range(25)
            )
            failures = (
                [*EDGE_CASE_JSON, '{"code": -1}', " [ ] ", "[[1"]
                if rng.random() < 0.2
                else []
            )
            bodies = [
                json.dumps([generate_bar(seconds) for seconds in [*times, last]])
                for _ in range(rng.choice([1, 1, 2]))
            ]
            attempts += [
                (symbol, ms_at(start), body)
                for body in bodies + rng.sample(failures, len(failures) // 8)
            ]
            start = last + 60
    return attempts + [
        (f"FAILS{i}", ms_at(0), body) for i, body in enumerate(EDGE_CASE_JSON)
    ]


def _generate_gold_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            f"2025-01-0{day}",
            symbol,
            *(_random_amount(rng, 100) for _ in range(4)),
            at(DAY * rng.randrange(3)),
        )
        for symbol in [*TRADED_SYMBOLS[:-1], "NOTIME", "GONE"]
        for day in rng.sample(range(4, 10), 3)
    ]


def _random_request_params(rng: random.Random, history: list[tuple]) -> tuple:
    seconds, _, symbol, _ = rng.choice(history)
    return rng.choice([symbol] * 9 + ["", "unknown"]), at(
        (seconds or 0) + rng.choice([0, -0.000001, 60, 959, DAY])
    )


def _generate_history_requests(rng: random.Random, history: list[tuple]) -> list[tuple]:
    intervals = ["1m", "15m", "1h", "4h", "1d", "1H", " 1m", "", None]
    return [
        (symbol, rng.choice(intervals), timestamp)
        for symbol, timestamp in (
            _random_request_params(rng, history) for _ in range(300)
        )
    ]


def _generate_chat_requests(rng: random.Random, history: list[tuple]) -> list[tuple]:
    texts = [
        None,
        "",
        " ",
        "buy?",
        "{price} and {0} %s",
        "two\nlines",
        "é" * 440,
        "🙂" * 445,
        "long " * 4_000,
    ]
    return [
        (rng.choice(texts), rng.choice([symbol, symbol, None]), timestamp)
        for symbol, timestamp in (
            _random_request_params(rng, history) for _ in range(300)
        )
    ]


def _generate_chat_logs(rng: random.Random) -> list[tuple]:
    texts = [None, "", "AI Error", "ai error", "é 🙂"]
    symbols = [None, "", HOT]
    return [
        (
            "anonymous",
            rng.choice(symbols),
            *rng.choices(texts, k=2),
            rng.choice([None, "m"]),
            at(_random_seconds(rng)),
        )
        for _ in range(200)
    ]
