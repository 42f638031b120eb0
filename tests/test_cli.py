"""End-to-end tests for the CLI. The feed messages and the chat question are synthetic."""

import uuid

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    START,
    START_SECONDS,
    make_arrow_table,
    collect_ohlc_by_time,
    make_feed_message,
    make_page_body,
    pages,
    rows,
    make_ticks_df,
)
from tests.streams import FileStreamSource
from ticklake import schemas
from ticklake.cli import main


def test_cli_commands_end_to_end(spark, tmp_path):
    def run_cli(command: str, *options):
        output_path = tmp_path / f"result-{uuid.uuid4()}"
        main(
            [
                command,
                "--lake",
                str(tmp_path / "lake"),
                "--out",
                str(output_path),
                *map(str, options),
            ]
        )
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    feed = FileStreamSource(tmp_path / "feed", schemas.FEED_MESSAGE)
    feed.deliver(make_feed_message(130, 3.0), make_feed_message(131, 7.0, "UNWATCHED"))
    pages_path, questions_path, watchlist_path = (
        tmp_path / f"{name}.parquet" for name in ("pages", "questions", "watchlist")
    )
    pages(("A", 0, make_page_body((0, 1), (60, 2)))).write.parquet(str(pages_path))
    pq.write_table(
        make_arrow_table(schemas.CHAT_REQUEST, [(1, "and now?", "A", START)]),
        questions_path,
    )
    pq.write_table(make_arrow_table(schemas.WATCHLIST, [("a",)]), watchlist_path)
    topic_args = ["--topic", tmp_path / "topic"]
    now_args = ["--now", "2025-01-01T00:02"]
    catch_up_args = ["--every", "catch-up"]

    run_cli(
        "start",
        "--feed",
        feed.folder,
        "--watch",
        "a",
        "--pages",
        pages_path,
        *topic_args,
        *now_args,
        *catch_up_args,
    )
    assert rows(run_cli("replay", "--watch", watchlist_path, *topic_args)) == []
    assert (
        rows(run_cli("backfill", "--watch", "a", "--pages", pages_path, *now_args))
        == []
    )
    assert rows(run_cli("compact", *now_args)) == [("A", 3, 3)]
    assert rows(run_cli("stats")) == [("A", "2025-01-01", 3.0, 1.0, 2.0, 1.0)]
    assert rows(run_cli("repair", "--recorded", pages_path)) == []
    assert rows(run_cli("rebuild")) == [("2025-01-01", "A", 3, 3.0, 1.0, 2.0, 1.0)]
    assert rows(run_cli("precompute"), "interval_label", "close") == [
        ("1m", 2.0),
        ("1m", 3.0),
    ]
    assert rows(run_cli("export"), "row_no", "price") == [(1, 1.0), (2, 2.0), (3, 3.0)]

    for view in ("prices", "stats"):
        run_cli("follow", "--view", view, *topic_args, *catch_up_args)
    assert rows(run_cli("view", "--view", "stats"), "symbol", "avg_price") == [
        ("A", 3.0),
        ("UNWATCHED", 7.0),
    ]
    assert rows(run_cli("quotes", "--symbols", "A")) == [
        ("A", START_SECONDS + 130, 3.0)
    ]
    assert collect_ohlc_by_time(
        run_cli("history", "--symbols", "A", "--interval", "1m")
    ) == {60: (1, 2, 1, 2), 120: (2, 3, 2, 3)}
    [(response,)] = rows(run_cli("answer", "--requests", questions_path), "response")
    assert "$3.00" in response and not (tmp_path / "lake" / "chat_log").exists()
    assert rows(run_cli("merge"), "rows_before", "rows_after") == [(1, 1)]
    assert rows(run_cli("compact", "--incremental", *now_args), "ticks_added") == [(0,)]
    run_cli("restore", "--lost", "sessions")
    assert rows(run_cli("view", "--view", "sessions"), "symbol", "n_ticks") == [
        ("A", 1)
    ]


def test_superseded_command_lists_only_replaced_directories(lake, capsys):
    lake.bronze.replayed.append(make_ticks_df((0, 1.0)))
    for _ in range(2):
        main(["compact", "--lake", lake.root])
    capsys.readouterr()
    main(["superseded", "--lake", lake.root])
    assert [path.rpartition("_")[0] for path in capsys.readouterr().out.split()] == [
        f"{lake.root}/{table}/commit=0000000001"
        for table in ("silver", "gold/day_moments", "reports/compaction")
    ]


def test_query_command_prints_result(spark, awkward, capsys):
    main(["query", "realtime_quotes", str(awkward)])
    assert "BTCUSDT" in capsys.readouterr().out


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
