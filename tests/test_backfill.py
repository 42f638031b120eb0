"""Tests for backfilling history from the exchange. All responses, including malformed ones, are synthetic."""

import pytest

from tests.builders import (
    at,
    backfilled,
    get_parquet_mtimes,
    ms_at,
    make_page_body,
    pages,
    make_records_df,
    rows,
    make_ticks_df,
)
from ticklake.jobs.backfill import backfill, export_merged_history, repair_gaps
from ticklake.jobs.upkeep import replay_topic
from ticklake.operators import paging
from ticklake.operators.bars import klines_to_ticks
from ticklake.operators.symbols import normalize_watchlist
from ticklake.operators.ticks import high_water_marks
from ticklake.sources.exchange import RecordedPages

PAGE = 60_000


@pytest.mark.parametrize(
    ("silent_seconds", "gap_minutes", "n_pages"),
    [
        (179.999, None, 0),
        (180, 2, 1),
        (210, 2, 1),
        (270, 4, 1),
        (60 + PAGE, 1_000, 1),
        (2_501 * 60, 2_500, 3),
    ],
)
def test_planned_pages_exactly_cover_gap_after_last_tick(
    spark, silent_seconds, gap_minutes, n_pages
):
    now_ms = ms_at(10 * PAGE)
    high_water_marks_df = high_water_marks(
        make_ticks_df((10 * PAGE - silent_seconds, None), (None, 1.0))
    )
    resume_points_df = paging.get_resume_points(
        normalize_watchlist(spark, ["a"]), high_water_marks_df, now_ms
    )
    [(resume_ms, actual_gap_minutes)] = rows(
        resume_points_df, "resume_ms", "gap_minutes"
    )
    assert (resume_ms, actual_gap_minutes) == (
        ms_at(10 * PAGE - silent_seconds + 60),
        gap_minutes,
    )

    page_boundaries = [
        *(resume_ms + page * paging.PAGE_MS for page in range(n_pages)),
        now_ms,
    ]
    planned_pages_df = paging.plan_backfill_pages(
        paging.filter_stale_symbols(resume_points_df), now_ms
    )
    assert rows(planned_pages_df, "start_ms", "end_ms") == list(
        zip(page_boundaries, page_boundaries[1:])
    )


def test_backfill_stops_at_first_failed_page_per_symbol_and_is_idempotent(lake):
    lake.bronze.replayed.append(make_ticks_df((60, 1.0)))
    pages_df = pages(
        ("A", 0, "<html>"),
        ("A", 0, make_page_body((60, 9), (120, 2), (120, 9))),
        ("A", 0, make_page_body((120, 9), (180, 9))),
        ("A", PAGE, '{"code": -1}'),
        ("A", 2 * PAGE, make_page_body((2 * PAGE, 9))),
        ("B", 60, make_page_body((60, 9), (120, 4))),
        ("B", 0, make_page_body((60, 3))),
        ("UNWATCHED", 0, make_page_body((0, 9))),
    )
    inserted_df = backfill(lake, ["a", "b"], at(3 * PAGE), RecordedPages(pages_df))
    assert rows(inserted_df) == [
        ("A", 2, 2, at(120)),
        ("B", 3, 2, at(60)),
        ("B", 4, 2, at(120)),
    ]

    mtimes_before = get_parquet_mtimes(lake.root)
    assert rows(backfill(lake, ["a", "b"], at(3 * PAGE), RecordedPages(pages_df))) == []
    assert (
        get_parquet_mtimes(lake.root) == mtimes_before
        and lake.bronze.read().count() == 4
    )


def test_merge_prefers_stored_rows_even_with_null_price(lake):
    lake.bronze.replayed.append(make_ticks_df((60, None), (None, 5)))
    merged_df = export_merged_history(
        lake,
        pages(
            ("A", 0, make_page_body((120, 3), (60, 2))),
            ("A", 0, make_page_body((120, 4))),
        ),
    )
    assert rows(merged_df, "ts", "price", "origin") == [
        (None, 5, "stored"),
        (at(60), None, "stored"),
        (at(120), 3, "fetched"),
    ]


def test_repair_fills_only_missing_minutes_within_stored_range(lake):
    lake.bronze.backfilled.append(backfilled((70, 1), (190, None), (300, 1)))
    pages_df = pages(
        ("A", 0, make_page_body(*((60 * minute, 7) for minute in range(8))))
    )
    assert rows(repair_gaps(lake, pages_df), "ts") == [(at(120),), (at(240),)]
    assert rows(repair_gaps(lake, pages_df)) == []


def test_replay_inserts_first_occurrence_of_each_missing_tick(lake):
    lake.bronze.replayed.append(make_ticks_df((1, 1.0), (None, None)))
    topic_df = make_records_df(
        (1, 1.0), (None, None), (1, 2.0), (1, 2.0), (None, 3.0), (1, 1.0, "UNWATCHED")
    )
    assert rows(replay_topic(lake, topic_df, ["a"]), "seq", "ts") == [
        (3, at(1)),
        (5, None),
    ]
    assert rows(replay_topic(lake, topic_df, ["a"])) == []
    assert lake.bronze.read().count() == 4


def test_long_overlapping_cursor_chains_are_fully_traced(spark):
    chain = [("A", 60 * page, make_page_body((60 * page, 1))) for page in range(70)]
    pages_df = pages(
        *chain,
        ("A", 601, make_page_body((660, 1))),
        ("A", 60 * 70, "[]"),
        ("B", 0, make_page_body((0, 1))),
    )
    assert rows(paging.trace_cursor_chains(pages_df, ms_at(PAGE))) == [
        ("A", ms_at(0), 71, ms_at(60 * 70), "empty"),
        ("A", ms_at(601), 60, ms_at(60 * 70), "empty"),
        ("B", ms_at(0), 1, ms_at(0), "broken"),
    ]


def test_klines_preserve_representable_timestamps_and_keep_untimed_retains_overflowing_rows(
    spark,
):
    pages_df = pages(
        (
            "A",
            0,
            f"[[1735689600000000,1,1,1,2,1],[{2**63 - 1},1,1,1,3,1],[null,1,1,1,4,1]]",
        )
    )
    ticks_df = klines_to_ticks(pages_df, keep_untimed=True).selectExpr(
        "price", "unix_millis(ts)"
    )
    assert rows(ticks_df) == [(2, 1_735_689_600_000_000), (3, None)]
    assert rows(klines_to_ticks(pages_df), "price") == [(2,)]
