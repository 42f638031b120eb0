"""Tests for point-in-time URL filtering, using explicit cases and a changelog replay. All data is synthetic."""

import random
import re
from datetime import date, timedelta

import pytest

from tests.builders import DAY, at, make_df, rows
from tests.llm.corpus import get_physical_plan, with_extra_columns
from ticklake.llm import url_lists

pytestmark = pytest.mark.usefixtures("spark")


def date_from_offset(days: int | None) -> date | None:
    return None if days is None else date(2025, 1, 1) + timedelta(days)


def make_entries_df(*entries: tuple):
    """Build a DataFrame of URL list entries from (pattern, action, day offset) tuples."""
    records = [
        (pattern, action, "test", date_from_offset(day))
        for pattern, action, day in entries
    ]
    return make_df(
        "pattern string, action string, category string, listed_on date", records
    )


def make_captures_df(*captures: tuple):
    """Build a DataFrame of captures from (page ID, URL, offset in seconds) tuples."""
    return make_df(
        "page_id bigint, url string, fetched_at timestamp",
        [(page_id, url, at(seconds)) for page_id, url, seconds in captures],
    )


def test_builds_validity_intervals_from_entries():
    history = [
        ("A.test.", "block", 1),
        ("a.test/", "BLOCK", 2),
        ("a.test", "remove", 4),
        ("*.a.test", "allow", 6),
    ]
    ties = [("b.test", action, 1) for action in ("remove", "block", "allow", "block")]
    invalid_entries = [
        (None, "block", 1),
        ("", "block", 1),
        ("/x", "block", 1),
        ("c.test", None, 1),
        ("c.test", "ban", 1),
        ("c.test", "block", None),
    ]
    assert rows(
        url_lists.build_validity_intervals(
            with_extra_columns(
                make_entries_df(*history, *ties, *invalid_entries), "state", "valid_to"
            )
        )
    ) == [
        ("a.test", "allow", "test", date_from_offset(6), None),
        ("a.test", "block", "test", date_from_offset(1), date_from_offset(4)),
        ("b.test", "block", "test", date_from_offset(1), None),
    ]


def test_most_specific_entry_active_at_fetch_time_takes_precedence():
    entries_df = make_entries_df(
        ("a.test", "block", 1),
        ("a.test", "remove", 3),
        ("a.test/ok", "allow", 2),
        ("b.test/x y", "block", 0),
    )
    cases = {
        ("http://a.test/", DAY - 1e-6): False,
        ("http://a.test/", DAY): True,
        ("http://a.test/", 3 * DAY - 1e-6): True,
        ("http://a.test/", 3 * DAY): False,
        ("http://a.test/ok/1", DAY): True,
        ("http://a.test/ok/1", 2 * DAY): False,
        ("http://a.test/okay", 2 * DAY): True,
        ("http://a.test/ok/../bad", 2 * DAY): True,
        ("HTTPS://me:made-up@WWW.A.test.:8080?to=/ok", 2 * DAY): True,
        ("http://nota.test/a.test", DAY): False,
        ("http://a.test.c.test/", DAY): False,
        ("http://a.test@c.test/", DAY): False,
        ("b.test//x%20y/z#top", 0): True,
        (f"http://{'sub.' * 20_000}a.test{'/deep' * 20_000}", DAY): True,
    }
    flagged_df = url_lists.flag_blocked_captures(
        make_captures_df(*((n, *case) for n, case in enumerate(cases))), entries_df
    )
    assert rows(flagged_df, "page_id", "blocked") == list(enumerate(cases.values()))


def test_blocked_flags_match_changelog_replay(as_if_large, capsys):
    rng = random.Random(10)
    hosts = ["w.hot.test", "hot.test", "other.test", "test"]
    paths = ["/a/b", "/a", "/b", ""]
    changelog = {
        (rng.choice(hosts), rng.choice(paths), rng.randrange(20)): rng.choice(
            url_lists.ACTIONS
        )
        for _ in range(60)
    }
    captures = [
        (rng.choice(hosts[:1] * 3 + hosts), rng.choice(paths), rng.randrange(-2, 22))
        for _ in range(400)
    ]

    def get_expected_match(host: str, path: str, fetch_day: int) -> tuple:
        for domain, prefix in (
            (h, p)
            for h in hosts
            for p in paths
            if host.endswith(h) and path.startswith(p)
        ):
            actions = [
                "remove",
                *filter(
                    None,
                    (
                        changelog.get((domain, prefix, day))
                        for day in range(fetch_day + 1)
                    ),
                ),
            ]
            if actions[-1] != "remove":
                return domain + prefix, actions[-1] == "block"
        return None, False

    flagged_df = url_lists.flag_blocked_captures(
        make_captures_df(
            *(
                (n, f"https://{host}{path}", fetch_day * DAY + n)
                for n, (host, path, fetch_day) in enumerate(captures)
            )
        ),
        make_entries_df(
            *(
                (host + path, action, day)
                for (host, path, day), action in changelog.items()
            )
        ),
    )
    assert rows(flagged_df, "page_id", "pattern", "blocked") == [
        (n, *get_expected_match(*case)) for n, case in enumerate(captures)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(flagged_df, capsys),
    )


def test_drop_blocked_preserves_unblocked_edge_case_rows_and_input_columns():
    unblocked_rows = [
        (1, None, 0),
        (2, "", 0),
        (3, "not a url", 0),
        (4, "http://a.test", None),
        (5, "http://b.test", 0),
        (None, None, None),
    ]
    input_df = with_extra_columns(
        make_captures_df(
            *unblocked_rows * 2, *[(None, "http://a.test", 0), (6, "a.test", 0)] * 2
        ),
        "blocked",
        "pattern",
        "capture",
    )
    filtered_df = url_lists.drop_blocked(
        input_df, make_entries_df(("a.test", "block", 0))
    )
    assert filtered_df.columns == input_df.columns
    assert rows(filtered_df, "page_id", "blocked") == [
        (n, "extra") for n in (None, 1, 2, 3, 4, 5) for _ in range(2)
    ]


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows():
    assert rows(
        url_lists.flag_blocked_captures(
            make_captures_df((1, "http://a.test", 0)), make_entries_df()
        ),
        "blocked",
    ) == [(False,)]
    assert (
        rows(
            url_lists.flag_blocked_captures(
                make_captures_df(), make_entries_df(("a.test", "block", 0))
            )
        )
        == []
    )
