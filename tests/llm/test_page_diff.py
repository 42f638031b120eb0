"""Tests for main-text extraction. All sites, notices and reader comments are synthetic."""

import random
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, rows
from tests.llm.corpus import generate_prose, with_extra_columns
from ticklake.llm import page_diff
from ticklake.llm.html_lines import parse_page

PAGE_SCHEMA = "page_id bigint, url string, html string"

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- note -->
<div class="cookie-notice">We use cookies.</div>
<article class="post comments-open"><header><h1>Fish &amp; chips</h1></header>
<p><b>First \n\t line<br><p>Sec<i>ond</i> &#233;&lt;p&gt; <span class="ad">Buy!</span><a href="/x">with a long
link text</a></p>
<div hidden>Unseen</div><form><label>Name</label></form>
<section id="comments"><article><p>Nice post!</article></section>
</article><aside>Related</aside><div>Unmarked advert</div><footer>&copy; Site</footer>"""


def make_non_semantic_html(section: str, lines: list[str]) -> str:
    """Build a page whose boilerplate cannot be identified by tag or class."""
    blocks = [
        f"Welcome to {section}",
        lines[0],
        "Share this story",
        *lines[1:],
        f"Imprint of {section}",
    ]
    return f"<title>{lines[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def generate_article_lines(rng: random.Random) -> list[str]:
    return [generate_prose(rng, 30) for _ in range(rng.randint(1, 4))]


def collect_main_texts(*pages: tuple) -> dict:
    return dict(
        rows(
            page_diff.extract_main_text(make_df(PAGE_SCHEMA, pages)), "page_id", "text"
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = page_diff.longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<![",
                "<!--",
                "<p",
                "<a href",
                "<svg/>",
                "&#",
                "9" * 5_000,
                "&#xD800;",
                "x",
                " ",
                '"',
            ]
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split()) and line.encode()
        for line in parse_page("".join(fragments)).lines
    )


def test_diff_removes_section_boilerplate_regardless_of_slice_boundaries(
    spark, monkeypatch
):
    rng = random.Random(11)
    sections = [
        ("hot.test", "news"),
        ("hot.test", "news"),
        ("hot.test", "sport"),
        ("b.test", "news"),
    ]
    articles = [generate_article_lines(rng) for _ in range(80)]
    pages = [
        (
            n,
            f"https://{host}/{section}/{n}?from=feed",
            make_non_semantic_html(host + section, lines),
        )
        for n, (lines, (host, section)) in enumerate(zip(articles, sections * 20))
    ]
    baseline = rows(
        page_diff.extract_main_text(make_df(PAGE_SCHEMA, pages)),
        "page_id",
        "text",
        "n_shared_lines",
        "partner_id",
    )
    assert [row[:3] for row in baseline] == [
        (n, "\n".join(lines), 3) for n, lines in enumerate(articles)
    ]

    monkeypatch.setattr(page_diff, "PAGES_PER_SLICE", 3)
    assert (
        rows(
            page_diff.extract_main_text(make_df(PAGE_SCHEMA, pages[::-1])),
            "page_id",
            "text",
            "n_shared_lines",
            "partner_id",
        )
        == baseline
    )


def test_near_duplicate_pages_are_not_diffed_against_each_other(spark):
    rng = random.Random(12)
    first = generate_article_lines(rng)
    duplicated = generate_article_lines(rng)
    last = generate_article_lines(rng)
    articles = [first, duplicated, [*duplicated, "An update."], last]
    pages = [
        (n, f"http://a.test/{path}", make_non_semantic_html("a", lines))
        for n, (path, lines) in enumerate(zip("abbc", articles))
    ]
    assert collect_main_texts(*pages) == {
        n: "\n".join(lines) for n, lines in enumerate(articles)
    }


def test_semantic_markup_removes_varying_boilerplate_and_preserves_shared_article_paragraph(
    spark,
):
    article = "Fish & chips\nFirst line\nSecond é<p> with a long link text"
    templated_html = SEMANTIC_HTML.replace(
        "<div hidden>", "<div>Share this story</div><div hidden>"
    )
    variant_html = (
        templated_html.replace("First", "Other")
        .replace("Unmarked", "Rotating")
        .replace(">T<", ">U<")
    )
    pages = [
        (1, "http://alone.test/", SEMANTIC_HTML),
        (2, "http://a.test/1", templated_html),
        (3, "http://a.test/2", variant_html),
    ]
    assert collect_main_texts(*pages) == {
        1: article,
        2: article,
        3: article.replace("First", "Other"),
    }


def test_removes_unlabelled_comments_and_ads_and_preserves_article_split_across_containers(
    spark,
):
    rng, pages, expected = random.Random(14), [], {}
    for n in range(4):
        title, first, second, advert, comment = (
            generate_prose(rng, n_words) for n_words in (5, 39, 30, 8, 20)
        )
        top_html = f'<div class="a1"><div><h1>{title}</h1></div><p>{first}</div><div class="a2">{advert}</div>'
        bottom_html = f'<div class="a1"><p>{second}<p>Thanks for reading.</div><div class="a3"><div><p>{comment}</div></div>'
        pages.append(
            (
                n,
                f"http://a.test/{n}",
                f"<div><div>Site</div>{top_html}{bottom_html}</div>",
            )
        )
        expected[n] = f"{title}\n{first}\n{second}"
    assert collect_main_texts(*pages) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_article = [f"Line {number}." for number in range(30_000)]
    pages = [
        (1, "http://a.test/1", None),
        (2, "http://a.test/2", ""),
        (3, None, "<p>No address"),
        (4, "not a url", "<p>No address<p>either"),
        *[(5, "http://a.test/5", "bare text")] * 3,
        (6, "http://a.test/6", "<div>" * 20_000 + "<p>".join(long_article)),
        (None, None, None),
    ]
    result_df = page_diff.extract_main_text(
        with_extra_columns(
            make_df(PAGE_SCHEMA, pages), "text", "host", "page", "before", "slice"
        )
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "No address"),
        (4, "No address\neither"),
        *[(5, "bare text")] * 3,
    ]
    assert rows(result_df, "page_id", "text") == [
        *expected,
        (6, "\n".join(long_article)),
    ]
    assert collect_main_texts() == {}
