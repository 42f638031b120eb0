"""Extract main text by diffing each page against the page with the closest URL on the same host.

Pages with similar URLs share a template. Their lines are aligned by longest common subsequence (LCS) and the
shared lines are removed, which requires no knowledge of the site or its markup. Boilerplate that varies between
pages, such as rotating ads and comments, is missed by the diff and is detected from its markup instead.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    btrim,
    col,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from ticklake.llm.columns import valid_text
from ticklake.llm.html_lines import (
    ARTICLE,
    ARTICLE_TEXT,
    FURNITURE,
    LINKS,
    MAIN,
    STORY,
    TOP_HEADING,
    parse_page,
)
from ticklake.llm.texts import map_text_batches
from ticklake.operators.ordered import RangeSlices

PAGES_PER_SLICE = 5_000

_PAGE = pa.struct(
    {"title": pa.string(), "lines": pa.list_(pa.string()), "marks": pa.list_(pa.int8())}
)
_RESULT = pa.struct(
    {
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
        "n_marked_lines": pa.int64(),
    }
)
_URL = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract main text from `page_id, url, html` rows, returning `page_id, url` and `text` with one line per block.

    `partner_id` identifies the reference page for the diff; `n_shared_lines` and `n_marked_lines` count the lines
    removed by the diff and by markup rules. The reference is whichever of the two neighbours in path order has
    the longer common path prefix, with ties going to the preceding page. Duplicates of the page are never used as
    the reference, and paragraphs marked up as article text are kept even if the reference also contains them.

    A page with no host, or the only page on its host, has no reference and is cleaned by markup only. Null HTML
    yields empty text. Every row is returned, including duplicates and very long pages; other columns are ignored.
    Only visible text is shuffled, once, and large hosts are split across as many tasks as needed.
    """

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array([parse_page(html) for html in html_batch.to_pylist()], _PAGE)

    @arrow_udf("text string, partner_id long, n_shared_lines long, n_marked_lines long")
    def clean_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                yield pa.array(
                    [
                        _extract_page_text(**row)
                        for row in batch[start : start + 64].to_pylist()
                    ],
                    _RESULT,
                )

    url = valid_text("url")
    parsed_df = pages.select(
        "page_id",
        "url",
        lower(regexp_extract(url, _URL, 1)).alias("host"),
        btrim(regexp_extract(url, _URL, 2), lit("/")).alias("path"),
        map_text_batches(
            "html", parse_batch, "title string, lines array<string>, marks array<byte>"
        ).alias("page"),
    )
    pages_with_neighbours = RangeSlices(
        parsed_df, ["path", "page_id"], ["host"], PAGES_PER_SLICE
    ).with_neighbours(_page_signature())
    neighbours = when(col("host") != "", array_compact(array("before", "after"))).alias(
        "neighbours"
    )
    result_col = clean_pages(
        struct(
            "page.lines", "page.marks", _page_signature().alias("outline"), neighbours
        )
    )
    return pages_with_neighbours.select("page_id", "url", inline(array(result_col)))


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    shared_items = set(left) & set(right)
    candidate_indices = [i for i, item in enumerate(left) if item in shared_items]
    matches = _align(
        [left[i] for i in candidate_indices],
        [item for item in right if item in shared_items],
    )
    return [candidate_indices[i] for i in matches]


def _page_signature() -> Column:
    """Build the page summary that neighbouring pages diff against, with hashes in place of text."""
    return struct(
        col("page_id").cast("long").alias("page_id"),
        "path",
        xxhash64("page.title").alias("title"),
        transform("page.lines", lambda line: xxhash64(line)).alias("hashes"),
    )


def _extract_page_text(
    lines: list[str], marks: list[int], outline: dict, neighbours: list[dict] | None
) -> tuple:
    content_indices = _find_content_lines(lines, marks)
    partner_id, template_indices = None, set()
    for neighbour in sorted(
        neighbours or [],
        key=lambda neighbour: -len(commonprefix([outline["path"], neighbour["path"]])),
    ):
        lcs_indices = set(
            longest_common_subsequence(outline["hashes"], neighbour["hashes"])
        )
        longest_line_index = max(
            content_indices, key=lambda i: len(lines[i]), default=None
        )
        is_same_article = longest_line_index in lcs_indices and (
            neighbour["title"] == outline["title"]
            or neighbour["path"] == outline["path"]
        )
        if not (is_same_article or lcs_indices >= content_indices):
            partner_id = neighbour["page_id"]
            template_indices = {i for i in lcs_indices if not marks[i] & ARTICLE_TEXT}
            break
    kept_indices = sorted(content_indices - template_indices)
    return (
        "\n".join(lines[i] for i in kept_indices),
        partner_id,
        len(template_indices),
        len(lines) - len(template_indices) - len(kept_indices),
    )


def _find_content_lines(lines: list[str], marks: list[int]) -> set[int]:
    """Return indices of lines that are not boilerplate or link lists, narrowed to any marked article or story."""

    def has_heading(indices: set[int]) -> bool:
        return any(marks[i] & TOP_HEADING for i in indices)

    def count_chars(indices: set[int]) -> int:
        return sum(len(lines[i]) for i in indices)

    text_mask = ARTICLE_TEXT | TOP_HEADING
    content_indices = {
        i
        for i, flags in enumerate(marks)
        if not flags & FURNITURE and (flags & text_mask or not flags & LINKS)
    }
    for region in (
        MAIN,
        ARTICLE if any(marks[i] & ARTICLE for i in content_indices) else STORY,
    ):
        region_indices = {i for i in content_indices if marks[i] & region}
        if has_heading(region_indices):
            content_indices = region_indices
        elif 2 * count_chars(region_indices) >= count_chars(content_indices):
            content_indices = region_indices | {
                i for i in content_indices if marks[i] & TOP_HEADING
            }
    return content_indices


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left_inner = left[prefix_len : len(left) - suffix_len]
    right_inner = right[prefix_len : len(right) - suffix_len]
    if len(left_inner) <= 1 or not right_inner:
        matches = [0] if left_inner and left_inner[0] in right_inner else []
    else:
        mid = len(left_inner) // 2
        split = int(
            np.argmax(
                _compute_lcs_lengths(left_inner[:mid], right_inner)
                + _compute_lcs_lengths(left_inner[mid:][::-1], right_inner[::-1])[::-1]
            )
        )
        matches = _align(left_inner[:mid], right_inner[:split]) + [
            mid + i for i in _align(left_inner[mid:], right_inner[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in matches),
        *range(len(left) - suffix_len, len(left)),
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    dp_row = np.zeros(len(right) + 1, np.int32)
    right_array = np.array(right)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right_array == item))
        )
    return dp_row
