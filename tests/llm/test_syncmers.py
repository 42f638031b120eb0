"""Tests for closed-syncmer fingerprints against a reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit

from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)
from ticklake.llm.syncmers import Syncmers, read_anchors
from ticklake.llm.texts import RUN_BYTES, SpanHasher

pytestmark = pytest.mark.usefixtures("spark")

SCHEME = Syncmers(k=12, s=3)
TEXTS = [
    generate_prose(random.Random(seed), 120, lang)
    for seed, lang in enumerate(["ka", "lo", "zh"])
]


def reference_anchors(text: str) -> list[int]:
    """Return the offsets of closed syncmers, evaluating each k-mer independently of the surrounding text."""

    def is_closed_syncmer(kmer: str) -> bool:
        smer_hashes = (
            SpanHasher(np.array(list(map(ord, kmer)), np.uint32))
            .windows(SCHEME.s)
            .tolist()
        )
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    return [
        offset
        for offset in range(len(text) - SCHEME.k + 1)
        if is_closed_syncmer(text[offset : offset + SCHEME.k])
    ]


def reference_similarity(*texts: str) -> float:
    left_counts, right_counts = (
        Counter(text[offset : offset + SCHEME.k] for offset in reference_anchors(text))
        for text in texts
    )
    return (
        1.0
        if texts[0] == texts[1]
        else 2
        * (left_counts & right_counts).total()
        / max(left_counts.total() + right_counts.total(), 1)
    )


def make_fingerprint_pairs_df(*pairs: tuple):
    pairs_df = make_df(
        "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    return pairs_df.withColumns(
        {"fa": SCHEME.fingerprint("a"), "fb": SCHEME.fingerprint("b")}
    )


def test_anchors_match_closed_syncmers_and_have_bounded_gaps():
    texts = ["", "short", *TEXTS, "", "a" * 50, "𝔸é" * 9, "exactly twel"]
    actual = rows(
        make_documents_df(texts)
        .coalesce(1)
        .select("doc_id", SCHEME.fingerprint("text"))
    )
    for text, (_, fingerprint) in zip(texts, actual, strict=True):
        offsets = read_anchors(fingerprint)[0]
        assert offsets.tolist() == reference_anchors(text)
        assert np.diff(offsets).max(initial=0) <= SCHEME.k - SCHEME.s


def test_anchors_are_not_dropped_or_duplicated_at_chunk_boundaries():
    passage = TEXTS[2][:100]
    prefix_lengths = range(RUN_BYTES - 50, RUN_BYTES - 50 + SCHEME.k)
    actual = rows(
        make_documents_df(
            "-" * prefix_length + passage for prefix_length in prefix_lengths
        ).select("doc_id", SCHEME.fingerprint("text"))
    )
    for prefix_length, (_, fingerprint) in zip(prefix_lengths, actual, strict=True):
        offsets = read_anchors(fingerprint)[0] - prefix_length
        assert offsets[offsets >= 0].tolist() == reference_anchors(passage)


def test_similarity_is_fraction_of_matching_anchors():
    text, other_text = TEXTS[:2]
    pairs = [
        (text, text),
        (text, text[:300] + other_text[:300]),
        (text, other_text),
        (text * 3, text),
        ("ab", "ab"),
        ("ab", "ba"),
        ("", text),
    ]
    similarity_df = make_fingerprint_pairs_df(*pairs).select(
        "n", SCHEME.likeness("fa", "fb"), SCHEME.compare("a", "b")["likeness"][1]
    )
    assert rows(similarity_df) == [
        (n, *[pytest.approx(reference_similarity(*pair))] * 2)
        for n, pair in enumerate(pairs)
    ]


def test_shared_spans_locate_reordered_passages_in_both_texts():
    first, second = TEXTS[1][:200], TEXTS[2][:150]
    text, other_text = f"{first}#{second}", f"{'-' * 31}{second}+++{first}!"
    [(_, spans), (_, empty_text_spans)] = rows(
        make_fingerprint_pairs_df((text, other_text), (text, "")).select(
            "n", SCHEME.shared_spans("fa", "fb")
        )
    )
    assert empty_text_spans == [] and [
        span["other_start"] - span["start"] for span in spans
    ] == [184, -170]
    for passage, (start, other_start, length) in zip(
        (first, second), map(dict.values, spans)
    ):
        assert (
            text[start : start + length]
            == other_text[other_start : other_start + length]
        )
        assert length >= len(passage) - 2 * (SCHEME.k - SCHEME.s)


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal():
    input_df = with_extra_columns(
        make_df(DOCUMENT_SCHEMA, make_edge_case_rows()), "fingerprints", "likeness"
    )
    actual = rows(
        input_df.select(coalesce("text", lit("")), Syncmers().fingerprint("text"))
    )
    assert len(actual) == len(make_edge_case_rows()) and len(set(actual)) == len(
        dict(actual)
    ) == len(set(dict(actual).values()))
    text, fingerprint = max(actual, key=lambda row: len(row[0]))
    assert read_anchors(fingerprint)[0][-1] > len(text) - 2 * Syncmers().k


def test_handles_null_fingerprints_and_empty_input():
    null_fingerprint = lit(None).cast("binary")
    assert rows(
        make_fingerprint_pairs_df((None, "")).select(
            SCHEME.likeness("fa", "fb"), SCHEME.likeness("fa", null_fingerprint)
        )
    ) == [(1.0, None)]
    assert (
        rows(make_fingerprint_pairs_df().select("fa", SCHEME.compare("a", "b"))) == []
    )
