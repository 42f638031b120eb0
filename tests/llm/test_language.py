"""Test language identification against a reference PPM coder and on held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    with_extra_columns,
)
from ticklake.llm import language, queries

pytestmark = pytest.mark.usefixtures("spark")

ORDER = 3
TRAINING_ROWS = [
    (doc_id, generate_prose(random.Random(doc_id), 150, lang), lang, "web")
    for doc_id, lang in enumerate([*SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    unusable_rows = [
        (90, "qqq", None, "web"),
        (91, None, "ka", "web"),
        (92, "", "empty", "web"),
        (None, "q", "x", "web"),
    ]
    return language.fit_languages(
        with_extra_columns(
            make_df(DOCUMENT_SCHEMA, TRAINING_ROWS * 2 + unusable_rows), "label", "lot"
        ),
        ORDER,
    )


def contexts(text: str):
    data = b"\n" * ORDER + text.encode()
    for offset in range(ORDER, len(data)):
        yield [data[offset - depth : offset] for depth in range(ORDER, -1, -1)], data[
            offset
        ]


def reference_code_length(text: str, lang: str) -> float:
    counts_by_context = defaultdict(Counter)
    for train_text in (row[1] for row in TRAINING_ROWS if row[2] == lang):
        for backoff_contexts, byte in contexts(train_text):
            for context in backoff_contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for backoff_contexts, byte in contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, backoff_contexts)):
            total = len(byte_counts) + sum(
                count
                for candidate, count in byte_counts.items()
                if candidate not in excluded
            )
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("run_bytes", [2, 50, 10**6])
def test_code_lengths_match_reference_coder(model, monkeypatch, run_bytes):
    monkeypatch.setattr(language, "_RUN_BYTES", run_bytes)
    texts = [
        "",
        "k",
        generate_prose(random.Random(50), 60, "lo"),
        "",
        "kato жени \0 𝔸 unseen bytes",
        TRAINING_ROWS[0][1],
        "",
    ]
    expected = [
        [reference_code_length(text, lang) for lang in SYLLABLES] for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b" ka", b"xyz", b"xka"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.trees["ka"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_preserves_columns(model):
    identified_df = language.identify_language(
        with_extra_columns(
            make_df(DOCUMENT_SCHEMA, make_edge_case_rows()), "SCORE", "made"
        ),
        model,
    )
    actual = rows(
        identified_df.filter("doc_id IS DISTINCT FROM 5"),
        "doc_id",
        "lang_pred",
        "score",
        "made",
    )
    expected = [
        (None, "und"),
        (None, "zh"),
        (-8, "ka"),
        *((doc_id, "und") for doc_id in (1, 2, 3, 4)),
        (6, "ka"),
        (7, "ka"),
        (7, "ka"),
        (7, "lo"),
    ]
    assert actual == [
        (doc_id, lang, float(lang != "und"), "extra") for doc_id, lang in expected
    ]


def test_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(1)
    text = generate_prose(rng, 20_000, "ka") + generate_prose(rng, 30_000, "zh")
    assert rows(
        language.identify_language(make_documents_df([text]), model), "lang_pred"
    ) == [("zh",)]


def test_tie_predicts_first_language_and_is_filtered_out():
    same_text_df = make_df(
        DOCUMENT_SCHEMA, [(1, "same words", "b", ""), (2, "same words", "a", "")]
    )
    model = language.fit_languages(same_text_df)
    assert (
        rows(language.identify_language(same_text_df, model), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert language.filter_identified_documents(same_text_df, model).isEmpty()


def test_drops_unknown_languages_with_single_udf_evaluation(model, capsys):
    filtered_df = language.filter_identified_documents(
        make_documents_df(
            [TRAINING_ROWS[1][1], "完全に知らない言葉です", "1234", None]
        ),
        model,
    )
    assert rows(filtered_df, "doc_id") == [(0,)]
    plan = get_physical_plan(filtered_df, capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters():
    empty_model = language.fit_languages(make_documents_df([]))
    assert rows(language.identify_language(make_documents_df([]), empty_model)) == []
    assert rows(
        language.filter_identified_documents(
            make_documents_df(["kato", "12"]), empty_model
        ),
        "doc_id",
        "lang_pred",
    ) == [(0, "und")]


def test_held_out_accuracy_meets_threshold(spark, snapshots):
    sf_dir = str(snapshots / "sf0.01")
    predictions_df = queries.predicted_languages(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    actual = rows(predictions_df, "held_out", "lang", "lang_pred")
    matches = [lang == lang_pred for held_out, lang, lang_pred in actual if held_out]
    assert (
        len(actual) == 1_000
        and 150 < len(matches) < 250
        and sum(matches) >= 0.98 * len(matches)
    )
