"""Test the toxicity and quality classifiers on held-out data and against reference code. Insults are made-up words."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)
from ticklake.llm import queries, subword_classifier, toxicity

pytestmark = pytest.mark.usefixtures("spark")

INSULTS = ("blorg", "snarfle", "grüb")


def make_labels_df(labels):
    return make_df("doc_id bigint, label int", enumerate(labels))


def generate_toxic_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        rng.choice(INSULTS) if i % 25 == 7 else word
        for i, word in enumerate(generate_prose(rng, n_words).split())
    )


def generate_low_quality_text(rng: random.Random, variant: int) -> str:
    words = generate_prose(rng, 80).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(f"{word} " * 8 for word in words[:10]),
    ][variant % 3]


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    rng = random.Random(2)
    return [(generate_toxic_text(rng, 100), 1) for _ in range(20)] + [
        (generate_prose(rng, 100), 0) for _ in range(60)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark, examples):
    texts, labels = zip(
        *examples,
        (None, 1),
        ("", 0),
        ("kato " * 99, None),
        ("kato " * 99, 7),
        *examples[:3],
    )
    return toxicity.fit_toxicity(
        with_extra_columns(make_documents_df(texts), "label", "word"),
        make_labels_df(labels),
        min_evidence=25,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(3)
    texts = (
        [generate_prose(rng, 80) for _ in range(40)]
        + [generate_low_quality_text(rng, variant) for variant in range(40)]
        + [None, "", "kato"]
    )
    labels_df = make_labels_df([1] * 40 + [0] * 42 + [None])
    return subword_classifier.fit_quality(
        with_extra_columns(make_documents_df(texts), "label"), labels_df, steps=4_000
    )


def reference_log_likelihood(text: str, label: int, examples: list) -> float:
    """Compute the mean Kneser-Ney log-likelihood over the full vocabulary, pooling non-insult word probabilities."""

    def get_bigrams(document: str):
        words = document.replace(".", " ").lower().split()
        return list(zip([None, *words], words))

    def to_symbol(word: str | None):
        return word if word is None or word in INSULTS else "other"

    bigram_counts = Counter(
        pair
        for train_text, train_label in examples
        if train_label == label
        for pair in get_bigrams(train_text)
    )
    continuation_counts = Counter(word for _, word in bigram_counts)
    prior_counts = Counter(
        to_symbol(word)
        for _, word in {
            pair for train_text, _ in examples for pair in get_bigrams(train_text)
        }
    )
    prior_counts["other"] += 1

    def compute_probability(previous: str | None, word: str) -> float:
        discounted_continuations = sum(
            count - 0.75
            for candidate, count in continuation_counts.items()
            if to_symbol(candidate) == word
        )
        backoff_prob = (
            discounted_continuations
            + 0.75
            * len(continuation_counts)
            * prior_counts[word]
            / prior_counts.total()
        ) / len(bigram_counts)
        successors = [
            (to_symbol(second), count)
            for (first, second), count in bigram_counts.items()
            if to_symbol(first) == previous
        ]
        discounted_count = sum(
            count - 0.75 for second, count in successors if second == word
        )
        return (
            (discounted_count + 0.75 * len(successors) * backoff_prob)
            / sum(count for _, count in successors)
            if successors
            else backoff_prob
        )

    return np.mean(
        [
            math.log(compute_probability(*map(to_symbol, pair)))
            for pair in get_bigrams(text)
        ]
    )


def test_log_likelihoods_match_reference_kneser_ney(toxicity_model, examples):
    texts = ["Blorg GRÜB kato snarfle. unseen", "kato mi", "grüb"]
    assert len(toxicity_model.vocabulary) == len(INSULTS)
    for label, actual in zip((1, 0), toxicity_model.log_likelihoods(pa.array(texts))):
        assert actual == pytest.approx(
            [reference_log_likelihood(text, label, examples) for text in texts]
        )


def test_conditional_probabilities_sum_to_one_for_both_models(toxicity_model):
    symbols = np.arange(len(toxicity_model.vocabulary) + 2)
    for model in (toxicity_model.toxic, toxicity_model.ordinary):
        totals = [
            model.chances(np.full_like(symbols, previous), symbols).sum()
            for previous in symbols
        ]
        assert totals == pytest.approx([1] * len(symbols))


def test_detects_unseen_toxic_texts_regardless_of_insult_position(toxicity_model):
    rng = random.Random(77)
    toxic = [
        generate_toxic_text(rng, 30),
        generate_toxic_text(rng, 5_000),
        f"{generate_prose(rng, 2_000)} {generate_toxic_text(rng, 4_000)}",
        "“BLORG”, 𝔸",
    ]
    clean = [
        generate_prose(rng, 5),
        generate_prose(rng, 5_000),
        f"{generate_prose(rng, 2_000)} blorg",
        "nothing seen before",
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(toxic + clean), toxicity_model
    )
    assert rows(scored_df, "doc_id", "predicted") == list(enumerate([1] * 4 + [0] * 4))


def test_groups_rare_word_forms_by_stem_unless_only_one_is_toxic():
    rng = random.Random(5)
    forms = [f"grübl{first}{second}" for first in "aeiou" for second in "klmnrs"]
    toxic = [
        f"{generate_prose(rng, 30)} {form} {generate_prose(rng, 30)} snarfle"
        for form in forms
    ]
    clean = [
        f"{generate_prose(rng, 60)} snarfing" if i < 3 else generate_prose(rng, 60)
        for i in range(60)
    ]
    model = toxicity.fit_toxicity(
        make_documents_df(toxic + clean),
        make_labels_df([1] * 30 + [0] * 60),
        min_evidence=25,
    )
    scored_df = toxicity.score_toxicity(
        make_documents_df(
            f"kato {word}" for word in ("grübläx", "snarfle", "snarfing")
        ),
        model,
    )
    assert rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 0)]
    assert len(model.vocabulary) == 2


def test_edge_case_rows_are_not_toxic(toxicity_model):
    scored_df = toxicity.score_toxicity(
        with_extra_columns(
            make_df(DOCUMENT_SCHEMA, make_edge_case_rows()), "score", "Predicted"
        ),
        toxicity_model,
    )
    actual = rows(scored_df, "score", "predicted", "given")
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 and rest == [0, "extra"] for score, *rest in actual
    )


@pytest.mark.parametrize("marks", [[], [1]])
def test_predicts_non_toxic_when_a_training_class_is_missing(marks):
    model = toxicity.fit_toxicity(
        make_documents_df(["blorg blorg"]), make_labels_df(marks)
    )
    assert rows(
        toxicity.score_toxicity(make_documents_df(["blorg", None]), model), "predicted"
    ) == [(0,), (0,)]
    assert rows(toxicity.score_toxicity(make_documents_df([]), model)) == []


def test_classifies_quality_of_unseen_texts_including_repeated_unknown_words(
    classifier,
):
    rng = random.Random(78)
    high_quality = [generate_prose(rng, n_words) for n_words in (40, 200, 9_000)]
    low_quality = [
        *(generate_low_quality_text(rng, variant) for variant in range(3)),
        "zzz " * 40 + "yyy " * 40,
        f"{generate_prose(rng, 500)} {generate_low_quality_text(rng, 0) * 90}",
    ]
    scored_df = subword_classifier.score_quality(
        make_documents_df(high_quality + low_quality), classifier
    )
    assert rows(scored_df, "doc_id", "predicted") == list(enumerate([1] * 3 + [0] * 5))


def test_quality_score_is_independent_of_other_texts_in_batch(classifier):
    texts = ["", "ka", "ka ka", " ", "𝔸é\0 kato.", "to", ""]
    individual_scores = [classifier.scores(pa.array([text]))[0] for text in texts]
    assert classifier.scores(pa.array(texts)) == pytest.approx(individual_scores)


def test_chunked_scores_match_unchunked_scores(classifier, toxicity_model, monkeypatch):
    rng = random.Random(6)
    text = pa.array(
        [
            f"{generate_toxic_text(rng, 400)} | … ² a\nb blorg | {generate_low_quality_text(rng, 0)}\t{generate_prose(rng, 99, 'zh')} x"
        ]
    )

    def compute_scores() -> np.ndarray:
        return np.concatenate(
            [classifier.scores(text), *toxicity_model.log_likelihoods(text)]
        )

    unchunked_scores = compute_scores()
    for chunk_size in (1, 100):
        monkeypatch.setattr("ticklake.llm.texts.RUN_BYTES", chunk_size)
        assert compute_scores() == pytest.approx(unchunked_scores, rel=1e-9)


def test_scoring_long_text_has_bounded_peak_memory(classifier, toxicity_model):
    text = pa.array([generate_prose(random.Random(7), 1_000) * 4_000])
    for score_fn in (classifier.scores, toxicity_model.log_likelihoods):
        tracemalloc.start()
        score_fn(text)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 3 * text.nbytes


def test_edge_case_rows_get_valid_quality_scores(classifier):
    scored_df = subword_classifier.score_quality(
        with_extra_columns(make_df(DOCUMENT_SCHEMA, make_edge_case_rows()), "score"),
        classifier,
    )
    actual = rows(scored_df, "doc_id", "score", "predicted")
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert scores[1] == scores[2] < 0.5 < scores[6]


def test_quality_score_is_one_half_without_training_data():
    empty_model = subword_classifier.fit_quality(
        make_documents_df([]), make_labels_df([])
    )
    assert rows(
        subword_classifier.score_quality(make_documents_df(["kato"]), empty_model),
        "score",
        "predicted",
    ) == [(0.5, 1)]
    assert (
        rows(subword_classifier.score_quality(make_documents_df([]), empty_model)) == []
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_balanced_accuracy_meets_threshold(
    spark, snapshots, query, label, least
):
    sf_dir = str(snapshots / "sf0.1")
    scored_df = query(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows(scored_df.filter("held_out"), label, "predicted"))
    recalls = [
        confusion_matrix[cls, cls]
        / (confusion_matrix[cls, 0] + confusion_matrix[cls, 1])
        for cls in (0, 1)
    ]
    assert sum(recalls) / 2 >= least
