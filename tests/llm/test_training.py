"""Tests for fold assignment and size-limited sampling."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_df, rows
from tests.llm.corpus import make_documents_df
from ticklake.llm import training

pytestmark = pytest.mark.usefixtures("spark")


def test_fold_is_assigned_by_crc32_of_id_string():
    ids = [-7, 0, 2**63 - 1]
    folds_df = make_df("doc_id bigint", [(n,) for n in [None, *ids]]).select(
        "doc_id", training.assign_fold("doc_id", 5)
    )
    assert rows(folds_df) == [
        (None, None),
        *((n, zlib.crc32(str(n).encode()) % 5) for n in ids),
    ]


def test_sampling_respects_limits_keeps_all_rare_label_rows_and_is_deterministic():
    corpus_df = make_documents_df(
        "x" * 5_000 if n % 7 == 6 else f"text {n}" for n in range(3_000)
    )
    labels_df = corpus_df.select(
        "doc_id", when(col("doc_id") < 5, "rare").otherwise("hot").alias("label")
    )
    sample = rows(
        training.sample_labelled_documents(
            corpus_df, labels_df, max_documents=320, max_bytes=32_000
        )
    )
    label_counts = Counter(label for label, _ in sample)
    assert (
        label_counts["rare"] == 5
        and 250 < label_counts["hot"] <= 320
        and all(len(text) < 1_000 for _, text in sample)
    )
    assert (
        rows(
            training.sample_labelled_documents(
                corpus_df.repartition(3), labels_df.repartition(5), 320, 32_000
            )
        )
        == sample
    )


def test_too_many_labels_raises_before_broadcast(monkeypatch):
    monkeypatch.setattr(training, "MAX_SAMPLE_ROWS", 2)
    corpus_df = make_documents_df("abc")
    with pytest.raises(ValueError, match="fewer labels"):
        training.sample_labelled_documents(
            corpus_df, corpus_df.withColumn("label", col("text")), 10, 1_000
        )
