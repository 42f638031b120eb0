"""Per-stage and end-to-end tests for the corpus pipeline. The corpus, including its bad records, is synthetic."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)
from ticklake.folders import materialize

pytestmark = pytest.mark.usefixtures("spark")


def make_corpus_df(records: list[tuple]):
    return make_df(DOCUMENT_SCHEMA, records).withColumn(
        "n_chars", length("text").cast("long")
    )


def test_each_stage_filters_expected_documents_and_preserves_clean_ones(spark):
    rng = random.Random(13)
    clean_rows = [
        (100 + n, generate_prose(rng, 200, lang), lang, f"src{n % 8}")
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    long_text = generate_prose(rng, 9_000)
    dirty_rows = [
        (20, "完全に知らない言葉です。" * 60, None, "src0"),
        (21, " | ".join(generate_prose(rng, 200).split()), "ka", "src0"),
        (22, f"Home | News\n{long_text}", None, "src0"),
        (23, f"{long_text} kato.", "ka", "src0"),
        (900, clean_rows[0][1], "ka", "src0"),
    ]
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] != 6]
    docs_df = with_extra_columns(
        make_corpus_df(clean_rows + dirty_rows + edge_case_rows),
        "score",
        "kept",
        "key",
        "epoch",
        "ids",
    )
    input_columns, stage_outputs = docs_df.columns, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs[stage_name] = docs_df.toArrow().to_pylist()
    identified_ids, cleaned_ids, deduplicated_ids, mixed_ids, packed_ids = (
        {row["doc_id"] for row in output} for output in stage_outputs.values()
    )

    valid_ids = {row[0] for row in clean_rows}
    assert identified_ids - {5} == valid_ids | {None, -8, 7, 21, 22, 23, 900}
    assert cleaned_ids == valid_ids | {None, -8, 7, 22, 23, 900}
    assert deduplicated_ids == valid_ids | {None, -8, 7, 22} and len(
        stage_outputs["simhash_near_dedup"]
    ) == len(deduplicated_ids)
    assert (
        packed_ids == mixed_ids < deduplicated_ids
        and len(stage_outputs["source_mixing"])
        == len(mixed_ids)
        > len(deduplicated_ids) / 2
    )
    [repaired_row] = [
        row for row in stage_outputs["quality_rules"] if row["doc_id"] == 22
    ]
    assert (repaired_row["text"], repaired_row["n_chars"], repaired_row["lang"]) == (
        long_text,
        len(long_text),
        "ka",
    )
    assert {
        row[column]
        for row in stage_outputs["source_mixing"]
        for column in ("score", "kept", "key", "epoch")
    } == {"extra"}


def test_sample_dataset_is_packed_into_full_sequences(spark, snapshots):
    sequence_lengths = rows(
        corpus_pipeline.run(spark, str(snapshots / "sf0.001"))
        .groupBy("sequence_id")
        .sum("length")
    )
    assert len(sequence_lengths) > 30 and sequence_lengths[:-1] == [
        (sequence_id, 2_048) for sequence_id in range(len(sequence_lengths) - 1)
    ]


def test_empty_input_preserves_schema_between_stages(spark):
    docs_df = make_corpus_df([])
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == make_corpus_df([]).dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
    assert rows(docs_df) == []
