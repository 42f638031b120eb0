"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns: `doc_id, text, lang, source, n_chars` and any others. Every stage accepts empty
input, and each stage's docstring describes how it handles null texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, nullif, struct

from ticklake.folders import materialize
from ticklake.llm import language, line_rules, mixing, packing, simhash
from ticklake.llm.columns import unpack_row
from ticklake.llm.queries import build_corpus_recipe, with_piece_checksums, read_table
from ticklake.llm.tokens import Tokenizer

# Token budget for the mix, as a fraction of the tokens in the cleaned corpus.
MIX_BUDGET_FRACTION = 0.8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or match no corpus language, and fill in null `lang` values.

    The language model is trained on the labelled documents. If there are none, every text with a letter is kept.
    """
    wrapped_df = docs.select("text", struct("*").alias("given"))
    identified_df = language.filter_identified_documents(
        wrapped_df, language.fit_languages(docs)
    )
    return unpack_row(
        identified_df,
        lang=coalesce("given.lang", nullif("lang_pred", lit(language.UNDETERMINED))),
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a rule, and drop documents that are null, short, repetitive or lose too much text."""
    return line_rules.clean_and_filter_documents(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample `MIX_BUDGET_FRACTION` of the tokens by the recipe, using one epoch to avoid reintroducing duplicates.

    A null text counts as one end token, and a null language or source is treated as a regular recipe node.
    """
    recipe = build_corpus_recipe(max_epochs=1)
    plan = mixing.build_mix_plan(
        docs, Tokenizer().count("text") + 1, recipe, MIX_BUDGET_FRACTION
    )
    return unpack_row(
        mixing.sample_mix(
            docs.select("doc_id", "lang", "source", struct("*").alias("given")),
            plan,
            recipe,
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including null texts, into pieces packed into 2,048-token sequences."""
    return with_piece_checksums(packing.pack_along_curve(docs, Tokenizer()))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
