"""Corpus queries over a folder containing the `documents`, `labels` and `pages` tables as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, when

from ticklake.folders import escape_glob_path, materialize
from ticklake.llm import (
    language,
    line_rules,
    mixing,
    packing,
    page_diff,
    simhash,
    subword_classifier,
    toxicity,
)
from ticklake.llm.tokens import Tokenizer
from ticklake.llm.training import assign_fold

# Mix configuration for the sample corpus. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "wiki": ("src4", "src5", "src6", "src7"),
}
DOMAIN_WEIGHTS = {"web": 50, "books": 25, "wiki": 25}
LANGUAGE_WEIGHTS = {"en": 40, "de": 20, "es": 20, "fr": 20}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(
        escape_glob_path(f"{str(folder).rstrip('/')}/{table_name}.parquet")
    )


def build_corpus_recipe(max_epochs: float) -> mixing.Recipe:
    """Build a recipe weighted by domain, then language. Sources within a language are weighted equally."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    domain_level = mixing.Level(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS)
    return mixing.Recipe(
        [domain_level, mixing.Level("lang", LANGUAGE_WEIGHTS), mixing.Level("source")],
        max_epochs,
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mix with as many tokens as the corpus over up to four epochs, one row per sampled document and epoch."""
    recipe = build_corpus_recipe(max_epochs=4)
    n_tokens = (Tokenizer().count("text") + 1).alias("n_tokens")
    doc_sizes = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id", "lang", "source", n_tokens
        )
    )
    mixed_df = mixing.sample_mix(
        doc_sizes,
        mixing.build_mix_plan(doc_sizes, col("n_tokens"), recipe, budget=1.0),
        recipe,
    )
    return mixed_df.select(
        "doc_id",
        "epoch",
        recipe.leaf()[0].alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", assign_fold("doc_id", 5) == 0
    )
    predictions = language.identify_language(
        documents, language.fit_languages(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels from four of five folds."""
    documents, train_labels = _train_test_split(
        spark, folder, "toxic", folds=5, held_out=0
    )
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, train_labels)
    )
    return scored_df.select(
        "doc_id", "held_out", "score", "predicted", "toxic_ll", "ordinary_ll"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels from two of three folds."""
    documents, train_labels = _train_test_split(
        spark, folder, "quality", folds=3, held_out=1
    )
    scored_df = subword_classifier.score_quality(
        documents, subword_classifier.fit_quality(documents, train_labels)
    )
    return scored_df.select("doc_id", "held_out", "score", "predicted")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, with boilerplate removed."""
    extracted_df = page_diff.extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "partner_id",
        "n_shared_lines",
        "n_marked_lines",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return with_piece_checksums(
        packing.pack_along_curve(read_table(spark, folder, "documents"), Tokenizer())
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, line removal metrics and `kept` flag."""
    evaluated_df = line_rules.apply_line_rules(read_table(spark, folder, "documents"))
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluated_df.select(
        "doc_id",
        *base_cols,
        "kept",
        "removed_share",
        *(f"n_{rule}_lines" for rule in line_rules.RULES),
    )


def _train_test_split(
    spark: SparkSession, folder: str, label_col: str, folds: int, held_out: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with a `held_out` flag, and the labels of the training folds."""
    is_held_out = assign_fold("doc_id", folds) == held_out
    train_labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    return (
        read_table(spark, folder, "documents").withColumn("held_out", is_held_out),
        train_labels,
    )
