"""Size-bounded training samples and fold assignment for holding out documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from ticklake.folders import materialize
from ticklake.llm.columns import valid_text

DOCUMENTS_PER_SLOT = 8
LOTS = 32
MAX_SAMPLE_ROWS = 2_000_000


def assign_fold(id_col: str, folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id cast to string, modulo `folds`. Null if the id is null."""
    return crc32(col(id_col).cast("string")) % folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a materialized, deterministic sample of distinct `label, text` rows. Both limits apply per label.

    `labels` has `doc_id, label`; rows with a null in either are ignored. Each label's ids are hashed into many
    buckets (`slot`) that keep a few ids each, so that no label is concentrated in one task. Its byte budget is
    split across up to `LOTS` groups (`lot`), and a group over budget drops its longest texts instead of truncating
    them. Only the sampled documents are shuffled.
    """
    id_hash = xxhash64("doc_id")
    n_buckets = max(1, max_documents // DOCUMENTS_PER_SLOT)
    n_groups = min(LOTS, n_buckets)
    sampled_ids = materialize(
        labels.select("doc_id", "label", pmod(id_hash, lit(n_buckets)).alias("slot"))
        .dropna()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("label", "slot").orderBy(id_hash)),
        )
        .filter(col("place") <= max_documents // n_buckets)
        .select("doc_id", "label", (col("slot") % n_groups).alias("lot"))
    )
    if sampled_ids.count() > MAX_SAMPLE_ROWS:
        raise ValueError(
            f"the sample would exceed {MAX_SAMPLE_ROWS} rows: use fewer labels or documents per label"
        )
    length_window = Window.partitionBy("label", "lot").orderBy(
        octet_length("text"), "text"
    )
    return materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("label", valid_text("text").alias("text"))
        .agg(min_by("lot", xxhash64("doc_id", "lot")).alias("lot"))
        .withColumn("bytes", F.sum(octet_length("text")).over(length_window))
        .filter(col("bytes") <= max_bytes // n_groups)
        .select("label", "text")
    )
