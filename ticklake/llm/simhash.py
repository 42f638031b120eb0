"""Near-duplicate removal with SimHash (Charikar, 2002), using a covering code to generate candidate pairs."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, to_json, xxhash64

from ticklake.folders import materialize
from ticklake.llm.components import connected_components
from ticklake.llm.covering import HammingCode, select_cheapest_code, find_close_pairs
from ticklake.llm.salting import join_salted
from ticklake.llm.texts import map_text_batches

SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A-Z are lowercased, and every occurrence of a shingle counts.
    Text with fewer than `shingle_words` words forms a single shingle. Null or blank text yields 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _fingerprint(text_bytes, shingle_words)
            for text_bytes in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

    return map_text_batches(text, fingerprint_batch, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode | None = None,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` per row, labelling each connected component by its smallest id.

    Fingerprints within Hamming distance `max_distance` are connected. Rows with a null id still connect other
    rows; `component_id` is null only if every id in the group is null. Fingerprints are deduplicated before the
    pair search, so a large group of exact duplicates costs no more than one document. Null and blank texts are
    duplicates of each other. Other columns are ignored, and empty input returns no rows. Every `code` finds the
    same pairs; the cheapest is used by default.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return _with_group_min_key(
        fingerprints.withColumn("key", col("doc_id")), max_distance, code
    ).select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode | None = None,
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`: the one with the smallest id.

    Null ids sort last. Ties on id are broken by hashes of the text and of the other columns.
    """
    key = struct(
        col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = documents.select(
        key.alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    canonical_keys = (
        _with_group_min_key(fingerprints, max_distance, code)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    # Match the materialized keys' exact type so the join needs no cast and reuses the window's shuffle of the texts.
    return (
        documents.select(
            key.cast(canonical_keys.schema["key"].dataType).alias("key"),
            struct("*").alias("row"),
        )
        .withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter("copy = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _with_group_min_key(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None
) -> DataFrame:
    """Add `first`, the smallest `key` in the near-duplicate group of each row's `fingerprint`.

    Salted joins handle the skew from large groups of both exact and near duplicates.
    """
    materialized_df = materialize(fingerprints)
    distinct_fingerprints = materialize(
        materialized_df.groupBy("fingerprint").agg(F.min("key").alias("own_first"))
    )
    edges = find_close_pairs(
        distinct_fingerprints,
        max_distance,
        code or select_cheapest_code(distinct_fingerprints.count(), max_distance),
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    fingerprints_with_root = materialize(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_key_by_root = fingerprints_with_root.groupBy("root").agg(
        F.min("own_first").alias("first")
    )
    min_key_by_fingerprint = join_salted(
        fingerprints_with_root, min_key_by_root, "root", spread_by="fingerprint"
    ).select("fingerprint", "first")
    return join_salted(
        materialized_df, min_key_by_fingerprint, "fingerprint", spread_by="key"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
