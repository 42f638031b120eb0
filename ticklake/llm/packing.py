"""Pack documents into training sequences along a space-filling curve, so that adjacent documents are similar.

Documents are tokenized once, range-sorted by Hilbert key, concatenated and split every `capacity` tokens.
Only the final sequence needs padding, and the result does not depend on how the input is partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    rpad,
    struct,
    substring,
    xxhash64,
)

from ticklake.folders import materialize
from ticklake.llm import texts, tokens
from ticklake.llm.curve import HilbertCurve
from ticklake.operators import ordered

ID_BYTES = 4
TOKENS_PER_SLICE = 8_000_000


def pack_along_curve(
    documents: DataFrame,
    tokenizer: tokens.Tokenizer,
    capacity: int = 2_048,
    eos_id: int = 1,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split at sequence boundaries, returning one row per piece.

    A piece has `doc_id, doc_tokens, curve_key`, its `start` in the document, its `length`, its `offset` in the
    sequence `sequence_id`, and its `ids` as little-endian unsigned 32-bit integers.

    Null or empty text yields only `eos_id`. Every row is packed, including duplicates and rows with a null id.
    Documents with the same curve key are ordered by id, and a skewed key is split across tasks. Long documents
    span as many pieces as needed. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def encode_batch(batch: pa.Array) -> pa.StructArray:
        token_ids = tokenizer.encode(batch)
        token_counts = token_ids.value_lengths().to_numpy()
        curve_keys = np.concatenate(
            [
                curve.keys(token_ids[batch_slice])
                for batch_slice in texts.iter_batch_slices(
                    token_counts * ID_BYTES, texts.RUN_BYTES
                )
            ]
        )
        ids_with_eos = np.insert(
            token_ids.flatten().to_numpy().astype("<u4", copy=False),
            np.cumsum(token_counts),
            eos_id,
        )
        byte_offsets = np.concatenate([[0], np.cumsum(token_counts + 1)]) * ID_BYTES
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(),
            len(batch),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
        )
        return texts.struct_array(
            curve_key=curve_keys,
            doc_tokens=token_counts + 1,
            ids=packed_ids.cast(pa.binary()),
        )

    encoded_col = texts.map_text_batches(
        "text",
        encode_batch,
        "curve_key long, doc_tokens long, ids binary",
        tokens.RUN_BYTES,
    )
    tokenized_df = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), inline(array(encoded_col))
    )
    materialized_df = materialize(tokenized_df, compression="zstd").withColumn(
        "corpus", lit(0)
    )
    order_cols = ["curve_key", "doc_id", "text_hash"]
    slices = ordered.RangeSlices(
        materialized_df, order_cols, ["corpus"], TOKENS_PER_SLICE, weight="doc_tokens"
    )
    doc_spans = slices.scan(end=ordered.running_sum(col("doc_tokens"))).withColumn(
        "begin", expr("end - doc_tokens")
    )
    sequence_ids = expr(f"sequence(begin div {capacity:d}, (end - 1) div {capacity:d})")
    sequence_start = col("sequence_id") * capacity
    piece_start = greatest("begin", sequence_start)
    start_in_doc = piece_start - col("begin")
    length = least("end", sequence_start + capacity) - piece_start
    return doc_spans.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        start_in_doc.alias("start"),
        length.alias("length"),
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (start_in_doc * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded `ids`, `n_tokens` before padding, and its pieces' `doc_ids` and `offsets`."""
    parts = col("parts")
    concatenated_ids = aggregate(
        parts["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_BYTES, padding).alias("ids"),
            "n_tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )
