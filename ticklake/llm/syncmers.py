"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (k consecutive code points) is a closed syncmer if its first or last s-mer has the minimum hash,
including ties. These k-mers serve as anchors. Selection depends only on the k-mer, so a passage has the same
anchors at any offset, and an edit affects only the anchors it overlaps. Anchors are at most k - s apart, so two
texts with a common substring of 2k - s - 1 code points share an anchor.

A fingerprint is a binary value: an 8-byte hash of the full text, followed by 5 bytes per anchor that hold its
offset from the previous anchor and its hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from ticklake.llm.columns import valid_text
from ticklake.llm.texts import (
    RUN_BYTES,
    SpanHasher,
    to_code_points,
    find_text_indices,
    map_text_batches,
    iter_batch_slices,
    struct_array,
)

_HEADER_BYTES = 8
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "other_start", "length"), pa.int64()))
)


@dataclass(frozen=True)
class Syncmers:
    """A fingerprinting scheme. Methods return column expressions, which avoids shuffles and column name collisions.

    Null text is fingerprinted as the empty string. A text too short to have an anchor matches only its exact
    duplicates. Long texts are not truncated. A null fingerprint yields null similarity and null spans.
    """

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k from 1 to 255 greater")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text."""
        return map_text_batches(
            text,
            lambda texts: pa.array(self._fingerprints(texts), pa.binary()),
            "binary",
        )

    def likeness(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Compute the Dice similarity of two fingerprints' anchor multisets: 0 if disjoint, 1 for identical texts."""
        return _make_pairwise_udf(_dice_similarity, "double", pa.float64())(
            fingerprint, other
        )

    def shared_spans(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the spans where two texts' anchors align, as `start, other_start, length` in code points."""
        return_type = "array<struct<start: long, other_start: long, length: long>>"
        return _make_pairwise_udf(self._shared_spans, return_type, _SPANS_TYPE)(
            fingerprint, other
        )

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Compute arrays of the texts' `fingerprints` and their similarity (`likeness`) to the first, in one pass."""
        texts_per_row = 1 + len(others)

        @arrow_udf("fingerprints array<binary>, likeness array<double>")
        def compare_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                row_bytes = (
                    pc.binary_length(batch.flatten())
                    .to_numpy()
                    .reshape(-1, texts_per_row)
                    .sum(axis=1)
                )
                for batch_slice in iter_batch_slices(row_bytes, RUN_BYTES):
                    fingerprints = self._fingerprints(batch[batch_slice].flatten())
                    rows = [
                        fingerprints[i : i + texts_per_row]
                        for i in range(0, len(fingerprints), texts_per_row)
                    ]
                    yield struct_array(
                        fingerprints=rows,
                        likeness=[
                            [_dice_similarity(row[0], x) for x in row] for row in rows
                        ],
                    )

        return compare_rows(array(*map(valid_text, (text, *others))))

    def _fingerprints(self, texts: pa.Array) -> list[bytes]:
        code_points, offsets = to_code_points(texts)
        chunks = (
            self._syncmers(code_points, offset)
            for offset in range(0, len(code_points) + 1, RUN_BYTES)
        )
        starts, hashes = map(np.concatenate, zip(*chunks, strict=True))
        within_text = starts + self.k <= offsets[1:][find_text_indices(starts, offsets)]
        starts = starts[within_text]
        anchors = np.empty(len(starts), _ANCHOR_DTYPE)
        anchors["gap"] = np.minimum(
            np.diff(starts, prepend=0),
            starts - offsets[find_text_indices(starts, offsets)],
        )
        anchors["hash"] = hashes[within_text]
        text_hashes = (
            xxhash.xxh3_64_digest(code_points[start:end])
            for start, end in pairwise(offsets)
        )
        return [
            text_hash + anchors[start:end].tobytes()
            for text_hash, (start, end) in zip(
                text_hashes, pairwise(np.searchsorted(starts, offsets)), strict=True
            )
        ]

    def _syncmers(
        self, code_points: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the closed syncmers in the `RUN_BYTES` k-mers starting at `offset`."""
        hasher = SpanHasher(code_points[offset : offset + RUN_BYTES + self.k - 1])
        last_smer = self.k - self.s
        smer_hashes = hasher.windows(self.s)
        minima = _sliding_minimum(smer_hashes, last_smer + 1)
        starts = np.flatnonzero(
            (minima == smer_hashes[: len(minima)]) | (minima == smer_hashes[last_smer:])
        )
        return offset + starts, (hasher.spans(starts, starts + self.k) >> 32).astype(
            np.uint32
        )

    def _shared_spans(
        self, fingerprint: bytes, other: bytes
    ) -> list[tuple[int, int, int]]:
        (positions, hashes), (other_positions, other_hashes) = read_anchors(
            fingerprint
        ), read_anchors(other)
        order = np.argsort(hashes, stable=True)
        other_order = np.argsort(other_hashes, stable=True)
        _, idx, other_idx = np.intersect1d(
            _numbered(hashes[order]), _numbered(other_hashes[other_order]), True, True
        )
        starts = positions[order[idx]]
        shifts = other_positions[other_order[other_idx]] - starts
        match_order = np.lexsort((starts, shifts))
        starts, shifts = starts[match_order].tolist(), shifts[match_order].tolist()
        breaks = np.flatnonzero((np.diff(shifts) != 0) | (np.diff(starts) > self.k)) + 1
        chains = pairwise([0, *breaks, len(starts)] if starts else [])
        return sorted(
            (starts[a], starts[a] + shifts[a], starts[b - 1] + self.k - starts[a])
            for a, b in chains
        )


def read_anchors(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into anchor positions (in code points) and anchor hashes."""
    anchors = np.frombuffer(fingerprint, _ANCHOR_DTYPE, offset=_HEADER_BYTES)
    return np.cumsum(anchors["gap"], dtype=np.int64), anchors["hash"]


def _dice_similarity(fingerprint: bytes, other: bytes) -> float:
    if fingerprint == other:
        return 1.0
    hash_arrays = (
        np.frombuffer(fp, _ANCHOR_DTYPE, offset=_HEADER_BYTES)["hash"]
        for fp in (fingerprint, other)
    )
    combined = np.sort(
        np.concatenate([_numbered(np.sort(hashes)) for hashes in hash_arrays])
    )
    return 2 * np.count_nonzero(combined[1:] == combined[:-1]) / max(len(combined), 1)


def _numbered(sorted_hashes: np.ndarray) -> np.ndarray:
    """Tag each sorted hash with its occurrence index, so that duplicates match one-to-one across arrays."""
    index = np.arange(len(sorted_hashes))
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return (index - np.maximum.accumulate(index * is_first)) << 32 | sorted_hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _make_pairwise_udf(func, return_type: str, arrow_type: pa.DataType):
    @arrow_udf(return_type)
    def apply_to_pairs(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
        pairs = (
            (a.as_py(), b.as_py()) for a, b in zip(fingerprints, others, strict=True)
        )
        return pa.array(
            [None if None in pair else func(*pair) for pair in pairs], arrow_type
        )

    return apply_to_pairs
