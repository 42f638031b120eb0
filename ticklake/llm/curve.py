"""Hilbert curve sort keys that cluster similar documents together."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from ticklake.llm.texts import mix_bits

_BUCKET_BITS = 16


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over `dimensions` random projections, each quantized into 2 ** `bits` grid cells."""

    dimensions: int = 8
    bits: int = 7
    seed: int = 0

    def __post_init__(self):
        if min(self.dimensions, self.bits) < 1 or self.dimensions * self.bits > 63:
            raise ValueError("a key must have from 1 to 63 bits")

    def keys(self, token_ids: pa.LargeListArray) -> np.ndarray:
        """Compute each document's Hilbert index from its token IDs. Empty documents map to the centre of the grid."""
        # Projections of a unit vector are standard normal, so this approximate CDF spreads them evenly over the grid.
        quantiles = (1 + np.tanh(0.85 * self._project(token_ids))) / 2
        return hilbert_index(
            (quantiles * 2**self.bits).astype(np.int64).clip(max=2**self.bits - 1),
            self.bits,
        )

    def _project(self, token_ids: pa.LargeListArray) -> np.ndarray:
        """Project each document's unit vector (square roots of hashed token frequencies), one row per direction."""
        doc_lengths = token_ids.value_lengths().to_numpy()
        token_hashes = (
            mix_bits(token_ids.flatten().to_numpy().astype(np.uint64))
            >> 64 - _BUCKET_BITS
        ).astype(np.int64)
        doc_bucket_keys, counts = np.unique(
            np.repeat(np.arange(len(token_ids)) << _BUCKET_BITS, doc_lengths)
            | token_hashes,
            return_counts=True,
        )
        doc_indices = doc_bucket_keys >> _BUCKET_BITS
        buckets = doc_bucket_keys & 2**_BUCKET_BITS - 1
        weights = np.sqrt(counts / doc_lengths[doc_indices])
        return np.array(
            [
                np.bincount(doc_indices, weights * direction[buckets], len(token_ids))
                for direction in self._directions
            ]
        )

    @cached_property
    def _directions(self) -> np.ndarray:
        return np.random.RandomState(self.seed).standard_normal(
            (self.dimensions, 2**_BUCKET_BITS)
        )


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute each grid cell's Hilbert index from coordinates with one row per axis (based on Skilling, 2004)."""
    axes = coordinates.copy()
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index
