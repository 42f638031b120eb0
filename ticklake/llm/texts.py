"""Handing texts to NumPy inside tasks, a bounded number of bytes at a time, and hashing parts of them."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ticklake.llm.columns import valid_text

RUN_BYTES = 1 << 18
# A word's stem is its first few characters, which suits any language that inflects by endings.
STEM_CHARS = 5
# The bits of a word's hash that depend on its stem alone.
STEM_MASK = -1 << 24

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

# Punctuation and symbols beyond ASCII: Latin-1, general punctuation up to arrows, CJK punctuation and emoji.
_WIDE_PUNCTUATION = "[\x80-\xbf\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
_WORD_AFTER_SPACE = re.compile(rf"(?<= )(?!{_WIDE_PUNCTUATION})[^\W_][^\x00-\x20]*")
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# The length of a character in UTF-8, by its first byte.
_CHAR_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")


class Words(NamedTuple):
    """The words of some texts, in order: the hash of each, and the index of its text."""

    hashes: np.ndarray
    owners: np.ndarray


def map_text_batches(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    run_bytes=RUN_BYTES,
) -> Column:
    """A column that `compute` makes from runs of texts without nulls.

    A task's working memory follows `run_bytes` or its longest text, not the size of its partition.
    """

    @arrow_udf(returns)
    def apply_to_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for run in iter_batch_slices(pc.binary_length(batch).to_numpy(), run_bytes):
                yield compute(batch[run])

    return apply_to_runs(valid_text(text))


def sum_in_chunks(
    sums: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """`sums(texts)`, a row for each text of a run, with a long text taken a bounded part at a time.

    Adjoining parts share a word, whose own sums are taken off again. That is exact for any sum over the words
    of a text, their n-grams and their pairs. A stretch without a space is not split.
    """
    if len(texts) != 1:
        return sums(texts)
    text, start, total = texts[0].as_py(), 0, 0
    while shared := _WORD_AFTER_SPACE.search(text, start + RUN_BYTES):
        part, word = sums(pa.array([text[start : shared.end()], shared[0]]))
        start, total = shared.start(), total + part - word
    return total + sums(pa.array([text[start:]]))


def struct_array(**fields) -> pa.StructArray:
    """An Arrow struct from equally long arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to `limit` at most. A larger item stands alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text among them."""
    wide = texts.cast(pa.large_binary())
    bounds = np.frombuffer(wide.buffers()[1], np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(wide.buffers()[2], np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and the bounds of each text among them."""
    points = np.frombuffer(
        str(to_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())])


def wrap_texts(texts: pa.Array, before: str, after: str = "") -> pa.Array:
    """Every text between two fixed strings."""
    return pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    mixed = (values ^ (values >> 32)) * np.uint64(_BASE)
    return mixed ^ (mixed >> 29)


class SpanHasher:
    """Polynomial 64-bit hashes of spans of a sequence, each in constant time and independent of its place."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[1:], out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(
            pow(_INVERSE_BASE, len(values) + 2, 2**64)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span from a start up to, but without, its end."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix_bits(sums + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """A 32-bit hash of every span of a width, in order."""
        return (
            (self._sums[width:] - self._sums[:-width]) * self._inverses[:-width] >> 32
        ).astype(np.uint32)


def find_true_runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the unbroken stretches of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_words(texts: pa.Array) -> Words:
    """The runs of letters and digits of every text, in lower case. No hash equals its own `STEM_BITS`."""
    data, bounds = to_utf8_bytes(
        wrap_texts(
            pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "),
            " ",
        )
    )
    starts, ends = find_true_runs(_IS_WORD_BYTE.take(data))
    hasher, stem_ends = SpanHasher(data), starts
    for _ in range(STEM_CHARS):
        stem_ends = np.minimum(
            stem_ends + _CHAR_BYTES.take(data.take(stem_ends, mode="clip")), ends
        )
    stems, wholes = (
        hasher.spans(starts, stops).view(np.int64) for stops in (stem_ends, ends)
    )
    return Words(
        stems & STEM_MASK | wholes & ~STEM_MASK | 1, find_text_indices(starts, bounds)
    )


def find_text_indices(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The index of the text in which each of some ascending places lies."""
    return np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(places, bounds))
    )


def lookup_sorted(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The index of each key among the sorted `known` ones, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    places = np.searchsorted(known, keys).clip(max=len(known) - 1)
    return np.where(known[places] == keys, places, -1)
