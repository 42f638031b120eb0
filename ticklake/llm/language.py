"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A text is scored by the number of bits an ideal PPM coder would need
to encode it (escape method C with exclusion, based on Moffat, 1990), without updating the statistics. The
predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ticklake.llm.columns import with_fields
from ticklake.llm.texts import (
    wrap_texts,
    lookup_sorted,
    map_text_batches,
    struct_array,
    to_utf8_bytes,
)
from ticklake.llm.training import sample_labelled_documents

UNDETERMINED = "und"
MAX_ORDER = 6

_RUN_BYTES = 1 << 21


class ContextTreeLevel(NamedTuple):
    """The nodes at one depth of a context tree. Each n-gram packs a context and the next byte into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # For the bytes seen in each context, their total count in the next shorter context. Excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[ContextTreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, ngram_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices, distinct_counts = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            lower_order_counts = np.zeros(len(level_ngrams))
            if depth:
                previous_level = self._levels[-1]
                lower_order_counts = previous_level.counts[
                    lookup_sorted(
                        previous_level.grams, _last_bytes(level_ngrams, depth)
                    )
                ]
            totals = np.bincount(context_indices, level_counts)
            excluded = np.bincount(context_indices, lower_order_counts)
            self._levels.append(
                ContextTreeLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    distinct_counts,
                    excluded,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probabilities = np.ones(len(ngrams))
        excluded_count = np.zeros(len(ngrams))
        excluded_distinct = np.zeros(len(ngrams))
        is_unmatched = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(is_unmatched)
            context_indices = lookup_sorted(
                level.contexts, _last_bytes(ngrams[rows], depth + 1) >> 8
            )
            rows = rows[context_indices >= 0]
            context_indices = context_indices[context_indices >= 0]
            ngram_indices = lookup_sorted(
                level.grams, _last_bytes(ngrams[rows], depth + 1)
            )
            escape_count = level.kinds[context_indices]
            denominator = (
                level.totals[context_indices] - excluded_count[rows] + escape_count
            )
            probabilities[rows] *= (
                np.where(ngram_indices >= 0, level.counts[ngram_indices], escape_count)
                / denominator
            )
            excluded_count[rows], excluded_distinct[rows], is_unmatched[rows] = (
                level.excluded[context_indices],
                escape_count,
                ngram_indices < 0,
            )
        probabilities[is_unmatched] /= 256 - excluded_distinct[is_unmatched]
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits for each text (rows) and language (columns). Repeated n-grams are scored once."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, ngrams_per_text in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            sort_indices = np.argsort(distinct_ngrams)
            starts = (np.cumsum(ngrams_per_text) - ngrams_per_text)[ngrams_per_text > 0]
            ngram_bits = np.empty(len(distinct_ngrams))
            for lang_index, tree in enumerate(self.trees.values()):
                ngram_bits[sort_indices] = tree.bits(distinct_ngrams[sort_indices])
                lengths[ngrams_per_text > 0, lang_index] += np.add.reduceat(
                    ngram_bits[ngram_indices], starts
                )
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `bits_per_byte` for each text."""
        is_unknown = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) | (not self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_lengths = lengths.min(axis=1)
        labels = np.array([*self.trees, UNDETERMINED], object)
        return struct_array(
            lang_pred=labels[np.where(is_unknown, -1, lengths.argmin(axis=1))],
            score=np.where(
                is_unknown, 0.0, 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
            ),
            bits_per_byte=pa.array(
                min_lengths / pc.binary_length(texts).to_numpy().clip(min=1),
                mask=is_unknown,
            ),
        )


def fit_languages(
    documents: DataFrame,
    order: int = 4,
    max_documents: int = 1_600,
    max_bytes: int = 16 << 20,
    max_ngrams: int = 2_000_000,
) -> LanguageModel:
    """Train a language classifier on `doc_id, text, lang`. Rows with a null ID, null language or no text are ignored.

    Samples at most `max_documents` and `max_bytes` per language. Only the `max_ngrams` most frequent n-grams are
    kept, which bounds the data collected to the driver and sent to tasks.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], lang))
                for ngrams, _ in _iter_ngrams(texts, order):
                    ngram_counts = pa.array(ngrams).value_counts()
                    yield pa.record_batch(
                        [pa.repeat(lang, len(ngram_counts)), *ngram_counts.flatten()],
                        ["lang", "gram", "n"],
                    )

    labels = documents.select("doc_id", col("lang").alias("label"))
    counts = (
        sample_labelled_documents(documents, labels, max_documents, max_bytes)
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "gram", "lang")
        .limit(max_ngrams)
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score` among the model's languages, and its `bits_per_byte`.

    Ties go to the first language by name. Texts that are null or have no letters get `und`, a score of 0 and null
    `bits_per_byte`, as do all texts if the model has no languages. Every row, including duplicates, is scored
    independently on its full text, so no shuffle is needed. Existing columns with these names are overwritten.
    """
    output_schema = "lang_pred string, score double, bits_per_byte double"
    return with_fields(
        documents, map_text_batches("text", model.predict, output_schema, _RUN_BYTES)
    )


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Apply `identify_language` and drop texts that have no letters, are ambiguous or match no known language.

    If the model has no languages, the thresholds cannot be applied and only texts without letters are dropped.
    """
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return identify_language(documents, model).filter(
        is_confident if model.trees else col("text").rlike(r"\pL")
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of n-grams (each byte plus the `order` bytes before it) with the n-gram count per text.

    Each text is left-padded with newlines to provide its initial context.
    """
    data, offsets = to_utf8_bytes(wrap_texts(texts, "\n" * order))
    # Sliding window of big-endian 64-bit words, one ending at each byte of the data.
    words = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    is_text = np.ones(len(data), bool)
    is_text[(offsets[:-1, None] + np.arange(order)).ravel()] = False
    for start in range(0, len(data), _RUN_BYTES):
        stop = start + _RUN_BYTES
        ngrams_per_text = offsets[1:].clip(start, stop) - (offsets[:-1] + order).clip(
            start, stop
        )
        yield _last_bytes(words[start:stop], order + 1)[
            is_text[start:stop]
        ], ngrams_per_text


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)
