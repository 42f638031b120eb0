"""Toxicity scoring by the likelihood ratio of two Kneser-Ney bigram models, trained on toxic and ordinary text.

Each class's bigram counts back off to its continuation counts (the number of distinct words that precede a word),
which back off to continuation counts pooled over both classes. An n-gram seen in only one class therefore has a
small but nonzero probability in the other.

The vocabulary contains only words significantly associated with toxic text. Word forms too rare to qualify
individually can qualify as a group, in which case they share their stem's symbol. All other words map to a single
out-of-vocabulary (OOV) symbol, within which both classes have the same distribution, so that their sampling noise
cancels out and does not outweigh a few insults in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, inline, log, when

from ticklake.folders import materialize
from ticklake.llm.columns import with_fields
from ticklake.llm.texts import (
    STEM_MASK,
    lookup_sorted,
    map_text_batches,
    hash_words,
    struct_array,
    sum_in_chunks,
)
from ticklake.llm.training import sample_labelled_documents

DISCOUNT = 0.75

_CLASSES = ("toxic", "ordinary")
_OTHER, _START, _FIRST_WORD = range(3)


class Counts(NamedTuple):
    """Each event's total count and number of types (distinct words or bigrams). The discount applies per type."""

    totals: np.ndarray
    kinds: np.ndarray

    def smoothed(self, backoff: np.ndarray) -> np.ndarray:
        """Return probabilities after subtracting `DISCOUNT` per type and redistributing that mass by `backoff`."""
        return (
            self.totals - DISCOUNT * self.kinds + DISCOUNT * self.kinds.sum() * backoff
        ) / self.totals.sum()


class KneserNey:
    """An interpolated bigram model for one class. Symbol pairs are encoded as `previous * n_symbols + symbol`."""

    def __init__(self, pairs: np.ndarray, counts: Counts, backoff: np.ndarray):
        self._pairs, self._lower = pairs, backoff
        self._discounted = np.append(counts.totals - DISCOUNT * counts.kinds, 0)
        self._contexts = Counts(
            *(
                np.bincount(pairs // len(backoff), values, len(backoff))
                for values in counts
            )
        )

    def chances(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each symbol given the previous one."""
        discounted = self._discounted[
            lookup_sorted(self._pairs, previous * len(self._lower) + symbols)
        ]
        totals = self._contexts.totals[previous]
        backoff = self._lower[symbols]
        smoothed = discounted + DISCOUNT * self._contexts.kinds[previous] * backoff
        return np.where(totals > 0, smoothed / totals.clip(min=1), backoff)


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and ordinary language models, with their shared vocabulary of sorted word and stem hashes."""

    vocabulary: np.ndarray
    toxic: KneserNey
    ordinary: KneserNey

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxic and ordinary log-likelihood per word, or 0 if it has no words."""
        toxic_ll, ordinary_ll, n_words = sum_in_chunks(self._sums, texts).T
        return toxic_ll / n_words.clip(min=1), ordinary_ll / n_words.clip(min=1)

    def _sums(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total toxic log-likelihood, total ordinary log-likelihood and word count."""
        hashes, text_indices = hash_words(texts)
        symbols = _lookup_symbols(hashes, self.vocabulary)
        previous = np.where(
            np.diff(text_indices, prepend=-1) > 0, _START, np.roll(symbols, 1)
        )
        log_probs = (
            np.log(model.chances(previous, symbols))
            for model in (self.toxic, self.ordinary)
        )
        return np.column_stack(
            [
                np.bincount(text_indices, weights, len(texts))
                for weights in (*log_probs, None)
            ]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    min_lift: float = 4.0,
    min_evidence: float = 10.0,
    max_documents: int = 6_400,
    max_bytes: int = 64 << 20,
    max_words: int = 100_000,
    max_pairs: int = 1_000_000,
) -> ToxicityModel:
    """Train on the documents that `labels` (`doc_id, label`) marks 1 (toxic) or 0. Other labels are ignored.

    Samples at most `max_documents` and `max_bytes` per class. A word enters the vocabulary if its relative
    continuation count is at least `min_lift` times as high in toxic text, with a G statistic of at least
    `min_evidence`. Stems are tested the same way on the pooled counts of their remaining words. Duplicates and
    repetition do not increase these counts. `max_words` and `max_pairs` cap the size of the model, which is
    collected to the driver and sent to the tasks. If either class has no examples, the model always predicts
    non-toxic.
    """
    sample = sample_labelled_documents(
        documents, labels.filter(col("label").isin(0, 1)), max_documents, max_bytes
    )
    bigrams = materialize(_bigram_counts(sample))
    continuation_aggs = (count_if(col(name) > 0).alias(name) for name in _CLASSES)
    continuations = materialize(
        bigrams.groupBy("word").agg(*continuation_aggs, F.count("*").alias("shared"))
    )
    totals = continuations.agg(*_count_aggregates(*_CLASSES, "shared")).first()
    if not all(totals):
        empty_model = KneserNey(
            np.zeros(1, int), Counts(np.zeros(1), np.zeros(1)), np.array([1.0, 0.0])
        )
        return ToxicityModel(np.zeros(0, np.int64), empty_model, empty_model)
    toxic_terms = _select_toxic_terms(
        continuations, totals["toxic"], totals["ordinary"], min_lift, min_evidence
    )
    term_counts = toxic_terms.limit(max_words).toArrow().sort_by("word")
    vocabulary = term_counts["word"].to_numpy()
    pair_counts = (
        _count_symbol_pairs(bigrams, vocabulary)
        .limit(max_pairs)
        .toArrow()
        .sort_by("pair")
    )

    def get_continuation_counts(name: str) -> Counts:
        parts = (
            (term_counts[column].to_numpy(), totals[column])
            for column in (name, f"{name}_kinds")
        )
        return Counts(
            *(
                np.concatenate([[total - in_vocab.sum(), 0], in_vocab])
                for in_vocab, total in parts
            )
        )

    def build_model(name: str) -> KneserNey:
        counts = Counts(
            pair_counts[name].to_numpy(), pair_counts[f"{name}_kinds"].to_numpy()
        )
        return KneserNey(
            pair_counts["pair"].to_numpy(),
            counts,
            get_continuation_counts(name).smoothed(pooled_probs),
        )

    pooled_counts = get_continuation_counts("shared").totals
    # Add a pseudocount so that unseen words have nonzero probability even if every seen word is in the vocabulary.
    pooled_counts[_OTHER] += 1
    pooled_probs = pooled_counts / pooled_counts.sum()
    return ToxicityModel(vocabulary, *map(build_model, _CLASSES))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, margin: float = 0.01
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= 0.5`) and both per-word log-likelihoods.

    The score is 0.5 when the toxic log-likelihood is higher by `margin` nats per word, so a tie (such as for a
    null text or one with no words) is non-toxic. Each row, including duplicates, is scored independently on its
    full text, so no shuffle is needed. Existing columns with these names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        toxic_ll, ordinary_ll = model.log_likelihoods(texts)
        score = (1 + np.tanh(((toxic_ll - ordinary_ll) / margin - 1) / 2)) / 2
        return struct_array(
            score=score,
            predicted=(score >= 0.5).astype(np.int32),
            toxic_ll=toxic_ll,
            ordinary_ll=ordinary_ll,
        )

    schema = "score double, predicted int, toxic_ll double, ordinary_ll double"
    return with_fields(documents, map_text_batches("text", score_batch, schema))


def _bigram_counts(sample: DataFrame) -> DataFrame:
    """Count hashed `previous, word` bigrams per class. `previous` is null for the first word of a text."""

    def extract_bigrams(texts: pa.Array) -> pa.ListArray:
        hashes, text_indices = hash_words(texts)
        previous = pa.array(
            np.roll(hashes, 1), mask=np.diff(text_indices, prepend=-1) > 0
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, struct_array(previous=previous, word=hashes)
        )

    return (
        sample.select(
            "label",
            inline(
                map_text_batches(
                    "text", extract_bigrams, "array<struct<previous: long, word: long>>"
                )
            ),
        )
        .groupBy("previous", "word")
        .agg(
            count_if(col("label") == 1).alias("toxic"),
            count_if(col("label") == 0).alias("ordinary"),
        )
    )


def _count_aggregates(*names: str) -> Iterator[Column]:
    for name in names:
        yield F.sum(name).alias(name)
        yield count_if(col(name) > 0).alias(f"{name}_kinds")


def _select_toxic_terms(
    words: DataFrame,
    n_toxic: int,
    n_ordinary: int,
    min_lift: float,
    min_evidence: float,
) -> DataFrame:
    """Select the words, and stems of the remaining words, associated with toxic text, by descending G statistic."""
    toxic = col("toxic")
    ordinary = col("ordinary")
    pooled_rate = (toxic + ordinary) / (n_toxic + n_ordinary)
    g_statistic = sum(
        when(count > 0, 2 * count * log(count / total / pooled_rate)).otherwise(0)
        for count, total in ((toxic, n_toxic), (ordinary, n_ordinary))
    )
    is_toxic_term = (toxic / n_toxic >= min_lift * ordinary / n_ordinary) & (
        g_statistic >= min_evidence
    )
    word = col("word")
    return (
        words.groupBy(
            when(is_toxic_term, word)
            .otherwise(word.bitwiseAND(STEM_MASK))
            .alias("word")
        )
        .agg(*_count_aggregates(*_CLASSES, "shared"))
        .filter(is_toxic_term)
        .orderBy(g_statistic.desc(), "word")
    )


def _lookup_symbols(word_hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map each word hash to its symbol, falling back to its stem's symbol and then to the OOV symbol."""
    word_indices = lookup_sorted(vocabulary, word_hashes)
    indices = np.where(
        word_indices >= 0,
        word_indices,
        lookup_sorted(vocabulary, word_hashes & STEM_MASK),
    )
    return np.where(indices >= 0, indices + _FIRST_WORD, _OTHER)


def _count_symbol_pairs(bigrams: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Aggregate bigram counts by symbol `pair`, in descending order of frequency."""

    @arrow_udf("long")
    def encode_pairs(previous: pa.Array, words: pa.Array) -> pa.Array:
        contexts = np.where(
            previous.is_null(),
            _START,
            _lookup_symbols(previous.fill_null(0).to_numpy(), vocabulary),
        )
        return pa.array(
            contexts * (_FIRST_WORD + len(vocabulary))
            + _lookup_symbols(words.to_numpy(), vocabulary)
        )

    return (
        bigrams.groupBy(encode_pairs("previous", "word").alias("pair"))
        .agg(*_count_aggregates(*_CLASSES))
        .orderBy((col("toxic") + col("ordinary")).desc(), "pair")
    )
