"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is represented
by the mean of its embeddings, which a softmax layer maps to class probabilities.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticklake.llm.columns import with_fields
from ticklake.llm.texts import (
    SpanHasher,
    to_code_points,
    wrap_texts,
    map_text_batches,
    find_true_runs,
    struct_array,
    sum_in_chunks,
)
from ticklake.llm.training import sample_labelled_documents

CHAR_NGRAM_SIZES = (3, 4)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained classifier. The model is linear up to the softmax, so only two logits are stored per hash bucket."""

    logits: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        sums = sum_in_chunks(self._sums, texts)
        return _softmax(sums[:, :2] / sums[:, 2:])[:, 1]

    def _sums(self, texts: pa.Array) -> np.ndarray:
        """Return the two summed logits and the feature count for each text."""
        logit_sums = np.zeros((len(texts), 2))
        feature_counts = np.zeros(len(texts))
        for buckets, offsets in _extract_features(texts, len(self.logits)):
            sizes = np.diff(offsets)
            logit_sums[sizes > 0] += np.add.reduceat(
                self.logits.take(buckets, axis=0), offsets[:-1][sizes > 0], dtype=float
            )
            feature_counts += sizes
        return np.column_stack([logit_sums, feature_counts])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    n_buckets: int = 1 << 18,
    embedding_dim: int = 16,
    steps: int = 20_000,
    learning_rate: float = 2.0,
    seed: int = 0,
    max_documents: int = 1_600,
    max_bytes: int = 6 << 20,
) -> SubwordClassifier:
    """Train on the documents labelled 1 (good) or 0 in `labels` (`doc_id, label`); other labels are ignored.

    At most `max_documents` and `max_bytes` per class are sampled and collected to the driver. Stochastic gradient
    descent then runs `steps` single-document updates, alternating between classes, while the learning rate decays
    linearly to 0. With no training examples, every text scores 0.5.
    """
    sampled_df = sample_labelled_documents(
        documents, labels.filter(col("label").isin(0, 1)), max_documents, max_bytes
    )
    bags_by_label: dict[int, list] = {}
    for batch in (
        sampled_df.toArrow()
        .sort_by([("label", "ascending"), ("text", "ascending")])
        .to_batches(64)
    ):
        for label, bag in zip(
            batch["label"].to_pylist(),
            _build_feature_bags(batch["text"], n_buckets),
            strict=True,
        ):
            bags_by_label.setdefault(int(label), []).append(bag)

    rng = np.random.default_rng(seed)
    class_labels = list(bags_by_label)
    embeddings = (
        rng.random((n_buckets, embedding_dim), np.float32) - 0.5
    ) / embedding_dim
    output_weights = np.zeros((embedding_dim, 2), np.float32)
    for step in range(steps if bags_by_label else 0):
        label = class_labels[step % len(class_labels)]
        buckets, frequencies = bags_by_label[label][
            rng.integers(len(bags_by_label[label]))
        ]
        feature_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ feature_embeddings
        gradient = _softmax(doc_embedding @ output_weights)
        gradient[label] -= 1
        gradient *= learning_rate * (1 - step / steps)
        embeddings[buckets] = feature_embeddings - np.outer(
            frequencies, output_weights @ gradient
        )
        output_weights -= np.outer(doc_embedding, gradient)
    return SubwordClassifier(embeddings @ output_weights)


def score_quality(documents: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 when the score is at least 0.5.

    Null or empty text is scored from the constant feature alone. Each row, including duplicates, is scored
    independently and in full, so there is no shuffle. Existing output columns are overwritten.
    """

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        scores = classifier.scores(texts)
        return struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return with_fields(
        documents,
        map_text_batches("text", predict_batch, "score double, predicted int"),
    )


def _extract_features(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each feature type, a flat array of hash buckets for all texts and each text's offsets into it."""
    code_points, text_offsets = to_code_points(wrap_texts(texts, " ", " "))
    hasher = SpanHasher(code_points)
    is_word_char = code_points > ord(" ")
    word_starts, word_ends = find_true_runs(is_word_char)
    word_hashes = (hasher.spans(word_starts, word_ends) >> 32).astype(np.uint32)
    word_offsets = np.searchsorted(word_starts, text_offsets)
    has_previous_word = np.ones(len(word_hashes) + 1, bool)
    has_previous_word[word_offsets] = False
    bigram_ends = np.flatnonzero(has_previous_word)
    feature_groups = [
        # Constant feature: it occurs once per text, so its relative frequency encodes the text's length.
        (np.zeros(len(texts), np.uint32), np.arange(len(texts) + 1)),
        (word_hashes, word_offsets),
        # A bigram's hash is the difference of its word hashes, so all doubled words share one embedding.
        (
            word_hashes[bigram_ends] - word_hashes[bigram_ends - 1],
            np.searchsorted(bigram_ends, word_offsets),
        ),
    ]
    for ngram_size in CHAR_NGRAM_SIZES:
        hashes = hasher.windows(ngram_size)
        # An n-gram may start or end with the space next to its word, but cannot have interior spaces.
        is_within_word = np.logical_and.reduce(
            [
                is_word_char[shift : shift + len(hashes)]
                for shift in range(1, ngram_size - 1)
            ]
        )
        ngram_starts = np.flatnonzero(is_within_word)
        feature_groups.append(
            (hashes[ngram_starts], np.searchsorted(ngram_starts, text_offsets))
        )
    return [
        ((hashes + group_index) % n_buckets, offsets)
        for group_index, (hashes, offsets) in enumerate(feature_groups)
    ]


def _build_feature_bags(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their relative frequencies."""
    buckets_by_type = (
        [buckets[start:end] for start, end in pairwise(offsets)]
        for buckets, offsets in _extract_features(texts, n_buckets)
    )
    bucket_counts = (
        np.unique(np.concatenate(text_buckets), return_counts=True)
        for text_buckets in zip(*buckets_by_type, strict=True)
    )
    return [
        (buckets, (counts / counts.sum()).astype(np.float32))
        for buckets, counts in bucket_counts
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
