"""Score document quality with logistic regression on hashed word n-grams.

Words are case-sensitive runs of letters and digits, or runs of punctuation. A word equal to the
previous one is replaced with a repeat marker, so repetition is detected regardless of the word.
Each feature is the square root of a bucket's relative n-gram frequency, which gives every vector
unit L2 norm. Weights are trained with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty keeps
most of them at 0.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.boosted_trees import sigmoid
from shelfscope.llm.corpus import sample_labelled_docs
from shelfscope.llm.texts import (
    IS_WORD_BYTE,
    TextBatch,
    build_byte_mask,
    map_texts,
    ngram_hashes,
    is_run_start,
)

SparseVector = tuple[np.ndarray, np.ndarray]

_REPEAT_MARKER = np.uint64(1)
_BYTE_CLASSES = IS_WORD_BYTE.astype(np.uint8) + build_byte_mask(
    string.punctuation.encode()
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``longest`` words into ``2 ** bits`` buckets."""

    longest: int = 2
    bits: int = 20

    def features(self, column: pa.Array) -> pa.ListArray:
        """Return a sparse vector per text: ``bucket`` and ``value`` structs, sorted by bucket."""
        words = TextBatch.from_arrow(column).words(_BYTE_CLASSES)
        text_indices, feature_keys = words.owners(), []
        hashes = np.where(
            is_run_start(words.ids) | is_run_start(text_indices),
            words.hashes(),
            _REPEAT_MARKER,
        )
        for n in range(1, self.longest + 1):
            buckets = (ngram_hashes(hashes, n) >> np.uint64(64 - self.bits)).astype(
                np.int64
            )
            start_text_idx = text_indices[: len(buckets)]
            end_text_idx = text_indices[n - 1 :]
            feature_keys.append(
                (start_text_idx << self.bits | buckets)[start_text_idx == end_text_idx]
            )
        feature_keys, counts = np.unique(
            np.concatenate(feature_keys), return_counts=True
        )
        text_indices, buckets = np.divmod(feature_keys, 2**self.bits)
        values = np.sqrt(
            counts / np.bincount(text_indices, counts)[text_indices], dtype=np.float32
        )
        columns = [buckets.astype(np.int32), values]
        entries = pa.StructArray.from_arrays(columns, ["bucket", "value"])
        return pa.ListArray.from_arrays(
            text_indices.searchsorted(np.arange(len(column) + 1)), entries
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer for logistic regression.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 3.0
    beta: float = 0.02
    l1: float = 0.1
    l2: float = 0.001
    epochs: int = 3
    seed: int = 0

    def fit(
        self, examples: Sequence[SparseVector], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Train the model and return ``num_features`` weights followed by the bias."""
        linear_accum = np.zeros(num_features + 1)
        squared_accum = np.zeros(num_features + 1)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for idx in rng.permutation(len(labels)):
                indices, values = map(np.append, examples[idx], (num_features, 1.0))
                z = linear_accum[indices]
                n = squared_accum[indices]
                weights = self._leader(z, n)
                gradient = (sigmoid(weights @ values) - labels[idx]) * values
                new_n = n + gradient**2
                linear_accum[indices] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_accum[indices] = new_n
        return self._leader(linear_accum, squared_accum)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the closed-form weights that minimize the regularized FTRL objective so far."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityClassifier:
    """Sparse logistic regression model: the non-zero weights, their buckets and the bias."""

    hasher: NgramHasher
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, column: pa.Array) -> pa.Array:
        """Return each text's probability of label 1, using a sparse dot product."""
        dense_weights = np.zeros(2**self.hasher.bits, np.float32)
        dense_weights[self.buckets] = self.weights
        vectors = self.hasher.features(column)
        buckets, values = _to_sparse_vector(vectors.values)
        text_indices = vectors.value_parent_indices().to_numpy()
        dot_products = np.bincount(
            text_indices, dense_weights[buckets] * values, minlength=len(column)
        )
        return pa.array(sigmoid(self.bias + dot_products))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5_000,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityClassifier:
    """Fit the classifier to ``labels.quality`` using the full text of up to ``sample_rows`` docs.

    Texts are hashed on the executors, so only their features are collected to the driver. With no
    labelled documents, every score is 0.5.
    """
    vector = map_texts(
        hasher.features, "array<struct<bucket: int, value: float>>"
    ).alias("vector")
    sample = sample_labelled_docs(docs, labels, "quality", sample_rows)
    sample = sample.select("doc_id", "label", vector).toArrow()
    examples = [_to_sparse_vector(row.values) for row in sample["vector"]]
    sort_order = np.argsort(sample["doc_id"].to_numpy())
    sorted_labels = sample["label"].to_numpy()[sort_order]
    weights = optimizer.fit(
        [examples[idx] for idx in sort_order], sorted_labels, 2**hasher.bits
    )
    nonzero_buckets = np.flatnonzero(weights[:-1]).astype(np.int32)
    return QualityClassifier(
        hasher,
        nonzero_buckets,
        weights[nonzero_buckets].astype(np.float32),
        float(weights[-1]),
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` has label 1.

    A null or empty text is scored from the bias alone. Rows are scored independently, and an
    existing ``score`` column is replaced.
    """
    return docs.withColumn("score", map_texts(classifier.predict, "double"))


def _to_sparse_vector(entries: pa.StructArray) -> SparseVector:
    return entries.field("bucket").to_numpy(), entries.field("value").to_numpy()
