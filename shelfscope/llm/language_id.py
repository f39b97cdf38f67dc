"""Identify a text's language with a byte-level convolutional network (based on Kim, 2014).

Text is lowercased and split into fixed-length windows. Bytes are embedded, convolved with filters
of several widths, max-pooled, and passed through ReLU into a softmax layer. A document's logits are
the mean of its windows' logits, weighted by byte count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import hash_fraction
from shelfscope.llm.corpus import OVERSAMPLING_FACTOR, text_or_empty
from shelfscope.llm.texts import TextBatch, map_texts
from shelfscope.operators.skew import top_n_per_group
from shelfscope.sources.small import collect_bounded, create_local_dataframe

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000

WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_BYTE = ord(" ")

_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier, with its language labels and named weight arrays."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the language probabilities of each lowercased text, without truncating it."""
        # Windows overlap so that every byte n-gram a filter spans fits entirely within one window.
        stride = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
        lengths = np.diff(texts.offsets)
        window_counts = -(-lengths // stride)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_offsets = stride * (
            np.arange(len(text_indices))
            - (window_counts.cumsum() - window_counts)[text_indices]
        )
        starts = texts.offsets[text_indices] + window_offsets
        remaining_bytes = lengths[text_indices] - window_offsets
        window_weights = np.minimum(remaining_bytes, stride) / lengths[text_indices]

        pooled = np.zeros((len(text_indices), len(self.weights["bias"])), np.float32)
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                texts.data, starts[batch], remaining_bytes[batch]
            )
            pooled[batch] = self._convolve(windows)[1].max(axis=0)
        logits = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            logits, text_indices, self._classify(pooled)[1] * window_weights[:, None]
        )
        return _softmax(logits)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Return the batch's mean cross-entropy loss and its gradient for each weight array."""
        patches, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0)[None]
        hidden, logits = self._classify(
            np.take_along_axis(activations, max_indices, axis=0)[0]
        )
        probs = _softmax(logits)
        one_hot = np.eye(len(self.languages), dtype=bool)[labels]

        d_logits = (probs - one_hot) / len(labels)
        d_pooled = d_logits @ self.weights["output"].T * (hidden > 0)
        d_activations = np.zeros_like(activations)
        np.put_along_axis(d_activations, max_indices, d_pooled[None], axis=0)
        d_activations = d_activations.reshape(len(patches), -1)
        d_patches = (d_activations @ self.weights["filters"].T).reshape(
            -1, _EMBEDDING_DIM
        )
        patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0).ravel()
        return -np.log(probs[one_hot] + 1e-30).mean(), {
            "embedding": np.column_stack(
                [np.bincount(patch_bytes, d, 256) for d in d_patches.T]
            ),
            "filters": patches.T @ d_activations * _build_filter_mask(),
            "bias": d_pooled.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the activations, shaped (position, window, filter)."""
        patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
        patches = (
            self.weights["embedding"]
            .take(patch_bytes, axis=0)
            .reshape(-1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM)
        )
        return patches, (patches @ self.weights["filters"]).reshape(
            *patch_bytes.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["bias"], 0)
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def train_language_model(
    docs: DataFrame, sample_windows: int = 20_000, steps: int = 400, seed: int = 0
) -> ByteNetwork:
    """Train the network on documents with a non-null ``lang`` and a ``text`` containing a letter.

    Uses a stratified sample of at most ``sample_windows`` windows, with an equal quota per language.
    Each window starts at a random offset in a different row. The sample does not depend on the
    partitioning.
    """
    labelled_docs = docs.select(
        "doc_id", text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    labelled_docs = labelled_docs.dropna(subset="lang")
    lang_counts = collect_bounded(
        labelled_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    windows_per_lang = max(sample_windows // max(len(lang_counts), 1), 1)
    sample_rates = [
        (lang, OVERSAMPLING_FACTOR * windows_per_lang / num_docs)
        for lang, num_docs in lang_counts
    ]
    sample_rates = F.broadcast(
        create_local_dataframe(
            docs.sparkSession, sample_rates, "lang string, rate double"
        )
    )

    text = F.make_valid_utf8("text")
    max_start = F.greatest(F.length(text) - WINDOW_BYTES, F.lit(0))
    start = (hash_fraction(F.col("doc_id"), seed + 1) * (max_start + 1)).cast("int")
    candidate_windows = (
        labelled_docs.withColumn("lot", hash_fraction(F.col("doc_id"), seed))
        .join(sample_rates, "lang")
        .filter((F.col("lot") < F.col("rate")) & F.col("text").rlike(r"\p{L}"))
        .select(
            "lang", "lot", F.substring(text, start + 1, WINDOW_BYTES).alias("window")
        )
    )
    sample = top_n_per_group(
        candidate_windows, ["lang"], ["lot", "window"], windows_per_lang
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("position", "ascending")])
    windows = TextBatch.lower_cased(sample["window"].combine_chunks())
    return fit_network(windows, sample["lang"].to_pylist(), steps, seed)


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    network had no training data. Ties are broken by language name. All rows are kept, and existing
    ``lang_pred`` or ``score`` columns are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probs = network.probabilities(TextBatch.lower_cased(texts))
        top_langs = pa.array(network.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_langs, probs.max(axis=1)], ["lang", "score"]
        )

    result = F.struct(
        F.lit(UNDETERMINED_LANGUAGE).alias("lang"), F.lit(0.0).alias("score")
    )
    if network.languages:
        prediction = map_texts(predict, "lang string, score double")
        result = F.when(text_or_empty().rlike(r"\p{L}"), prediction).otherwise(result)
    return docs.withColumns({"lang_pred": result["lang"], "score": result["score"]})


def fit_network(
    examples: TextBatch, langs: list[str], steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on the first window of each example."""
    languages, labels = np.unique(langs, return_inverse=True)
    rng = np.random.default_rng(seed)
    mask = _build_filter_mask()
    initial_weights = {
        "embedding": rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
        "filters": rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        "bias": np.zeros(mask.shape[1]),
        "output": rng.normal(0, 0.1, (mask.shape[1], len(languages))),
        "output_bias": np.zeros(len(languages)),
    }
    weights = {
        name: array.astype(np.float32) for name, array in initial_weights.items()
    }
    network = ByteNetwork(tuple(languages.tolist()), weights)
    if len(languages) < 2:
        return network

    balanced_probs = 1 / np.bincount(labels)[labels] / len(languages)
    batches = rng.choice(len(labels), (steps, _WINDOWS_PER_BATCH), p=balanced_probs)
    lengths = np.diff(examples.offsets)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step, rows in enumerate(batches, start=1):
        # Randomly truncate about half of the windows so that the model also handles short texts.
        truncated_lengths = np.minimum(
            lengths[rows], rng.integers(_MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, len(rows))
        )
        windows = _extract_windows(
            examples.data, examples.offsets[rows], truncated_lengths
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(windows, labels[rows])[1].items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return network


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a byte matrix shaped (position, window), padded beyond each window's length."""
    positions = np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < lengths, data.take(starts + positions, mode="clip"), _PADDING_BYTE
    )


def _build_filter_mask() -> np.ndarray:
    """Return a mask for the shared filter matrix that zeroes each filter beyond its width."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
