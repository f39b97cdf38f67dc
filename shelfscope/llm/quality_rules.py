"""Filter documents on text statistics, using two fixed rules and boosted trees fitted to labels.

Words are split on ASCII whitespace, and lines are split on line feeds.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.boosted_trees import Forest, fit_forest
from shelfscope.llm.corpus import sample_labelled_docs
from shelfscope.llm.texts import IS_WORD_BYTE, TextBatch, build_byte_mask, map_texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "words": ("n_words", "n_texts"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}

# Increasing a low-quality signal can never raise the score, even with noisy labels.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "top_word_share": -1,
}

_COUNTED_BYTES = {
    "word_chars": IS_WORD_BYTE & ~build_byte_mask(range(0x80, 0xC0)),
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_capitals": build_byte_mask(range(ord("A"), ord("Z") + 1)),
    "n_digits": build_byte_mask(b"0123456789"),
    "n_stops": build_byte_mask(b".!?"),
}


def train_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
) -> Forest:
    """Fit boosted trees to ``labels.quality`` using up to ``sample_rows`` documents.

    ``monotone_constraints`` maps a feature name to 1 if the score must be non-decreasing in that
    feature, or -1 if it must be non-increasing. With no labelled documents, every score is 0.5.
    """
    if unknown_features := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"there is no feature {', '.join(sorted(unknown_features))}")

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_features(compute_text_counts(texts))))

    sample = sample_labelled_docs(docs, labels, "quality", sample_rows)
    sample = sample.select(
        "doc_id", "label", map_texts(extract_features, "array<double>").alias("row")
    )
    sample = sample.toArrow().sort_by("doc_id")
    feature_matrix = (
        sample["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    constraint_signs = [monotone_constraints.get(name, 0) for name in FEATURES]
    return fit_forest(feature_matrix, sample["label"].to_numpy(), constraint_signs)


def judge_quality(
    docs: DataFrame, forest: Forest, least_score: float = 0.5
) -> DataFrame:
    """Add counts over the full ``text``, plus ``base_failed``, the model ``score`` and ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a trigram that occurs more than once). A text fails the base rules
    if it has fewer than 50 words or if more than half of its words are repeated. It is kept if it
    passes the base rules and scores at least ``least_score``.

    A null or empty text has no words and fails. Rows are evaluated independently, and existing
    columns with the same name as an added column are replaced.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        columns = [
            *(counts[name] for name in COUNT_COLUMNS),
            forest.predict(_compute_features(counts)),
        ]
        return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "score"])

    metrics = map_texts(
        compute_metrics,
        ", ".join([*(f"{name} bigint" for name in COUNT_COLUMNS), "score double"]),
    )
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    return docs.withColumns(
        {
            **{name: metrics[name] for name in COUNT_COLUMNS},
            "base_failed": base_failed,
            "kept": ~base_failed & (metrics["score"] >= least_score),
            "score": metrics["score"],
        }
    )


def drop_low_quality(
    docs: DataFrame, forest: Forest, least_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``judge_quality`` marks as ``kept``, with only the input columns."""
    scored = judge_quality(
        docs.select("text", F.struct("*").alias("row")), forest, least_score
    )
    return scored.filter("kept").select("row.*")


def compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Return a mapping from count name to an array with one exact value per text."""
    texts = TextBatch.from_arrow(column)
    text_bytes = np.split(texts.data, texts.offsets[1:-1])
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    n_lines, n_distinct_lines = np.array(
        [_count_lines(text.tobytes()) for text in text_bytes]
    ).T
    return {
        "n_texts": np.ones(len(texts)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        **{
            name: byte_counts[:, mask].sum(axis=1)
            for name, mask in _COUNTED_BYTES.items()
        },
        **_compute_word_counts(texts),
    }


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _compute_word_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words()
    text_indices = words.owners()
    # Unigram ids are scoped to each text, so words never match across texts and a trigram that
    # spans a text boundary never matches another.
    unigram_ids = _factorize_pairs(text_indices, words.ids)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(unigram_ids[:-2], unigram_ids[1:-1]), unigram_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram = np.zeros(len(unigram_ids), dtype=bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True

    frequencies = np.bincount(unigram_ids)
    unigram_to_text = np.zeros(len(frequencies), np.int64)
    unigram_to_text[unigram_ids] = text_indices
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, unigram_to_text, frequencies)
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(unigram_to_text, minlength=len(texts)),
        "n_top_word": top_word_counts,
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode each (first, second) pair as a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _compute_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in FEATURES.values()]
    )
