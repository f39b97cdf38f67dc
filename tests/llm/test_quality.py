"""Tests for text statistics, gradient-boosted trees and the n-gram quality classifier."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm.boosted_trees import fit_forest, sigmoid
from shelfscope.llm.jobs import quality_scores, quality_verdicts
from shelfscope.llm.jobs_sql import BASE_QUALITY_COUNTS
from shelfscope.llm.quality_classifier import (
    FtrlOptimizer,
    NgramHasher,
    score_quality,
    train_quality_classifier,
)
from shelfscope.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    judge_quality,
    compute_text_counts,
    train_quality_trees,
)
from shelfscope.sources.small import create_local_dataframe
from tests.llm.made_up import (
    make_documents_df,
    make_corrupted_text,
    make_prose,
    read_rows,
    with_dummy_columns,
    write_corpus,
)
from tests.llm.oracle import assert_matches_sql

TRAINING_TEXTS = [
    make_corrupted_text(n) if n % 4 == 0 else make_prose(n) for n in range(200)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(200)]
EDGE_CASE_LABELS = [(None, 1), (1, None), (2, 1), (3, 7), (999, 0)]


def make_labels_df(spark, rows):
    return with_dummy_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, quality int"),
        "text",
        "label",
    )


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + shift
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for shift in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def read_held_out_labels(data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    return {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }


def test_text_counts_match_reference_implementation():
    rng, fragments = random.Random(0), [
        *"\n\n\t\r\x0b\x1c\xa0é#<😀",
        "a ",
        "a ",
        "b ",
        " a\n",
    ]
    for size in (1, 2, 3000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(min(size, 30))))
            for _ in range(size)
        ]
        counts = compute_text_counts(pa.array(texts))
        assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
            map(plain_counts, texts)
        )


def test_trees_are_monotonic_only_in_constrained_features():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = np.sin(12 * features).sum(axis=1) + 4 * (features[:, 0] - features[:, 1])
    labels = (rng.random(3000) < sigmoid(2 * signal)).astype(int)
    forest = fit_forest(features, labels, [1, -1, 0], depth=4)

    def compute_deltas(feature_index):
        sweeps = [
            np.where(np.arange(3) == feature_index, x, features[:200])
            for x in np.linspace(0, 1, 80)
        ]
        return np.diff([forest.predict(sweep) for sweep in sweeps], axis=0)

    assert compute_deltas(0).min() >= -1e-12 and compute_deltas(1).max() <= 1e-12
    assert compute_deltas(2).min() < -0.05 and compute_deltas(2).max() > 0.05
    assert ((forest.predict(features) > 0.5) == labels).mean() > 0.8


def test_vectorized_prediction_matches_tree_traversal():
    features = np.random.default_rng(1).integers(0, 5, (300, 2)).astype(float)
    forest = fit_forest(
        features, (features[:, 0] > features[:, 1]).astype(int), [0, 0], trees=10
    )

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    margins = [
        forest.base + sum(get_leaf_value(row, root) for root in forest.roots)
        for row in features
    ]
    assert forest.predict(features) == pytest.approx(sigmoid(np.array(margins)))


def test_rules_and_trees_handle_edge_cases(spark):
    labels = make_labels_df(spark, LABELS + EDGE_CASE_LABELS)
    forest = train_quality_trees(make_documents_df(spark, TRAINING_TEXTS), labels)
    expected = {
        None: (True, False),
        "": (True, False),
        make_prose(300, 49): (True, False),
        make_prose(300, 50): (False, True),
        make_prose(301, 30) * 3: (True, False),
        make_corrupted_text(302): (False, False),
        make_prose(303, 250_000): (False, True),
    }
    docs = make_documents_df(
        spark, [*expected, (None, make_prose(300, 50)), (3, make_prose(300, 50))]
    )
    docs = with_dummy_columns(docs, "kept", "n_words", "row")
    results = judge_quality(docs, forest).collect()
    assert len(results) == 9
    assert {row.text: (row.base_failed, row.kept) for row in results} == expected
    filtered_df = drop_low_quality(docs, forest)
    assert (
        filtered_df.columns == docs.columns
        and [row.kept for row in filtered_df.collect()] == ["kept"] * 4
    )


def test_only_base_rules_apply_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [make_corrupted_text(1), "short"])
    forest = train_quality_trees(empty_df, make_labels_df(spark, []))
    assert [row.doc_id for row in drop_low_quality(docs, forest).collect()] == [0]
    classifier = train_quality_classifier(empty_df, make_labels_df(spark, []))
    assert [row.score for row in score_quality(docs, classifier).collect()] == [
        0.5,
        0.5,
    ]
    assert (
        judge_quality(empty_df, forest).isEmpty()
        and score_quality(empty_df, classifier).isEmpty()
    )


def test_sample_data_matches_reference_sql_and_held_out_labels(spark, sample_dir):
    results_df = quality_verdicts(spark, sample_dir)
    true_labels = read_held_out_labels(sample_dir)
    assert_matches_sql(results_df, sample_dir, BASE_QUALITY_COUNTS)
    rows = [
        row
        for row in results_df.collect()
        if row.doc_id in true_labels and not row.base_failed
    ]
    assert np.mean([row.kept == true_labels[row.doc_id] for row in rows]) > 0.95


def test_single_ftrl_update_matches_manual_calculation():
    # The prediction starts at 1/2, so the gradients are -1/4 for the buckets and -1/2 for the bias.
    examples = [(np.arange(4), np.full(4, 0.5))]
    weights = FtrlOptimizer(alpha=2, beta=1, l1=0.05, l2=0.1, epochs=1).fit(
        examples, np.ones(1), 5
    )
    assert weights == pytest.approx([0.2 / 0.725] * 4 + [0, 0.45 / 0.85])
    assert not FtrlOptimizer(l1=0.5, epochs=1).fit(examples, np.ones(1), 5).any()


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["a b", "", "b a", "a", "a!! a!! a"]
    batched = NgramHasher().features(pa.array(texts)).to_pylist()
    assert batched == [
        NgramHasher().features(pa.array([text]))[0].as_py() for text in texts
    ]
    assert list(map(len, batched)) == [3, 0, 3, 1, 4] and batched[0] != batched[2]
    assert sum(entry["value"] ** 2 for entry in batched[4]) == pytest.approx(1)


def test_classifier_handles_edge_cases(spark):
    labels = make_labels_df(spark, LABELS + EDGE_CASE_LABELS)
    classifier = train_quality_classifier(
        make_documents_df(spark, [*TRAINING_TEXTS, (999, None)]), labels
    )
    texts = [
        None,
        "",
        make_prose(300),
        make_corrupted_text(301),
        make_prose(302, 250_000),
        (None, make_corrupted_text(301)),
    ]
    scored = score_quality(
        with_dummy_columns(make_documents_df(spark, texts), "score"), classifier
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert scores[0] == scores[1] == pytest.approx(sigmoid(classifier.bias))
    assert scores[2] > 0.8 and scores[None] == scores[3] < 0.2 and 0 <= scores[4] <= 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, label in LABELS
    ]
    first, second = (
        quality_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("t"), enumerate(TRAINING_TEXTS), labels
            ),
        )
        for labels in (LABELS, flipped_labels)
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_classifier_held_out_accuracy(spark, sample_dir):
    true_labels = read_held_out_labels(sample_dir)
    rows = [
        row
        for row in quality_scores(spark, sample_dir).collect()
        if row.doc_id in true_labels
    ]
    assert all(row.held_out and row.predicted == (row.score >= 0.3) for row in rows)
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) > 0.93
