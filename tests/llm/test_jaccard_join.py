"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm.bucket_comparison import BucketComparison
from shelfscope.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfscope.llm.jobs import near_duplicate_classes
from shelfscope.llm.overlaps import OverlapIndex
from tests.llm.made_up import (
    make_documents_df,
    replace_words,
    make_prose,
    read_rows,
    with_dummy_columns,
    words,
)
from tests.llm.oracle import find_connected_components


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return set(zip(*(tokens[shift:] for shift in range(min(5, len(tokens))))))


def brute_force_jaccard_join(texts: dict) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if not left.isdisjoint(right) and len(left & right) / len(left | right) >= 0.8
    ]
    cluster_ids = find_connected_components(edges)
    endpoints = [node for edge in edges for node in edge]
    return sorted(
        (doc_id, cluster_ids.get(doc_id, doc_id), endpoints.count(doc_id))
        for doc_id in texts
    )


def make_edge_case_corpus() -> list:
    base_text = make_prose(1, 150)
    long_text = make_prose(2, 40_000)
    chain_words = words(3, 400)
    texts = [
        None,
        None,
        "",
        " \n",
        "ka",
        "KA ",
        "ka ko",
        "ko ka",
        long_text,
        replace_words(long_text, 0, 200),
    ]
    texts += [base_text] * 60 + [
        replace_words(base_text, seed, 1 + seed % 5) for seed in range(250)
    ]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 10)]
    texts += [
        make_prose(4, 100) + " " + make_prose(seed, 40) for seed in range(100, 180)
    ]
    # Boundary case: sharing 80 of 100 shingles meets the threshold, but sharing 79 does not.
    for prefix, size in [("a", 104), ("a", 84), ("b", 104), ("b", 83)]:
        texts.append(" ".join(f"{prefix}{n}" for n in range(size)))
    return texts + ["ha " * size for size in range(3, 9)]


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1),
    st.sets(st.integers(-1, 11)),
)
def test_overlap_index_returns_intersection_sizes(token_sets, probe):
    index = OverlapIndex([np.array(list(tokens)) for tokens in token_sets])
    actual = index.overlaps(np.array(list(probe), np.int64))
    assert actual.tolist() == [len(tokens & probe) for tokens in token_sets]


@pytest.mark.parametrize(
    "paths",
    [
        ChosenPathConfig(),
        ChosenPathConfig(bucket_size=12, block_size=12, recall=1 - 1e-7),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, paths):
    texts = make_edge_case_corpus()
    docs = with_dummy_columns(
        make_documents_df(spark, texts), "digest", "tile", "class_id", "copies"
    )
    assert sorted(
        cluster_near_duplicates(docs, paths).collect()
    ) == brute_force_jaccard_join(dict(enumerate(texts)))


def test_pairs_at_threshold_reach_target_recall(spark):
    config = ChosenPathConfig(recall=0.9, first_depth=6)
    doc_specs = product(range(600), (54, 44))
    texts = [
        " ".join(f"{pair_id}_{n}" for n in range(size)) for pair_id, size in doc_specs
    ]
    recall = cluster_near_duplicates(make_documents_df(spark, texts), config).filter(
        "n_links = 1"
    ).count() / len(texts)
    assert config.runs == 8 and 0.87 < recall < 0.96


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (5, make_prose(1)),
        (5, make_prose(1)),
        (9, replace_words(make_prose(1), 0, 1)),
        (None, make_prose(2)),
        (7, None),
    ]
    docs = with_dummy_columns(make_documents_df(spark, rows), "n_links")
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (5, make_prose(1), "n_links"),
        (7, None, "n_links"),
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert sorted(
        near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_jaccard_join(texts)


def test_handles_tiles_with_empty_build_side_at_block_size_one(spark):
    texts = [
        replace_words(make_prose(seed, 200), copy, 1)
        for seed in range(12)
        for copy in range(2)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), ChosenPathConfig(bucket_size=1, block_size=1)
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_join(
        dict(enumerate(texts))
    )


@pytest.fixture
def seats_taken(monkeypatch):
    """Record the number of text-to-tile assignments in each comparison pass."""
    original_per_tile = BucketComparison._per_tile
    assignment_counts = []

    def per_tile_spy(comparison, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_per_tile(comparison, assignments_df, *args)

    monkeypatch.setattr(BucketComparison, "_per_tile", per_tile_spy)
    return assignment_counts


def test_block_size_grows_for_large_sparse_cluster(spark, seats_taken):
    texts = [
        replace_words(make_prose(1, 200), seed, 3 + seed % 2) for seed in range(600)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts),
        ChosenPathConfig(bucket_size=8, recall=1 - 1e-7),
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_join(
        dict(enumerate(texts))
    )
    # A fixed block size of 8 would replicate each set to about 75 tiles.
    assert sum(seats_taken) < 30 * len(texts)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, seats_taken):
    base_text = make_prose(1, 400)
    texts = [f"{base_text} {copy // 2}" for copy in range(2000)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), ChosenPathConfig(bucket_size=20, block_size=20)
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, 0, 1999) for doc_id in range(2000)
    ]
    # An all-pairs comparison would replicate each of the 1,000 sets to 50 tiles.
    assert sum(seats_taken) < 3000


def test_overlapping_dense_sparse_and_exact_duplicate_groups_match_brute_force(spark):
    original_text = make_prose(1, 300)
    texts = [
        replace_words(base_text, seed, 1 + seed % 7)
        for base_text in (original_text, replace_words(original_text, 999, 4))
        for seed in range(140)
        for _ in range(1 + seed % 3)
    ]
    config = ChosenPathConfig(bucket_size=16, block_size=16, recall=1 - 1e-7)
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts), config)
    assert sorted(clusters_df.collect()) == brute_force_jaccard_join(
        dict(enumerate(texts))
    )
