"""Tests for benchmark decontamination, comparing the containment search with brute force."""

import re
from math import comb

import pytest

from shelfscope.llm import decontamination
from shelfscope.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    compute_sketch_size,
)
from shelfscope.llm.jobs import benchmark_leaks
from shelfscope.llm.jobs_sql import BENCHMARK_LEAKS
from shelfscope.operators.skew import prefilter
from shelfscope.sources.small import create_local_dataframe
from tests.llm.made_up import (
    make_documents_df,
    replace_words,
    make_prose,
    with_dummy_columns,
)
from tests.llm.oracle import assert_matches_sql

BENCHMARK_ITEMS = [
    make_prose(100 + size, size) for size in (5, 6, 9, 14, 20, 37, 70, 200, 900)
]


def make_items_df(spark, rows):
    return with_dummy_columns(
        create_local_dataframe(spark, rows, "item_id bigint, text string"),
        "doc_id",
        "item",
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[shift:] for shift in range(5))))


@pytest.mark.parametrize("threshold, broadcast_hashes", [(0.8, 10**6), (0.5, 0)])
def test_full_partial_and_edited_items_match_brute_force(
    spark, monkeypatch, threshold, broadcast_hashes
):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast_hashes)
    texts = [
        None,
        "",
        "ka ko",
        make_prose(1, 60_000) + " " + BENCHMARK_ITEMS[3],
        *BENCHMARK_ITEMS,
        " ".join(BENCHMARK_ITEMS),
    ]
    for seed, item in enumerate(BENCHMARK_ITEMS):
        variants = [
            item.upper().replace(" ", ",\n"),
            *(replace_words(item, seed, n) for n in (1, 3, 30)),
        ]
        variants += [item[: len(item) * tenths // 10] for tenths in range(4, 10)]
        texts += [
            f"{make_prose(seed, 300)} {variant} {make_prose(seed + 50)}"
            for variant in variants
        ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[4]),
        (20, None),
        (21, "ka ko"),
    ]

    docs = with_dummy_columns(
        make_documents_df(spark, texts), "item_id", "words", "items", "shingle"
    )
    actual = find_contamination(docs, make_items_df(spark, items), threshold).collect()
    shingles_by_item = {
        item_id: shingles(item) for item_id, item in items if shingles(item)
    }
    expected = {
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in shingles_by_item.items()
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    }
    assert len(actual) == len(expected) > 40 and set(actual) == expected


def test_large_index_prefilters_shingles_before_shuffle(spark, monkeypatch):
    filtered_counts = {}

    def prefilter_spy(df, keys_df, key):
        filtered_df = prefilter(df, keys_df, key)
        filtered_counts[key] = filtered_df.count()
        return filtered_df

    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 0)
    monkeypatch.setattr(decontamination, "prefilter", prefilter_spy)
    docs = make_documents_df(
        spark, [make_prose(1, 20_000), f"{make_prose(2, 20_000)} {BENCHMARK_ITEMS[5]}"]
    )
    matches_df = find_contamination(
        docs, make_items_df(spark, enumerate(BENCHMARK_ITEMS))
    )
    assert matches_df.select("doc_id", "item_id").collect() == [(1, 5)]
    assert filtered_counts["shingle"] < 20 and filtered_counts["doc_id"] == 1


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    rows = [
        (1, BENCHMARK_ITEMS[5]),
        (1, BENCHMARK_ITEMS[5]),
        (2, make_prose(2)),
        (3, None),
        (None, BENCHMARK_ITEMS[5]),
    ]
    docs = with_dummy_columns(make_documents_df(spark, rows), "containment")
    docs = docs.select("containment", "text", "doc_id")
    clean_df = drop_contaminated(docs, make_items_df(spark, enumerate(BENCHMARK_ITEMS)))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_items_df(spark, enumerate(BENCHMARK_ITEMS))
    ).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS), make_items_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_sketch_size_is_small_and_meets_target_miss_rate():
    assert (
        compute_sketch_size(15, 0.8, 1e-6) == 6
        and compute_sketch_size(2**30, 0.8, 1e-6) < 16
    )
    for size in range(16, 512):
        sketch_size, num_absent = (
            compute_sketch_size(2 ** size.bit_length() - 1, 0.8, 1e-6),
            size // 5,
        )
        miss_combinations = sum(
            comb(size - num_absent, hits) * comb(num_absent, sketch_size - hits)
            for hits in range(3)
        )
        assert miss_combinations / comb(size, sketch_size) <= 1e-6


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(benchmark_leaks(spark, sample_dir), sample_dir, BENCHMARK_LEAKS)
