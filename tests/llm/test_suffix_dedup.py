"""Check suffix arrays, maximal repeats and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm.jobs import repeated_passage_report
from shelfscope.llm.suffix_array import build_enhanced_suffix_array, build_interval_tree
from shelfscope.llm.suffix_dedup import RepeatSearchConfig, find_repeats, remove_repeats
from tests.llm.made_up import (
    make_documents_df,
    replace_words,
    make_prose,
    read_rows,
    collect_as_dicts,
    with_dummy_columns,
)


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed byte spans and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        encoded[pos : pos + min_length]
        for encoded in encoded_texts
        for pos in range(len(encoded) - min_length + 1)
    )
    for encoded in encoded_texts:
        mask = bytearray(len(encoded))
        for pos in range(len(encoded) - min_length + 1):
            if window_counts[encoded[pos : pos + min_length]] > 1:
                mask[pos : pos + min_length] = b"x" * min_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(encoded, mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining_bytes


def make_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate short texts over "abc", spliced from each other so that repeats nest and overlap."""
    rng = random.Random(seed)
    texts = ["a" * 50, "ab" * 30, "abc" * 9]
    while len(texts) < count:
        parts = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts[-20:] + texts[3:5])
            parts += [
                source[rng.randrange(len(source)) :][:40],
                *rng.choices("abc", k=5),
            ]
        texts.append(rng.choice(texts) if rng.random() < 0.1 else "".join(parts))
    return texts


def assert_removal_matches_brute_force(spark, texts, config):
    docs_df = with_dummy_columns(
        make_documents_df(spark, texts), "spans", "raw", "start", "kept"
    )
    rows = sorted(
        collect_as_dicts(remove_repeats(docs_df, config)), key=lambda row: row["doc_id"]
    )
    actual = [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for row in rows
    ]
    assert actual == list(brute_force_remove_repeats(texts, config.min_length))
    assert all(row["raw"] == "raw" for row in rows)


@given(
    st.lists(st.sampled_from([1, 2, 511]), min_size=1, max_size=25), st.integers(1, 6)
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repetitions):
    symbols = pattern * repetitions
    suffixes = sorted(symbols[pos:] for pos in range(len(symbols)))
    suffix_array, lcp_array = build_enhanced_suffix_array(np.array(symbols, np.int16))
    assert [symbols[pos:] for pos in suffix_array] == suffixes
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_interval_tree_matches_hand_computed_example():
    tree = build_interval_tree(np.array([2, 1, 3, 0, 2]))
    intervals = list(zip(tree.length, tree.first, tree.end))
    assert sorted(intervals) == [(0, 0, 6), (1, 0, 4), (2, 0, 2), (2, 4, 6), (3, 2, 4)]
    assert tree.length[tree.parent].tolist() == [2, 2, 3, 3, 2, 2]


def test_finds_all_maximal_repeats_with_all_occurrences(spark):
    texts = make_overlapping_texts(1, 60)
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 15, len(text) + 1):
                occurrences_by_substring[text[start:end]].append((doc_id, start))

    def has_diverse_context(occurrences, offset):
        neighbours = [(doc_id, pos + offset) for doc_id, pos in occurrences]
        return (
            len(
                {
                    texts[doc_id][pos] if 0 <= pos < len(texts[doc_id]) else doc_id
                    for doc_id, pos in neighbours
                }
            )
            > 1
        )

    expected = [
        (len(substring), occurrences)
        for substring, occurrences in occurrences_by_substring.items()
        if has_diverse_context(occurrences, -1)
        and has_diverse_context(occurrences, len(substring))
    ]
    groups = find_repeats(
        make_documents_df(spark, texts), RepeatSearchConfig(15, crowd=10**6)
    ).collect()
    assert sorted((row.length, row.occurrences) for row in groups) == sorted(expected)
    assert len({row.repeat_id for row in groups if row.maximal}) == len(expected) > 100


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(20, 16, 2),
        RepeatSearchConfig(25, 1000, 5),
        RepeatSearchConfig(30, 7, 1000),
    ],
)
def test_removed_bytes_are_independent_of_stride_and_skew_threshold(spark, search):
    assert_removal_matches_brute_force(
        spark, make_overlapping_texts(search.stride, 400), search
    )


def test_groups_from_skewed_buckets_are_valid_and_cover_every_repeated_window(spark):
    texts = make_overlapping_texts(2, 80)
    covered_positions = defaultdict(set)
    for group in find_repeats(
        make_documents_df(spark, texts), RepeatSearchConfig(20, 16, 3)
    ).collect():
        assert len(set(group.occurrences)) > 1
        assert (
            len(
                {
                    texts[doc_id][pos : pos + group.length]
                    for doc_id, pos in group.occurrences
                }
            )
            == 1
        )
        for doc_id, pos in group.occurrences:
            covered_positions[doc_id].update(range(pos, pos + group.length))
    for doc_id, (spans, _) in enumerate(brute_force_remove_repeats(texts, 20)):
        assert covered_positions[doc_id] == {
            pos for span in spans for pos in range(*span)
        }


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    passage = make_prose(1, 120, "south")
    long_text = make_prose(2, 30_000, "east")
    texts = [
        None,
        "",
        "x" * 200,
        "y" * 201,
        "\0" * 90_000,
        "la " * 9_000,
        long_text,
        replace_words(long_text, 0, 3),
    ]
    texts += [f"<{make_prose(3)[:199]}>", f"[{make_prose(3)[:199]}]"]
    # These two characters share their last UTF-8 byte, so the repeat starts mid-character.
    texts += [f"é{make_prose(4)[:199]}", f"©{make_prose(4)[:199]}"]
    texts += [make_prose(5)[:150], make_prose(5)[150:300], make_prose(5)[:300]]
    texts += [passage] * 200 + [replace_words(passage, seed, 2) for seed in range(300)]
    texts += [
        f"{make_prose(seed)} {passage} {make_prose(seed // 2 + 900)}"
        for seed in range(10, 300)
    ]
    assert_removal_matches_brute_force(spark, texts, RepeatSearchConfig())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(1, make_prose(1)), (1, make_prose(1)), (None, make_prose(1))]
    )
    assert remove_repeats(docs_df).collect() == [
        (1, make_prose(1), [], make_prose(1).encode())
    ]
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_report_on_sample_data_matches_brute_force(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = []
    for row, (spans, remaining_bytes) in zip(
        docs, brute_force_remove_repeats([row["text"] for row in docs], 200)
    ):
        num_bytes = len(row["text"].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                row["doc_id"],
                num_bytes,
                num_bytes - len(remaining_bytes),
                len(spans),
                digest,
            )
        )
    assert sorted(repeated_passage_report(spark, sample_dir).collect()) == sorted(
        expected
    )
