"""Tests for patience diff and the removal of duplicate line blocks."""

import random

from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm.jobs import texts_without_copied_lines
from shelfscope.llm.line_dedup import find_common_blocks, remove_common_blocks
from shelfscope.llm.patience import find_matching_blocks
from tests.llm.made_up import (
    make_documents_df,
    make_paragraphs,
    read_rows,
    with_dummy_columns,
)


def text_of(letters: str) -> str:
    """Expand each letter to a 60-character line (two form a block) and each dash to a blank one."""
    return "\n".join("" if letter == "-" else letter * 60 for letter in letters)


def get_cleaned_texts(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in sorted(
            remove_common_blocks(make_documents_df(spark, texts)).collect()
        )
    ]


def assert_blocks_match_brute_force(spark, corpus: list[list[str]]) -> None:
    """Assert that each block matches its source and long blocks cover all long duplicate runs."""
    seen, expected, actual = set(), set(), set()
    for doc_id, lines in enumerate(corpus):
        runs = {
            (i, j): tuple(lines[i:j]) for j in range(len(lines) + 1) for i in range(j)
        }
        for span, run in runs.items():
            if run in seen and sum(map(len, run)) >= 100:
                expected |= {(doc_id, line_number) for line_number in range(*span)}
        seen.update(runs.values())
    docs = make_documents_df(spark, ["\n".join(lines) for lines in corpus])
    for doc_id, first_line, last_line, source_id, source_start in find_common_blocks(
        docs
    ).collect():
        run = corpus[doc_id][first_line : last_line + 1]
        assert (
            source_id < doc_id
            and run == corpus[source_id][source_start : source_start + len(run)]
        )
        if sum(map(len, run)) >= 100:
            actual |= {
                (doc_id, line_number)
                for line_number in range(first_line, last_line + 1)
            }
    assert expected and actual == expected


def test_patience_diff_matches_known_examples():
    assert find_matching_blocks("abcXdef", "abcYYdef") == [(0, 0, 3), (4, 5, 3)]
    assert find_matching_blocks("xyabc", "abcxy") == [(2, 0, 3)]
    assert find_matching_blocks("....", "....") == [(0, 0, 4)]
    # The unique item is the anchor, although the repeated ones would give a longer match.
    assert find_matching_blocks("u...", "...u") == [(0, 3, 1)]
    # "r" is not globally unique, but it is unique within each side of the anchor.
    assert find_matching_blocks("1r2U3r4", "5r6U7r8") == [
        (1, 1, 1),
        (3, 3, 1),
        (5, 5, 1),
    ]


@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_matching_blocks_are_equal_and_ordered(a, b):
    prev_end = (0, 0)
    for i, j, length in find_matching_blocks(a, b):
        assert length and a[i : i + length] == b[j : j + length]
        assert i >= prev_end[0] and j >= prev_end[1]
        prev_end = (i + length, j + length)


def test_removes_expected_lines_from_each_document(spark):
    cases = [
        ("Sabcdef", "Sabcdef"),
        ("Sabcdef", ""),
        ("gbchefi", "ghi"),
        ("jSkal", "jSkal"),
        ("mc-dn-", "mn-"),
        ("opopop", "opopop"),
        ("abqkalr", "qr"),
        ("tfeu", "tfeu"),
    ]
    docs = make_documents_df(spark, [text_of(before) for before, _ in cases])
    cleaned = sorted(remove_common_blocks(docs).collect())
    assert [(row.text, row.n_removed_lines) for row in cleaned] == [
        (text_of(after), len(before) - len(after)) for before, after in cases
    ]
    blocks = find_common_blocks(docs).filter("doc_id = 6").collect()
    assert sorted(blocks) == [(6, 0, 1, 0, 1), (6, 3, 5, 3, 2)]


def test_removes_block_whose_lines_first_occur_in_separate_documents(spark):
    texts = [text_of(letters) for letters in ("a", "b", "ab", "ab", "ab", "cabd")]
    assert get_cleaned_texts(spark, texts) == [*texts[:3], "", "", text_of("cd")]


def test_removed_block_includes_short_leading_and_trailing_lines(spark):
    long_line = "l" * 100
    texts = [
        long_line,
        f"head\n{long_line}",
        f"{long_line}\ntail",
        f"head\n{long_line}\ntail",
    ]
    assert get_cleaned_texts(spark, texts) == [long_line, "head", "tail", ""]


def test_blocks_of_sorted_lines_match_brute_force(spark):
    rng = random.Random(1)
    lines = [letter * rng.choice([5, 30, 50, 70, 100]) for letter in "abcdefghijklmn"]
    corpus = [sorted(rng.sample(lines, rng.randint(1, 8))) for _ in range(300)]
    assert_blocks_match_brute_force(spark, corpus)


def test_removes_passage_that_occurs_twice_in_source_document(spark):
    passage = make_paragraphs(1, lines=1)
    texts = [f"top\n{passage}\nmiddle\n{passage}\nbottom"]
    texts += [f"head {i}\n{passage}\ntail {i}" for i in range(20)]
    expected = [texts[0], *(f"head {i}\ntail {i}" for i in range(20))]
    assert get_cleaned_texts(spark, texts) == expected


def test_removes_reordered_and_repeated_passages(spark):
    texts = [text_of(letters) for letters in ("abXcd", "ecdfabg", "habiabj")]
    assert get_cleaned_texts(spark, texts) == [texts[0], text_of("efg"), text_of("hij")]


def test_blocks_of_repeated_lines_in_any_order_match_brute_force(spark):
    rng = random.Random(2)
    lines = [
        letter * length
        for letter, length in zip("abcdefg", (1, 5, 30, 49, 50, 99, 100))
    ]
    corpus = [rng.choices(lines, k=rng.randint(1, 14)) for _ in range(300)]
    assert_blocks_match_brute_force(spark, corpus)


def test_removes_short_text_if_exact_duplicate(spark):
    texts = [
        "one\ntwo",
        "one\ntwo",
        "one",
        "one",
        "two\none",
        "one\ntwo\nthree",
        " ",
        " ",
    ]
    assert get_cleaned_texts(spark, texts) == ["one\ntwo", "", "one", "", *texts[4:]]


def test_removes_rare_short_lines_but_keeps_boilerplate_in_overlapping_documents(spark):
    cases = [
        ("ab", "ab"),
        ("abcrdS", "crdS"),
        ("rfabgS", "fgS"),
        ("hri", "hri"),
        ("xy", "xy"),
        ("xyjr", "jr"),
        *((f"S{digit}", f"S{digit}") for digit in range(10)),
    ]
    before, after = (list(map(text_of, texts)) for texts in zip(*cases))
    assert get_cleaned_texts(spark, before) == after


def test_short_lines_of_heavily_duplicated_text_still_count_as_rare(spark):
    texts = [f"{make_paragraphs(1)}\nedit {i}\nlast words" for i in range(200)]
    assert get_cleaned_texts(spark, texts) == [
        texts[0],
        *(f"edit {i}" for i in range(1, 200)),
    ]


def test_handles_many_duplicates_long_texts_and_edge_cases(spark):
    long_text = "\n".join(f"line {line_number}" for line_number in range(30_000))
    rows = [(doc_id, make_paragraphs(1)) for doc_id in range(100, 600)]
    rows += [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"new\n{long_text}\n"),
        (None, make_paragraphs(2)),
    ]
    rows += [(5, make_paragraphs(2))] * 2 + [
        (6, " " + make_paragraphs(2).replace("\n", "\r\n"))
    ]
    docs = with_dummy_columns(
        make_documents_df(spark, rows), "removed", "lines", "row", "n_removed_lines"
    )
    cleaned_df = remove_common_blocks(docs)
    assert cleaned_df.columns == docs.columns
    assert dict(
        cleaned_df.filter("removed = 'removed'").select("doc_id", "text").collect()
    ) == {
        **dict.fromkeys([2, 6, *range(101, 600)], ""),
        **{
            1: None,
            3: long_text,
            4: "new\n",
            5: make_paragraphs(2),
            100: make_paragraphs(1),
        },
    }


def test_handles_empty_input(spark):
    assert remove_common_blocks(make_documents_df(spark, [])).isEmpty()


def test_removes_only_duplicate_paragraphs_from_sample_data(spark, sample_dir):
    cleaned = dict(
        texts_without_copied_lines(spark, sample_dir).select("doc_id", "text").collect()
    )
    seen, num_duplicates, num_remaining = set(), 0, 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        before, after = (
            {line.strip() for line in text.split("\n")} - {""}
            for text in (row["text"], cleaned[row["doc_id"]])
        )
        assert before - seen <= after <= before
        num_duplicates += sum(len(line) >= 100 for line in before & seen)
        num_remaining += sum(len(line) >= 100 for line in after & seen)
        seen |= before
    assert num_duplicates > 100 and num_remaining <= 0.01 * num_duplicates
