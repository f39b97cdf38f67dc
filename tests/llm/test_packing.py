"""Tests for tokenization, the packing plan and the document-to-sequence round trip."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm.jobs import TOKENIZER_FILE, packing_layout
from shelfscope.llm.packing import (
    PIECES_PER_PARTITION,
    TOKENS_PER_PARTITION,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    compute_partition_count,
)
from shelfscope.llm.packing_plan import (
    solve_bounded_knapsack,
    plan_packing,
    sequence_count,
    solve_configuration_lp,
)
from shelfscope.llm.tokenizing import Encoder, Vocabulary
from tests.llm.made_up import (
    make_documents_df,
    make_prose,
    read_rows,
    collect_as_dicts,
    with_dummy_columns,
)

VOCABULARY = Vocabulary.load(TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'|<>#1aAsé×ßİΣ語\u0301\u0338\xa0\u2003\x85\x00",
    "<|endoftext|>",
    "'re",
    " the",
]


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def best_fit_decreasing(histogram, capacity):
    free_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return len(free_capacities)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_splitting_texts_preserves_token_ids(file):
    definition = Vocabulary.load(file).definition
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.cuts_texts
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    for text, encoded in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoded, "<u4").tolist() == expected, repr(text)


def test_split_sensitive_tokenizer_receives_whole_texts():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json").definition)
    definition["normalizer"] = {"type": "Prepend", "prepend": "x"}
    encoder = Encoder(json.dumps(definition))
    expected = Tokenizer.from_str(json.dumps(definition)).encode("a b, c").ids
    assert not encoder.cuts_texts
    (encoded,) = encoder.encode(pa.array(["a b, c"])).to_pylist()
    assert np.frombuffer(encoded, "<u4").tolist() == expected


def test_knapsack_solution_is_optimal():
    rng = np.random.default_rng(0)
    for _ in range(50):
        sizes, prices, limits = (
            rng.integers(1, 21, 4),
            rng.random(4),
            rng.integers(1, 5, 4),
        )
        candidates = np.array(list(product(*(range(limit + 1) for limit in limits))))
        solution = solve_bounded_knapsack(sizes, prices, limits, 20)
        assert solution @ sizes <= 20 and (solution <= limits).all()
        assert solution @ prices == pytest.approx(
            (candidates[candidates @ sizes <= 20] @ prices).max()
        )


def test_configuration_lp_outperforms_best_fit_decreasing():
    histogram = {23: 120, 26: 60, 27: 60, 51: 60}
    sizes, demands = np.array(list(histogram.items())).T
    patterns, pattern_counts = solve_configuration_lp(sizes, demands, 100)
    assert (
        pattern_counts @ patterns >= demands - 1e-6
    ).all() and pattern_counts.sum() < 90 * 1.02
    assert (
        sequence_count(plan_packing(histogram, 100))
        == 90
        < best_fit_decreasing(histogram, 100)
    )
    scaled_histogram = {length: count * 10**9 for length, count in histogram.items()}
    assert sequence_count(plan_packing(scaled_histogram, 100)) < 90.1 * 10**9


@given(st.dictionaries(st.integers(1, 120), st.integers(0, 10**6), max_size=80))
@settings(max_examples=25, deadline=None)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned = Counter()
    for pattern, num_sequences in plan_packing(histogram, 120):
        assert 0 < sum(length * count for length, count in pattern.items()) <= 120
        assigned.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert assigned == +Counter(histogram)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", "a " * 63, "a " * 64, make_prose(0, 5_000), *["same"] * 200]
    rows = [
        *enumerate(texts + [make_prose(n, n % 40) for n in range(150)]),
        (7, "same"),
        (None, "lost"),
    ]
    docs = with_dummy_columns(
        make_documents_df(spark, rows), "length", "piece", "token_ids"
    )
    pieces_df = with_dummy_columns(
        split_into_pieces(docs, VOCABULARY, 64), "rank", "part", "row", "offset"
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row["sequence_id"]: row
        for row in collect_as_dicts(assemble_sequences(packed_df))
    }

    actual = Counter()
    for row in collect_as_dicts(packed_df):
        token_ids = np.frombuffer(sequences[row["sequence_id"]]["token_ids"], "<u4")
        assert (
            len(token_ids) <= 64
            and row["rank"] == "rank"
            and row["start"] == 64 * row["piece"]
        )
        actual[
            row["doc_id"],
            row["start"],
            tuple(token_ids[row["offset"] :][: row["length"]]),
        ] += 1
    expected = [
        (doc_id, start, tuple(token_ids[start : start + 64]))
        for doc_id, token_ids in ((doc_id, encode_text(text)) for doc_id, text in rows)
        for start in range(0, len(token_ids), 64)
    ]
    assert actual == Counter(expected)
    assert sorted(sequences) == list(range(len(sequences)))


@given(st.integers(1, 4096), st.integers(1, 10**11))
def test_partition_count_respects_piece_and_token_limits(length, num_pieces):
    num_partitions = compute_partition_count(length, num_pieces)
    assert (
        num_pieces <= num_partitions * PIECES_PER_PARTITION
        and num_pieces * length <= num_partitions * TOKENS_PER_PARTITION
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(
        split_into_pieces(make_documents_df(spark, []), VOCABULARY)
    ).isEmpty()
    pieces_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, explode(array(NULL, 5000)) AS length"
    )
    with pytest.raises(ValueError, match="from 1 to 4096"):
        pack_pieces(pieces_df)


def test_sample_data_packs_contiguously_and_no_worse_than_best_fit(spark, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: encode_text(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    pieces = packing_layout(spark, sample_dir).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        expected_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + 4096], "<u4"
        )
        assert (piece.length, piece.ids_crc32) == (
            len(expected_tokens),
            zlib.crc32(expected_tokens),
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 4096
    lengths = [piece.length for piece in pieces]
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert len(sequences) <= best_fit_decreasing(Counter(lengths), 4096)
