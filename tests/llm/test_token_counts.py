"""Check that token totals maintained incrementally from signed deltas match a full recount."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from shelfscope.llm.tokenizing import Vocabulary
from shelfscope.sources.small import create_local_dataframe
from shelfscope.workspace import checkpoint
from tests.llm.made_up import make_prose, with_dummy_columns

WORDS = Vocabulary.load("word_bpe_49k.json")
BYTES = Vocabulary.load("byte_bpe_50k.json")

DOCS = [
    (1, make_prose(1), "web", "en"),
    (2, make_prose(2, 30_000), "web", "en"),
    (3, make_prose(3), "books", "en"),
    (4, None, None, None),
    (5, "", "web", None),
    (6, "Twice.", "web", "fr"),
    (6, "Twice.", "web", "fr"),
    (None, "No id.", None, "fr"),
]


def run_token_count(spark, rows, vocabulary=WORDS):
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )
    docs_df = with_dummy_columns(docs_df.coalesce(1), "tokenizer", "n_tokens")
    return checkpoint(count_tokens(docs_df, vocabulary))


def compute_expected_counts(rows, vocabulary=WORDS):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    totals = defaultdict(int)
    for _, text, source, lang in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        num_bytes = len((text or "").encode())
        totals[vocabulary.version, source, lang] += np.array(
            [1, num_bytes, len(token_ids)]
        )
    return {(*key, *measures.tolist()) for key, measures in totals.items()}


def test_rollup_applies_inserts_deletes_updates_and_second_tokenizer(spark, tmp_path):
    rollup = TokenRollup(spark, tmp_path)
    updated_docs = [(1, make_prose(9), "web", "de")]
    assert rollup.commit(1, build_insert_deltas(run_token_count(spark, DOCS)))
    assert rollup.commit(
        2,
        build_delete_deltas(run_token_count(spark, DOCS[2:4])),
        build_update_deltas(
            run_token_count(spark, DOCS[:1]), run_token_count(spark, updated_docs)
        ),
    )
    current_docs = [*updated_docs, DOCS[1], *DOCS[4:]]
    assert rollup.commit(
        "new tokenizer",
        build_insert_deltas(run_token_count(spark, current_docs, BYTES)),
    )
    assert set(rollup.totals().collect()) == compute_expected_counts(
        current_docs
    ) | compute_expected_counts(current_docs, BYTES)

    subtotals = rollup.subtotals().filter(F.col("tokenizer") == WORDS.version).collect()
    doc_counts = {
        (r.source, r.lang, r.all_sources, r.all_langs): r.n_docs for r in subtotals
    }
    assert (
        doc_counts[None, None, True, True] == 6
        and doc_counts[None, None, False, True] == 1
    )
    assert (
        doc_counts["web", None, False, True] == 5
        and doc_counts[None, "fr", True, False] == 3
    )


def test_replayed_failed_and_invalid_batches_leave_totals_unchanged(spark, tmp_path):
    rollup = TokenRollup(spark, tmp_path)
    counts_df = run_token_count(spark, DOCS)
    assert rollup.totals().isEmpty() and rollup.commit(
        "empty", build_insert_deltas(run_token_count(spark, []))
    )
    failing_df = counts_df.withColumn(
        "n_docs", F.when(F.col("doc_id") == 3, F.raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        rollup.commit(
            "load",
            build_insert_deltas(
                failing_df.withColumn("n_docs", F.col("n_docs").cast("long"))
            ),
        )
    assert rollup.commit("load", build_insert_deltas(counts_df))
    with pytest.raises(ValueError, match="more than there is"):
        rollup.commit(
            "too much", build_delete_deltas(counts_df), build_delete_deltas(counts_df)
        )

    reopened_rollup = TokenRollup(spark, tmp_path)
    assert not reopened_rollup.commit(
        "load", build_insert_deltas(counts_df)
    ) and not reopened_rollup.commit("empty")
    assert reopened_rollup.batches() == ["empty", "load"]
    assert set(reopened_rollup.totals().collect()) == compute_expected_counts(DOCS)


def test_vocabulary_version_changes_with_definition():
    assert Vocabulary(WORDS.name, WORDS.definition + " ").version != WORDS.version
