"""End-to-end tests for the corpus pipeline: per-stage filtering and resuming an interrupted run."""

import pytest

import corpus_pipeline
from shelfscope.sources.results import ResultStore
from tests.llm.made_up import (
    replace_words,
    make_corrupted_text,
    make_paragraphs,
    make_prose,
    with_dummy_columns,
    write_corpus,
)

BENCHMARK_ITEM = make_prose(7_000_000, 30)
CLEAN_DOCS = {doc_id: make_paragraphs(doc_id) for doc_id in range(1, 60)} | {
    60: make_prose(8_000_000, 9_000)
}
CORRUPTED_DOCS = {doc_id: make_corrupted_text(doc_id) for doc_id in range(100, 130)}
EDGE_CASE_DOCS = {
    200: None,
    201: "",
    202: CLEAN_DOCS[1],
    203: f"{make_paragraphs(203)}\n{CLEAN_DOCS[2]}",
    204: replace_words(CLEAN_DOCS[60], 0, 20),
    205: f"{make_paragraphs(205)} {BENCHMARK_ITEM}",
}


def test_each_stage_removes_expected_documents_in_resumed_run(
    spark, tmp_path, monkeypatch
):
    docs = [
        *(CLEAN_DOCS | CORRUPTED_DOCS | EDGE_CASE_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, make_paragraphs(300)),
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | CORRUPTED_DOCS
    ]
    data_dir = write_corpus(tmp_path, docs, labels, [(1, BENCHMARK_ITEM)])
    output_dir = tmp_path / "out"

    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run(spark, data_dir, output_dir)
    pieces = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    store = ResultStore(spark, output_dir)
    assert len(list(store.versions())) == 5
    stage_outputs = {name: store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]}
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs.values()
    )
    stage_outputs = {
        name: {row.doc_id: row for row in df.collect()}
        for name, df in stage_outputs.items()
    }
    assert {
        name: set(rows) - set(CLEAN_DOCS) for name, rows in stage_outputs.items()
    } == {
        "quality_rules": {None, 202, 203, 204, 205},
        "line_dedup": {203, 204, 205},
        "near_duplicates": {203, 205},
        "decontamination": {203},
    }
    expected_docs = CLEAN_DOCS | {203: make_paragraphs(203)}
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in stage_outputs["decontamination"].items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_docs.items()}
    assert {piece.doc_id for piece in pieces} == set(expected_docs) and len(
        pieces
    ) > len(expected_docs)
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(spark, tmp_path / "other", output_dir)


def test_handles_empty_corpus_with_column_name_collisions(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = with_dummy_columns(
        docs, "kept", "row", "class_id", "item_id", "length", "count"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data_dir)
        assert result_df.isEmpty() and (
            name == "packing" or result_df.columns == docs.columns
        )
