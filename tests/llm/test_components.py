"""Tests for connected components, scratch tables, doc_id deduplication and sampling."""

import random

import pytest

from shelfscope.llm.components import connected_components
from shelfscope.llm.corpus import sample_labelled_docs, deduplicate_by_doc_id
from shelfscope.llm.scratch import scratch_space
from shelfscope.sources.folders import Folder
from shelfscope.sources.small import create_local_dataframe
from tests.llm.made_up import make_documents_df, with_dummy_columns
from tests.llm.oracle import find_connected_components


@pytest.mark.parametrize("edges_per_task", [10_000, 200])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (2000, 1000 + n) for n in range(300)
    ]
    edges += [tuple(rng.sample(range(-500, 0), 2)) for _ in range(250)]
    rng.shuffle(edges)
    edges_df = create_local_dataframe(
        spark, [*edges, edges[0], (7000, 7000), (None, 5)], "x bigint, y bigint"
    )
    with scratch_space(spark, "test") as scratch:
        actual = connected_components(edges_df, scratch, edges_per_task).collect()
    assert sorted(actual) == sorted(find_connected_components(edges).items())


def test_scratch_space_deletes_intermediate_tables_and_keeps_results(spark):
    with scratch_space(spark, "test") as scratch:
        intermediate_df = scratch.step(spark.range(5))
        result_df = scratch.result(intermediate_df)
    assert not any(
        Folder(spark, file).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 5


def test_deduplicate_drops_null_and_duplicate_ids(spark, caplog):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_doc_id(with_dummy_columns(docs, "row", "count"))
    assert sorted(deduplicated_df.collect()) == [
        (1, "b", "row", "count"),
        (2, None, "row", "count"),
    ]
    assert "3 values of doc_id" in caplog.text


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["text"] * 500)
    labels = spark.range(500).selectExpr("id AS doc_id", "nullif(id % 3, 2) AS quality")
    first = sample_labelled_docs(docs, labels, "quality", 100).collect()
    second = sample_labelled_docs(
        docs.union(docs), labels.repartition(7), "quality", 100
    ).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == 100 and all(row.label == row.doc_id % 3 for row in first)
