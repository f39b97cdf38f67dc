"""Compute connected components by iterative graph contraction.

Each task merges a bounded subset of the edges and assigns a local root to each node it sees. When
a node is assigned several roots, those roots are linked to form the next level's smaller graph.
The edges of a high-degree node are reduced to one per task at the first level, so no single task
has to process all of them.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.scratch import ScratchSpace

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two columns of the same orderable type. Self-loops and edges with a null
    endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return _contract_graph(scratch.step(valid_edges), scratch, edges_per_task, level=0)


def _contract_graph(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int, level: int
) -> DataFrame:
    def node_rank(col_name: str) -> Column:
        # Deeper levels pick roots pseudo-randomly so that sorted chains also contract quickly.
        return F.xxhash64(col_name, F.lit(level)) if level else F.lit(0)

    num_tasks = max(ceil(edges.count() / edges_per_task), 1)
    node_type = edges.schema["a"].dataType.simpleString()
    star_edges = (
        edges.coalesce(num_tasks)
        .withColumns({"a_rank": node_rank("a"), "b_rank": node_rank("b")})
        .mapInArrow(
            partial(_build_star_edges, edges_per_task),
            f"node {node_type}, root {node_type}",
        )
    )
    if num_tasks == 1:
        return scratch.step(star_edges.toDF("node", "component"))

    ranked_roots = F.sort_array(F.collect_set(F.struct(node_rank("root"), "root")))
    node_roots = scratch.step(
        star_edges.groupBy("node").agg(ranked_roots["root"].alias("roots"))
    )
    parent = F.col("roots")[0]
    root_edges = node_roots.select(
        F.explode("roots").alias("a"), parent.alias("b")
    ).filter("a != b")
    root_edges = scratch.step(
        root_edges.hint("rebalance", "b").sortWithinPartitions("b")
    )
    root_components = _contract_graph(root_edges, scratch, edges_per_task, level + 1)
    if level == 0:
        min_nodes = scratch.step(
            root_components.groupBy("component").agg(F.min("node").alias("least"))
        )
        root_components = root_components.join(min_nodes, "component").select(
            "node", "least"
        )
    return scratch.step(
        node_roots.select("node", parent.alias("parent"))
        .join(root_components.toDF("parent", "component"), "parent", "left")
        .select("node", F.coalesce("component", "parent").alias("component"))
    )


def _build_star_edges(
    edges_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_task:
            yield _find_local_roots(pa.concat_batches(buffer))
            buffer.clear()
    if buffer:
        yield _find_local_roots(pa.concat_batches(buffer))


def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to its root: the first node of its local component by rank, then value."""
    endpoints = pa.table(
        {
            "rank": pa.concat_arrays([edges["a_rank"], edges["b_rank"]]),
            "node": pa.concat_arrays([edges["a"], edges["b"]]),
        }
    )
    nodes = endpoints.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].unique()
    a, b = pc.index_in(endpoints["node"], nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
