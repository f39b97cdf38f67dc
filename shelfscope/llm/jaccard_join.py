"""Find near-duplicate documents with a chosen-path similarity join over word shingle sets.

Based on Christiani, Pagh and Sivertsen (2018).

1. Deduplicate identical shingle sets, so that exact duplicates add no further work.
2. In each run, every set samples one of its shingles at each step of a path. Two sets sample the
   same shingle with probability equal to their Jaccard similarity. Sets with the same path share a
   bucket, and oversized buckets are split on the next step.
3. Use enough runs that a pair exactly at the threshold shares a bucket at the maximum depth with
   the target recall. Recall is much higher for more similar pairs and shallower buckets.
4. Compare the sets in each bucket by brute force. Near duplicates collide on every path, so their
   buckets stay large; ``bucket_comparison`` counts links among the most similar in linear time.
5. Emit link counts and spanning edges instead of all pairs, then compute connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.bucket_comparison import SHINGLES_PER_BLOCK, count_links
from shelfscope.llm.components import connected_components
from shelfscope.llm.corpus import deduplicate_by_doc_id, text_or_empty
from shelfscope.llm.scratch import ScratchSpace, scratch_space, store
from shelfscope.llm.texts import combine_hashes, shingle_sets, slices

_PATH_SCHEMA = (
    "doc_id bigint, digest binary, size bigint, roots array<bigint>, turns array<int>"
)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    Sets of ``width``-word shingles are linked if their similarity is at least ``threshold``. All
    paths start with ``first_depth`` steps, because buckets near the root are large in any corpus.
    Buckets with more than ``bucket_size`` sets are then split, down to ``max_depth``. Use smaller
    depths for low thresholds. Buckets that stay oversized are compared in blocks of up to roughly
    ``block_size`` sets.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    bucket_size: int = 128
    first_depth: int = 4
    max_depth: int = 6
    seed: int = 0
    block_size: int = 2_048

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < recall < 1")
        if min(self.width, self.bucket_size, self.block_size) < 1:
            raise ValueError("need width, bucket_size and block_size >= 1")
        if not 1 <= self.first_depth <= self.max_depth:
            raise ValueError("need 1 <= first_depth <= max_depth")

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall."""
        collision_prob = self.threshold**self.max_depth
        return (
            1
            if collision_prob == 1
            else ceil(log(1 - self.recall) / log1p(-collision_prob))
        )


def cluster_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates; each link is verified on the full shingle sets. ``class_id`` is the lowest id in the
    document's connected component. Text is split on ASCII whitespace and lowercased. A text shorter
    than one shingle is treated as a single shingle. Null texts and texts without words never match.

    Documents are deduplicated with ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    return _run_similarity_join(deduplicate_by_doc_id(docs), paths)


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the lowest-id document per ``cluster_near_duplicates`` cluster, with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = store(
        _run_similarity_join(docs, paths).filter("doc_id != class_id").select("doc_id"),
        "later-copies",
    )
    return docs.join(duplicate_ids, "doc_id", "anti").select(docs["*"])


def _run_similarity_join(docs: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    with scratch_space(docs.sparkSession, "jaccard-join") as scratch:
        doc_paths = scratch.step(
            docs.mapInArrow(partial(_compute_paths, paths), _PATH_SCHEMA)
        )
        unique_sets = scratch.step(
            doc_paths.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *[F.first(name).alias(name) for name in ("size", "roots", "turns")],
            )
        )
        buckets = _assign_buckets(unique_sets, scratch, paths)
        partial_counts = count_links(
            buckets,
            unique_sets,
            docs,
            scratch,
            paths.threshold,
            paths.width,
            paths.bucket_size,
        )
        clusters = connected_components(
            partial_counts.select("doc_id", "peer"), scratch
        )
        link_counts = partial_counts.groupBy("doc_id").agg(
            F.sum("links").alias("links")
        )
        results_by_digest = scratch.step(
            unique_sets.join(link_counts, "doc_id", "left")
            .join(clusters.toDF("doc_id", "class_id"), "doc_id", "left")
            .selectExpr(
                "digest",
                "coalesce(class_id, doc_id) AS class_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
        return scratch.result(
            doc_paths.join(results_by_digest, "digest", "left").selectExpr(
                "doc_id",
                "coalesce(class_id, doc_id) AS class_id",
                "nvl(n_links, 0) AS n_links",
            )
        )


def _assign_buckets(
    unique_sets: DataFrame, scratch: ScratchSpace, paths: ChosenPathConfig
) -> DataFrame:
    """Return each set's ``doc_id`` and ``weight`` per leaf ``bucket``, skipping singleton buckets."""
    max_splits = paths.max_depth - paths.first_depth
    weight = F.greatest("size", F.lit(SHINGLES_PER_BLOCK // paths.block_size)).alias(
        "weight"
    )
    split_keys = F.slice("turns", F.col("run") * max_splits + 1, max_splits).alias(
        "turns"
    )
    nodes = unique_sets.select("*", F.posexplode("roots").alias("run", "bucket"))
    nodes = nodes.select("doc_id", weight, "bucket", split_keys)
    leaves = []
    for split_index in range(max_splits + 1):
        bucket_stats = scratch.step(
            nodes.groupBy("bucket")
            .agg(F.count("*").alias("members"), F.sum("weight").alias("load"))
            .filter("members > 1")
        )
        assignments = scratch.step(nodes.join(bucket_stats, "bucket"))
        needs_split = (F.col("members") > paths.bucket_size) & F.lit(
            split_index < max_splits
        )
        leaves.append(
            assignments.filter(~needs_split).select(
                "doc_id", "weight", "bucket", "load"
            )
        )
        if not bucket_stats.filter(needs_split).count():
            break
        child_bucket = F.xxhash64("bucket", F.col("turns")[split_index]).alias("bucket")
        nodes = assignments.filter(needs_split).select(
            "doc_id", "weight", child_bucket, "turns"
        )
    return reduce(DataFrame.union, leaves)


def _compute_paths(
    paths: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the initial bucket and the keys for later splits, for each document and run."""
    rng = np.random.default_rng(paths.seed)
    multipliers = (
        rng.integers(0, 2**32, paths.max_depth * paths.runs, dtype=np.uint32) | 1
    )
    for docs in (batch[rows] for batch in batches for rows in slices(batch["text"])):
        sets = shingle_sets(docs["text"], paths.width)
        sizes = np.array([len(shingles) for shingles in sets])
        tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = (sizes.cumsum() - sizes)[sizes > 0]
        # Each odd multiplier permutes the token space; a set's min-hash is its smallest result.
        min_hashes = np.zeros((len(multipliers), len(sets)), np.uint32)
        min_hashes[:, sizes > 0] = [
            np.minimum.reduceat(tokens * multiplier, starts)
            for multiplier in multipliers
        ]
        steps = min_hashes.reshape(paths.max_depth, paths.runs, len(sets))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": sizes,
                "roots": _to_list_array(
                    combine_hashes(steps[: paths.first_depth]).view(np.int64).T
                ),
                "turns": _to_list_array(steps[paths.first_depth :].view(np.int32).T),
            }
        )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows[0].size, rows.ravel()
    )
