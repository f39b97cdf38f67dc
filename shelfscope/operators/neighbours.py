"""Exact k-nearest-neighbour search for every row, implemented as a partitioned spatial join.

1. Rows at the same point have the same neighbours, and no row needs more than n others from one
   point. So each distinct point is queried once and contributes at most n + 1 candidate rows.
2. A k-d tree built from a sample partitions space into regions with similar row counts.
   Oversized regions are split again on the executors until none remain.
3. Each point is queried in its own region, giving an upper bound on its neighbour distances.
4. The few points whose search radius overlaps other regions are also queried in those regions.
5. The results are joined back to all rows.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.features import feature_array
from shelfscope.functions.numbers import hash_fraction
from shelfscope.operators import kdtree
from shelfscope.operators.features import filter_valid_rows
from shelfscope.operators.skew import (
    get_min_keys_for_balance,
    lookup_join,
    top_n_per_group,
)
from shelfscope.workspace import checkpoint

# Pickle the kdtree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

# Each region must fit in one task's memory. Smaller regions increase parallelism, but below a
# certain size too many points lie near a region boundary.
MAX_REGION_POINTS = 50_000
_MIN_REGION_POINTS = 4_000

_SAMPLES_PER_REGION = 32
# Maximum sample size per tree, and the factor by which a region may exceed its target size.
_MAX_SAMPLES = 50_000
_REGION_SIZE_TOLERANCE = 4

_NEIGHBOURS_SCHEMA = "region bigint, point array<double>, found array<struct<distance: double, row_no: bigint>>"


def nearest_neighbours(
    rows: DataFrame,
    features: Sequence[str],
    n: int,
    region_points: int = MAX_REGION_POINTS,
) -> DataFrame:
    """Return the ``n`` nearest other rows for each valid row, or all others if there are fewer.

    Columns: ``row_no``, 1-based ``position``, ``neighbour_row_no`` and Euclidean ``distance``.
    ``region_points`` is the target region size; no region exceeds four times that size.
    """
    if n < 1:
        raise ValueError("ask for at least one neighbour")
    feature_cols = [F.col(name).cast("double") for name in features]
    valid_rows = filter_valid_rows(rows, features).select("row_no", *feature_cols)
    candidates = top_n_per_group(valid_rows, features, ["row_no"], n + 1).select(
        "row_no",
        feature_array(features).alias("point"),
        (F.col("position") == 1).alias("asks"),
    )
    neighbours = _find_nearest_to_points(
        checkpoint(candidates), len(features), n + 1, region_points
    ).select(
        *[F.col("point")[axis].alias(name) for axis, name in enumerate(features)],
        "found",
    )

    # Exclude the row itself from its point's n + 1 neighbours, or the last one if it is absent.
    self_position = F.array_position("found.row_no", F.col("row_no"))
    rank = F.col("place") + 1
    return (
        lookup_join(valid_rows, neighbours, features, "row_no")
        .withColumn(
            "skipped", F.when(self_position > 0, self_position).otherwise(n + 1)
        )
        .select("row_no", "skipped", F.posexplode("found").alias("place", "neighbour"))
        .filter(rank != F.col("skipped"))
        .select(
            "row_no",
            F.when(rank < F.col("skipped"), rank).otherwise(rank - 1).alias("position"),
            F.col("neighbour.row_no").alias("neighbour_row_no"),
            "neighbour.distance",
        )
    )


def _find_nearest_to_points(
    candidates: DataFrame, width: int, n: int, region_points: int
) -> DataFrame:
    """Return each query ``point`` with its ``n`` nearest candidates in ``found``, nearest first."""
    regions_within = _build_region_partitioner(candidates, width, region_points)
    partitioned = checkpoint(
        candidates.withColumn("region", regions_within("point", F.lit(0.0))[0])
    )
    partitioned, split_steps = _split_large_regions(
        partitioned, width, max(region_points, n)
    )

    radius = F.when(F.size("found") == n, F.array_max("found.distance")).otherwise(
        float("inf")
    )
    other_regions = F.array_remove(regions_within("point", radius), F.col("region"))
    local_results = _search(partitioned.filter("asks"), partitioned, width, n)
    local_results = checkpoint(
        local_results.withColumns({"reach": radius, "other_regions": other_regions})
    )
    boundary_queries = local_results.select(
        "point",
        "reach",
        F.col("region").alias("home"),
        F.explode("other_regions").alias("region"),
    )
    for split_step in split_steps:
        boundary_queries = split_step(boundary_queries)
    is_complete = F.size("other_regions") == 0
    merged = (
        _search(boundary_queries.filter("region != home"), partitioned, width, n)
        .drop("region")
        .union(local_results.filter(~is_complete).select("point", "found"))
        .groupBy("point")
        .agg(F.flatten(F.collect_list("found")))
    )
    neighbours = (
        local_results.filter(is_complete).select("point", "found").union(merged)
    )
    return neighbours.withColumn("found", F.slice(F.sort_array("found"), 1, n))


def _build_region_partitioner(
    candidates: DataFrame, width: int, region_points: int
) -> Callable[..., Column]:
    """Build a UDF that returns the regions within a given radius of a point."""
    row_count = max(candidates.count(), 1)
    balanced_size = row_count / get_min_keys_for_balance(candidates)
    region_points = min(region_points, max(balanced_size, _MIN_REGION_POINTS))
    fraction = min(_SAMPLES_PER_REGION / region_points, _MAX_SAMPLES / row_count)
    sample = (
        candidates.filter(hash_fraction(F.col("row_no"), 0) < fraction)
        .select("point")
        .toArrow()
    )
    sample_points = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    tree = kdtree.KdTree(sample_points, _SAMPLES_PER_REGION)

    @F.arrow_udf("array<bigint>")
    def regions_within(point: pa.Array, radius: pa.Array) -> pa.Array:
        points = point.flatten().to_numpy().reshape(-1, width)
        row_indexes, regions = tree.leaves_within(points, radius.to_numpy())
        return pa.ListArray.from_arrays(
            row_indexes.searchsorted(np.arange(len(points) + 1)), regions
        )

    return regions_within


def _split_large_regions(
    residents: DataFrame, width: int, region_points: int
) -> tuple[DataFrame, list[Callable[[DataFrame], DataFrame]]]:
    """Split oversized regions. Return the reassigned rows and the steps to route other points."""
    split_steps = []
    for level in count(1):
        size = F.col("count")
        large = (
            residents.groupBy("region")
            .count()
            .filter(size > _REGION_SIZE_TOLERANCE * region_points)
        )
        if large.isEmpty():
            return residents, split_steps
        sample_rate = F.least(
            F.lit(_SAMPLES_PER_REGION / region_points), _MAX_SAMPLES / size
        )
        num_salts = F.ceil(size / max(region_points, _MAX_SAMPLES)).alias("shares")
        large = checkpoint(large.select("region", sample_rate.alias("rate"), num_salts))
        samples = checkpoint(
            lookup_join(residents, large, ["region"], "row_no")
            .filter(hash_fraction(F.col("row_no"), level) < F.col("rate"))
            .select("region", "shares", "point")
        )
        split_steps.append(
            partial(_assign_subregions, large.drop("rate"), samples, width)
        )
        residents = checkpoint(
            split_steps[-1](residents.withColumn("reach", F.lit(0.0))).drop("reach")
        )


def _assign_subregions(
    large: DataFrame, samples: DataFrame, width: int, points: DataFrame
) -> DataFrame:
    """Assign each point in an oversized region to every subregion within its ``reach`` radius.

    A region's points are salted across tasks. Each task builds the same tree from the region's sample.
    """

    def assign_leaves(batch: pa.Table, sample: pa.Table) -> pa.Table:
        batch_points, sample_points = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            for table in (batch, sample)
        )
        tree = kdtree.KdTree(sample_points, _SAMPLES_PER_REGION)
        row_indexes, subregions = tree.leaves_within(
            batch_points, batch["reach"].to_numpy()
        )
        return (
            batch.drop_columns("share")
            .take(row_indexes)
            .append_column("part", pa.array(subregions))
        )

    joined = lookup_join(points, large, ["region"], "point")
    salt = F.pmod(F.xxhash64("point"), F.col("shares")).alias("share")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    replicated_samples = samples.selectExpr(
        "region AS region", "point AS point", "shares"
    )
    replicated_samples = replicated_samples.select("region", "point", all_salts)
    return (
        joined.dropna(subset="shares")
        .select(*points.columns, salt)
        .groupBy("region", "share")
        .cogroup(replicated_samples.groupBy("region", "share"))
        .applyInArrow(assign_leaves, points.schema.toNullable().add("part", "long"))
        .withColumn("region", F.xxhash64("region", "part"))
        .drop("part")
        .unionByName(joined.filter("shares IS NULL").drop("shares"))
    )


def _search(asking: DataFrame, residents: DataFrame, width: int, n: int) -> DataFrame:
    """For each query point and region, find the ``n`` nearest candidate rows in that region."""

    def search_region(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_points, candidate_points = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            for table in (query_table, candidate_table)
        )
        indexes, distances = kdtree.find_nearest_neighbours(
            candidate_points, query_points, n
        )
        neighbours = pa.StructArray.from_arrays(
            [distances.ravel(), candidate_table["row_no"].to_numpy()[indexes.ravel()]],
            ["distance", "row_no"],
        )
        offsets = np.arange(len(query_points) + 1) * indexes.shape[1]
        return query_table.append_column(
            "found", pa.ListArray.from_arrays(offsets, neighbours)
        )

    # Re-alias the columns to avoid ambiguous references, as both sides come from the same table.
    queries = asking.select(*[F.col(name).alias(name) for name in ("region", "point")])
    candidates = residents.select("region", "point", "row_no")
    by_region = queries.groupBy("region").cogroup(candidates.groupBy("region"))
    return by_region.applyInArrow(search_region, _NEIGHBOURS_SCHEMA)
