"""Aggregations that shuffle mergeable sketches instead of rows.

By default, Spark merges all of a group's partial sketches in a single task. Here the input
partitions are first grouped into merge partitions, so each task merges only a small fraction.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import normalize_name
from shelfscope.operators.skew import broadcast_if_small

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch with m counters has an error below 3/m of the row count. With this many
# counters per possible frequent point, the error is under a tenth of the requested share.
_COUNTERS_PER_POINT = 30

_MERGE_PARTITIONS = 128


def approx_distinct_by_year(releases: DataFrame) -> DataFrame:
    """Estimate the distinct apps, developers and cumulative developers for each year with releases.

    The cumulative count is a union of the yearly sketches, so each developer is counted once.
    """
    yearly_sketches = (
        _with_merge_partition(releases)
        .groupBy("year", "part")
        .agg(
            F.count("*").alias("published_games"),
            F.hll_sketch_agg("appid", _HLL_LG_CONFIG_K).alias("apps"),
            F.hll_sketch_agg(
                normalize_name(F.col("developer")), _HLL_LG_CONFIG_K
            ).alias("developers"),
        )
        .groupBy("year")
        .agg(
            F.sum("published_games").alias("published_games"),
            F.hll_union_agg("apps").alias("app_sketch"),
            F.hll_union_agg("developers").alias("developer_sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("developer_sketch").over(Window.orderBy("year"))
    return yearly_sketches.select(
        "year",
        "published_games",
        F.hll_sketch_estimate("app_sketch").alias("apps"),
        F.hll_sketch_estimate("developer_sketch").alias("developers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("developers_so_far"),
    )


def find_frequent_points(
    rows: DataFrame, x: str, y: str, min_share: float
) -> DataFrame:
    """Return the points that account for at least ``min_share`` of the rows, with ``games_at_point``.

    Any such point reaches that share in at least one merge partition. Each partition's
    frequent-items sketch returns twice as many candidates as can qualify, which more than covers
    the sketch's error. A second scan counts only those candidates, so the result is exact without
    shuffling all points.
    """
    max_frequent_points = math.ceil(1 / min_share)
    num_counters = _COUNTERS_PER_POINT * max_frequent_points
    top_k = 2 * max_frequent_points
    points = rows.select(x, y).dropna().withColumn("item", F.xxhash64(x, y))
    candidates = (
        _with_merge_partition(points)
        .groupBy("part")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "item", F.lit(num_counters)
            ).alias("sketch")
        )
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k)))
        )
        .select("item", F.lit(True).alias("is_candidate"))
        .distinct()
    )
    return (
        points.join(
            broadcast_if_small(candidates, top_k * _MERGE_PARTITIONS), "item", "left"
        )
        .groupBy(
            *[F.when(F.col("is_candidate"), F.col(axis)).alias(axis) for axis in (x, y)]
        )
        .agg(F.count("*").alias("games_at_point"))
        .withColumn("all_games", F.sum("games_at_point").over(Window.partitionBy()))
        .filter(
            F.col(x).isNotNull()
            & (F.col("games_at_point") / F.col("all_games") >= min_share)
        )
        .drop("all_games")
    )


def _with_merge_partition(rows: DataFrame) -> DataFrame:
    """Add ``part``, constant per input partition so each task still builds one sketch per group."""
    return rows.withColumn("part", F.spark_partition_id() % _MERGE_PARTITIONS)
