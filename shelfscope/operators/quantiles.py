"""Exact medians and quantiles computed from value counts.

Prices and review counts have low cardinality, so a task's value counts are smaller than a
high-accuracy quantile sketch of its rows. Unlike sketches, they are also merged in parallel
rather than in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.workspace import checkpoint


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative counts that :func:`quantile` and :func:`median` need, ignoring null values.

    ``histogram`` has one row per group and value, with its frequency in ``count_col``. Counts are
    summed within value buckets and then across buckets, so no task sorts an entire group.
    Values are bucketed by their square root, so both the number and the width of the buckets grow
    only with the square root of the largest value.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    signed_sqrt = F.signum(value_col) * F.sqrt(F.abs(F.col(value_col).cast("double")))
    bucket = F.coalesce(F.floor(signed_sqrt), F.lit(0))
    bucketed = checkpoint(histogram.withColumn("_range", bucket))

    bucket_count = F.sum(non_null_count)
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = bucketed.groupBy(*group_cols, "_range").agg(
        (F.sum(bucket_count).over(group_window.orderBy("_range")) - bucket_count).alias(
            "_before"
        ),
        F.sum(bucket_count).over(group_window).alias("_total"),
    )
    running_count = F.sum(non_null_count).over(
        Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    )
    return bucketed.join(bucket_offsets, [*group_cols, "_range"]).withColumn(
        "_rank", F.col("_before") + running_count
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% of rows at or below it."""
    return F.min(
        F.when(100 * F.col("_rank") >= percent * F.col("_total"), F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    upper_median = F.min(F.when(2 * F.col("_rank") > F.col("_total"), F.col(value_col)))
    return quantile(value_col, 50) / 2 + upper_median / 2


def compute_feature_quantiles(
    assigned: DataFrame, features: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the exact quantile ``value`` per cluster, feature and percent, without interpolation."""
    group_cols = ["prediction", "feature"]
    unpivoted = assigned.unpivot("prediction", list(features), "feature", "value")
    quantiles = [
        F.struct(
            F.lit(percent).alias("percent"), quantile("value", percent).alias("value")
        )
        for percent in percents
    ]
    return (
        with_cumulative_counts(
            unpivoted.groupBy(*group_cols, "value").count(),
            group_cols,
            "value",
            "count",
        )
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("members"), F.array(*quantiles).alias("quantiles"))
        .select(*group_cols, "members", F.inline("quantiles"))
        .select(*group_cols, "percent", "members", "value")
    )
