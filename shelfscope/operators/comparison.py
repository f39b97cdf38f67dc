"""Compare models that use the same features, sharing a single scan across all models."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.features import squared_distance
from shelfscope.functions.planning import constant_map
from shelfscope.model import ClusterFit, ClusterModel
from shelfscope.operators.centres import nearest_centre
from shelfscope.operators.features import filter_valid_rows
from shelfscope.operators.weighted import (
    WEIGHT_COL,
    GroupedPoints,
    aggregate_weighted_points,
)
from shelfscope.sources.small import create_local_dataframe

_OVERLAP_SCHEMA = (
    "model_a string, model_b string, prediction_a int, prediction_b int, members bigint,"
    " share_of_a double"
)
_QUALITY_SCHEMA = "model_name string, clusters_used int, cost double, silhouette double"
_CLUSTER_MOMENTS_TYPE = (
    "array<struct<members: bigint, mean: array<double>, variance: double>>"
)


def compute_model_overlap(
    df: DataFrame, models: Mapping[str, ClusterModel]
) -> DataFrame:
    """Cross-tabulate the cluster assignments of each pair of models.

    Rows are grouped by all models' predictions at once, then rolled up into pairwise counts.
    """
    if len(models) < 2:
        return create_local_dataframe(df.sparkSession, [], _OVERLAP_SCHEMA)
    columns = {name: f"model_{i}" for i, name in enumerate(sorted(models))}
    predictions = [
        nearest_centre(models[name])[0].alias(column)
        for name, column in columns.items()
    ]
    pairs = [
        F.struct(
            F.lit(a).alias("model_a"),
            F.lit(b).alias("model_b"),
            F.col(columns[a]).alias("prediction_a"),
            F.col(columns[b]).alias("prediction_b"),
        )
        for a, b in combinations(columns, 2)
    ]
    cluster_a_window = Window.partitionBy("model_a", "model_b", "prediction_a")
    return (
        filter_valid_rows(df, _get_shared_features(models))
        .groupBy(*predictions)
        .count()
        .select(F.inline(F.array(*pairs)), "count")
        .groupBy("model_a", "model_b", "prediction_a", "prediction_b")
        .agg(F.sum("count").alias("members"))
        .withColumn(
            "share_of_a", F.col("members") / F.sum("members").over(cluster_a_window)
        )
    )


def evaluate_models(df: DataFrame, models: Mapping[str, ClusterModel]) -> DataFrame:
    """Compute each model's cost and exact silhouette score using squared Euclidean distance.

    No pairwise distances are needed: a row's mean squared distance to a cluster's members equals
    its squared distance to their mean plus their variance. One pass over the weighted points
    computes the means, a second computes the variances, and a third scores the points.
    """
    if not models:
        return create_local_dataframe(df.sparkSession, [], _QUALITY_SCHEMA)
    features = _get_shared_features(models)
    models_by_index = dict(enumerate(models.values()))
    points = aggregate_weighted_points(filter_valid_rows(df, features), features)
    model_points = points.withColumn(
        "model_no", F.explode(F.lit(list(models_by_index)))
    )
    grouped = GroupedPoints(
        model_points, "model_no", features, max(m.k for m in models.values())
    )
    fits = grouped.measure(models_by_index)
    silhouettes = _compute_silhouette_scores(grouped, fits)
    metrics = [
        (name, fits[i].clusters_used, fits[i].cost, silhouettes.get(i))
        for i, name in enumerate(models)
    ]
    return create_local_dataframe(df.sparkSession, metrics, _QUALITY_SCHEMA)


def _get_shared_features(models: Mapping[str, ClusterModel]) -> tuple[str, ...]:
    features, *others = {model.features for model in models.values()}
    if others:
        raise ValueError("models can be compared only if they have the same features")
    return features


def _compute_silhouette_scores(
    grouped: GroupedPoints, fits: Mapping[int, ClusterFit]
) -> dict[int, float]:
    """The mean score under each model that has at least two clusters with members."""
    fits = {key: fit for key, fit in fits.items() if fit.clusters_used > 1}
    if not fits:
        return {}

    def mean_distance_to(cluster: Column) -> Column:
        mean = [cluster["mean"][axis] for axis in range(len(grouped.features))]
        return squared_distance(grouped.features, mean) + cluster["variance"]

    assigned = grouped.assigned({key: fit.model for key, fit in fits.items()})
    moments = _compute_cluster_moments(assigned, grouped, fits)
    cluster_index = F.col("place")
    cluster_size = F.col("shapes")[cluster_index]["members"]
    # Exclude the row itself (distance 0) from its cluster's mean. Singleton clusters yield null.
    intra_distance = F.col("distances")[cluster_index] * F.try_divide(
        cluster_size, cluster_size - 1
    )
    inter_distance = F.array_min(F.filter("distances", lambda _, i: i != cluster_index))
    score = F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other"))
    scores = (
        assigned.withColumn(
            "shapes", constant_map(moments, _CLUSTER_MOMENTS_TYPE)[F.col(grouped.key)]
        )
        .withColumn("distances", F.transform("shapes", mean_distance_to))
        .withColumns({"own": intra_distance, "other": inter_distance})
        .groupBy(grouped.key)
        .agg(
            F.sum(F.coalesce(score, F.lit(0.0)) * F.col(WEIGHT_COL)) / F.sum(WEIGHT_COL)
        )
    )
    return dict(scores.collect())


def _compute_cluster_moments(
    assigned: DataFrame, grouped: GroupedPoints, fits: Mapping[int, ClusterFit]
) -> dict[int, list[dict | None]]:
    """Return the size, mean and variance of each model's clusters in order, or None if empty.

    Variances are computed directly around the means. Deriving them from the cost would lose the
    variance of a tight cluster far from its centre to floating-point rounding.
    """
    means = {key: list(fit.moved().centres.values()) for key, fit in fits.items()}
    mean = constant_map(means, "array<array<double>>")[F.col(grouped.key)][
        F.col("place")
    ]
    sq_distance = squared_distance(
        grouped.features, [mean[i] for i in range(len(grouped.features))]
    )
    cluster_stats = assigned.groupBy(grouped.key, "place").agg(
        F.sum(WEIGHT_COL), F.sum(sq_distance * F.col(WEIGHT_COL)) / F.sum(WEIGHT_COL)
    )
    moments = {key: [None] * fit.model.k for key, fit in fits.items()}
    for key, index, size, variance in cluster_stats.collect():
        moments[key][index] = {
            "members": size,
            "mean": means[key][index],
            "variance": variance,
        }
    return moments
