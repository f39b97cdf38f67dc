"""Aggregate rows into distinct weighted points and compute per-cluster totals over them.

Catalog features are heavily skewed: all free games without reviews share one point. Iterative
algorithms therefore aggregate the rows once and run on the weighted points. This gives the same
sums as the raw rows and prevents frequent points from causing task skew.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.features import nearest_point, unflatten_points
from shelfscope.functions.planning import constant_map
from shelfscope.model import ClusterFit, ClusterModel, ClusterTotals
from shelfscope.operators.centres import assign_clusters
from shelfscope.workspace import checkpoint

WEIGHT_COL = "_weight"

ModelsByGroup = Mapping[int, ClusterModel]


def aggregate_weighted_points(
    df: DataFrame,
    columns: Sequence[str],
    *extra_aggs: Column,
    weight: str | None = None
) -> DataFrame:
    """Return distinct combinations of ``columns``, weighted by row count or summed ``weight``.

    The result is checkpointed so that executor loss does not trigger a rescan of the input, and
    sorted within partitions so that seeded sampling sees a deterministic order.
    """
    total_weight = F.sum(weight) if weight else F.count("*")
    points = df.groupBy(*columns).agg(total_weight.alias(WEIGHT_COL), *extra_aggs)
    return checkpoint(points.sortWithinPartitions(*columns))


def evaluate_fit(
    df: DataFrame, model: ClusterModel, weight: str | None = None
) -> ClusterFit:
    """Compute each cluster's size, cost and feature sums, optionally weighted by ``weight``."""
    feature_cols = [F.col(name) for name in model.features]
    aggregates = _build_cluster_aggregates(
        feature_cols, F.col(weight) if weight else F.lit(1), "double"
    )
    cluster_rows = (
        assign_clusters(df, model).groupBy("prediction").agg(*aggregates).collect()
    )
    totals = {
        cluster_id: ClusterTotals(members, cost, tuple(sums))
        for cluster_id, members, cost, *sums in cluster_rows
    }
    return ClusterFit(model, totals)


class GroupedPoints:
    """Grouped weighted points, evaluated against one model per group in a single pass.

    The integer column ``key`` identifies a point's group. Each model has at most ``k`` centres.
    Features are multiplied by their entry in ``scales``, then summed as ``sum_type``.
    """

    def __init__(
        self,
        points: DataFrame,
        key: str,
        features: Sequence[str],
        k: int,
        sum_type: str = "double",
        scales: Mapping[str, float] | None = None,
    ) -> None:
        self.points = points
        self.key = key
        self.features = tuple(features)
        self._scales = [(scales or {}).get(name, 1) for name in features]
        scaled_cols = [
            F.col(name) * scale for name, scale in zip(features, self._scales)
        ]
        centre_index, squared_distance = nearest_point(
            features, unflatten_points("_centres", k, len(features))
        )
        self._nearest = {"place": centre_index, "squared_distance": squared_distance}
        self._totals = _build_cluster_aggregates(
            scaled_cols, F.col(WEIGHT_COL), sum_type
        )

    def assigned(self, models: ModelsByGroup) -> DataFrame:
        """Return the points of the given groups, with the nearest centre's index as ``place``."""
        flattened_centres = {
            key: list(chain(*model.centres.values())) for key, model in models.items()
        }
        centres = constant_map(flattened_centres, "array<double>")[F.col(self.key)]
        matched_df = self.points.withColumn("_centres", centres).filter(
            "_centres is not null"
        )
        return matched_df.withColumns(self._nearest)

    def measure(self, models: ModelsByGroup) -> dict[int, ClusterFit]:
        """Compute each cluster's size, cost and feature sums for the given groups."""
        totals_df = self.assigned(models).groupBy(self.key, "place").agg(*self._totals)
        totals = defaultdict(dict)
        for key, centre_index, members, cost, *sums in totals_df.collect():
            cluster_id = list(models[key].centres)[centre_index]
            sums = tuple(
                float(total) / scale for total, scale in zip(sums, self._scales)
            )
            totals[key][cluster_id] = ClusterTotals(members, cost, sums)
        return {key: ClusterFit(model, totals[key]) for key, model in models.items()}


def _build_cluster_aggregates(
    feature_cols: Sequence[Column], weight: Column, sum_type: str
) -> list[Column]:
    sums = [F.sum(column.cast(sum_type) * weight) for column in feature_cols]
    return [F.sum(weight), F.sum(F.col("squared_distance") * weight), *sums]
