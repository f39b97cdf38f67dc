"""Test the closed-form silhouette score against a brute-force pairwise computation."""

import numpy as np
import pytest

from shelfscope.model import ClusterModel
from shelfscope.operators.comparison import evaluate_models
from shelfscope.plans.segments import cluster_model_quality
from shelfscope.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.kmeans_laws import (
    to_matrix,
    find_nearest_centres,
    read_games_with_features,
)
from tests.support.tables import create_dataframe, make_games_from_points, read_rows


def silhouette(points: np.ndarray, clusters: np.ndarray) -> float | None:
    cluster_ids = np.unique(clusters)
    if len(cluster_ids) < 2:
        return None
    sizes, scores = np.bincount(clusters), []
    for point, cluster_id in zip(points, clusters):
        distance_sums = np.bincount(
            clusters, weights=((points - point) ** 2).sum(axis=1)
        )
        a = distance_sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        b = min(
            distance_sums[other_id] / sizes[other_id]
            for other_id in cluster_ids
            if other_id != cluster_id
        )
        scores.append((b - a) / max(a, b) if sizes[cluster_id] > 1 else 0)
    return float(np.mean(scores))


def test_cost_and_silhouette_of_every_preset_model(spark, data_dir):
    points = to_matrix(read_games_with_features(data_dir))
    expected = []
    presets = sorted(
        read_rows(data_dir, "preset_centres"), key=lambda row: row["centre_no"]
    )
    for name in {row["model_name"] for row in presets}:
        centres = to_matrix([row for row in presets if row["model_name"] == name])
        clusters = find_nearest_centres(points, centres)
        cost = float(((points - centres[clusters]) ** 2).sum())
        expected.append((name, len(set(clusters)), cost, silhouette(points, clusters)))
    assert_same_rows(
        collect_sorted_rows(cluster_model_quality(spark, data_dir)), expected
    )


def test_rejects_models_with_different_features(spark, sample_dir):
    models = {name: ClusterModel((name,), {0: (1,)}) for name in ("price", "ccu")}
    with pytest.raises(ValueError, match="same features"):
        evaluate_models(read_table(spark, sample_dir, "games"), models)


def test_silhouette_is_numerically_stable_for_tight_cluster_far_from_centre(spark):
    midpoint = 10**9
    games_df = create_dataframe(
        spark,
        "games",
        make_games_from_points(
            [(midpoint + offset,) for offset in (-3, -2, -2, 1, 3, 4)]
        ),
    )
    model = ClusterModel(("price",), {0: (0,), 1: (2 * midpoint,)})
    assert evaluate_models(
        games_df, {"far": model}
    ).first().silhouette == pytest.approx(0.857122)
