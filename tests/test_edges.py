"""Tests for edge cases such as empty inputs and invalid arguments."""

import pytest

from shelfscope.model import ClusterModel
from shelfscope.operators.clustering import cluster_games
from shelfscope.operators.features import fit_feature_pairs
from shelfscope.operators.kmeans import fit_kmeans
from shelfscope.operators.lloyd import fit_kmeans_stable
from shelfscope.operators.neighbours import nearest_neighbours
from shelfscope.operators.trend import forecast_trend, generate_trend_line
from shelfscope.plans import fitting, segments
from shelfscope.schema import FEATURES
from shelfscope.sources.results import ResultStore
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    SAMPLE_GAMES,
    create_dataframe,
    make_games_from_points,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        segments.assign_clusters,
        segments.cluster_profiles,
        segments.cluster_model_overlap,
        segments.cluster_model_quality,
        fitting.kmeans_warm_start,
    ],
)
def test_missing_preset_models_yield_empty_result_with_same_schema(
    spark, empty_dir, tmp_path, job
):
    result_df = job(spark, write_tables(tmp_path, games=SAMPLE_GAMES))
    assert result_df.isEmpty() and result_df.dtypes == job(spark, empty_dir).dtypes


def test_batch_of_only_invalid_requests_returns_error_status(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, games=SAMPLE_GAMES, cluster_requests=[{"request_id": 1}]
    )
    responses_df = fitting.run_cluster_requests(spark, data_dir)
    assert collect_sorted_rows(responses_df) == [
        (1, "bad_features", None, None, None, None)
    ]


def test_completed_warm_start_is_not_recomputed(spark, sample_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            fitting.kmeans_warm_start(spark, sample_dir, str(tmp_path), iterations=2)
        )
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and len(list(ResultStore(spark, str(tmp_path)).versions())) == 2
    )


@pytest.mark.parametrize(
    ("message", "call"),
    [
        ("unknown method", lambda df: cluster_games(df, method="magic")),
        ("one neighbour", lambda df: nearest_neighbours(df, FEATURES, 0)),
        ("two features", lambda df: fit_feature_pairs(df, ["price"])),
        ("one year", lambda df: forecast_trend(df, 0)),
        ("two points", lambda df: generate_trend_line(df, points=1)),
        ("one coordinate", lambda df: ClusterModel(FEATURES, {0: (1, 2)})),
    ],
)
def test_rejects_invalid_arguments(spark, message, call):
    with pytest.raises(ValueError, match=message):
        call(create_dataframe(spark, "games", SAMPLE_GAMES))


@pytest.mark.parametrize("unit", [1e-10, 1e25])
def test_stable_kmeans_separates_doubles_of_extreme_magnitude(spark, unit):
    df = spark.range(1, 5).selectExpr("id AS row_no", f"id * {unit}D AS size")
    centres = fit_kmeans_stable(df, ["size"], 2).centres
    assert [coordinate / unit for (coordinate,) in centres.values()] == pytest.approx(
        [1.5, 3.5]
    )


def test_kmeans_raises_when_a_cluster_stays_empty(spark):
    # These prices are distinct as integers but equal once cast to double for clustering.
    games_df = create_dataframe(
        spark, "games", make_games_from_points([(2**60 + i,) for i in range(4)])
    )
    with pytest.raises(RuntimeError, match="2 clusters with members"):
        fit_kmeans(games_df, ["price"], 2)
