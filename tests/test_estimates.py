"""Test approximate aggregates, sampling and nearest neighbours against brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.operators import kdtree, neighbours
from shelfscope.operators.neighbours import nearest_neighbours
from shelfscope.operators.sketches import find_frequent_points, approx_distinct_by_year
from shelfscope.plans import estimates
from shelfscope.plans.shared_sql import (
    ASSIGNED_GAMES,
    PLAUSIBLE_GAMES,
    normalize_text_sql,
)
from shelfscope.schema import FEATURES
from shelfscope.sources.tables import read_table
from tests.support.compare import collect_sorted_rows, run_sql, fetch_sql_rows
from tests.support.kmeans_laws import (
    to_matrix,
    compute_squared_distances,
    read_games_with_features,
)
from tests.support.tables import (
    create_dataframe,
    make_games_from_points,
    read_rows,
    write_tables,
)


def group_games_by_cluster(data_dir: str) -> dict[int, list[dict]]:
    games_by_cluster = defaultdict(list)
    for game in run_sql(
        data_dir, f"FROM ({ASSIGNED_GAMES}) ORDER BY row_no"
    ).to_pylist():
        games_by_cluster[game["prediction"]].append(game)
    return games_by_cluster


def test_quantiles_match_nearest_rank_values(spark, data_dir):
    clusters = group_games_by_cluster(data_dir)
    rows = collect_sorted_rows(estimates.approx_feature_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        product(clusters, FEATURES, (1, 25, 50, 75, 99))
    )
    for prediction, feature, percentile, cluster_size, value in rows:
        values = sorted(game[feature] for game in clusters[prediction])
        assert cluster_size == len(values)
        assert value == values[math.ceil(cluster_size * percentile / 100) - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"SELECT year, appid, {normalize_text_sql('developer')} FROM ({PLAUSIBLE_GAMES})"
    games = fetch_sql_rows(data_dir, query)
    rows = collect_sorted_rows(estimates.approx_yearly_distinct(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        Counter(year for year, _, _ in games).items()
    )
    for year, _, *approx_counts in rows:
        appids = {appid for y, appid, _ in games if y == year}
        developers = {developer for y, _, developer in games if y == year}
        cumulative_developers = {developer for y, _, developer in games if y <= year}
        exact_counts = [
            len(values - {None, ""})
            for values in (appids, developers, cumulative_developers)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_distinct_counts_stay_accurate_at_high_cardinality(spark):
    games_df = spark.range(900_000).selectExpr(
        "2000 + id % 3 as year",
        "id as appid",
        "concat('Studio ', id div 2) as developer",
    )
    expected = [
        (2000, *[300_000] * 4),
        *((y, *[300_000] * 3, 450_000) for y in (2001, 2002)),
    ]
    assert np.array(
        collect_sorted_rows(approx_distinct_by_year(games_df))
    ) == pytest.approx(np.array(expected), rel=0.05)


def test_finds_all_frequent_points_with_exact_counts(spark, data_dir):
    games = read_games_with_features(data_dir, FEATURES[:2])
    counts = Counter((game["price"], game["positive_reviews"]) for game in games)
    expected = sorted(
        (*point, n) for point, n in counts.items() if n * 200 >= len(games)
    )
    assert (
        collect_sorted_rows(estimates.approx_crowded_points(spark, data_dir))
        == expected
    )


def test_finds_point_exactly_at_support_threshold_among_unique_points(spark):
    df = spark.range(0, 40_000, numPartitions=7).selectExpr(
        "if(id % 200 = 0, -1, id) x", "0 y"
    )
    assert collect_sorted_rows(find_frequent_points(df, "x", "y", 0.005)) == [
        (-1, 0, 200)
    ]


def test_random_sample_draws_up_to_twenty_members_uniformly_per_cluster(
    spark, data_dir
):
    clusters = group_games_by_cluster(data_dir)
    rows = estimates.cluster_random_sample(spark, data_dir).collect()
    sample_sizes = Counter(
        prediction for prediction, _ in {(row.prediction, row.row_no) for row in rows}
    )
    assert sample_sizes == {
        cluster_id: min(len(games), 20) for cluster_id, games in clusters.items()
    }
    assert len(rows) == sample_sizes.total()
    relative_ranks = []
    for row in rows:
        members = [
            (g["row_no"], g["appid"], g["name"]) for g in clusters[row.prediction]
        ]
        assert row.members == len(members) and row[:3] in members
        if row.members >= 100:
            relative_ranks.append((members.index(row[:3]) + 1) / row.members)
    assert not relative_ranks or 0.25 < np.mean(relative_ranks) < 0.75


def test_random_sample_depends_on_seed_not_file_layout(spark, awkward_dir, tmp_path):
    tables = {
        name: read_rows(awkward_dir, name)[::-1] for name in ("games", "preset_centres")
    }
    reordered_dir = write_tables(tmp_path, files=5, **tables)
    sample = collect_sorted_rows(estimates.cluster_random_sample(spark, awkward_dir))
    assert (
        collect_sorted_rows(estimates.cluster_random_sample(spark, reordered_dir))
        == sample
    )
    assert (
        collect_sorted_rows(
            estimates.cluster_random_sample(spark, reordered_dir, seed=2)
        )
        != sample
    )


def assert_exact_neighbours(result_df, games, n=5):
    points = to_matrix(games)
    neighbours_by_index = defaultdict(list)
    index_by_row_no = {game["row_no"]: index for index, game in enumerate(games)}
    for row_no, *neighbour in collect_sorted_rows(result_df):
        neighbours_by_index[index_by_row_no[row_no]].append(neighbour)
    assert len(neighbours_by_index) == (len(games) if len(games) > 1 else 0)
    for index, neighbours in neighbours_by_index.items():
        ranks, row_nos, distances = zip(*neighbours)
        exact_distances = np.sqrt(((points - points[index]) ** 2).sum(axis=1))
        neighbour_indexes = [index_by_row_no[row_no] for row_no in row_nos]
        assert ranks == tuple(range(1, min(n, len(games) - 1) + 1))
        assert len({index, *neighbour_indexes}) == len(neighbour_indexes) + 1
        assert np.allclose(distances, exact_distances[neighbour_indexes])
        assert np.allclose(distances, np.sort(exact_distances)[1 : n + 1])


def test_similar_games_match_exact_nearest_neighbours(spark, data_dir):
    assert_exact_neighbours(
        estimates.approx_similar_games(spark, data_dir),
        read_games_with_features(data_dir),
    )


def test_finds_neighbours_across_small_region_boundaries(spark, data_dir):
    result_df = nearest_neighbours(
        read_table(spark, data_dir, "games"), FEATURES, 5, region_points=40
    )
    assert_exact_neighbours(result_df, read_games_with_features(data_dir))


def test_region_size_stays_bounded_with_small_sample(spark, sample_dir, monkeypatch):
    original_search = neighbours._search
    max_region_sizes = []

    def measure_and_search(queries_df, candidates_df, *args):
        max_region_sizes.append(
            max(size for _, size in candidates_df.groupBy("region").count().collect())
        )
        return original_search(queries_df, candidates_df, *args)

    monkeypatch.setattr(neighbours, "_MAX_SAMPLES", 100)
    monkeypatch.setattr(neighbours, "_search", measure_and_search)
    games_df = read_table(spark, sample_dir, "games")
    result_df = nearest_neighbours(games_df, FEATURES, 5, region_points=40)
    assert_exact_neighbours(result_df, read_games_with_features(sample_dir))
    assert max(max_region_sizes) <= 4 * 40


@pytest.mark.parametrize(
    "points",
    [
        [(1, 1, 1)],
        [(1, 1, 1), (1, 1, 1), (4, 5, 1)],
        [(0, 0, 0)] * 300 + [(0, 10**12, 0)],
    ],
    ids=["alone", "fewer than five others", "one crowd"],
)
def test_neighbours_are_exact_with_few_or_duplicate_points(spark, points):
    games = make_games_from_points(points)
    assert_exact_neighbours(
        nearest_neighbours(create_dataframe(spark, "games", games), FEATURES, 5), games
    )


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 4),
    st.sampled_from([2, 30, 10**9]),
)
def test_kdtree_search_matches_brute_force(seed, num_points, num_dims, upper_bound):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(0, upper_bound, (n, num_dims)).astype(float)
        for n in (num_points, 50)
    )
    indexes, distances = kdtree.find_nearest_neighbours(points, queries, 6)
    exact_distances = np.sqrt(compute_squared_distances(queries, points))
    assert np.allclose(np.take_along_axis(exact_distances, indexes, axis=1), distances)
    assert np.allclose(np.sort(distances), np.sort(exact_distances)[:, :6])
