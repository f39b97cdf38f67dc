"""Test randomly initialized k-means fits against brute-force checks of k-means invariants."""

from itertools import combinations

import numpy as np
import pytest

from shelfscope.operators.clustering import cluster_games
from shelfscope.operators.lloyd import fit_kmeans_stable
from shelfscope.plans import fitting, plotting
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS
from shelfscope.sources.models import load_model
from shelfscope.sources.results import ResultStore
from shelfscope.sources.small import create_local_dataframe
from tests.support.compare import collect_sorted_rows
from tests.support.kmeans_laws import (
    CENTRE_COLUMNS,
    assert_converged,
    extract_centres,
    to_matrix,
    find_nearest_centres,
    compute_squared_distances,
    read_games_with_features,
)
from tests.support.tables import (
    SAMPLE_GAMES,
    create_dataframe,
    make_games_from_points,
    read_rows,
    write_tables,
)


def assert_assigned_to_nearest(rows, points, centres):
    assert [row.prediction for row in rows] == list(
        find_nearest_centres(points, centres)
    )


def assert_cluster_totals(rows, points, centres):
    """Assert that the rows, ordered by cluster, hold each cluster's member count and cost."""
    clusters = find_nearest_centres(points, centres)
    squared_distances = compute_squared_distances(points, centres)
    for cluster_id, row in enumerate(rows):
        assert (row.prediction, row.members) == (
            cluster_id,
            (clusters == cluster_id).sum(),
        )
        assert row.cost == pytest.approx(
            squared_distances[clusters == cluster_id, cluster_id].sum()
        )


def get_first_twenty_members(games, centres):
    """Return (cluster ID, position, game) for the first twenty members of each cluster."""
    clusters = find_nearest_centres(to_matrix(games), centres)
    return [
        (cluster_id, position, games[index])
        for cluster_id in range(len(centres))
        for position, index in enumerate(
            np.flatnonzero(clusters == cluster_id)[:20], start=1
        )
    ]


@pytest.mark.parametrize("method", ["mllib", "stable"])
def test_finds_three_well_separated_clusters(spark, method):
    model, assigned_df = cluster_games(
        create_dataframe(spark, "games", SAMPLE_GAMES), k=3, method=method
    )
    expected = [(33, 11, 1), (2032, 500, 50), (9933, 90000, 9000)]
    assert np.array(sorted(model.centres.values())) == pytest.approx(np.array(expected))
    assert collect_sorted_rows(assigned_df, "appid") == [
        (appid,) for appid in range(1, 10)
    ]


@pytest.mark.parametrize("method", ["mllib", "stable"])
@pytest.mark.parametrize(
    "points",
    [
        [(99, 1, 1)] * 3,
        [(0, 0, 0)] * 50 + [(99, 1, 1)] * 3,
        [(0, 0, 0)] * 500 + [(0, 10 ** (2 * power), 0) for power in range(8)],
    ],
    ids=["one point", "two points", "each outlier dwarfs the next"],
)
def test_returns_k_clusters_unless_fewer_distinct_points(spark, method, points):
    model, _ = cluster_games(
        create_dataframe(spark, "games", make_games_from_points(points)),
        k=7,
        method=method,
    )
    assert_converged(np.array(points, float), np.array(list(model.centres.values())), 7)


def test_clusters_any_table_with_numeric_columns(spark):
    parts = [("a", 1.0), ("b", 1.5), ("c", 90.0), ("d", float("inf")), ("e", None)]
    parts_df = create_local_dataframe(spark, parts, "part string, size double")
    model, assigned_df = cluster_games(parts_df, ["size"], k=2, identity=["part"])
    centres = [
        (part, *model.centres[cluster_id])
        for part, cluster_id in collect_sorted_rows(assigned_df, "part", "prediction")
    ]
    assert centres == [("a", 1.25), ("b", 1.25), ("c", 90.0)]


@pytest.mark.parametrize(
    "bad",
    [
        {"k": 1},
        {"k": 2.5},
        {"features": []},
        {"features": ["price", "positive_reviews", "price"]},
        {"features": ["price", "positive_reviews", "genre"]},
        {"features": ["price", "positive_reviews", "nope"]},
        {"x": "ccu"},
    ],
    ids=str,
)
def test_rejects_invalid_settings_before_reading_data(spark, tmp_path, bad):
    # The file is deliberately corrupt: reading it would raise a different exception type.
    (tmp_path / "games.parquet").write_text("not a Parquet file")
    with pytest.raises(ValueError):
        plotting.cluster_scatter(spark, str(tmp_path), **bad)


@pytest.mark.parametrize(
    "features", [FEATURES, ("discount", "initial_price"), ("initial_price",)]
)
def test_stable_fit_is_bitwise_identical_across_partition_counts(
    spark, settings, features
):
    rng = np.random.default_rng(3)
    games = make_games_from_points(rng.integers(0, 3000, (300, 3)).tolist())
    for game in games:
        game |= {
            "discount": rng.random() * 2**60,
            "initial_price": int(rng.integers(2**62)),
        }
    models = []
    for num_partitions in (1, 7):
        settings(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.enabled": "false",
            }
        )
        games_df = create_dataframe(spark, "games", games).repartition(num_partitions)
        models.append(fit_kmeans_stable(games_df, features, k=3, iterations=3))
    assert models[0] == models[1] and models[0].k == 3


def test_cluster_catalog(spark, data_dir):
    games = read_games_with_features(data_dir)
    rows = sorted(fitting.cluster_catalog(spark, data_dir).collect())
    columns = [*IDENTITY_COLUMNS, *FEATURES]
    assert [[row[name] for name in columns] for row in rows] == [
        [g[n] for n in columns] for g in games
    ]
    assert_converged(to_matrix(games), extract_centres(rows), 5)
    assert_assigned_to_nearest(rows, to_matrix(games), extract_centres(rows))


def test_cluster_report(spark, data_dir):
    def format_cell(value):
        text = None if value is None else str(value)
        return text[:17] + "..." if text and len(text) > 20 else text

    games = read_games_with_features(data_dir)
    rows = plotting.cluster_report(spark, data_dir).collect()
    assert_converged(to_matrix(games), extract_centres(rows), 5)
    assert [row[:8] for row in rows] == [
        (
            cluster_id,
            position,
            g["row_no"],
            format_cell(g["appid"]),
            format_cell(g["name"]),
            *(g[f] for f in FEATURES),
        )
        for cluster_id, position, g in get_first_twenty_members(
            games, extract_centres(rows)
        )
    ]


def test_cluster_scatter(spark, data_dir):
    games = read_games_with_features(data_dir)
    rows = plotting.cluster_scatter(spark, data_dir).collect()
    centres = extract_centres(rows, "cluster_label")
    assert_converged(to_matrix(games), centres, 5)
    assert sorted(row[:6] for row in rows) == [
        (
            f"Cluster {cluster_id + 1}",
            *(g[n] for n in IDENTITY_COLUMNS),
            g["price"] / 100,
            g["positive_reviews"],
        )
        for cluster_id, _, g in get_first_twenty_members(games, centres)
    ]


def test_allows_same_feature_on_both_axes(spark, tmp_path):
    data_dir = write_tables(tmp_path, games=SAMPLE_GAMES)
    points_df = plotting.cluster_scatter(
        spark, data_dir, ["price"], k=2, x="price", y="price"
    )
    assert collect_sorted_rows(points_df.filter("appid = 4"), "x", "y") == [
        (19.99, 19.99)
    ]


def test_cluster_screen_sections_share_one_fit(spark, data_dir):
    rows = plotting.cluster_and_drill_down(spark, data_dir).collect()
    games = read_games_with_features(data_dir)
    centres = extract_centres([r for r in rows if r.section == "centre"])
    assert_converged(to_matrix(games), centres, 5)
    plotted = get_first_twenty_members(games, centres)
    for section in ("report", "scatter", "point_index"):
        actual = sorted(
            (row.prediction, row.row_no) for row in rows if row.section == section
        )
        assert actual == [
            (cluster_id, game["row_no"]) for cluster_id, _, game in plotted
        ]

    def find_hovered_row_no(hover):
        def matches_coordinate(game, axis, value):
            return value is not None and game[axis] == (
                round(value * 100, 1) if axis == "price" else value
            )

        for _, _, game in plotted:
            if all(
                matches_coordinate(game, hover[f"{a}_axis"], hover[a]) for a in "xy"
            ):
                return game["row_no"]

    hovers = read_rows(data_dir, "hover_events")
    feature_hovers = [
        hover for hover in hovers if {hover["x_axis"], hover["y_axis"]} <= {*FEATURES}
    ]
    hover_rows = [row for row in rows if row.section == "hover"]
    expected = {
        hover["event_id"]: find_hovered_row_no(hover) for hover in feature_hovers
    }
    assert sorted((row.event_id, row.row_no) for row in hover_rows) == sorted(
        expected.items()
    )
    assert all((row.label is None) == (row.row_no is None) for row in hover_rows)


def test_cluster_catalog_scaled(spark, data_dir):
    points = to_matrix(read_games_with_features(data_dir))
    rows = sorted(fitting.cluster_catalog_scaled(spark, data_dir).collect())
    z_scores = to_matrix(rows, ["z_price", "z_positive", "z_negative"])
    if rows:
        assert z_scores == pytest.approx(
            (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
        )
    assert len(rows) == len(points)
    assert_converged(z_scores, extract_centres(rows), 5)
    assert_assigned_to_nearest(rows, z_scores, extract_centres(rows))


def test_scales_constant_feature_to_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, 3, games=make_games_from_points([(99, n, 1) for n in range(49)])
    )
    scaled_df = fitting.cluster_catalog_scaled(spark, data_dir)
    assert set(collect_sorted_rows(scaled_df, "z_price", "z_negative")) == {(0.0, 0.0)}


def test_cluster_catalog_log_scaled(spark, data_dir):
    def signed_log1p(values):
        return np.sign(values) * np.log1p(np.abs(values))

    points = signed_log1p(to_matrix(read_games_with_features(data_dir)))
    rows = sorted(fitting.cluster_catalog_log_scaled(spark, data_dir).collect())
    assert_converged(points, signed_log1p(extract_centres(rows)), 5)
    assert_assigned_to_nearest(rows, points, signed_log1p(extract_centres(rows)))


def test_kmeans_fit_on_sample(spark, data_dir):
    points = to_matrix(read_games_with_features(data_dir))
    rows = sorted(fitting.kmeans_fit_on_sample(spark, data_dir).collect())
    sample_mask = np.array([row.in_sample for row in rows], bool)
    assert abs(sample_mask.sum() - len(points) / 10) <= 2 * len(points) ** 0.5
    assert_converged(points[sample_mask], extract_centres(rows), 5)
    assert_assigned_to_nearest(rows, points, extract_centres(rows))


def test_empty_sample_falls_back_to_all_games(spark, tmp_path):
    data_dir = write_tables(tmp_path, games=SAMPLE_GAMES)
    result = fitting.kmeans_fit_on_sample(spark, data_dir, fraction=1e-9)
    assert collect_sorted_rows(result, "in_sample") == [(True,)] * 9


def test_kmeans_k_sweep(spark, data_dir):
    points = to_matrix(read_games_with_features(data_dir))
    rows = fitting.kmeans_k_sweep(spark, data_dir).collect()
    for k in range(2, 8):
        clusters = sorted(row for row in rows if row.k == k)
        assert_converged(points, extract_centres(clusters), k)
        assert_cluster_totals(clusters, points, extract_centres(clusters))


def test_kmeans_feature_subsets(spark, data_dir):
    rows = fitting.kmeans_feature_subsets(spark, data_dir).collect()
    for subset in (s for size in (1, 2, 3) for s in combinations(FEATURES, size)):
        points = to_matrix(read_games_with_features(data_dir, subset), subset)
        clusters = sorted(row for row in rows if row.features == ",".join(subset))
        subset_columns = [
            column for column, name in zip(CENTRE_COLUMNS, FEATURES) if name in subset
        ]
        assert_converged(points, to_matrix(clusters, subset_columns), 3)
        assert_cluster_totals(clusters, points, to_matrix(clusters, subset_columns))
        for row in clusters:
            assert row.rows_used == len(points)
            assert [
                column for column in CENTRE_COLUMNS if row[column] is not None
            ] == subset_columns


def get_expected_status(request: dict) -> str:
    features = request["features"]
    if (
        not features
        or len(set(features)) < len(features)
        or not set(features) <= set(FEATURES)
    ):
        return "bad_features"
    if request["k"] not in range(2, 8):
        return "bad_k"
    return (
        "ok" if {request["x_axis"], request["y_axis"]} <= set(features) else "bad_axis"
    )


def test_run_cluster_requests(spark, data_dir, tmp_path):
    requests = sorted(
        read_rows(data_dir, "cluster_requests"), key=lambda r: r["request_id"]
    )
    rows = sorted(
        fitting.run_cluster_requests(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row[:2] for row in rows] == [
        (r["request_id"], get_expected_status(r)) for r in requests
    ]

    saved_centres = dict(
        collect_sorted_rows(
            ResultStore(spark, str(tmp_path)).read("models"), "request_id", "centres"
        )
    )
    for request, row in zip(requests, rows):
        if row.status != "ok":
            assert row[2:] == (None,) * 4 and row.request_id not in saved_centres
            continue
        features = request["features"]
        points = to_matrix(read_games_with_features(data_dir, features), features)
        centres = np.array(saved_centres[row.request_id]).reshape(-1, len(features))
        assert_converged(points, centres, request["k"])
        total_sum_of_squares = (
            points.var(axis=0).sum() * len(points) if len(points) else 0
        )
        cost = ((points - centres[find_nearest_centres(points, centres)]) ** 2).sum()
        assert row[2:] == pytest.approx(
            (len(points), len(centres), total_sum_of_squares, cost)
        )


def test_score_updates_with_saved_model(spark, data_dir, tmp_path):
    rows = sorted(
        fitting.score_updates_with_saved_model(spark, data_dir, str(tmp_path)).collect()
    )
    centres = extract_centres(rows)
    game_points = to_matrix(read_games_with_features(data_dir))
    assert_converged(game_points, centres, 5)
    saved_model = load_model(ResultStore(spark, str(tmp_path)))
    assert (
        saved_model.features == FEATURES
        and [*map(list, saved_model.centres.values())] == centres.tolist()
    )

    updates = {
        update["update_id"]: update
        for update in read_rows(data_dir, "game_updates")
        if not update["removed"] and None not in [update[name] for name in FEATURES]
    }
    for source, points in (
        ("catalog", game_points),
        ("update", to_matrix(list(updates.values()))),
    ):
        for cluster_id, row in enumerate(rows):
            squared_distances = compute_squared_distances(points, centres)[
                find_nearest_centres(points, centres) == cluster_id, cluster_id
            ]
            assert row[f"{source}_rows"] == len(squared_distances)
            assert row[f"{source}_cost"] == (
                pytest.approx(squared_distances.mean())
                if len(squared_distances)
                else None
            )


def test_cluster_feature_arrays(spark, data_dir):
    embedding_rows = read_rows(data_dir, "embeddings")
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float) for row in embedding_rows
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    rows = collect_sorted_rows(fitting.cluster_feature_arrays(spark, data_dir))
    assert [vec_id for vec_id, _ in rows] == sorted(vectors)
    if rows:
        points = np.array([vectors[vec_id] for vec_id, _ in rows])
        clusters = np.array(rows)[:, 1]
        assert set(clusters) == set(range(7))
        means = np.array(
            [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(7)]
        )
        assert (find_nearest_centres(points, means) == clusters).mean() >= 0.95
        assert len({(*p, c) for p, c in zip(points, clusters)}) == len(
            {tuple(p) for p in points}
        )


@pytest.mark.parametrize(
    ("sizes", "clusters"),
    [
        ([1.0] * 9, 1),
        ([1.0, 2.0, 2.0, 3.0], 3),
        ([100.0**power for power in range(9)], 7),
    ],
    ids=["one array", "three arrays", "each outlier dwarfs the next"],
)
def test_embeddings_get_k_clusters_unless_fewer_distinct_vectors(
    spark, tmp_path, sizes, clusters
):
    embedding_rows = [
        {"vec_id": vec_id, "embedding": [size] * 64}
        for vec_id, size in enumerate(sizes)
    ]
    result = fitting.cluster_feature_arrays(
        spark, write_tables(tmp_path, embeddings=embedding_rows)
    )
    assert set(collect_sorted_rows(result, "prediction")) == {
        (cluster_id,) for cluster_id in range(clusters)
    }
