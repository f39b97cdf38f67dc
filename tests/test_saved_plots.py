"""Test that saved plots resolve every point to its game, for one, two or three features."""

from collections import Counter

import numpy as np

from shelfscope.operators.saved_plots import get_games_at_point
from shelfscope.plans.plotting import drill_down_saved_fit, resolve_saved_plot_hovers
from shelfscope.schema import FEATURES
from shelfscope.sources.results import ResultStore
from tests.support.compare import collect_sorted_rows
from tests.support.kmeans_laws import (
    CENTRE_COLUMNS,
    assert_converged,
    to_matrix,
    find_nearest_centres,
    read_games_with_features,
)
from tests.support.tables import SAMPLE_GAMES, create_dataframe, read_rows, write_tables


def is_valid(request: dict) -> bool:
    features = request["features"] or []
    return (
        request["k"] in range(2, 8)
        and len(set(features) & set(FEATURES)) == len(features)
        and {request["x_axis"], request["y_axis"]} <= set(features)
    )


def count_hovers_by_point(data_dir: str) -> Counter:
    def to_stored_units(axis, value):
        return round(value * 100, 1) if axis == "price" and value is not None else value

    hovers = {
        row["event_id"]: row for row in read_rows(data_dir, "hover_events")
    }.values()
    return Counter(
        (
            h["x_axis"],
            h["y_axis"],
            to_stored_units(h["x_axis"], h["x"]),
            to_stored_units(h["y_axis"], h["y"]),
        )
        for h in hovers
    )


def test_returns_plot_and_hover_counts_for_each_valid_request(spark, data_dir):
    result = drill_down_saved_fit(spark, data_dir).collect()
    hover_counts = count_hovers_by_point(data_dir)
    requests = list(filter(is_valid, read_rows(data_dir, "cluster_requests")))
    assert {row.request_id for row in result} <= {
        request["request_id"] for request in requests
    }
    for request in requests:
        rows = {
            row.row_no: row for row in result if row.request_id == request["request_id"]
        }
        features, axes = request["features"], (request["x_axis"], request["y_axis"])
        columns = [CENTRE_COLUMNS[FEATURES.index(name)] for name in features]
        row_by_cluster = {row.prediction: row for row in rows.values()}
        centres = to_matrix(
            [row_by_cluster[cluster_id] for cluster_id in range(len(row_by_cluster))],
            columns,
        )
        games = read_games_with_features(data_dir, features)
        assert_converged(to_matrix(games, features), centres, request["k"])

        clusters, first_game_by_point = (
            find_nearest_centres(to_matrix(games, features), centres),
            {},
        )
        for cluster_id in range(len(centres)):
            for game in (
                games[index] for index in np.flatnonzero(clusters == cluster_id)[:20]
            ):
                row, point = rows.pop(game["row_no"]), tuple(
                    game[axis] for axis in axes
                )
                first_game = first_game_by_point.setdefault(point, game)
                assert (row.prediction, row.shown_row_no) == (
                    cluster_id,
                    first_game["row_no"],
                )
                assert (row.x, row.y) == tuple(
                    game[a] / (100 if a == "price" else 1) for a in axes
                )
                assert (
                    row.label
                    == f"AppID: {first_game['appid']}\nName: {first_game['name']}"
                )
                assert row.hovers == hover_counts[(*axes, *point)]
                assert all(
                    row[name] is None for name in set(CENTRE_COLUMNS) - set(columns)
                )
        assert not rows


def test_resolves_new_hovers_from_saved_plot_only(spark, tmp_path):
    request = {
        "request_id": 7,
        "features": ["price"],
        "k": 3,
        "x_axis": "price",
        "y_axis": "price",
    }
    requests = [request, {"request_id": 8}]
    data_dir = write_tables(
        tmp_path / "in", games=SAMPLE_GAMES, cluster_requests=requests
    )
    store = ResultStore(spark, str(tmp_path / "out"))
    drill_down_saved_fit(spark, data_dir, store.folder.path)

    hover = {
        "event_id": 1,
        "x_axis": "price",
        "y_axis": "price",
        "x": 19.99,
        "y": 19.99,
    }
    resolved_df = resolve_saved_plot_hovers(
        store, create_dataframe(spark, "hover_events", [hover, hover])
    )
    assert all("/out/" in file for file in resolved_df.inputFiles())
    assert collect_sorted_rows(
        resolved_df.filter("hovers = 1"), "row_no", "shown_row_no"
    ) == [(4, 4), (5, 4)]
    matched_df = get_games_at_point(store.read("point_index"), 99, 99)
    assert collect_sorted_rows(matched_df, "position", "name") == [
        (1, "Eta"),
        (2, "Theta"),
    ]


def test_returns_no_rows_when_all_requests_are_invalid(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, games=SAMPLE_GAMES, cluster_requests=[{"request_id": 1}]
    )
    assert drill_down_saved_fit(spark, data_dir).isEmpty()
