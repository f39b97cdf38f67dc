"""Small hand-computed cases that show the expected behaviour more clearly than a SQL query can."""

from datetime import datetime, timezone

import pytest

from shelfscope.model import ClusterModel
from shelfscope.operators import plots
from shelfscope.operators.centres import assign_clusters
from shelfscope.operators.changes import (
    get_active_apps,
    merge_updates,
    build_price_history,
    build_initial_snapshot,
)
from shelfscope.operators.cluster_stats import find_outliers
from shelfscope.operators.drill_down import count_games_at_hovers
from shelfscope.operators.lookups import lookup_at_time, lookup_many
from shelfscope.operators.migrations import detect_cluster_moves
from shelfscope.schema import FEATURES
from tests.support.compare import collect_sorted_rows
from tests.support.tables import SAMPLE_GAMES, create_dataframe, make_games_from_points

TWO_CLUSTER_PRICE_MODEL = ClusterModel(("price",), {0: (0,), 1: (1000,)})

REMOVED = "removed"


def make_timestamp(day: int) -> datetime:
    return datetime(2023, 1, day, tzinfo=timezone.utc)


def create_updates_df(spark, *changes, appid=1):
    """Create an updates DataFrame from (day, price or ``REMOVED``) pairs, given in arrival order."""
    rows = [
        {
            "update_id": update_id,
            "appid": appid,
            "changed_at": make_timestamp(change_day),
            "received_at": make_timestamp(20 + update_id),
            "removed": price == REMOVED,
            "price": None if price == REMOVED else price,
        }
        for update_id, (change_day, price) in enumerate(changes, start=1)
    ]
    return create_dataframe(spark, "game_updates", rows)


def test_equidistant_game_is_assigned_to_lower_cluster_id(spark):
    games_df = create_dataframe(
        spark, "games", make_games_from_points([(499,), (500,), (501,)])
    )
    assigned_df = assign_clusters(games_df, TWO_CLUSTER_PRICE_MODEL)
    assert collect_sorted_rows(assigned_df, "price", "prediction") == [
        (499, 0),
        (500, 0),
        (501, 1),
    ]


@pytest.mark.parametrize(("on_centre", "expected"), [(8, []), (9, [(7,)])])
def test_outlier_must_strictly_exceed_threshold(spark, on_centre, expected):
    games_df = create_dataframe(
        spark,
        "games",
        make_games_from_points([(0,)] * on_centre + [(7,), (1000,), (1000,)]),
    )
    outliers_df = find_outliers(
        assign_clusters(games_df, TWO_CLUSTER_PRICE_MODEL),
        TWO_CLUSTER_PRICE_MODEL,
        radii=3,
    )
    assert collect_sorted_rows(outliers_df, "price") == expected


def test_point_index_lists_overlapping_games_and_returns_first_per_point(spark):
    model = ClusterModel(("price", "positive_reviews"), {0: (0, 0), 1: (1000, 0)})
    plotted_df = plots.get_plotted_games(
        create_dataframe(spark, "games", SAMPLE_GAMES[:3]), model
    )
    index_df = plots.point_index(plotted_df, *model.features)
    exploded_rows = collect_sorted_rows(
        plots.explode_point_index(index_df), "x", "y", "position", "name"
    )
    assert exploded_rows == [
        (0, 10, 1, "Alpha"),
        (99, 13, 1, "Gamma"),
        (0, 10, 2, "Beta"),
    ]
    first_games = collect_sorted_rows(
        plots.get_first_game_per_point(index_df), "name", "games_at_point"
    )
    assert first_games == [("Alpha", 2), ("Gamma", 1)]


def test_price_coordinate_is_always_in_dollars(spark):
    hovers = [
        {
            "event_id": event_id,
            "x_axis": "price",
            "y_axis": "price",
            "x": dollars,
            "y": dollars,
        }
        for event_id, dollars in enumerate([0.99, 99.0, 19.99, 19.993, 1999.0])
    ]
    input_dfs = create_dataframe(spark, "hover_events", hovers), create_dataframe(
        spark, "games", SAMPLE_GAMES
    )
    actual = collect_sorted_rows(
        count_games_at_hovers(*input_dfs, FEATURES),
        "event_id",
        "games_at_point",
        "name",
    )
    assert actual == [
        (0, 1, "Gamma"),
        (1, 2, "Eta"),
        (2, 2, "Delta"),
        (3, 0, None),
        (4, 0, None),
    ]


def test_removal_closes_price_period_even_if_readded_at_same_price(spark):
    updates_df = create_updates_df(
        spark, (1, 5), (2, 77), (2, 5), (3, REMOVED), (4, 5), (6, None), (5, None)
    )
    assert collect_sorted_rows(build_price_history(updates_df).drop("appid")) == [
        (make_timestamp(1), make_timestamp(3), 5, 2),
        (make_timestamp(4), make_timestamp(5), 5, 1),
        (make_timestamp(5), None, None, 2),
    ]


def test_point_in_time_lookup_includes_update_at_same_timestamp(spark):
    lookups = [
        {"lookup_id": day, "asked_at": make_timestamp(day), "app_key": "1"}
        for day in range(1, 6)
    ]
    result_df = lookup_at_time(
        create_dataframe(spark, "game_lookups", lookups),
        create_dataframe(spark, "games", SAMPLE_GAMES),
        create_updates_df(spark, (4, REMOVED), (2, 500), (5, None)),
        ["price"],
    )
    assert collect_sorted_rows(result_df) == [
        (1, "catalog", 0),
        (2, "update", 500),
        (3, "update", 500),
        (4, "removed", None),
        (5, "update", None),
    ]


@pytest.mark.parametrize("few_keys", [False, True])
def test_lookup_many_finds_key_with_or_without_key_filter(spark, few_keys):
    lookups = [
        {"lookup_id": lookup_id, "app_key": key}
        for lookup_id, key in enumerate([" 03", "99", "x"])
    ]
    input_dfs = create_dataframe(spark, "game_lookups", lookups), create_dataframe(
        spark, "games", SAMPLE_GAMES
    )
    result_df = lookup_many(*input_dfs, ["name"], few_keys)
    assert collect_sorted_rows(result_df, "lookup_id", "name") == [
        (0, "Gamma"),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize("few_keys", [False, True])
def test_late_arriving_stale_update_does_not_restore_removed_app(spark, few_keys):
    snapshot_df = build_initial_snapshot(
        create_dataframe(spark, "games", SAMPLE_GAMES[:2]), ["price"]
    )
    for updates_df in (
        create_updates_df(spark, (5, REMOVED)),
        create_updates_df(spark, (4, 500)),
        create_updates_df(spark, (1, 700), appid=9),
    ):
        snapshot_df = merge_updates(snapshot_df, updates_df, few_keys)
    active_apps = collect_sorted_rows(
        get_active_apps(snapshot_df), "appid", "price", "outcome"
    )
    assert active_apps == [(2, 0, "kept"), (9, 700, "inserted")]


def test_out_of_order_update_does_not_trigger_cluster_move(spark):
    updates_df = create_updates_df(spark, (1, 0), (5, 900), (3, 0), (6, 950), (6, 10))
    moves_df = detect_cluster_moves(
        assign_clusters(updates_df, TWO_CLUSTER_PRICE_MODEL)
    )
    assert collect_sorted_rows(
        moves_df, "update_id", "from_prediction", "to_prediction"
    ) == [(2, 0, 1), (5, 1, 0)]
