"""Tests for column selection, previews and single-game lookups."""

import pytest

from shelfscope.operators.audits import find_duplicate_keys
from shelfscope.operators.browse import browse, label_rows, preview, select_columns
from shelfscope.operators.lookups import label_lookups, lookup_game
from shelfscope.schema import CATALOG_COLUMNS
from tests.support.compare import collect_sorted_rows
from tests.support.tables import SAMPLE_GAMES, create_dataframe


@pytest.fixture
def games(spark):
    return create_dataframe(spark, "games", SAMPLE_GAMES[::-1])


def test_select_columns_preserves_requested_order_unless_wildcard_is_used(games):
    assert select_columns(games, ["price", "name", "price"]).columns == [
        "price",
        "name",
    ]
    assert select_columns(games, ["name", "*"]).columns == list(CATALOG_COLUMNS)


@pytest.mark.parametrize("selection", [[], ["nope"], ["*", "Name"]])
def test_browse_rejects_empty_selection_or_unknown_columns(games, selection):
    with pytest.raises(ValueError):
        browse(games, selection)


def test_browse_returns_first_rows_regardless_of_storage_order(games):
    assert collect_sorted_rows(browse(games, ["price", "name"], n=2)) == [
        (1, "0", "Alpha"),
        (2, "0", "Beta"),
    ]
    assert collect_sorted_rows(browse(games, ["price", "name"]))[-1] == (
        12,
        None,
        "A name longer tha...",
    )


def test_vertical_preview_supports_custom_sort_column(games):
    preview_df = preview(
        games.select("name", "price"), "name", n=1, truncate=False, vertical=True
    )
    assert collect_sorted_rows(preview_df) == [
        (1, 1, "name", "A name longer than twenty"),
        (1, 2, "price", None),
    ]


@pytest.mark.parametrize(
    ("key", "expected"),
    [(" 004", [("Delta",)]), (4, [("Delta",)]), ("4.0", []), ("99", [])],
)
def test_lookup_returns_first_row_for_key(spark, key, expected):
    games_df = create_dataframe(
        spark, "games", [{"row_no": 50, "appid": 4, "name": "Later"}, *SAMPLE_GAMES]
    )
    assert collect_sorted_rows(lookup_game(games_df, key, ["name"])) == expected


def test_row_labels_match_lookup_labels(spark, games):
    for selection in ([], ["*", "name"], ["price", "name"]):
        lookups = [
            {"lookup_id": i, "app_key": str(i), "selection": selection}
            for i in range(13)
        ]
        lookup_labels = collect_sorted_rows(
            label_lookups(create_dataframe(spark, "game_lookups", lookups), games)
        )
        assert lookup_labels == [
            (0, None),
            *collect_sorted_rows(label_rows(games, selection), "appid", "label"),
        ]


def test_duplicate_key_versions_compare_by_value_ignoring_sign_of_zero(spark):
    pairs = [
        ({"discount": 0.0}, {"discount": -0.0}),
        ({"discount": float("nan")}, {"discount": float("nan")}),
        ({"name": ""}, {"name": None}),
        ({"name": "a"}, {"developer": "a"}),
        ({"name": "a"}, {"name": "A"}),
    ]
    rows = [
        {"row_no": 2 * appid + i, "appid": appid, **values}
        for appid, pair in enumerate(pairs)
        for i, values in enumerate(pair)
    ]
    actual = collect_sorted_rows(
        find_duplicate_keys(create_dataframe(spark, "games", rows)), "appid", "versions"
    )
    assert actual == [(0, 1), (1, 1), (2, 2), (3, 2), (4, 2)]
