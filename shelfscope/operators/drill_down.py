"""Resolve hover events on a cluster plot to the underlying games.

A hover event has an ``event_id``, the plot's ``x_axis`` and ``y_axis`` names, and the plotted
coordinates ``x`` and ``y``. A single join resolves any number of hovers on any axes.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import (
    default_label,
    selection_label,
    row_values_as_strings,
)
from shelfscope.functions.numbers import is_finite, to_stored_value
from shelfscope.operators.skew import broadcast_if_small, first_per_key, lookup_join
from shelfscope.schema import IDENTITY_COLUMNS

# Join key for a plot position: the feature pair and its values in stored units. Features follow
# their listed order regardless of axis orientation, which nearly halves the number of positions.
POSITION_COLUMNS = ("plane", "first_value", "second_value")


def get_hover_positions(
    hovers: DataFrame, features: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return ``event_id``, position and ``extra_cols`` for hovers whose axes are both features."""

    def axis_struct(axis: str, coordinate: str) -> Column:
        feature_index = (
            F.array_position(F.lit(list(features)), F.col(axis)).cast("int") - 1
        )
        value = to_stored_value(F.col(axis), F.col(coordinate))
        finite_value = F.when(is_finite(F.col(coordinate)), value)
        return F.struct(feature_index.alias("feature_no"), finite_value.alias("value"))

    first = F.least("x", "y")
    second = F.greatest("x", "y")
    return (
        hovers.filter(F.col("x_axis").isin(*features) & F.col("y_axis").isin(*features))
        .withColumns({"x": axis_struct("x_axis", "x"), "y": axis_struct("y_axis", "y")})
        .select(
            "event_id",
            (first["feature_no"] * len(features) + second["feature_no"]).alias("plane"),
            first["value"].alias("first_value"),
            second["value"].alias("second_value"),
            *extra_cols,
        )
    )


def count_positions_per_game(features: Sequence[str]) -> int:
    """Return the number of positions per game: one per feature pair, including self-pairs."""
    return len(features) * (len(features) + 1) // 2


def build_hover_index(sample: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the first plotted game at each position, ordered by cluster and then row number."""
    positions = _explode_positions(sample, features, sample.columns)
    return first_per_key(positions, POSITION_COLUMNS, ["prediction", "row_no"])


def with_point_details(
    sample: DataFrame, catalog: DataFrame, details: Column, sample_rows: int
) -> DataFrame:
    """Add ``details`` to each plotted game, evaluated on the first catalog row for its appid.

    Games with a null appid use their own row. ``sample_rows`` is an upper bound on the sample
    size, which allows broadcasting it to avoid shuffling the wide catalog rows. The sample is read
    twice and should be materialized.
    """
    first_rows = (
        catalog.join(broadcast_if_small(sample, sample_rows), "appid", "semi")
        .groupBy("appid")
        .agg(F.min("row_no").alias("source_row"))
    )
    keyed_sample = sample.join(
        broadcast_if_small(first_rows, sample_rows), "appid", "left"
    ).withColumn("source_row", F.coalesce("source_row", "row_no"))
    details_df = catalog.select(
        F.col("row_no").alias("source_row"), details.alias("details")
    )
    return details_df.join(
        broadcast_if_small(keyed_sample, sample_rows), "source_row"
    ).drop("source_row")


def describe_points(
    hovers: DataFrame,
    sample: DataFrame,
    catalog: DataFrame,
    features: Sequence[str],
    sample_rows: int,
) -> DataFrame:
    """Return the plotted game for each hover, labelled using the hover's ``selection``.

    ``sample`` holds at most ``sample_rows`` plotted games. Unmatched hovers get nulls.
    """
    enriched = with_point_details(sample, catalog, row_values_as_strings(), sample_rows)
    index = build_hover_index(enriched, features).select(
        *POSITION_COLUMNS, *IDENTITY_COLUMNS, "details"
    )
    positions = get_hover_positions(hovers, features, "selection").distinct()
    index_rows = sample_rows * count_positions_per_game(features)
    joined = lookup_join(positions, index, POSITION_COLUMNS, "event_id", index_rows)
    default = default_label(F.col("appid"), F.col("name"))
    label = selection_label(F.col("selection"), F.col("details"), default)
    return joined.select("event_id", "row_no", "appid", label.alias("label"))


def count_hovers(
    hovers: DataFrame, sample: DataFrame, features: Sequence[str], sample_rows: int
) -> DataFrame:
    """Count distinct hover events per plotted game, omitting games with no hovers."""
    positions = get_hover_positions(hovers, features)
    index = build_hover_index(sample, features)
    index_rows = sample_rows * count_positions_per_game(features)
    matched = lookup_join(
        positions, index, POSITION_COLUMNS, "event_id", index_rows
    ).dropna(subset=["row_no"])
    return matched.groupBy("prediction", *IDENTITY_COLUMNS).agg(
        F.count_distinct("event_id").alias("hovers")
    )


def count_games_at_hovers(
    hovers: DataFrame, catalog: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the number of catalog games at each hover's position, and the first such game.

    Games are pre-aggregated by position before the join, so a hot key produces one row per hover
    rather than one per hover-game pair. Names are looked up only for matched positions.
    """
    points = catalog.groupBy(*features).agg(
        F.count("*").alias("games"), F.min("row_no").alias("row_no")
    )
    position_counts = (
        _explode_positions(points, features, ["games", "row_no"])
        .groupBy(*POSITION_COLUMNS)
        .agg(F.sum("games").alias("games_at_point"), F.min("row_no").alias("row_no"))
    )
    positions = get_hover_positions(hovers, features)
    matched = position_counts.join(
        positions.select(*POSITION_COLUMNS).distinct(), list(POSITION_COLUMNS)
    )
    enriched = matched.join(catalog.select(*IDENTITY_COLUMNS), "row_no")
    joined = lookup_join(positions.distinct(), enriched, POSITION_COLUMNS, "event_id")
    return joined.select("event_id", "games_at_point", *IDENTITY_COLUMNS).fillna(
        0, ["games_at_point"]
    )


def _explode_positions(
    games: DataFrame, features: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Explode games into one row per position with ``columns``, dropping positions with nulls."""

    def position_struct(first: int, second: int) -> Column:
        return F.struct(
            F.lit(first * len(features) + second).alias("plane"),
            F.col(features[first]).cast("double").alias("first_value"),
            F.col(features[second]).cast("double").alias("second_value"),
        )

    positions = [
        position_struct(*pair)
        for pair in combinations_with_replacement(range(len(features)), 2)
    ]
    return games.select(F.inline(F.array(*positions)), *columns).dropna(
        subset=list(POSITION_COLUMNS)
    )
