"""Precomputed cluster plots, saved so that hover lookups need no refit or catalog scan.

Each plot is identified by its ``request_id`` and has an ``x_axis`` and a ``y_axis``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import default_label
from shelfscope.functions.numbers import is_finite, to_plot_value, to_stored_value
from shelfscope.model import ClusterModel
from shelfscope.operators.centres import (
    centre_column_names,
    is_assignable,
    nearest_centre,
)
from shelfscope.operators.kmeans import fit_many
from shelfscope.operators.plots import GAMES_PER_CLUSTER, plotted_at_most
from shelfscope.operators.requests import (
    reorder_centre_coordinates,
    resolve_request_configs,
)
from shelfscope.operators.skew import broadcast_if_small, top_n_per_group
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS
from shelfscope.sources.small import create_local_dataframe

_POINT_KEY_COLUMNS = ("x_axis", "y_axis", "x", "y")
_FIT_SCHEMA = (
    "fit_no int, fitted_features array<string>, k int, fitted array<array<double>>"
)


def fit_plots(requests: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the valid requests and return their models and scatter tables (20 games per cluster).

    Requests with the same features and k share a fit, and one scan selects the games for all plots.
    """
    validated, configs = resolve_request_configs(requests)
    models = [fit.model for fit in fit_many(catalog, configs).values()]
    fits = [
        (fit_no, *configs[fit_no], [*model.centres.values()])
        for fit_no, model in enumerate(models)
    ]
    fits = broadcast_if_small(
        create_local_dataframe(requests.sparkSession, fits, _FIT_SCHEMA), len(models)
    )
    plots = validated.join(fits, ["fitted_features", "k"])
    plots = plots.withColumn("centres", reorder_centre_coordinates(F.col("fitted")))

    games = broadcast_if_small(
        _select_plotted_games(catalog, models), sum(map(plotted_at_most, models))
    )
    centre = F.map_from_arrays("features", F.col("centres")[F.col("prediction")])
    plot_values = {name: to_plot_value(name, F.col(name)) for name in FEATURES}
    scatter = plots.join(games, "fit_no").select(
        *("request_id", "x_axis", "y_axis", "prediction", *IDENTITY_COLUMNS, *FEATURES),
        *[
            centre[name].alias(column)
            for name, column in zip(FEATURES, centre_column_names(FEATURES))
        ],
        *_select_axis_coordinates(plot_values),
    )
    return (
        plots.select("request_id", "features", "x_axis", "y_axis", "centres"),
        scatter,
    )


def build_plot_index(
    scatter: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Group by plot and point (in stored units), collecting ``games`` sorted by cluster and row."""
    point_cols = _select_axis_coordinates(
        {name: F.col(name).cast("double") for name in features}
    )
    games = F.sort_array(
        F.collect_list(F.struct("prediction", *IDENTITY_COLUMNS))
    ).alias("games")
    return scatter.groupBy("request_id", "x_axis", "y_axis", *point_cols).agg(games)


def count_plot_hovers(index: DataFrame, hovers: DataFrame) -> DataFrame:
    """For each plot and game, return its point's ``shown_row_no``, ``label`` and ``hovers`` count."""
    hover_counts = (
        hovers.filter(is_finite(F.col("x")) & is_finite(F.col("y")))
        .withColumns(
            {axis: to_stored_value(F.col(f"{axis}_axis"), F.col(axis)) for axis in "xy"}
        )
        .groupBy(*_POINT_KEY_COLUMNS)
        .agg(F.count_distinct("event_id").alias("hovers"))
    )
    shown_game = F.col("games")[0]
    return index.join(hover_counts, list(_POINT_KEY_COLUMNS), "left").select(
        "request_id",
        F.explode("games.row_no").alias("row_no"),
        shown_game["row_no"].alias("shown_row_no"),
        default_label(shown_game["appid"], shown_game["name"]).alias("label"),
        F.coalesce("hovers", F.lit(0)).alias("hovers"),
    )


def get_games_at_point(index: DataFrame, x: float, y: float) -> DataFrame:
    """Return each plot's games at the given plot coordinates. ``position`` 1 is shown on hover."""
    axis_matches = [
        F.col(axis) == to_stored_value(F.col(f"{axis}_axis"), F.lit(float(value)))
        for axis, value in zip("xy", (x, y))
    ]
    return (
        index.filter(axis_matches[0] & axis_matches[1])
        .select(
            "request_id",
            "x_axis",
            "y_axis",
            F.posexplode("games").alias("place", "game"),
        )
        .selectExpr("request_id", "x_axis", "y_axis", "place + 1 AS position", "game.*")
    )


def _select_plotted_games(
    catalog: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return the first games per model and ``prediction``. ``fit_no`` is the index into ``models``."""
    predictions = [
        F.when(is_assignable(catalog, model), nearest_centre(model)[0])
        for model in models
    ]
    exploded_predictions = F.posexplode(F.array(*predictions).cast("array<int>")).alias(
        "fit_no", "prediction"
    )
    assigned = catalog.select(
        *IDENTITY_COLUMNS, *FEATURES, exploded_predictions
    ).dropna(subset="prediction")
    return top_n_per_group(
        assigned, ["fit_no", "prediction"], ["row_no"], GAMES_PER_CLUSTER
    )


def _select_axis_coordinates(feature_values: dict[str, Column]) -> list[Column]:
    """Return ``x`` and ``y`` by looking up each row's ``x_axis`` and ``y_axis`` in ``feature_values``."""
    by_feature = F.map_from_arrays(
        F.lit(list(feature_values)), F.array(*feature_values.values())
    )
    return [by_feature[F.col(f"{axis}_axis")].alias(axis) for axis in "xy"]
