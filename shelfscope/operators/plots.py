"""Build the tables for the cluster report and the scatter plot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import cluster_label
from shelfscope.functions.numbers import (
    CENTS_PER_DOLLAR,
    floor_divide,
    to_plot_value,
    power_of_two_floor,
    hash_fraction,
)
from shelfscope.functions.text import format_cell
from shelfscope.model import ClusterModel
from shelfscope.operators.centres import assign_clusters
from shelfscope.operators.features import validate_axes, prepare_cluster_input
from shelfscope.operators.skew import top_n_per_group
from shelfscope.schema import IDENTITY_COLUMNS

GAMES_PER_CLUSTER = 20


def filter_by_cluster(assigned: DataFrame, prediction: int) -> DataFrame:
    """Return all rows assigned to the given cluster."""
    return assigned.filter(F.col("prediction") == prediction)


def take_first_per_cluster(
    assigned: DataFrame, n: int = GAMES_PER_CLUSTER, order_by: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` games per cluster, with their ``position``, for listing and plotting."""
    return top_n_per_group(assigned, ["prediction"], [order_by], n)


def get_plotted_games(catalog: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the games on a model's plot, with their features, ``prediction`` and ``position``."""
    assigned = assign_clusters(prepare_cluster_input(catalog, model.features), model)
    return take_first_per_cluster(assigned.drop("squared_distance"))


def plotted_at_most(model: ClusterModel) -> int:
    """Return the maximum number of games on a model's plot."""
    return model.k * GAMES_PER_CLUSTER


def sample_per_cluster(assigned: DataFrame, n: int, seed: int) -> DataFrame:
    """Uniformly sample ``n`` games per cluster. Deterministic for the same rows and seed."""
    random_key = hash_fraction(F.col("row_no"), seed)
    return top_n_per_group(assigned, ["prediction"], [random_key, "row_no"], n)


def build_report_table(sample: DataFrame) -> DataFrame:
    """Sort a sample by cluster and position, formatting ``appid`` and ``name`` as short text cells."""
    formatted_cols = {name: format_cell(F.col(name)) for name in ("appid", "name")}
    sort_cols = ["prediction", "position"]
    other_cols = [name for name in sample.columns if name not in sort_cols]
    return (
        sample.withColumns(formatted_cols)
        .select(*sort_cols, *other_cols)
        .orderBy(*sort_cols)
    )


def get_default_axes(features: Sequence[str]) -> tuple[str, str]:
    """Return the first two features, or the same feature twice if there is only one."""
    return features[0], features[:2][-1]


def build_scatter_table(
    sample: DataFrame, features: Sequence[str], x: str, y: str
) -> DataFrame:
    """Add each game's ``cluster_label`` and plot coordinates ``x`` and ``y``, with price in dollars."""
    validate_axes(features, x, y)
    return sample.withColumns(
        {
            "cluster_label": cluster_label(F.col("prediction")),
            "x": to_plot_value(x, F.col(x)),
            "y": to_plot_value(y, F.col(y)),
        }
    )


def point_index(sample: DataFrame, x: str, y: str) -> DataFrame:
    """Group by point (``x``, ``y`` in stored units), collecting ``games`` sorted by cluster and row.

    Intended for samples, where the collected arrays are bounded. For the full catalog, see
    :func:`drill_down.count_games_at_hovers`.
    """
    point_cols = [
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
    ]
    games = F.sort_array(F.collect_list(F.struct("prediction", *IDENTITY_COLUMNS)))
    return sample.groupBy(*point_cols).agg(
        F.count("*").alias("games_at_point"), games.alias("games")
    )


def explode_point_index(index: DataFrame) -> DataFrame:
    """Explode a point index to one row per game, with its 1-based ``position`` within the point."""
    exploded = index.select(
        "x", "y", "games_at_point", F.posexplode("games").alias("place", "game")
    )
    position = (F.col("place") + 1).alias("position")
    return exploded.select("x", "y", position, "games_at_point", "game.*")


def get_first_game_per_point(index: DataFrame) -> DataFrame:
    """Return the first game at each point of a point index, which is the one shown on hover."""
    with_first_game = index.withColumn("game", F.get("games", 0))
    return with_first_game.select("x", "y", "games_at_point", "game.*")


def build_density_grid(assigned: DataFrame, cell_dollars: int = 5) -> DataFrame:
    """Count games per cluster, price bin and positive-review bin, and include each group's first game.

    Price bins have equal width. Review bins double in size to suit the long-tailed distribution.
    """
    price_bin = (
        floor_divide(F.col("price"), cell_dollars * CENTS_PER_DOLLAR) * cell_dollars
    )
    review_bin = power_of_two_floor(F.col("positive_reviews"))
    return (
        assigned.groupBy(
            price_bin.alias("x_from"), review_bin.alias("y_from"), "prediction"
        )
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
        )
        .select("x_from", "y_from", "prediction", "members", "first.*")
    )
