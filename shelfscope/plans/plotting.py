"""Jobs that build cluster plot tables and resolve hover events against them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import plots
from shelfscope.operators.centres import centre_column_names, with_centres
from shelfscope.operators.clustering import DEFAULT_K, cluster_games
from shelfscope.operators.drill_down import (
    count_games_at_hovers,
    count_hovers,
    describe_points,
)
from shelfscope.operators.features import validate_axes
from shelfscope.operators.saved_plots import (
    fit_plots,
    build_plot_index,
    count_plot_hovers,
)
from shelfscope.plans.segments import preset_clustering
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS
from shelfscope.sources.models import DEFAULT_MODEL, load_preset_model
from shelfscope.sources.results import ResultStore
from shelfscope.sources.tables import read_table
from shelfscope.workspace import checkpoint

X_AXIS, Y_AXIS = "price", "positive_reviews"


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Cluster the catalog and return the first 20 games per cluster for manual review.

    Rows are sorted by cluster, then ``position``. IDs and names are truncated for display.
    """
    model, assigned_df = cluster_games(
        read_table(spark, data_dir, "games"), features, k
    )
    return plots.build_report_table(
        with_centres(plots.take_first_per_cluster(assigned_df), model)
    )


def cluster_scatter(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    k: int = DEFAULT_K,
    x: str = X_AXIS,
    y: str = Y_AXIS,
) -> DataFrame:
    """Cluster the catalog and return scatter points for 20 games per cluster, priced in dollars.

    ``x`` and ``y`` are feature names and may be equal. Distances and centres remain in cents.
    """
    validate_axes(features, x, y)
    model, assigned_df = cluster_games(
        read_table(spark, data_dir, "games"), features, k
    )
    points_df = plots.build_scatter_table(
        plots.take_first_per_cluster(assigned_df), features, x, y
    )
    return with_centres(points_df, model).select(
        "cluster_label", *IDENTITY_COLUMNS, "x", "y", *centre_column_names(features)
    )


def cluster_and_drill_down(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    k: int = DEFAULT_K,
    x: str = X_AXIS,
    y: str = Y_AXIS,
) -> DataFrame:
    """Build all sections of the cluster view from a single fit, so they are consistent.

    ``section`` identifies the row type: cluster ``centre``, ``report``, ``scatter`` point,
    ``point_index`` or ``hover`` result. Columns that do not apply to a section are null. Price is
    in dollars for scatter points and in cents elsewhere.
    """
    validate_axes(features, x, y)
    games = read_table(spark, data_dir, "games")
    model, assigned_df = cluster_games(games, features, k)
    sample_df = checkpoint(plots.take_first_per_cluster(assigned_df))
    hovers = read_table(spark, data_dir, "hover_events")
    sections = {
        "centre": with_centres(
            sample_df.filter(F.col("position") == 1).select("prediction"), model
        ),
        "report": plots.build_report_table(sample_df).withColumnsRenamed(
            {"appid": "appid_cell", "name": "name_cell"}
        ),
        "scatter": plots.build_scatter_table(sample_df, features, x, y),
        "point_index": plots.explode_point_index(plots.point_index(sample_df, x, y)),
        "hover": describe_points(
            hovers, sample_df, games, features, plots.plotted_at_most(model)
        ),
    }
    section_dfs = [
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )


def drill_down_saved_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a plot for each valid request, then resolve hovers against the saved plots.

    Writes ``models`` (with their features and axes), ``scatter`` and ``point_index``.
    Returns the result of :func:`resolve_saved_plot_hovers` on those tables.
    """
    store = ResultStore.for_job(spark, "saved_plots", output_dir)
    models_df, scatter_df = fit_plots(
        read_table(spark, data_dir, "cluster_requests"),
        read_table(spark, data_dir, "games"),
    )
    with store.new_version() as version:
        version.write("models", models_df)
        version.write(
            "point_index", build_plot_index(version.write("scatter", scatter_df))
        )
    return resolve_saved_plot_hovers(store, read_table(spark, data_dir, "hover_events"))


def resolve_saved_plot_hovers(store: ResultStore, hovers: DataFrame) -> DataFrame:
    """Resolve hovers against saved plots without reading the catalog or refitting.

    Returns one row per plot and plotted game, with its centre and coordinates, the game displayed
    at its point, that game's ``label``, and the number of ``hovers`` on the point.
    """
    hover_counts_df = count_plot_hovers(store.read("point_index"), hovers)
    scatter_columns = [
        "request_id",
        "row_no",
        "prediction",
        *centre_column_names(FEATURES),
        "x",
        "y",
    ]
    return (
        store.read("scatter")
        .select(*scatter_columns)
        .join(hover_counts_df, ["request_id", "row_no"])
    )


def point_index(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    x: str = X_AXIS,
    y: str = Y_AXIS,
) -> DataFrame:
    """Index the plotted games by point, since several games can share the same coordinates.

    Returns one row per plotted game, with price in cents. ``position`` ranks the games within a
    point, and position 1 is the game displayed on hover.
    """
    model, assigned_df = preset_clustering(spark, data_dir, model_name)
    validate_axes(model.features, x, y)
    return plots.explode_point_index(
        plots.point_index(plots.take_first_per_cluster(assigned_df), x, y)
    )


def point_index_one_feature(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    feature: str = "price",
) -> DataFrame:
    """Return the first game at each point when clustering on a single feature, used for both axes.

    Returns one row per plotted value. Only that feature must be non-null, and distances to the
    preset centres are computed on it alone.
    """
    model = load_preset_model(spark, data_dir, model_name).project([feature])
    sample_df = plots.get_plotted_games(read_table(spark, data_dir, "games"), model)
    first_games_df = plots.get_first_game_per_point(
        plots.point_index(sample_df, feature, feature)
    )
    return first_games_df.select(
        "x", "y", "prediction", "games_at_point", *IDENTITY_COLUMNS
    )


def scatter_density(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Bin all games into a heat map grid, for cases where 20 points per cluster would mislead.

    Returns one row per cell and cluster, with its first game for drill-down. A cell spans five
    dollars from ``x_from``, and from ``y_from`` positive reviews to twice that value.
    """
    return plots.build_density_grid(
        preset_clustering(spark, data_dir, model_name).assigned
    )


def describe_cluster_points(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Resolve each hover on a preset model's plot to the matching game and its tooltip text.

    Returns one row per deduplicated hover event whose axes are features. Only plotted games can
    match, and unmatched hovers get nulls.
    """
    games = read_table(spark, data_dir, "games")
    model = load_preset_model(spark, data_dir, model_name)
    sample_df = checkpoint(plots.get_plotted_games(games, model))
    hovers = read_table(spark, data_dir, "hover_events")
    return describe_points(
        hovers, sample_df, games, model.features, plots.plotted_at_most(model)
    )


def hover_hotspots(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Count hovers per plotted game to measure user interest.

    Returns one row per game displayed by at least one hover, on any pair of axes.
    """
    games = read_table(spark, data_dir, "games")
    model = load_preset_model(spark, data_dir, model_name)
    hovers = read_table(spark, data_dir, "hover_events")
    sample_df = plots.get_plotted_games(games, model)
    return count_hovers(hovers, sample_df, model.features, plots.plotted_at_most(model))


def games_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each hover against the full catalog and return the match count and first game.

    Returns one row per hover whose axes are features. Price coordinates are in dollars, so 99.0
    matches 9900 cents. ``games_at_point`` is 0 for unmatched hovers.
    """
    return count_games_at_hovers(
        read_table(spark, data_dir, "hover_events"),
        read_table(spark, data_dir, "games"),
        FEATURES,
    )
