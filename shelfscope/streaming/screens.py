"""Streaming jobs that update the trend and cluster plots and respond to hover events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.labels import default_label
from shelfscope.model import ClusterModel
from shelfscope.operators.centres import assign_clusters
from shelfscope.operators.cluster_stats import compute_cluster_sizes, join_cluster_stats
from shelfscope.operators.drill_down import (
    POSITION_COLUMNS,
    build_hover_index,
    get_hover_positions,
    count_positions_per_game,
)
from shelfscope.operators.features import validate_axes
from shelfscope.operators.plots import (
    take_first_per_cluster,
    plotted_at_most,
    get_plotted_games,
    build_scatter_table,
)
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.operators.trend import (
    count_by_year,
    fill_missing_years,
    filter_plausible_releases,
    with_trend,
)
from shelfscope.schema import IDENTITY_COLUMNS
from shelfscope.sources.models import DEFAULT_MODEL, load_preset_model
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    read_appended_table,
    bind_model,
    start_foreach_batch,
    is_replayed_batch,
    deduplicate_by_id,
    read_stored_or_empty,
    get_stream_store,
)
from shelfscope.workspace import resolve_job_folder

_TREND_SCHEMA = "year int, published_games bigint, slope double, intercept double"
_PLOT_SCHEMA = (
    "prediction int, position int, members bigint, row_no bigint, appid bigint, name string,"
    " x double, y double"
)
_RESPONSES_SCHEMA = "event_id bigint, row_no bigint, label string"


def start_trend(
    games: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Count incoming games by plausible release year, and recompute ``trend`` after each batch.

    The counts are kept in Spark's streaming state, one row per year, so replays are idempotent.
    """
    store = get_stream_store(games.sparkSession, folder)

    def save_trend(counts: DataFrame, batch_id: int) -> None:
        with store.new_version(batch_id=batch_id) as version:
            version.write("trend", with_trend(fill_missing_years(counts)))

    counts = count_by_year(filter_plausible_releases(games))
    return start_foreach_batch(
        counts, save_trend, folder, trigger, "complete", state_partitions=1
    )


def stream_release_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the release trend with new games, without recounting earlier ones.

    Returns one row per year from the first plausible release to the last, with the current trend
    line.
    """
    folder = resolve_job_folder(spark, "stream_release_trend", output_dir)
    start_trend(stream_table(spark, data_dir, "games"), folder).awaitTermination()
    return read_stored_or_empty(get_stream_store(spark, folder), "trend", _TREND_SCHEMA)


def start_cluster_plot(
    games: DataFrame,
    model: ClusterModel,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    x: str = "price",
    y: str = "positive_reviews",
) -> StreamingQuery:
    """Maintain the ``plot`` table, which holds each cluster's size and its first N games.

    The overall first N are always in the union of the stored rows and the current batch, so the
    small stored table is the only state needed.
    """
    validate_axes(model.features, x, y)
    bind_model(games.sparkSession, folder, model)
    store = get_stream_store(games.sparkSession, folder)

    def update_plot(batch_df: DataFrame, batch_id: int) -> None:
        if is_replayed_batch(store, batch_id):
            return
        candidates = batch_df
        sizes = compute_cluster_sizes(batch_df)
        if latest_version := store.latest():
            plot = latest_version.read("plot")
            candidates = batch_df.unionByName(plot.select(*batch_df.columns))
            previous_sizes = plot.filter(F.col("position") == 1).select(*sizes.columns)
            grouped_sizes = sizes.union(previous_sizes).groupBy("prediction")
            sizes = grouped_sizes.agg(F.sum("members").alias("members"))
        with store.new_version(batch_id=batch_id) as version:
            version.write(
                "plot",
                join_cluster_stats(take_first_per_cluster(candidates), sizes, model),
            )

    points = build_scatter_table(assign_clusters(games, model), model.features, x, y)
    plot_points = points.select("prediction", *IDENTITY_COLUMNS, "x", "y")
    return start_foreach_batch(plot_points, update_plot, folder, trigger)


def stream_cluster_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Update a preset model's plot with the available games and return the plot table.

    Returns up to 20 rows per cluster. A late-arriving game is still included if its ``row_no`` is
    low enough.
    """
    folder = resolve_job_folder(spark, "stream_cluster_sample", output_dir)
    model = load_preset_model(spark, data_dir, model_name)
    start_cluster_plot(
        stream_table(spark, data_dir, "games"), model, folder
    ).awaitTermination()
    return read_stored_or_empty(get_stream_store(spark, folder), "plot", _PLOT_SCHEMA)


def start_hover_responses(
    hover_events: DataFrame,
    catalog: DataFrame,
    model: ClusterModel,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the plotted game and its label for each hover event, deduplicated by ``event_id``.

    The plot's ``index`` is saved on first start, so no batch scans the catalog and events are
    joined to the same plot before and after a restart.
    """
    bind_model(hover_events.sparkSession, folder, model)
    store = get_stream_store(hover_events.sparkSession, folder)
    if store.latest() is None:
        plotted_games = get_plotted_games(catalog, model)
        label = default_label(F.col("appid"), F.col("name")).alias("label")
        index = build_hover_index(plotted_games, model.features).select(
            *POSITION_COLUMNS, "row_no", label
        )
        with store.new_version() as version:
            version.write("index", index)
    max_index_rows = plotted_at_most(model) * count_positions_per_game(model.features)
    responses = deduplicate_by_id(
        get_hover_positions(hover_events, model.features), "event_id"
    ).join(
        broadcast_if_small(store.read("index"), max_index_rows),
        list(POSITION_COLUMNS),
        "left",
    )
    return append_to_table(
        responses.select("event_id", "row_no", "label"), folder, trigger
    )


def stream_describe_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Match the available hover events to a preset model's plot and return all responses.

    Returns one row per event whose axes are model features, with the game's id and name as
    ``label``, or nulls if no game matches.
    """
    folder = resolve_job_folder(spark, "stream_describe_points", output_dir)
    start_hover_responses(
        stream_table(spark, data_dir, "hover_events"),
        read_table(spark, data_dir, "games"),
        load_preset_model(spark, data_dir, model_name),
        folder,
    ).awaitTermination()
    return read_appended_table(spark, folder, _RESPONSES_SCHEMA)
