"""Streaming jobs that assign catalog updates to clusters.

They skip removals and updates with a missing feature, and deduplicate by ``update_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.dates import utc_date
from shelfscope.model import ClusterModel
from shelfscope.operators.centres import assign_clusters
from shelfscope.operators.cluster_stats import with_distance
from shelfscope.operators.migrations import (
    detect_cluster_moves,
    get_latest_app_states,
    filter_usable_updates,
)
from shelfscope.plans.stored_catalog import COMPACTION_INTERVAL
from shelfscope.sources.models import DEFAULT_MODEL, load_preset_model
from shelfscope.sources.results import ResultStore
from shelfscope.sources.tables import stream_table
from shelfscope.streaming.landing import read_landed_updates, start_landing
from shelfscope.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    read_appended_table,
    bind_model,
    start_foreach_batch,
    deduplicate_by_id,
    get_valid_steps,
    read_stored_or_empty,
    get_stream_store,
)
from shelfscope.workspace import resolve_job_folder

LATE_THRESHOLD_HOURS = 24

_ASSIGNMENTS_SCHEMA = "update_id bigint, appid bigint, changed_at timestamp, prediction int, distance double"
_ACTIVITY_SCHEMA = "change_date date, prediction int, updates bigint, late_updates bigint, mean_price double"
_MOVES_SCHEMA = "update_id bigint, appid bigint, changed_at timestamp, from_prediction int, to_prediction int"
_APP_STATES_SCHEMA = "appid bigint, changed_at timestamp, received_at timestamp, update_id bigint, prediction int"


def start_assignments(
    updates: DataFrame,
    model: ClusterModel,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each incoming update's cluster assignment and its distance to the centre."""
    bind_model(updates.sparkSession, folder, model)
    deduped = deduplicate_by_id(
        filter_usable_updates(updates, model, "appid", "changed_at"), "update_id"
    )
    assigned = with_distance(assign_clusters(deduped, model))
    return append_to_table(
        assigned.drop("squared_distance", *model.features), folder, trigger
    )


def stream_assign_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Assign the available updates to a preset model's clusters and return all assignments.

    Returns one row per usable update, even if it was delivered late or more than once.
    """
    folder = resolve_job_folder(spark, "stream_assign_clusters", output_dir)
    model = load_preset_model(spark, data_dir, model_name)
    updates = stream_table(spark, data_dir, "game_updates")
    start_assignments(updates, model, folder).awaitTermination()
    return read_appended_table(spark, folder, _ASSIGNMENTS_SCHEMA)


def start_daily_activity(
    updates: DataFrame,
    model: ClusterModel,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate updates by UTC event date and cluster, saving ``activity`` after each batch.

    There is no watermark, so an update that is weeks late still counts towards its event date.
    """
    bind_model(updates.sparkSession, folder, model)
    store = get_stream_store(updates.sparkSession, folder)

    def save_activity(activity: DataFrame, batch_id: int) -> None:
        with store.new_version(batch_id=batch_id) as version:
            version.write("activity", activity)

    deduped = deduplicate_by_id(
        filter_usable_updates(updates, model, "changed_at", "received_at"), "update_id"
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    activity = (
        assign_clusters(deduped, model)
        .groupBy(utc_date(F.col("changed_at")).alias("change_date"), "prediction")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(delay_micros > LATE_THRESHOLD_HOURS * 3_600_000_000).alias(
                "late_updates"
            ),
            F.avg("price").alias("mean_price"),
        )
    )
    return start_foreach_batch(
        activity, save_activity, folder, trigger, output_mode="complete"
    )


def stream_daily_cluster_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the daily update count, late update count and mean price for each cluster.

    Returns one row per UTC change date and cluster. An update is late if it was received more than
    24 hours after its event time.
    """
    folder = resolve_job_folder(spark, "stream_daily_cluster_activity", output_dir)
    model = load_preset_model(spark, data_dir, model_name)
    updates = stream_table(spark, data_dir, "game_updates")
    start_daily_activity(updates, model, folder).awaitTermination()
    return read_stored_or_empty(
        get_stream_store(spark, folder), "activity", _ACTIVITY_SCHEMA
    )


def process_cluster_moves(
    spark: SparkSession,
    model: ClusterModel,
    folder: str,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Incrementally detect cluster moves in a folder's landed updates, and return all moves.

    Each call with new updates adds a step that saves its ``moves`` and, for later steps, its apps'
    latest states (``standings``). State is kept in a table because Spark's keyed state would send
    all rows of a hot key to one task. If an update lands out of order, the steps that it precedes
    are recomputed. Every ``rewrite_every`` steps are compacted into one. Safe to call while the
    landing stream is running.
    """
    store = get_stream_store(spark, folder)
    landed = read_landed_updates(spark, folder, model)
    total_rows = landed.count()

    def get_updates_after(cutoff: int) -> DataFrame:
        return landed.filter(F.col("received_at") > F.timestamp_micros(F.lit(cutoff)))

    steps = get_valid_steps(
        store, lambda cutoff: total_rows - get_updates_after(cutoff).count()
    )
    pending = get_updates_after(steps[-1]["mark"]) if steps else landed
    (high_water_mark,) = pending.agg(F.unix_micros(F.max("received_at"))).first()
    if high_water_mark is not None:
        pending = assign_clusters(pending, model)
        prior_states = _read_step_tables(store, steps, "standings", _APP_STATES_SCHEMA)
        latest_states = get_latest_app_states(pending)
        moves = detect_cluster_moves(
            pending,
            prior_states.join(latest_states, "appid", "semi") if steps else None,
        )
        if len(steps) + 1 >= rewrite_every:
            latest_states = get_latest_app_states(
                prior_states.unionByName(latest_states)
            )
            moves = moves.unionByName(
                _read_step_tables(store, steps, "moves", _MOVES_SCHEMA)
            )
            steps = []
        with store.new_version() as version:
            version.write("standings", latest_states)
            version.write("moves", moves)
            steps.append(
                {
                    "mark": high_water_mark,
                    "rows": total_rows,
                    "version": version.folder.name,
                }
            )
            version.notes["steps"] = steps
    return _read_step_tables(store, steps, "moves", _MOVES_SCHEMA)


def stream_cluster_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Report each time an app changes cluster, for example after a discount or a review spike.

    Returns one row per update that changed its app's cluster. Updates are processed in
    ``received_at`` order, ignoring any with an earlier event time than the last accepted one. An
    app's first update is never a move. Files may arrive in any order.
    """
    folder = resolve_job_folder(spark, "stream_cluster_moves", output_dir)
    model = load_preset_model(spark, data_dir, model_name)
    start_landing(
        stream_table(spark, data_dir, "game_updates"), model, folder
    ).awaitTermination()
    return process_cluster_moves(spark, model, folder)


def _read_step_tables(
    store: ResultStore, steps: list[dict], table: str, schema: str
) -> DataFrame:
    paths = [f"{store.folder.path}/{step['version']}/{table}" for step in steps]
    return store.spark.read.schema(schema).parquet(*paths)
