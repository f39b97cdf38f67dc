"""Track how apps move between a fixed model's clusters as their prices and reviews change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import cluster_label
from shelfscope.model import ClusterModel
from shelfscope.operators.centres import is_assignable, nearest_centre
from shelfscope.operators.changes import get_latest_updates
from shelfscope.operators.lookups import deduplicate_by_appid
from shelfscope.operators.skew import last_per_key
from shelfscope.operators.timelines import SlicedTimelines

ABSENT, UNUSABLE = "absent", "unusable"

# Updates are processed in arrival order, and any older than the last accepted update are ignored.
# The last accepted update is therefore the maximum seen so far under this ordering.
_ACCEPTANCE_ORDER = ("changed_at", "received_at", "update_id")
_APP_STATE_COLUMNS = ("appid", *_ACCEPTANCE_ORDER, "prediction")


def filter_usable_updates(
    updates: DataFrame, model: ClusterModel, *columns: str
) -> DataFrame:
    """Return ``update_id``, ``columns`` and the features of updates the model can assign."""
    assignable_updates = updates.filter(
        ~F.col("removed") & is_assignable(updates, model)
    )
    return assignable_updates.select("update_id", *columns, *model.features)


def count_migrations(
    catalog: DataFrame, updates: DataFrame, model: ClusterModel
) -> DataFrame:
    """Count ``apps`` by their state in the catalog and their state after their latest update.

    A state is a cluster label, ``unusable`` if a feature is missing, or ``absent``.
    """
    assignable, (prediction, _) = is_assignable(catalog, model), nearest_centre(model)
    old_df = deduplicate_by_appid(catalog, model.features).select(
        "appid", assignable.alias("old_usable"), prediction.alias("old_prediction")
    )
    new_df = get_latest_updates(updates, model.features).select(
        "appid",
        "removed",
        assignable.alias("new_usable"),
        prediction.alias("new_prediction"),
    )

    def state_label(prefix: str) -> Column:
        is_usable = F.col(f"{prefix}_usable")
        label = cluster_label(F.col(f"{prefix}_prediction"))
        return F.when(is_usable, label).when(~is_usable, UNUSABLE)

    from_state = F.coalesce(state_label("old"), F.lit(ABSENT))
    to_state = F.when(F.col("removed"), ABSENT).otherwise(
        F.coalesce(state_label("new"), from_state)
    )
    return (
        old_df.join(new_df, "appid", "full")
        .groupBy(from_state.alias("from_state"), to_state.alias("to_state"))
        .agg(F.count("*").alias("apps"))
    )


def get_latest_app_states(assigned_updates: DataFrame) -> DataFrame:
    """Return each app's last accepted update and its cluster.

    The output can be unioned with later updates and passed in again for incremental processing.
    """
    return last_per_key(
        assigned_updates.select(*_APP_STATE_COLUMNS), ["appid"], _ACCEPTANCE_ORDER
    )


def detect_cluster_moves(
    assigned_updates: DataFrame, previous_states: DataFrame | None = None
) -> DataFrame:
    """Return the accepted updates that move an app to a different cluster.

    ``previous_states`` is the output of :func:`get_latest_app_states` for earlier batches. A
    redelivered update never sorts after its app's latest state, so it emits no duplicate move.
    """
    events = (
        assigned_updates.select(*_APP_STATE_COLUMNS)
        .distinct()
        .withColumn("is_new", F.lit(True))
    )
    if previous_states is not None:
        events = events.unionByName(previous_states.withColumn("is_new", F.lit(False)))
    current = F.struct(*_ACCEPTANCE_ORDER, "prediction")
    previous = F.col("last_accepted")
    timelines = SlicedTimelines.of(
        events, "appid", ["is_new", "received_at", "update_id"]
    )
    return (
        timelines.with_max_before("last_accepted", current)
        .events.filter(
            F.col("is_new")
            & (current > previous)
            & (F.col("prediction") != previous["prediction"])
        )
        .select(
            "update_id",
            "appid",
            "changed_at",
            previous["prediction"].alias("from_prediction"),
            F.col("prediction").alias("to_prediction"),
        )
    )
