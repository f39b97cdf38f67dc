"""Apply the catalog change feed (CDC) and derive history from it.

Updates may be late, duplicated or out of order. This does not affect the result, because an app's
latest update is always the one with the highest ``changed_at``, with ties broken by ``update_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.dates import release_year
from shelfscope.operators.lookups import deduplicate_by_appid
from shelfscope.operators.skew import last_per_key, split_by_bloom_filter
from shelfscope.operators.timelines import SlicedTimelines
from shelfscope.schema import FEATURES

# An update overwrites all of these columns; null means unknown, not unchanged.
UPDATED_COLUMNS = ("name", *FEATURES, "release_date")

CHANGE_ORDER_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest update for each app, with the given value columns."""
    selected_df = updates_df.select("appid", *CHANGE_ORDER_COLUMNS, "removed", *columns)
    return last_per_key(selected_df, ["appid"], CHANGE_ORDER_COLUMNS)


def build_initial_snapshot(catalog_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per app, with the metadata columns required by :func:`merge_updates`."""
    return deduplicate_by_appid(catalog_df, columns).select(
        "appid",
        *columns,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("removed"),
        F.lit(False).alias("inserted"),
    )


def merge_updates(
    snapshot_df: DataFrame, updates_df: DataFrame, use_bloom_filter: bool = False
) -> DataFrame:
    """Upsert updates into the snapshot, ignoring any that are not newer than the existing row.

    Removed apps are kept as tombstones, flagged ``removed``, so that a late-arriving older update
    cannot restore them. :func:`get_active_apps` filters those rows out. ``use_bloom_filter`` adds a
    pass over both tables to keep most unchanged apps out of the shuffle, and is suitable for up to
    a few million updated apps.
    """
    if use_bloom_filter:
        candidates_df, unchanged_df = split_by_bloom_filter(
            snapshot_df, updates_df, "appid"
        )
        return merge_updates(candidates_df, updates_df).union(unchanged_df)
    value_cols = [name for name in UPDATED_COLUMNS if name in snapshot_df.columns]
    merged_cols = {
        name: F.when(_is_update_newer(), F.col("update")[name]).otherwise(F.col(name))
        for name in (*value_cols, *CHANGE_ORDER_COLUMNS, "removed")
    }
    return (
        snapshot_df.join(
            _get_latest_update_structs(updates_df, value_cols), "appid", "full"
        )
        .withColumns({**merged_cols, "inserted": F.coalesce("inserted", F.lit(True))})
        .select(*snapshot_df.columns)
    )


def get_active_apps(snapshot_df: DataFrame) -> DataFrame:
    """Return apps that are not removed, with an ``outcome`` of "kept", "updated" or "inserted"."""
    outcome = (
        F.when(F.col("inserted"), "inserted")
        .when(F.col("update_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    active_df = snapshot_df.filter(~F.col("removed"))
    return active_df.withColumn("outcome", outcome).drop("removed", "inserted")


def compute_yearly_deltas(snapshot_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count the apps ``gained`` and ``lost`` per release year when the updates are merged."""

    def active_release_year(prefix: str) -> Column:
        return F.when(
            ~F.col(f"{prefix}removed"), release_year(F.col(f"{prefix}release_date"))
        )

    transitions_df = (
        _get_latest_update_structs(updates_df, ["release_date"])
        .join(snapshot_df, "appid", "left")
        .filter(_is_update_newer())
        .select(
            active_release_year("").alias("old"),
            active_release_year("update.").alias("new"),
        )
    )
    changed_years = F.when(
        ~F.col("old").eqNullSafe(F.col("new")), F.array("old", "new")
    )
    return (
        transitions_df.select(F.posexplode(changed_years).alias("is_new", "year"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("is_new").alias("gained"), F.sum(1 - F.col("is_new")).alias("lost"))
    )


def apply_yearly_deltas(counts_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Incrementally update each year's ``apps_after`` count with its gains and losses."""
    previous_df = counts_df.filter(F.col("apps_after") > 0).select(
        "year", F.col("apps_after").alias("apps_before")
    )
    return (
        previous_df.join(deltas_df, "year", "full")
        .fillna(0, ["apps_before", "gained", "lost"])
        .withColumn(
            "apps_after", F.col("apps_before") + F.col("gained") - F.col("lost")
        )
    )


def build_price_history(updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an app's updates at the same price.

    ``valid_to`` is the time of the price change or removal that ends the run, or null if the run is
    current. When several updates share a timestamp, only the highest ``update_id`` is used.
    """
    changes_df = last_per_key(
        updates_df.select("appid", *CHANGE_ORDER_COLUMNS, "removed", "price"),
        ["appid", "changed_at"],
        ["update_id"],
    ).select("appid", "changed_at", F.struct("removed", "price").alias("offer"))
    current = F.struct("changed_at", "offer")
    is_run_start = ~F.col("offer").eqNullSafe(F.col("previous.offer"))
    events_df = (
        SlicedTimelines.of(changes_df, "appid", ["changed_at"])
        .with_max_before("previous", current)
        .with_max_before("running", F.when(is_run_start, current))
        .events
    )

    # Each update counts toward its own run. If it starts that run, it also closes the previous one.
    def build_run_event(run: Column, update_count: int, ended_at: Column) -> Column:
        return F.struct(
            run.alias("run"),
            F.lit(update_count).alias("counted"),
            ended_at.alias("end"),
        )

    count_event = build_run_event(
        F.when(is_run_start, current).otherwise(F.col("running")), 1, F.lit(None)
    )
    close_event = build_run_event(
        F.when(is_run_start, F.col("running")), 0, F.col("changed_at")
    )
    return (
        events_df.select("appid", F.inline(F.array(count_event, close_event)))
        .filter(~F.col("run.offer.removed"))
        .groupBy("appid", F.col("run.changed_at").alias("valid_from"))
        .agg(
            F.max("end").alias("valid_to"),
            F.max("run.offer.price").alias("price"),
            F.sum("counted").alias("updates"),
        )
    )


def _get_latest_update_structs(
    updates_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    update = F.struct(*CHANGE_ORDER_COLUMNS, "removed", *value_cols).alias("update")
    return get_latest_updates(updates_df, value_cols).select("appid", update)


def _is_update_newer() -> Column:
    """Return a predicate that is true if the update is newer than the snapshot row.

    Nulls sort first within a struct, so any update is newer than a row that was never updated.
    """
    update_version = F.struct(
        *[F.col("update")[name].alias(name) for name in CHANGE_ORDER_COLUMNS]
    )
    return update_version > F.struct(*CHANGE_ORDER_COLUMNS)
