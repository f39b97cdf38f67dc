"""Jobs that incrementally maintain stored tables from the catalog change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.changes import (
    apply_yearly_deltas,
    get_active_apps,
    build_price_history,
    compute_yearly_deltas,
)
from shelfscope.operators.trend import parse_release_dates
from shelfscope.plans.stored_catalog import StoredCatalog
from shelfscope.schema import FEATURES
from shelfscope.sources.results import ResultStore
from shelfscope.sources.tables import read_table

STORED_COLUMNS = ("name", "publisher", *FEATURES, "release_date")


def merge_catalog_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rewrite_every: int = 1,
) -> DataFrame:
    """Merge updates into the stored catalog and return the active apps with their merge outcome.

    The first run writes the initial ``catalog`` snapshot. Later runs with the same ``output_dir``
    resume from the stored state, and replaying updates is idempotent. For frequent small merges,
    increase ``rewrite_every`` so that runs between full rewrites only write deltas.
    """
    store = ResultStore.for_job(spark, "merged_catalog", output_dir)
    catalog = StoredCatalog(store, rewrite_every)
    if store.latest() is None:
        with store.new_version() as version:
            catalog.start(version, read_table(spark, data_dir, "games"), STORED_COLUMNS)
    with store.new_version() as version:
        catalog.apply(version, read_table(spark, data_dir, "game_updates"))
    return get_active_apps(catalog.current()).select(
        "appid", *STORED_COLUMNS, "update_id", "outcome"
    )


def refresh_yearly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored app counts per release year from the change feed.

    Returns one row per year with the counts before and after, plus the apps ``gained`` and
    ``lost``. Alongside ``counts``, a narrow stored catalog tracks the release date each app is
    counted under. Both are committed in the same version, so replaying an update is idempotent.
    """
    store = ResultStore.for_job(spark, "yearly_counts", output_dir)
    catalog = StoredCatalog(store)
    if store.latest() is None:
        with store.new_version() as version:
            apps = catalog.start(
                version, read_table(spark, data_dir, "games"), ["release_date"]
            )
            counts = (
                parse_release_dates(apps)
                .groupBy("year")
                .agg(F.count("*").alias("apps_after"))
            )
            version.write("counts", counts)
    updates = read_table(spark, data_dir, "game_updates")
    deltas = compute_yearly_deltas(catalog.current(), updates)
    with store.new_version() as version:
        catalog.apply(version, updates)
        version.write("counts", apply_yearly_deltas(store.read("counts"), deltas))
    return version.read("counts")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each app's price history (SCD Type 2) for point-in-time lookups.

    Returns one row per price period, from ``valid_from`` until the next price change or removal.
    ``valid_to`` is null for an open period. Re-adding a removed app starts a new period.
    """
    return build_price_history(read_table(spark, data_dir, "game_updates"))
