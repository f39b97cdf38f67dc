"""Streaming jobs that load the catalog table and upsert changes into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfscope.operators.changes import UPDATED_COLUMNS, get_active_apps
from shelfscope.plans.stored_catalog import COMPACTION_INTERVAL, StoredCatalog
from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from shelfscope.sources.csv_records import HEADER, LOADED, MALFORMED, parse_records
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    read_appended_table,
    start_foreach_batch,
    is_replayed_batch,
    get_stream_store,
)
from shelfscope.workspace import resolve_job_folder

_RECORDS_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *[
            StructField(name, StringType())
            for name in ("file_name", "status", "record_text")
        ],
        *CATALOG_SCHEMA,
    ]
)


def start_loading(
    records: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Parse incoming CSV records, appending valid ones to the catalog and quarantining the rest.

    Both outputs are partitions of one sink, so they stay consistent after an interruption. Read
    them with :func:`read_loaded_catalog` and :func:`read_malformed_records`.
    """
    parsed = parse_records(records).filter(F.col("status") != HEADER)
    return append_to_table(parsed, folder, trigger, partition_by=["status"])


def read_loaded_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows loaded by :func:`start_loading`: ``record_id`` and all catalog columns."""
    loaded = read_appended_table(spark, folder, _RECORDS_SCHEMA).filter(
        F.col("status") == LOADED
    )
    return loaded.select("record_id", *CATALOG_COLUMNS)


def read_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records quarantined by :func:`start_loading`."""
    malformed = read_appended_table(spark, folder, _RECORDS_SCHEMA).filter(
        F.col("status") == MALFORMED
    )
    return malformed.select("record_id", "file_name", "record_text")


def stream_load_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the available exports and return the status of every record processed so far.

    Returns one row per non-header record, with a ``status`` of ``loaded`` or ``malformed``.
    """
    folder = resolve_job_folder(spark, "stream_load_catalog", output_dir)
    start_loading(
        stream_table(spark, data_dir, "export_records"), folder
    ).awaitTermination()
    return read_appended_table(spark, folder, _RECORDS_SCHEMA).select(
        "record_id", "file_name", "status", "appid", "name", "price", "release_date"
    )


def start_upserts(
    updates: DataFrame,
    catalog: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Initialise the stored catalog if needed, and upsert incoming updates into it.

    To read the result, wrap the folder's :func:`get_stream_store` in a :class:`StoredCatalog`.
    """
    store = get_stream_store(updates.sparkSession, folder)
    stored_catalog = StoredCatalog(store, rewrite_every)
    if store.latest() is None:
        with store.new_version() as version:
            stored_catalog.start(version, catalog, UPDATED_COLUMNS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_replayed_batch(store, batch_id):
            with store.new_version(batch_id=batch_id) as version:
                stored_catalog.apply(version, batch_df)

    return start_foreach_batch(updates, upsert_batch, folder, trigger)


def stream_upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the available updates and return the current catalog.

    Returns one row per active app. ``update_id`` and ``changed_at`` are null for apps that were
    never updated. An older update never overwrites a newer one, regardless of arrival order.
    """
    folder = resolve_job_folder(spark, "stream_upsert_catalog", output_dir)
    updates = stream_table(spark, data_dir, "game_updates")
    start_upserts(
        updates, read_table(spark, data_dir, "games"), folder
    ).awaitTermination()
    active_apps = get_active_apps(
        StoredCatalog(get_stream_store(spark, folder)).current()
    )
    return active_apps.select("appid", *UPDATED_COLUMNS, "update_id", "changed_at")
