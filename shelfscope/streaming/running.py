"""Shared streaming helpers for query startup, deduplication and exactly-once writes."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfscope.model import ClusterModel
from shelfscope.sources.folders import Folder
from shelfscope.sources.models import load_model, save_model
from shelfscope.sources.results import ResultStore
from shelfscope.sources.small import create_local_dataframe

# Keyword arguments of ``DataStreamWriter.trigger``, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]

AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_log = logging.getLogger(__name__)


def deduplicate_by_id(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on a non-null id column, however late the duplicates arrive.

    There is no watermark, since one would drop late rows, so the state holds every id seen.
    Spark shuffles all duplicates of an id to one task. Deduplicating within each Arrow batch first
    limits the skew from heavily duplicated ids.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )


def bind_model(spark: SparkSession, folder: str, model: ClusterModel) -> None:
    """Save the stream's model on first start, and check that it is unchanged on restart.

    Call this before the stream reads any input. With no centres the stream would permanently skip
    its input, and with different centres it would mix the results of two models.
    """
    if not model.centres:
        raise ValueError("a stream cannot start with a model that has no centres")
    store = ResultStore(spark, f"{folder}/model")
    if store.latest() is None:
        save_model(model, store)
    elif load_model(store) != model:
        raise ValueError(f"the stream in {folder} began with other centres")


def append_to_table(
    df: DataFrame, folder: str, trigger: Trigger, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to the folder's Parquet table using Spark's exactly-once file sink."""
    root = Folder(df.sparkSession, folder)
    if (root / "table/_spark_metadata").names() and not (root / "checkpoint").exists():
        raise _lost_checkpoint_error(f"{folder}/table")
    writer = df.writeStream.format("parquet").option("path", f"{folder}/table")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start_query(df.sparkSession, writer, folder, trigger)


def read_appended_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the rows written so far by :func:`append_to_table`, projected to ``schema``."""
    (Folder(spark, folder) / "table").create()
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct).parquet(f"{folder}/table").select(*struct.names)


def get_stream_store(spark: SparkSession, folder: str) -> ResultStore:
    """Return the result store where the folder's stream commits one version per batch."""
    return ResultStore(spark, f"{folder}/results")


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. A restart may replay the last one.

    Every state partition is loaded and committed in every batch, so set ``state_partitions`` low
    when the state is known to be tiny. It defaults to the number of shuffle partitions.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with _override_session_conf(df.sparkSession, conf_overrides):
        return _start_query(df.sparkSession, writer, folder, trigger)


def is_replayed_batch(store: ResultStore, batch_id: int) -> bool:
    """Return whether this batch is a replay: the stream stopped just after saving it."""
    latest = store.latest()
    last_batch_id = latest.notes.get("batch_id", -1) if latest else -1
    if last_batch_id > batch_id:
        raise _lost_checkpoint_error(store.folder.path)
    return last_batch_id == batch_id


def get_valid_steps(
    store: ResultStore, count_rows_up_to: Callable[[int], int]
) -> list[dict]:
    """Return the saved ``steps`` over an append-only table that late data has not invalidated.

    Each step records a high-water mark in time (``mark``) and the row count up to it (``rows``).
    ``count_rows_up_to`` returns the current row count up to a given mark.
    """
    latest = store.latest()
    steps = latest.notes["steps"] if latest else []
    while (
        steps
        and (row_count := count_rows_up_to(steps[-1]["mark"])) != steps[-1]["rows"]
    ):
        if row_count < steps.pop()["rows"]:
            raise _lost_checkpoint_error(store.folder.path)
    return steps


def read_stored_or_empty(store: ResultStore, table: str, schema: str) -> DataFrame:
    """Read a stream's stored table, projected to ``schema``. It is empty before the first batch."""
    empty_df = create_local_dataframe(store.spark, [], schema)
    return store.read(table).select(*empty_df.columns) if store.latest() else empty_df


def _lost_checkpoint_error(path: str) -> RuntimeError:
    return RuntimeError(f"{path} is ahead of its checkpoint; restore or drop both")


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with the RocksDB state store, unless the session configures a provider."""
    _log.info("starting a stream in %s", folder)
    provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    with _override_session_conf(spark, {_STATE_STORE_PROVIDER_KEY: provider}):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


@contextmanager
def _override_session_conf(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session config. A query started in the block keeps its own copy."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
