"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from shelfscope.schema import CATALOG_SCHEMA
from shelfscope.sources.folders import Folder

TABLE_SCHEMAS = {
    "games": StructType([StructField("row_no", LongType()), *CATALOG_SCHEMA]),
    "export_records": "record_id bigint, file_name string, record_text string",
    "game_updates": (
        "update_id bigint, appid bigint, changed_at timestamp, received_at timestamp,"
        " removed boolean, name string, price bigint, positive_reviews bigint,"
        " negative_reviews bigint, release_date string"
    ),
    "hover_events": (
        "event_id bigint, hovered_at timestamp, x_axis string, y_axis string,"
        " x double, y double, selection array<string>"
    ),
    "game_lookups": "lookup_id bigint, asked_at timestamp, app_key string, selection array<string>",
    "cluster_requests": (
        "request_id bigint, features array<string>, k int, x_axis string, y_axis string"
    ),
    "preset_centres": (
        "model_name string, centre_no bigint, price bigint, positive_reviews bigint,"
        " negative_reviews bigint"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files.

    ``batch_bytes`` splits a backlog into micro-batches, so an interruption loses little work.
    """
    if not Folder(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"there is no table {name}.parquet in {data_dir}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a single-file path, but accepts a glob matching a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
