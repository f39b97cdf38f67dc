"""Helpers for moving small, bounded data such as model centres between the driver and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows, raising ``ValueError`` rather than truncating the result."""
    # With a sort, Spark takes the rows in one pass; a bare limit scans partitions incrementally.
    rows = df.orderBy(df.columns[0]).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows.

    Passing the rows through Arrow embeds them in the query plan, so Spark knows their size and
    can read them without starting a Python worker.
    """
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
