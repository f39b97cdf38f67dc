"""Intermediate tables in the shared folder, which truncate lineage and survive executor loss.

Parquet is used instead of checkpoints so that downstream steps benefit from column pruning and
Spark plans joins from accurate size statistics. Joining two materialized tables also lets adaptive
query execution split skewed join keys.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.folders import Folder
from shelfscope.workspace import resolve_job_folder, get_shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Manages the materialized tables of a single operator run."""

    def __init__(self, folder: Folder, job: str) -> None:
        self._folder = folder
        self._job = job
        self._numbers = count()

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame that is deleted when the run ends."""
        return _materialize(df, f"{self._folder.path}/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize an output DataFrame that remains readable after the run ends."""
        return store(df, self._job)


@contextmanager
def scratch_space(spark: SparkSession, job: str) -> Iterator[ScratchSpace]:
    """Provide temporary storage for intermediate tables. Only results are readable after exit."""
    with Folder(spark, get_shared_folder(spark)).temporary(f"{job}-steps") as folder:
        yield ScratchSpace(folder, job)


def store(df: DataFrame, job: str) -> DataFrame:
    """Materialize a DataFrame in a new subfolder of the shared folder."""
    return _materialize(df, resolve_job_folder(df.sparkSession, job))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    # The shuffle files are never read again after the write, so let Spark reclaim the disk space.
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
