"""Corpus table readers and shared helpers for id deduplication, holdout splits and sampling."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import hash_fraction
from shelfscope.sources.folders import Folder

# Sample at a slightly higher rate than needed, then truncate to the requested size.
OVERSAMPLING_FACTOR = 1.2

_NUM_FOLDS = 5
_MIN_SPLIT_BYTES = 4 * 2**20

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is expensive, so a table too small for Spark to split is repartitioned.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, f"{data_dir}/documents.parquet").size()
        < parallelism * _MIN_SPLIT_BYTES
    ):
        return docs.repartition(parallelism)
    return docs


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a unique, non-null key, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    lexicographically greatest text is kept. Both cases log a warning. If neither occurs, the input
    is returned unchanged at the cost of one scan of its ids.
    """
    doc_id = F.col("doc_id")
    invalid_ids = (
        docs.groupBy("doc_id").count().filter((F.col("count") > 1) | doc_id.isNull())
    )
    num_invalid_ids = invalid_ids.count()
    if not num_invalid_ids:
        return docs
    _log.warning(
        "%d values of doc_id are null or repeated; each id counts once", num_invalid_ids
    )
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return (
        docs.filter(doc_id.isNotNull())
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(True)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents as ``doc_id``, ``text`` and ``label``.

    The sample depends only on the ids, not on the partitioning. Labels other than 0 or 1, including
    null, are ignored. If an id has conflicting labels, the lower one is used.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sample_key = hash_fraction(F.col("doc_id"), 0)
    sampled_labels = (
        valid_labels.filter(
            sample_key
            < OVERSAMPLING_FACTOR * sample_size / max(valid_labels.count(), 1)
        )
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
