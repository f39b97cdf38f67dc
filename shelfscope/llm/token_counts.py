"""Incrementally maintained token totals by source, language and tokenizer version.

All measures are additive, so a change to the corpus is a set of signed deltas: an insert adds a
document's counts, a delete subtracts them, and an update does both. A commit aggregates its deltas
and atomically saves the new totals together with the batch id.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.corpus import text_or_empty
from shelfscope.llm.tokenizing import ID_BYTES, Vocabulary, token_ids
from shelfscope.sources.results import ResultStore
from shelfscope.sources.small import create_local_dataframe

KEY_COLUMNS = ("tokenizer", "source", "lang")
MEASURE_COLUMNS = ("n_docs", "n_bytes", "n_tokens")

_TOTALS_TABLE = "totals"
_TOTALS_SCHEMA = ", ".join(
    [f"{key} string" for key in KEY_COLUMNS] + [f"{m} bigint" for m in MEASURE_COLUMNS]
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, keys (``tokenizer``, ``source``, ``lang``) and measures.

    ``n_docs`` is always 1. Null or empty text has 0 ``n_bytes`` and ``n_tokens``. Rows are not
    deduplicated, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        F.lit(vocabulary.version).alias("tokenizer"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(1).cast("long").alias("n_docs"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (F.length(token_ids(vocabulary)) / ID_BYTES).cast("long").alias("n_tokens"),
    )


def build_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return the deltas for inserting documents with the given counts."""
    return counts_df.select(*KEY_COLUMNS, *MEASURE_COLUMNS)


def build_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return the deltas for deleting documents that were inserted with the given counts."""
    return counts_df.select(
        *KEY_COLUMNS, *[(-F.col(name)).alias(name) for name in MEASURE_COLUMNS]
    )


def build_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the deltas for changing document counts or keys from ``before_df`` to ``after_df``."""
    return build_delete_deltas(before_df).unionByName(build_insert_deltas(after_df))


class TokenRollup:
    """Persisted totals, updated by committing batches of deltas. Supports one writer at a time.

    A null source or language forms its own group, and a null measure counts as 0. A group is
    dropped when all its measures return to 0.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = ResultStore(spark, path)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        latest = self._store.latest()
        return latest.notes["batches"] if latest else []

    def totals(self) -> DataFrame:
        """Return the measures per tokenizer, source and language. Empty before the first commit."""
        latest = self._store.latest()
        if latest is None:
            return create_local_dataframe(self._store.spark, [], _TOTALS_SCHEMA)
        return latest.read(_TOTALS_TABLE)

    def subtotals(self) -> DataFrame:
        """Return totals plus per-tokenizer subtotals, flagged ``all_sources`` and ``all_langs``."""
        grouping_sets = [
            KEY_COLUMNS,
            ("tokenizer", "source"),
            ("tokenizer", "lang"),
            ("tokenizer",),
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEY_COLUMNS)
            .agg(
                (F.grouping("source") == 1).alias("all_sources"),
                (F.grouping("lang") == 1).alias("all_langs"),
                *[F.sum(name).alias(name) for name in MEASURE_COLUMNS],
            )
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply deltas to the totals and return whether the batch was new.

        Commits are idempotent: a batch with a known id is skipped without being read, so retries
        and replays are safe in any order. An interrupted commit leaves the totals unchanged. A
        batch that would make a total negative deletes data that was never inserted, and is
        rejected with ``ValueError``.
        """
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        totals_df = (
            reduce(DataFrame.unionByName, deltas, self.totals())
            .groupBy(*KEY_COLUMNS)
            .agg(
                *[
                    F.sum(F.coalesce(name, F.lit(0))).alias(name)
                    for name in MEASURE_COLUMNS
                ]
            )
            .filter(
                (F.least(*MEASURE_COLUMNS) != 0) | (F.greatest(*MEASURE_COLUMNS) != 0)
            )
        )
        with self._store.new_version(
            batches=[*committed_ids, str(batch_id)]
        ) as version:
            if (
                negative_row := version.write(_TOTALS_TABLE, totals_df)
                .filter(F.least(*MEASURE_COLUMNS) < 0)
                .first()
            ):
                raise ValueError(
                    f"batch {batch_id} takes away more than there is: {negative_row}"
                )
        return True
