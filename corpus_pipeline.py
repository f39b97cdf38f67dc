"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables and
``docs`` is the previous stage's output. All but the last preserve the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.corpus import read_corpus_table, read_documents
from shelfscope.llm.decontamination import drop_contaminated
from shelfscope.llm.jaccard_join import drop_near_duplicates
from shelfscope.llm.jobs import TOKENIZER_FILE, fit_quality_forest
from shelfscope.llm.line_dedup import remove_common_blocks
from shelfscope.llm.packing import split_into_pieces, pack_pieces
from shelfscope.llm.quality_rules import drop_low_quality
from shelfscope.llm.tokenizing import Vocabulary
from shelfscope.sources.results import ResultStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or the boosted-tree classifier."""
    return drop_low_quality(docs, fit_quality_forest(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that appear in an earlier document, and drop documents this leaves blank."""
    is_unchanged = F.col("n_removed_lines") == 0
    cleaned_df = remove_common_blocks(docs).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop("n_removed_lines")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence id, offset and token ids."""
    packed_df = pack_pieces(split_into_pieces(docs, Vocabulary.load(TOKENIZER_FILE)))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, saving each output as Parquet, and return the final one.

    Given the ``output_dir`` of an earlier run on the same ``sf_dir``, the pipeline resumes after
    the last completed stage.
    """
    store = ResultStore.for_job(spark, "corpus-pipeline", output_dir)
    completed_stages = {
        name: version for version in store.versions() for name in version.tables
    }
    if any(
        version.notes["source"] != str(sf_dir) for version in completed_stages.values()
    ):
        raise ValueError(f"{output_dir} holds the stages of another corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name in completed_stages:
            docs = completed_stages[name].read(name)
        else:
            with store.new_version(source=str(sf_dir)) as version:
                docs = version.write(name, stage(spark, docs, sf_dir))
    return docs
