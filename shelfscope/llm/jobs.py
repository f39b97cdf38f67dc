"""Jobs that run the corpus operators with default settings on the full tables in a directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``pages`` has
``page_id``, ``url`` and ``html``. ``benchmark`` has ``item_id`` and ``text``. ``labels`` maps some
``doc_id`` values to a ``quality`` of 0 or 1. Models are never trained on the 20% holdout set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.boosted_trees import Forest
from shelfscope.llm.corpus import (
    is_held_out,
    read_corpus_table,
    read_documents,
    text_or_empty,
)
from shelfscope.llm.decontamination import find_contamination
from shelfscope.llm.jaccard_join import cluster_near_duplicates
from shelfscope.llm.language_id import identify_language, train_language_model
from shelfscope.llm.line_dedup import remove_common_blocks
from shelfscope.llm.packing import split_into_pieces, pack_pieces
from shelfscope.llm.quality_classifier import score_quality, train_quality_classifier
from shelfscope.llm.quality_rules import judge_quality, train_quality_trees
from shelfscope.llm.suffix_dedup import remove_repeats
from shelfscope.llm.tokenizing import Vocabulary
from shelfscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_url_aliases,
    filter_urls,
)

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[UrlRule] = URL_RULES,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page, resolving URL aliases so that they cannot bypass a block rule.

    Aliases come from the pages' own links and from the crawler's ``redirects`` (url, target).
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    aliases = extract_url_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))
    return filter_urls(pages.select("page_id", "url"), rules, aliases).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, since training on them biases evaluation."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack document pieces into training sequences, with a checksum of each piece's token ids."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), Vocabulary.load(tokenizer_file)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and predict every document's language."""
    docs = read_documents(spark, data_dir)
    network = train_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, network).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics for each document and use them to decide whether to keep it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return judge_quality(docs, fit_quality_forest(spark, docs, data_dir)).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and count each document's links."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def texts_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document from each text."""
    return remove_common_blocks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document's text quality and predict label 1 at or above ``min_score``."""
    docs = read_documents(spark, data_dir)
    classifier = train_quality_classifier(docs, _read_training_labels(spark, data_dir))
    return score_quality(docs, classifier).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate byte and span counts, and a hash of the remaining text."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.aggregate(
            "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        .cast("long")
        .alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fit_quality_forest(spark: SparkSession, docs: DataFrame, data_dir: str) -> Forest:
    """Fit the boosted-tree quality model on ``docs`` using the training labels in ``data_dir``."""
    return train_quality_trees(docs, _read_training_labels(spark, data_dir))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
