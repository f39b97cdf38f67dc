"""Detect benchmark contamination in documents using only DataFrame functions.

A 30-word item and a 20,000-word document have a Jaccard similarity near 0 even if the document
contains the entire item, so their signatures cannot be compared. Containment MinHash (Koslicki and
Zabeti, 2019) sketches only the item and counts how many of its min-hashes occur in the document.

1. Partition the items by size (Zhu et al., 2016). Each partition uses the smallest bottom-k sketch
   that meets the target miss rate for its largest item.
2. Probe the sketch index with every document shingle. Pairs with enough hits become candidates.
3. Verify the candidates against the full shingle sets of both texts.
"""

from itertools import count
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.corpus import bind_once, deduplicate_by_doc_id, text_or_empty
from shelfscope.llm.scratch import scratch_space
from shelfscope.operators.skew import prefilter

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of sketch hashes to broadcast. A larger index uses a shuffle join, after a
# prefilter that drops most non-matching shingles. Both strategies give the same results.
BROADCAST_HASHES = 2_000_000

# Require several hits so that one common phrase in a sketch cannot produce candidates on its own.
_MIN_SKETCH_HITS = 3
_EPSILON = 1e-9


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the document-item pairs whose shingle containment is at least ``threshold``.

    Output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``, the fraction of the item's shingles found in the document. A shingle is
    ``width`` alphanumeric words, so case, punctuation and line breaks are ignored. There are no
    false positives, and a pair exactly at the threshold is missed with probability at most
    ``miss_rate``. A fully contained item is never missed.

    Texts that are null or shorter than one shingle never match. Duplicate item rows count once, and
    ``item_id`` may be null. Documents are deduplicated with ``deduplicate_by_doc_id``. Other
    columns are ignored.
    """
    return _search(deduplicate_by_doc_id(docs), items, threshold, width, miss_rate)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    matches = _search(docs, items, threshold, width, miss_rate)
    return docs.join(matches.select("doc_id"), "doc_id", "anti").select(docs["*"])


def compute_sketch_size(max_item_size: int, threshold: float, miss_rate: float) -> int:
    """Return the smallest sketch size that meets ``miss_rate`` for a document at the threshold.

    A sketch samples the item's shingles without replacement, so the hit count is hypergeometric.
    """
    num_absent = ceil((1 - threshold) * max_item_size - _EPSILON)
    num_present = max_item_size - num_absent
    for size in count(_MIN_SKETCH_HITS):
        miss_count = sum(
            comb(num_present, hits) * comb(num_absent, size - hits)
            for hits in range(_MIN_SKETCH_HITS)
        )
        if size >= max_item_size or miss_count / comb(max_item_size, size) <= miss_rate:
            return size


def _search(
    docs: DataFrame, items: DataFrame, threshold: float, width: int, miss_rate: float
) -> DataFrame:
    if not (0 < threshold <= 1 and width >= 1 and 0 < miss_rate < 1):
        raise ValueError("need 0 < threshold <= 1, width >= 1 and 0 < miss_rate < 1")
    docs = docs.select("doc_id", "text")
    with scratch_space(docs.sparkSession, "decontamination") as scratch:
        shingles = F.array_sort(F.array_distinct(_shingle_hashes(width)))
        item_sets = scratch.step(
            items.select("item_id", shingles.alias("shingles"))
            .dropna(subset="shingles")
            .distinct()
            .withColumn("item", F.xxhash64("item_id", "shingles"))
            .withColumn("partition", F.length(F.bin(F.size("shingles"))))
        )
        index = scratch.step(_build_sketch_index(item_sets, threshold, miss_rate))
        candidates = scratch.step(
            _find_candidates(docs, index, width)
            .join(item_sets, "item")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
        )
        # Few documents are candidates, so prefilter to avoid shuffling most texts in the join.
        candidate_docs = prefilter(docs, candidates, "doc_id").join(
            candidates, "doc_id"
        )
        return scratch.result(_verify_candidates(candidate_docs, threshold, width))


def _build_sketch_index(
    item_sets: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return one row per item and sketch hash. Partition ``p`` holds items with ``p``-bit sizes."""
    num_partitions = item_sets.agg(F.max("partition")).first()[0] or 1
    sketch_sizes = [
        compute_sketch_size(2**p - 1, threshold, miss_rate)
        for p in range(1, num_partitions + 1)
    ]
    sketch = F.slice(
        "shingles", 1, F.element_at(F.lit(sketch_sizes), F.col("partition"))
    )
    min_overlap = F.ceil(F.size("shingles") * threshold - _EPSILON)
    return item_sets.select(
        "item", min_overlap.alias("needed"), F.explode(sketch).alias("shingle")
    )


def _find_candidates(docs: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs with enough document shingles and sketch hits."""
    words = F.col("words")
    probes = (
        docs.select("doc_id", _extract_words().alias("words"))
        .select(
            "doc_id", "words", F.explode(_shingle_starts(words, width)).alias("start")
        )
        .select(
            "doc_id",
            (F.size(words) - width + 1).alias("offered"),
            _shingle_hash_at(words, F.col("start"), width).alias("shingle"),
        )
    )
    return (
        _probe_index(probes, index)
        .filter(F.col("offered") >= F.col("needed"))
        .groupBy("doc_id", "item", "needed")
        .agg(F.size(F.collect_set("shingle")).alias("hits"))
        .filter(F.col("hits") >= F.least("needed", F.lit(_MIN_SKETCH_HITS)))
        .select("doc_id", "item")
    )


def _probe_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    if index.count() <= BROADCAST_HASHES:
        return probes.join(F.broadcast(index), "shingle")
    return prefilter(probes, index, "shingle").join(index, "shingle")


def _verify_candidates(
    candidates: DataFrame, threshold: float, width: int
) -> DataFrame:
    def compute_overlaps(doc_shingles: Column) -> Column:
        return F.transform(
            "items",
            lambda item: F.struct(
                item["item_id"].alias("item_id"),
                F.size(item["shingles"]).cast("long").alias("item_shingles"),
                F.size(F.array_intersect(doc_shingles, item["shingles"]))
                .cast("long")
                .alias("shared_shingles"),
            ),
        )

    return (
        candidates.select(
            "doc_id", F.inline(bind_once(_shingle_hashes(width), compute_overlaps))
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= threshold)
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _shingle_starts(words: Column, width: int) -> Column:
    return F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))


def _shingle_hash_at(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*[words[start + offset] for offset in range(width)])


def _shingle_hashes(width: int) -> Column:
    """Return the shingle hashes of ``text``, or null if it has no shingles."""
    return bind_once(
        _extract_words(),
        lambda words: F.transform(
            _shingle_starts(words, width),
            lambda start: _shingle_hash_at(words, start, width),
        ),
    )
