"""Find and remove the maximal repeats in a corpus using enhanced suffix arrays.

Texts are treated as UTF-8 bytes. A window is any ``min_length`` consecutive bytes.

1. Each window has an anchor that depends only on its content, so equal windows have equal anchors.
   A maximal repeat can start only at an anchor that occurs twice with different left contexts.
2. Those anchors are partitioned into shards so that adjacent anchors in a text tend to be
   co-located. A shard receives an excerpt for each occurrence, extending to where the text is
   guaranteed to be unique.
3. A task sorts a shard's suffixes and traverses the longest common prefix (LCP) interval tree with
   a stack. An interval whose suffixes differ in their preceding byte is a maximal repeat.

Two limits bound the size of each task. Neither affects which bytes are removed.

* Suffixes are compared to a depth of ``stride + min_length - 1``. Every ``stride`` bytes of a
  document, the repeats spanning that offset are reported again.
* A hot anchor, one with more than ``crowd`` occurrences, is salted across several parts. Windows
  that are unique within their part are then matched across parts by a 128-bit digest.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import repeat_scan
from shelfscope.llm.corpus import bind_once, deduplicate_by_doc_id, text_or_empty
from shelfscope.llm.scratch import ScratchSpace, scratch_space


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for the repeat search. Repeats are at least ``min_length`` bytes long."""

    min_length: int = 200
    stride: int = 8_192
    crowd: int = 128

    def __post_init__(self) -> None:
        if min(self.min_length, self.stride, self.crowd) < 1 or self.depth > 2**23:
            raise ValueError(
                "the settings must be positive, and the depth at most 8 MiB"
            )

    @property
    def depth(self) -> int:
        """Maximum number of bytes compared per suffix."""
        return self.stride + self.min_length - 1


def find_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return repeat groups with columns ``repeat_id``, ``length``, ``maximal`` and ``occurrences``.

    An occurrence is a ``doc_id`` and a byte offset ``start``; occurrences may overlap but never
    cross documents. Each maximal repeat that is shorter than ``config.depth`` and has no hot anchor
    gets exactly one row, listing all its occurrences. A repeat with a hot anchor gets a row for
    each part in which it is maximal, all with the same ``repeat_id``. Rows that are not ``maximal``
    are fragments of longer repeats, or single windows matched across parts, which have a null id.
    Together the rows cover every repeated window.

    Null text is treated as empty. Ids are handled by ``deduplicate_by_doc_id``, and other columns
    are ignored.
    """
    with scratch_space(docs.sparkSession, "repeats") as scratch:
        scan_df = scratch.step(
            _scan_shards(deduplicate_by_doc_id(docs), scratch, config).drop("spans")
        )
        occurrences = F.slice(
            "occurrences", F.col("first").cast("int") + 1, F.col("size").cast("int")
        )
        groups_df = scan_df.select("occurrences", F.inline("repeats")).select(
            "repeat_id",
            "length",
            "maximal",
            F.sort_array(occurrences).alias("occurrences"),
        )
        matches_df = _match_duplicate_windows(scan_df, config).selectExpr(
            "CAST(NULL AS bigint)",
            "end - start",
            "false",
            "sort_array(array((doc_id, start), (twin_id AS doc_id, twin_start AS start)))",
        )
        return scratch.result(groups_df.union(matches_df.distinct()))


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``spans`` (byte ranges covered by repeats) and ``kept`` (remaining bytes) to each row.

    A byte is removed if it lies in a window that also occurs elsewhere, in the same document or
    another. Every occurrence is therefore removed, including the first. ``spans`` lists the maximal
    removed ranges as ``start`` and ``end``. ``kept`` is binary because a repeat may begin or end
    inside a multi-byte character.

    Null text is treated as empty. Ids are handled by ``deduplicate_by_doc_id``. Existing ``spans``
    and ``kept`` columns are replaced, and other columns pass through.
    """
    docs = deduplicate_by_doc_id(docs).drop("spans", "kept")
    with scratch_space(docs.sparkSession, "repeats") as scratch:
        scan_df = scratch.step(
            _scan_shards(docs, scratch, config).select("shard", "spans", "census")
        )
        matches_df = _match_duplicate_windows(scan_df, config).select(
            "doc_id", "start", "end"
        )
        spans_df = scratch.result(
            _merge_spans(scan_df.select(F.inline("spans")).union(matches_df))
        )

    def remove_spans(raw: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), 0)
        ends = F.array_append(F.col("spans.start"), F.length(raw))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.substring(raw, a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "").cast("binary")

    return (
        docs.join(spans_df, "doc_id", "left")
        .select(docs["*"], F.coalesce("spans", F.array()).alias("spans"))
        .withColumn("kept", bind_once(_text_bytes(), remove_spans))
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _scan_shards(
    docs: DataFrame, scratch: ScratchSpace, config: RepeatSearchConfig
) -> DataFrame:
    """Return the repeats, spans and window digests (``census``) for each (shard, part)."""
    texts_df = docs.select(F.col("doc_id").cast("long"), _text_bytes().alias("raw"))
    requests_df = scratch.step(
        _build_range_requests(
            _find_repeated_segments(texts_df, scratch, config), config
        )
    )

    def add_excerpts(raw: Column) -> Column:
        def add_excerpt(request: Column) -> Column:
            size = request["stop"] - request["origin"]
            return request.withField(
                "excerpt", F.substring(raw, request["origin"] + 1, size)
            )

        return F.transform("requests", add_excerpt)

    scan_fn = partial(repeat_scan.scan_shards, config.min_length, config.depth)
    return (
        texts_df.join(requests_df, "doc_id")
        .select("doc_id", F.inline(bind_once(F.col("raw"), add_excerpts)))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part")
        .mapInArrow(scan_fn, repeat_scan.SCAN_RESULT_SCHEMA)
    )


def _find_repeated_segments(
    texts_df: DataFrame, scratch: ScratchSpace, config: RepeatSearchConfig
) -> DataFrame:
    """Return segments whose anchor repeats, with the anchor's ``shard``, ``parts``, ``diverse``."""
    last_window_start = F.length("raw") - config.min_length
    origins = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(config.stride)),
    )
    piece = F.substring("raw", F.col("origin") + 1, config.depth).alias("piece")
    anchor_fn = partial(repeat_scan.anchor_segments, config.min_length)
    segments_df = scratch.step(
        texts_df.withColumn("origin", F.explode(origins))
        .select("doc_id", "origin", piece)
        .mapInArrow(anchor_fn, repeat_scan.SEGMENT_SCHEMA)
    ).select("doc_id", F.inline("segments"))

    # Assign each anchor to the shard of one piece that contains it. Round the part count up to a
    # power of two so that adjacent anchors with similar counts get the same number of parts.
    num_parts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("weight") / config.crowd)))).cast(
        "long"
    )
    is_left_diverse = (F.col("least") != F.col("most")) | (
        F.col("least") == repeat_scan.OPEN_CONTEXT
    )
    anchors_df = scratch.step(
        segments_df.groupBy("anchor")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("context").alias("least"),
            F.max("context").alias("most"),
            F.min(F.xxhash64("doc_id", _piece_index(config))).alias("holder"),
        )
        .filter("weight > 1")
        .select(
            "anchor",
            F.xxhash64("holder", num_parts).alias("shard"),
            num_parts.alias("parts"),
            is_left_diverse.alias("diverse"),
        )
    )
    return segments_df.select("doc_id", "start", "end", "anchor").join(
        anchors_df, "anchor"
    )


def _build_range_requests(
    segments_df: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Build ``requests`` per ``doc_id``: the byte range each part needs and the windows it owns."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_contiguous = F.lag("end").over(doc_window).eqNullSafe(F.col("start"))
    follows_hot_anchor = is_contiguous & (F.lag("parts").over(doc_window) > 1)
    # A repeat that starts at a hot anchor may have its occurrences split across parts.
    exits_hot_shard = follows_hot_anchor & (
        F.lag("shard").over(doc_window) != F.col("shard")
    )
    is_piece_start = (F.col("start") > 0) & (F.col("start") % config.stride == 0)
    # A repeat cannot extend past its contiguous run of repeated anchors.
    run_end = F.max("end").over(Window.partitionBy("doc_id", "stretch"))
    stop = F.least(run_end + config.min_length - 1, F.col("end") + config.depth)
    part = F.pmod(F.xxhash64(_piece_index(config), "doc_id"), F.col("parts")).alias(
        "part"
    )
    request = F.struct("shard", "part", "parts", "origin", "stop", "segments")
    return (
        segments_df.withColumns(
            {
                "opens": (~is_contiguous).cast("int"),
                "resumed": exits_hot_shard | is_piece_start,
                "needed": F.col("diverse") | follows_hot_anchor,
            }
        )
        .withColumn("stretch", F.sum("opens").over(doc_window))
        .withColumn("stop", stop)
        .filter("needed")
        .groupBy("doc_id", "stretch", _piece_index(config), "shard", "parts", part)
        .agg(
            F.greatest(F.min("start") - 1, F.lit(0)).alias("origin"),
            F.max("stop").alias("stop"),
            F.collect_list(F.struct("start", "end", "resumed")).alias("segments"),
        )
        .groupBy("doc_id")
        .agg(F.collect_list(request).alias("requests"))
    )


def _piece_index(config: RepeatSearchConfig) -> Column:
    return F.floor(F.col("start") / config.stride)


def _match_duplicate_windows(
    scan_df: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    match_fn = repeat_scan.match_across_parts
    length = config.min_length

    def match_slot(window_digests: pa.Table) -> pa.Table:
        return match_fn(length, window_digests)

    by_slot = scan_df.select("shard", F.inline("census")).groupBy("shard", "slot")
    return by_slot.applyInArrow(match_slot, repeat_scan.WINDOW_MATCH_SCHEMA)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
