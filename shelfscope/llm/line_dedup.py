"""Remove blocks of lines that a document shares with an earlier document.

1. Split each document into windows. A window is the shortest run of lines, starting or ending at a
   given line, that reaches the minimum block size. Any block of at least that size is covered by
   the windows inside it. A text below the minimum size is a single window.
2. Hash each window and pair the document with one candidate per window: the earliest document that
   contains it. A text with a million duplicates still matches its original, and a boilerplate line
   alone never produces a candidate pair.
3. Align each pair with patience diff. A single alignment cannot represent repeated or reordered
   passages, so the windows it misses are looked up directly in the candidate. The common blocks
   are removed from the later document.
4. If a pair shares a window, its rare lines form blocks of any length. Rarity is relative: a line
   with more than twice the document frequency of every shared window mostly occurs outside those
   windows, so it is treated as boilerplate. Rare lines also add their earliest document as a
   candidate, so there are at most three pairs per line.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.corpus import bind_once, deduplicate_by_doc_id, text_or_empty
from shelfscope.llm.patience import find_matching_blocks
from shelfscope.llm.scratch import ScratchSpace, scratch_space
from shelfscope.llm.texts import WHITESPACE

MIN_BLOCK_CHARS = 100

_BOILERPLATE_RATIO = 2
_BLOCK_COLUMNS = (
    "doc_id",
    "first_line",
    "last_line",
    "earlier_doc_id",
    "earlier_first_line",
)

LineTable = dict[str, list[int]]
Block = tuple[int, int, int]


def find_common_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return the common blocks whose lines total at least ``min_block_chars`` characters.

    A shorter block is included if it spans both texts entirely, or if it contains a rare line and
    comes from an earlier document that also shares a long block.

    Output columns: ``doc_id``, ``first_line``, ``last_line``, ``earlier_doc_id`` (a lower id) and
    ``earlier_first_line``. Lines are split on line feeds, numbered from 0 and trimmed before
    comparison. Blank lines neither match nor break a block. Blocks from different earlier documents
    may overlap. Lines that repeat only within one document do not form a block.

    A null or empty text has no lines. Ids are deduplicated with ``deduplicate_by_doc_id``; other
    columns are ignored.
    """
    return _compute_common_blocks(deduplicate_by_doc_id(docs), min_block_chars)


def remove_common_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove the common blocks from each document's ``text`` and add ``n_removed_lines``.

    A text with no common blocks is unchanged, even if null. An exact duplicate of any length
    becomes empty, except for leading and trailing blank lines. A line is never removed from the
    earliest document that contains it. An existing ``n_removed_lines`` column is replaced; other
    columns pass through.
    """
    docs = deduplicate_by_doc_id(docs).drop("n_removed_lines")
    line_numbers = F.flatten(
        F.collect_list(F.sequence("first_line", "last_line"))
    ).cast("array<int>")
    removals = _compute_common_blocks(docs, min_block_chars).groupBy("doc_id")
    # Force a sort-merge join: the removals grow with the corpus and are far larger than the blocks
    # that Spark bases its size estimate on.
    removals = removals.agg(F.array_distinct(line_numbers).alias("removed")).hint(
        "merge"
    )
    removed = removals["removed"]

    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept_indices, lambda idx: lines[idx]), "\n")

    text = F.when(removed.isNull(), F.col("text")).otherwise(
        bind_once(_split_lines(), drop_removed_lines)
    )
    removed_count = F.when(removed.isNull(), 0).otherwise(F.size(removed)).cast("long")
    row = F.struct(docs["*"]).withField("text", text).alias("row")
    return (
        docs.join(removals, "doc_id", "left")
        .select(row, removed_count.alias("n_removed_lines"))
        .select("row.*", "n_removed_lines")
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _compute_common_blocks(docs: DataFrame, min_block_chars: int) -> DataFrame:
    if min_block_chars < 1:
        raise ValueError("a block must have at least one character")
    with scratch_space(docs.sparkSession, "line-dedup") as scratch:
        fingerprints = scratch.step(
            docs.select(F.col("doc_id").cast("long"), _line_fingerprints())
        )
        earlier_docs = fingerprints.toDF("earlier_doc_id", "earlier_lines")
        candidates = scratch.step(
            _find_candidate_docs(fingerprints, scratch, min_block_chars)
        )
        pairs = candidates.select(
            "doc_id", F.explode("partners").alias("earlier_doc_id")
        )
        # Force a sort-merge join: the document frequencies compress so well that Spark would
        # mistake them for a table small enough to broadcast.
        later_docs = fingerprints.join(
            candidates.drop("partners").hint("merge"), "doc_id"
        )
        pairs = pairs.join(earlier_docs, "earlier_doc_id").join(
            later_docs.hint("merge"), "doc_id"
        )
        schema = ", ".join(f"{name} bigint" for name in _BLOCK_COLUMNS)
        return scratch.result(
            pairs.mapInArrow(partial(_align_document_pairs, min_block_chars), schema)
        )


def _line_fingerprints() -> Column:
    """Fingerprint each non-blank line. Two hashes must match before a line is removed."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            F.xxhash64(line).alias("key"),
            F.xxhash64(F.lit(1), line).alias("proof"),
        )

    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(WHITESPACE.decode()))
    )
    return F.filter(
        F.transform(trimmed, fingerprint_line), lambda line: line["chars"] > 0
    ).alias("lines")


def _find_candidate_docs(
    fingerprints: DataFrame, scratch: ScratchSpace, min_block_chars: int
) -> DataFrame:
    """Return the documents that contain a window already seen in an earlier document.

    ``partners`` lists the earlier documents to align against. ``copied`` holds the ``key`` and
    document frequency (``holders``) of each duplicated window and each potentially rare line.
    """
    schema = "doc_id bigint, key bigint, is_stretch boolean"
    join_keys = scratch.step(
        fingerprints.mapInArrow(partial(_compute_join_keys, min_block_chars), schema)
    )
    shared_keys = scratch.step(
        join_keys.groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("earlier_doc_id"))
        .filter("holders > 1")
    )
    max_window_freq = F.max(F.when(F.col("is_stretch"), F.col("holders"))).over(
        Window.partitionBy("doc_id")
    )
    return (
        join_keys.join(shared_keys, "key")
        .filter("earlier_doc_id < doc_id")
        .withColumn("most", max_window_freq)
        .filter(F.col("holders") <= _BOILERPLATE_RATIO * F.col("most"))
        .groupBy("doc_id")
        .agg(
            F.collect_set("earlier_doc_id").alias("partners"),
            F.collect_list(F.struct("key", "holders")).alias("copied"),
        )
    )


def _compute_join_keys(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct hashes of each document's windows and short lines."""
    for batch in batches:
        doc_ids, keys, is_window = [], [], []
        for doc_id, lines in zip(
            batch["doc_id"].to_pylist(), map(_fields, batch["lines"])
        ):
            window_keys = {
                key for _, _, key in _hash_line_windows(lines, min_block_chars)
            }
            short_line_keys = {
                key
                for key, n in zip(lines["key"], lines["chars"])
                if n < min_block_chars
            }
            doc_ids += [doc_id] * (len(window_keys) + len(short_line_keys))
            keys += [*window_keys, *short_line_keys]
            is_window += [True] * len(window_keys) + [False] * len(short_line_keys)
        if keys:
            yield pa.record_batch(
                {"doc_id": doc_ids, "key": keys, "is_stretch": is_window}
            )


def _hash_line_windows(
    lines: LineTable, min_block_chars: int
) -> list[tuple[int, int, int]]:
    """Return the start, end and signed 64-bit hash of each window, sorted by position."""
    prefix_sums = [0, *accumulate(lines["chars"])]
    spans = set()
    min_chars = min(min_block_chars, prefix_sums[-1])
    for idx, char_offset in enumerate(prefix_sums):
        spans.add((idx, bisect_left(prefix_sums, char_offset + min_chars)))
        spans.add((bisect_right(prefix_sums, char_offset - min_chars) - 1, idx))
    keys = array("q", lines["key"])
    return [
        (start, end, xxhash.xxh3_64_intdigest(keys[start:end]) - 2**63)
        for start, end in sorted(spans)
        if 0 <= start < end <= len(keys)
    ]


def _align_document_pairs(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = []
        column_names = ["doc_id", "lines", "copied", "earlier_doc_id", "earlier_lines"]
        for doc_id, lines, shared_keys, earlier_id, earlier_lines in zip(
            *batch.select(column_names).columns
        ):
            later = _fields(lines)
            earlier = _fields(earlier_lines)
            key_counts = _fields(shared_keys)
            doc_freqs = dict(zip(key_counts["key"], key_counts["holders"]))
            for start, earlier_start, length in _find_pair_blocks(
                later, earlier, doc_freqs, min_block_chars
            ):
                first_line = later["number"][start]
                last_line = later["number"][start + length - 1]
                earlier_first_line = earlier["number"][earlier_start]
                blocks.append(
                    (
                        doc_id.as_py(),
                        first_line,
                        last_line,
                        earlier_id.as_py(),
                        earlier_first_line,
                    )
                )
        if blocks:
            yield pa.record_batch(dict(zip(_BLOCK_COLUMNS, map(list, zip(*blocks)))))


def _find_pair_blocks(
    later: LineTable,
    earlier: LineTable,
    doc_freqs: dict[int, int],
    min_block_chars: int,
) -> list[Block]:
    """Return blocks that cover all shared windows and rare lines of a document pair.

    Each block is (start in ``later``, start in ``earlier``, length).
    """
    a, b = later["proof"], earlier["proof"]
    earlier_starts = {
        key: start
        for start, _, key in reversed(_hash_line_windows(earlier, min_block_chars))
    }
    seed_matches = []
    window_lines = set()
    max_window_freq = 0
    for start, end, key in _hash_line_windows(later, min_block_chars):
        if key in doc_freqs:
            window_lines.update(range(start, end))
            if (
                key in earlier_starts
                and a[start:end]
                == b[earlier_starts[key] : earlier_starts[key] + end - start]
            ):
                seed_matches.append((start, earlier_starts[key], end - start))
                max_window_freq = max(max_window_freq, doc_freqs[key])
    if not seed_matches:
        return []
    earlier_positions = {
        line_hash: idx for idx, line_hash in reversed(list(enumerate(b)))
    }
    for idx, key in enumerate(later["key"]):
        is_rare = (
            key in doc_freqs and doc_freqs[key] <= _BOILERPLATE_RATIO * max_window_freq
        )
        if is_rare and idx not in window_lines and a[idx] in earlier_positions:
            seed_matches.append((idx, earlier_positions[a[idx]], 1))
    aligned = [
        (start, earlier_start, length)
        for start, earlier_start, length in find_matching_blocks(a, b)
        if sum(later["chars"][start : start + length]) >= min_block_chars
    ]
    return aligned + _find_missed_blocks(a, b, aligned, seed_matches)


def _find_missed_blocks(
    a: list[int], b: list[int], aligned: list[Block], seed_matches: list[Block]
) -> list[Block]:
    """Return the seed matches not covered by the alignment, extended over adjacent equal lines."""
    is_uncovered, missed = [True] * len(a), []
    for i, _, length in aligned:
        is_uncovered[i : i + length] = [False] * length
    for i, j, length in seed_matches:
        if any(is_uncovered[i : i + length]):
            i_end, j_end = i + length, j + length
            while i and j and is_uncovered[i - 1] and a[i - 1] == b[j - 1]:
                i, j = i - 1, j - 1
            while (
                i_end < len(a)
                and j_end < len(b)
                and is_uncovered[i_end]
                and a[i_end] == b[j_end]
            ):
                i_end, j_end = i_end + 1, j_end + 1
            is_uncovered[i:i_end] = [False] * (i_end - i)
            missed.append((i, j, i_end - i))
    return missed


def _fields(structs: pa.ListScalar) -> dict[str, list[int]]:
    values = structs.values
    return {
        field.name: values.field(field.name).to_numpy().tolist()
        for field in values.type
    }
