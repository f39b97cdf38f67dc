"""Read CSV files as raw records, using multiple tasks per file and without shuffling the text.

Spark splits a text file into blocks of lines. A line break ends a record if it is preceded by an
even number of quotes in the file. This only holds up to the file's first quoting error, so
everything after that is treated as unreliable.

To read in a single pass, each task speculatively infers from a block's own text whether it starts
inside quotes. The guess is then checked against the number of preceding quotes, and misparsed
blocks are parsed again.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators.skew import BROADCAST_ROWS, broadcast_if_small
from shelfscope.workspace import checkpoint

# Longer records are assumed to come from an unclosed quote and are left as fragments.
MAX_RECORD_BYTES = 256 * 2**20

_BLOCK_KEY_COLUMNS = ("file_path", "block")

# A run is the sequence of records that start in the same block.
RUN_KEY_COLUMNS = _BLOCK_KEY_COLUMNS

_FRAGMENT_SCHEMA = "file_path string, block bigint, place bigint, record_text binary, opens boolean, ends boolean"


def scan_records(
    spark: SparkSession,
    path: str,
    delimiter: str,
    kind_expr: Column,
    numbered_kind: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed non-empty records of a CSV file or directory, and their counts.

    Records have the ``RUN_KEY_COLUMNS``, a ``position`` that increases within a file,
    ``record_text`` and ``kind``. ``kind`` is ``kind_expr`` evaluated on the text, or null for
    fragments of an oversized record. Within a run, ``serial`` consecutively numbers the records
    whose kind is ``numbered_kind`` or null.

    Each row of the counts summarizes a number of ``records`` with the same run and ``kind``, and
    holds their minimum ``place`` and ``serial``. There are only a few such rows per run, and
    reading them does not scan the records.
    """
    is_complete = F.col("opens") & F.col("ends")

    def select_output_columns(records: DataFrame) -> DataFrame:
        position = F.struct("block", "place").alias("position")
        return records.select(
            *RUN_KEY_COLUMNS, position, "serial", "record_text", "kind"
        )

    def parse_and_summarize(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        # A record that spans into the next block is the last of its run, so it can be numbered
        # before its kind is known without leaving a gap if it is later excluded.
        needs_serial = F.col("opens") & (
            F.col("kind").isNull() | (F.col("kind") == numbered_kind)
        )
        fragments = checkpoint(
            _build_record_fragments(lines, delimiter)
            .withColumn("record_text", F.col("record_text").cast("string"))
            .withColumn("kind", F.when(is_complete, kind_expr))
            # monotonically_increasing_id() only increments on rows that match the condition.
            .withColumn("serial", F.when(needs_serial, F.monotonically_increasing_id()))
        )
        return fragments.filter(is_complete), checkpoint(
            _summarize_fragments(fragments, is_complete)
        )

    lines = spark.read.text(str(path), lineSep="\n").select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )
    with _pin_file_splits(spark):
        initial_quote_state = F.when(F.col("block") == 0, False)
        complete, summary = parse_and_summarize(
            lines.withColumn("inside", initial_quote_state)
        )
        misparsed = checkpoint(_find_misparsed_blocks(summary.filter(~is_complete)))
        if (lines_to_reparse := _join_preserving_order(lines, misparsed)) is not None:
            reparsed_records, reparsed_summary = parse_and_summarize(lines_to_reparse)
            misparsed = broadcast_if_small(misparsed, misparsed.count())
            complete = complete.join(misparsed, list(_BLOCK_KEY_COLUMNS), "anti").union(
                reparsed_records
            )
            summary = summary.join(misparsed, list(_BLOCK_KEY_COLUMNS), "anti").union(
                reparsed_summary
            )
    partial_fragments = summary.filter(~is_complete & F.col("record_text").isNotNull())
    merged = _merge_fragments(partial_fragments).withColumn(
        "kind", F.when(~F.col("endless"), kind_expr)
    )
    merged = checkpoint(merged)
    summary_columns = (*RUN_KEY_COLUMNS, "kind", "place", "serial")
    record_counts = summary.filter(is_complete).select(*summary_columns, "records")
    return (
        select_output_columns(complete).union(select_output_columns(merged)),
        record_counts.union(merged.select(*summary_columns, F.lit(1))),
    )


def _build_record_fragments(lines: DataFrame, delimiter: str) -> DataFrame:
    """Split each block into fragments, flagging whether each ``opens`` and ``ends`` its record.

    ``inside`` indicates whether a line's block starts inside quotes. If it is null, the state is
    inferred and reported in a trailing marker row with no text, where ``opens`` is true for
    outside quotes, false for inside and null if ambiguous.
    """
    # In valid CSV, a byte next to a quote is quoted unless it is a quote, delimiter or line break.
    content_byte = b'[^"\r\n%s]' % re.escape(delimiter.encode())
    unambiguous_quote = re.compile(b'"(?:%s|(?<=%s"))' % (content_byte, content_byte))

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            block_ends = np.union1d(
                *[
                    pc.run_end_encode(batch[name]).run_ends
                    for name in _BLOCK_KEY_COLUMNS
                ]
            )
            for start, end in pairwise([0, *block_ends.tolist()]):
                lines = batch["line"][start:end].to_numpy(zero_copy_only=False)
                block = {
                    name: batch[name][start] for name in (*_BLOCK_KEY_COLUMNS, "inside")
                }
                yield block, b"\n".join([*lines, b""])

    def split_block(
        chunks: Iterable[bytes], in_quotes: bool
    ) -> Iterator[tuple[bytes, bool, bool]]:
        buffer, starts_record = b"", not in_quotes
        for chunk in chunks:
            data = np.frombuffer(chunk, np.uint8)
            quoted_mask = np.logical_xor.accumulate(data == ord('"')) ^ in_quotes
            record_ends = np.flatnonzero(
                ~quoted_mask & ((data == ord("\n")) | (data == ord("\r")))
            )
            start, in_quotes = 0, quoted_mask[-1]
            for end in record_ends.tolist():
                if record := buffer + chunk[start:end]:
                    yield record, starts_record, True
                buffer, starts_record, start = b"", True, end + 1
            buffer += chunk[start:]
            if len(buffer) > MAX_RECORD_BYTES:
                yield buffer, starts_record, False
                buffer, starts_record = b"", False
        if buffer:
            yield buffer, starts_record, False

    def infer_and_split(
        chunks: Iterator[bytes],
    ) -> Iterator[tuple[bytes | None, bool | None, bool]]:
        # Split chunks separately until an unambiguous quote, so a wrong guess cannot grow the buffer.
        inferred_states, has_open_quote = set(), False
        for chunk in chunks:
            match = unambiguous_quote.search(chunk)
            in_quotes = (
                match is not None and chunk.count(b'"', 0, match.end() - 1) % 2 == 0
            )
            inferred_states.add(None if has_open_quote else not in_quotes)
            yield from split_block(
                chain([chunk], chunks) if match else [chunk], in_quotes
            )
            has_open_quote = chunk.count(b'"') % 2 == 1
        yield None, inferred_states.pop() if len(inferred_states) == 1 else None, False

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = (pa.int64(), pa.binary(), pa.bool_(), pa.bool_())
        for block, group in groupby(iter_chunks(batches), lambda item: item[0]):
            chunks = (chunk for _, chunk in group)
            in_quotes = block["inside"].as_py()
            fragments = enumerate(
                infer_and_split(chunks)
                if in_quotes is None
                else split_block(chunks, in_quotes)
            )
            while rows := [
                (index, *fragment) for index, fragment in islice(fragments, 10_000)
            ]:
                columns = [
                    pa.repeat(block[name], len(rows)) for name in _BLOCK_KEY_COLUMNS
                ]
                columns += map(pa.array, zip(*rows), arrow_types)
                yield pa.record_batch(
                    columns,
                    [*_BLOCK_KEY_COLUMNS, "place", "record_text", "opens", "ends"],
                )

    return lines.mapInArrow(split_partition, _FRAGMENT_SCHEMA)


def _summarize_fragments(fragments: DataFrame, is_complete: Column) -> DataFrame:
    """Aggregate complete records by block and kind, without text, and keep each partial fragment."""
    partial_text = F.when(~is_complete, F.col("record_text")).alias("record_text")
    partial_index = F.when(~is_complete, F.col("place")).alias("loose_at")
    return (
        fragments.groupBy(
            *_BLOCK_KEY_COLUMNS, "kind", "opens", "ends", partial_index, partial_text
        )
        .agg(
            F.min("place").alias("place"),
            F.min("serial").alias("serial"),
            F.count("*").alias("records"),
        )
        .drop("loose_at")
    )


def _find_misparsed_blocks(partial_fragments: DataFrame) -> DataFrame:
    """Return the blocks to reparse, and whether each actually starts ``inside`` quotes.

    A complete record has an even number of quotes, so only partial fragments affect the parity.
    """
    quote_count = F.octet_length("record_text") - F.octet_length(
        F.replace("record_text", F.lit('"'))
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    preceding_quotes = F.sum("quotes").over(
        file_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_fragments.withColumns(
            {"quotes": quote_count, "is_verdict": F.isnull("record_text")}
        )
        .withColumn("inside", F.zeroifnull(preceding_quotes) % 2 == 1)
        .filter("is_verdict AND (opens IS NULL OR opens = inside)")
        .select(*_BLOCK_KEY_COLUMNS, "inside")
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across scans. By default they depend on the current core count."""
    conf_key = "spark.sql.leafNodeDefaultParallelism"
    original_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, original_value or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if not original_value:
            spark.conf.unset(conf_key)


def _join_preserving_order(lines: DataFrame, blocks: DataFrame) -> DataFrame | None:
    """Join lines to blocks, keeping each block's lines contiguous and ordered in one partition.

    Returns ``None`` if there are no blocks, so the caller can skip scanning the lines.
    """
    if not (block_count := blocks.count()):
        return None
    if block_count <= BROADCAST_ROWS:
        return lines.join(F.broadcast(blocks), list(_BLOCK_KEY_COLUMNS))
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id())
    joined = numbered.join(blocks, list(_BLOCK_KEY_COLUMNS)).repartition(
        *_BLOCK_KEY_COLUMNS
    )
    return joined.sortWithinPartitions(*_BLOCK_KEY_COLUMNS, "line_no")


def _merge_fragments(partial_fragments: DataFrame) -> DataFrame:
    """Reassemble the few records that span block boundaries by concatenating their fragments."""
    position = F.struct("block", "place")
    file_window = Window.partitionBy("file_path").orderBy("block", "place")
    record_size = F.sum("bytes").over(Window.partitionBy("file_path", "origin"))
    record_starts = (
        partial_fragments.select(
            *_BLOCK_KEY_COLUMNS,
            "place",
            "opens",
            F.octet_length("record_text").alias("bytes"),
        )
        .withColumn("origin", F.max(F.when(F.col("opens"), position)).over(file_window))
        .withColumn("endless", record_size > MAX_RECORD_BYTES)
        .withColumn(
            "origin", F.when(F.col("endless"), position).otherwise(F.col("origin"))
        )
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "place", "record_text"))
    )
    return (
        partial_fragments.join(record_starts, [*_BLOCK_KEY_COLUMNS, "place"])
        .groupBy("file_path", "origin", "endless")
        .agg(
            F.min("serial").alias("serial"),
            F.array_join(sorted_fragments["record_text"], "").alias("record_text"),
        )
        .select("file_path", "origin.*", "serial", "record_text", "endless")
    )
