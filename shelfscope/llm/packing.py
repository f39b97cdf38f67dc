"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

Spark computes a histogram of piece lengths, ``packing_plan`` turns it into packing patterns, and
Spark then assigns the n-th piece of each length to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.corpus import bind_once
from shelfscope.llm.packing_plan import PackingPattern, plan_packing
from shelfscope.llm.scratch import store
from shelfscope.llm.tokenizing import ID_BYTES, Vocabulary, token_ids
from shelfscope.sources.small import create_local_dataframe

DEFAULT_SEQUENCE_LENGTH = 4096

# Minimum partition count and approximate partition size limits for ranking pieces of one length.
_PARTITIONS_PER_LENGTH = 64
PIECES_PER_PARTITION = 100_000
TOKENS_PER_PARTITION = 8_000_000

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint,"
    " per_sequence bigint, first_offset bigint"
)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Output columns: ``doc_id``, ``piece`` (0-based), ``start`` (token
    offset in the document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    A null or empty text produces one piece containing only ``end_id``. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    piece_bytes = capacity * ID_BYTES

    def split_ids(ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(ids), F.lit(piece_bytes))
        return F.transform(starts, lambda start: F.substring(ids, start, piece_bytes))

    ids_with_eos = F.concat(
        token_ids(vocabulary), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    return docs.select(
        "doc_id",
        F.posexplode(bind_once(ids_with_eos, split_ids)).alias("piece", "token_ids"),
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both 0-based and contiguous.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length, including null, raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns
    are replaced; other columns pass through. Every row gets its own slot, and the assignment does
    not depend on the input partitioning.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(pieces.groupBy(length).count().collect())
    # Safe to broadcast: each pattern exhausts a length or an LP configuration, so the size of the
    # slot table is bounded by the capacity.
    slots = _generate_slot_ranges(plan_packing(histogram, capacity))
    slots = F.broadcast(
        create_local_dataframe(pieces.sparkSession, slots, _SLOT_SCHEMA)
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def compute_partition_count(length: int, num_pieces: int) -> int:
    """Return the partition count for ranking pieces of one length, so each fits in one task."""
    by_rows = num_pieces / PIECES_PER_PARTITION
    by_tokens = num_pieces * length / TOKENS_PER_PARTITION
    return ceil(max(_PARTITIONS_PER_LENGTH, by_rows, by_tokens))


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as ``row``, with its ``length`` and 0-based ``rank`` within that length."""
    salt_counts = [
        (length, compute_partition_count(length, count))
        for length, count in histogram.items()
    ]
    salt_counts = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, salt_counts, "length bigint, parts bigint"
        )
    )
    salted = (
        pieces.selectExpr(
            "struct(*) AS row", "length", "xxhash64(doc_id, piece) AS lot"
        )
        .join(salt_counts, "length")
        .select("row", "length", F.pmod("lot", "parts").alias("part"))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    partition_offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", (cumulative_count - F.col("count")).alias("earlier"))
    )
    partition_window = Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(partition_window) - 1
    return salted.join(partition_offsets, ["length", "part"]).select(
        "row", "length", rank.alias("rank")
    )


def _generate_slot_ranges(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and first slot for each length in each pattern, as ``_SLOT_SCHEMA``."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += pattern.sequences
