"""Compute exact counts of similar pairs (links) among sets that share a bucket, in bounded tasks.

A pair may share many buckets. To avoid duplicate comparisons, each set is assigned to its largest
bucket (``home``) and replicated to every larger home of a set it shares a bucket with. Each pair is
then compared in at most one ``host`` bucket, whose members are either local (``at_home``) or
replicas.

A skewed host is a group of near duplicates. Its centre is estimated as the shingles found in most
of a small sample of local sets. Jaccard distance is a metric, so any two sets within half the
maximum distance of the centre are linked. These sets form the core, whose link counts follow from
its size. The choice of centre affects only performance: every pair with a set outside the core is
compared explicitly, in tiles. Within a tile, the cost of a pair depends only on the differences
from the other sets that both of its sets share.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.overlaps import OverlapIndex
from shelfscope.llm.scratch import ScratchSpace
from shelfscope.llm.texts import shingle_sets, slices
from shelfscope.operators.skew import top_n_per_group

# Approximate maximum number of shingles in a block. Each tile compares two blocks.
SHINGLES_PER_BLOCK = 1_000_000

# A set is replicated to one tile per block it is compared with. Small blocks improve parallelism,
# so the block size grows only when the sets outside a core would fill more than this many blocks.
_MAX_UNCLUSTERED_BLOCKS = 8

_CENTRE_SAMPLE_SIZE = 9
_EPSILON = 1e-9
_BATCH_ROWS = 10_000


class _TileMember(NamedTuple):
    host: int
    tile: int
    doc_id: int
    copies: int
    resides: bool
    probes: bool
    shingles: np.ndarray


_TileFunction = Callable[[list[_TileMember], float], Iterator[tuple]]


def count_links(
    buckets_df: DataFrame,
    sets_df: DataFrame,
    docs_df: DataFrame,
    scratch: ScratchSpace,
    threshold: float,
    width: int,
    bucket_size: int,
) -> DataFrame:
    """Return partial ``links`` counts per ``doc_id``, with ``peer`` edges spanning its component.

    ``buckets_df`` has a row per ``doc_id`` and ``bucket``, with the document's ``weight`` and the
    bucket's ``load``. ``sets_df`` has the number of ``copies`` each id represents, and ``docs_df``
    has its ``text``. A host with more than ``bucket_size`` sets is split across several tiles.
    """
    assignments_df = _assign_host_buckets(buckets_df, scratch)
    # Join the full corpus only once, so later steps shuffle only the candidates' texts.
    candidates_df = sets_df.select("doc_id", "copies").join(
        assignments_df, "doc_id", "semi"
    )
    texts_df = scratch.step(docs_df.join(candidates_df, "doc_id"))
    return BucketComparison(texts_df, scratch, threshold, width, bucket_size).tallies(
        assignments_df
    )


def _assign_host_buckets(buckets_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return a row per ``doc_id`` and ``host``, with ``weight`` and ``at_home`` (not a replica)."""
    homes_df = buckets_df.groupBy("doc_id").agg(
        F.max(F.struct("load", "bucket")).alias("home")
    )
    members_df = scratch.step(buckets_df.drop("load").join(homes_df, "doc_id"))
    hosts_df = scratch.step(
        members_df.select("bucket", F.col("home").alias("host")).distinct()
    )
    local_df = members_df.filter("bucket = home.bucket")
    return scratch.step(
        members_df.join(hosts_df, "bucket")
        .filter("host > home")
        .selectExpr("doc_id", "weight", "host.bucket AS host", "false AS at_home")
        .union(local_df.selectExpr("doc_id", "weight", "bucket", "true"))
        .distinct()
    )


@dataclass(frozen=True)
class BucketComparison:
    """Compare the sets within each host. ``texts`` has ``doc_id``, ``text`` and ``copies``."""

    texts: DataFrame
    scratch: ScratchSpace
    threshold: float
    width: int
    bucket_size: int

    def tallies(self, assignments_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``links`` and ``peer``: aggregated in cores, pairwise elsewhere."""
        core_df = self._core(assignments_df)
        if core_df is None:
            return self._compared(assignments_df.withColumn("in_core", F.lit(False)))
        flagged_df = assignments_df.join(core_df, ["host", "doc_id"], "left")
        flagged_df = self.scratch.step(
            flagged_df.withColumn("in_core", F.col("copies").isNotNull())
        )
        return self._compared(flagged_df).union(
            self._counted(flagged_df.filter("in_core"))
        )

    def _core(self, assignments_df: DataFrame) -> DataFrame | None:
        """Return ``host``, ``doc_id`` and ``copies`` of core sets, or None if no host is skewed."""
        total_blocks = _count_blocks(F.lit(True), F.lit(self.bucket_size))
        skewed_hosts_df = self.scratch.step(
            assignments_df.groupBy("host")
            .agg(total_blocks.alias("blocks"), F.count_if("at_home").alias("residents"))
            .filter((F.col("blocks") > 1) & (F.col("residents") > _CENTRE_SAMPLE_SIZE))
        )
        if skewed_hosts_df.isEmpty():
            return None
        members_df = assignments_df.join(skewed_hosts_df, "host")
        doc_hash = F.xxhash64("doc_id")
        num_blocks = F.col("blocks")
        sample_df = top_n_per_group(
            members_df.filter("at_home"),
            ["host"],
            [doc_hash, "doc_id"],
            _CENTRE_SAMPLE_SIZE,
        )

        def assign_tiles(df: DataFrame, tile: Column, is_sample: bool) -> DataFrame:
            role_flags = {"resides": F.lit(is_sample), "probes": F.lit(not is_sample)}
            return df.select("host", "doc_id", tile.alias("tile")).withColumns(
                role_flags
            )

        # Replicate the sample to every tile of a host so that they all compute the same centre.
        tiles_df = assign_tiles(
            sample_df, F.explode(F.sequence(F.lit(0), num_blocks - 1)), is_sample=True
        )
        tiles_df = self.scratch.step(
            tiles_df.union(
                assign_tiles(members_df, F.pmod(doc_hash, num_blocks), is_sample=False)
            )
        )
        return self._per_tile(
            tiles_df, _find_sets_near_centre, ["host", "doc_id", "copies"]
        )

    def _counted(self, core_df: DataFrame) -> DataFrame:
        """Count links within each core: local sets link to all others, replicas to local sets."""
        at_home = F.col("at_home")
        totals_df = core_df.groupBy("host").agg(
            F.sum("copies").alias("everyone"),
            F.sum(F.when(at_home, F.col("copies"))).alias("residents"),
            F.min(F.when(at_home, F.col("doc_id"))).alias("peer"),
        )
        return core_df.join(self.scratch.step(totals_df.dropna()), "host").selectExpr(
            "doc_id", "if(at_home, everyone - copies, residents) AS links", "peer"
        )

    def _compared(self, assignments_df: DataFrame) -> DataFrame:
        """Compare the pairs with at least one local set and at least one set outside the core."""
        # A host's blocks are numbered in this category order; category k ends before ends[k].
        at_home = F.col("at_home")
        in_core = F.col("in_core")
        categories = [
            at_home & ~in_core,
            at_home & in_core,
            ~at_home & in_core,
            ~at_home & ~in_core,
        ]
        sets_per_block = F.greatest(
            F.lit(self.bucket_size), F.count_if(~in_core) / _MAX_UNCLUSTERED_BLOCKS
        )
        ends = F.array(
            *accumulate(
                _count_blocks(category, sets_per_block) for category in categories
            )
        )
        layout_df = self.scratch.step(
            assignments_df.groupBy("host").agg(ends.alias("ends"))
        )
        bounds = [F.lit(0), *(F.col("ends")[k] for k in range(len(categories)))]
        start, core_start, replicas_start, core_end, end = bounds

        def select_by_category(values: list[Column]) -> Column:
            return F.coalesce(*map(F.when, categories, values))

        doc_hash = F.xxhash64("doc_id")
        block = select_by_category(
            [a + F.pmod(doc_hash, b - a) for a, b in zip(bounds, bounds[1:])]
        )
        # A tile pairs a block of local sets with a later block. In the tile with the next block,
        # even if that block is empty, the local sets outside the core also probe each other.
        paired_blocks = select_by_category(
            [
                _numbers(start, F.greatest(end, block + 2)),
                F.concat(_numbers(start, core_start), _numbers(core_end, end)),
                _numbers(start, core_start),
                _numbers(start, replicas_start),
            ]
        )
        tiles_df = (
            assignments_df.join(layout_df, "host")
            .select("*", block.alias("block"), F.explode(paired_blocks).alias("other"))
            .filter("block != other")
            .selectExpr(
                "host",
                "doc_id",
                "xxhash64(least(block, other), greatest(block, other)) AS tile",
                "block < other AS resides",
                "other < block OR (other = block + 1 AND NOT in_core) AS probes",
            )
        )
        return self._per_tile(
            tiles_df, _compare_brute_force, ["doc_id", "links", "peer"]
        )

    def _per_tile(
        self, tiles_df: DataFrame, work: _TileFunction, columns: list[str]
    ) -> DataFrame:
        """Partition texts by tile, ``resides`` rows first, and materialize ``work``'s output."""
        process_partition = partial(
            _process_tiles, work, columns, self.threshold, self.width
        )
        return self.scratch.step(
            tiles_df.join(self.texts, "doc_id")
            .repartition("host", "tile")
            .sortWithinPartitions("host", "tile", F.desc("resides"))
            .mapInArrow(
                process_partition, ", ".join(f"{name} bigint" for name in columns)
            )
        )


def _count_blocks(condition: Column, sets_per_block: Column) -> Column:
    """Count the blocks a group's matching rows need, by weight or row count, whichever is more."""
    blocks_by_weight = (
        F.sum(F.when(condition, F.col("weight")).otherwise(0)) / SHINGLES_PER_BLOCK
    )
    return F.ceil(F.greatest(blocks_by_weight, F.count_if(condition) / sets_per_block))


def _numbers(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _process_tiles(
    work: _TileFunction,
    columns: list[str],
    threshold: float,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_members(docs: pa.RecordBatch) -> Iterator[_TileMember]:
        fields = [docs[name].to_pylist() for name in _TileMember._fields[:-1]]
        return map(_TileMember, *fields, shingle_sets(docs["text"], width))

    chunks = (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    )
    tiles = groupby(
        chain.from_iterable(map(to_members, chunks)),
        lambda member: (member.host, member.tile),
    )
    results = chain.from_iterable(work(list(tile), threshold) for _, tile in tiles)
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    while rows := list(islice(results, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema)


def _find_sets_near_centre(
    tile: list[_TileMember], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Yield the probe sets within half the maximum distance of the sample's majority shingles."""
    sample_sets = [member.shingles for member in tile if member.resides]
    unique_shingles, counts = np.unique(np.concatenate(sample_sets), return_counts=True)
    centre = unique_shingles[2 * counts > len(sample_sets)]
    for member in tile[len(sample_sets) :]:
        overlap = len(np.intersect1d(centre, member.shingles, assume_unique=True))
        distance = 1 - overlap / (len(centre) + len(member.shingles) - overlap)
        if 2 * distance <= 1 - threshold - _EPSILON:
            yield member.host, member.doc_id, member.copies


def _compare_brute_force(
    tile: list[_TileMember], threshold: float
) -> Iterator[tuple[int, int, int | None]]:
    """Compare each probe set with the preceding indexed (``resides``) sets, which must be first."""
    indexed_sets = [member for member in tile if member.resides]
    if not indexed_sets:
        return
    ids, copies, sizes = np.array(
        [(m.doc_id, m.copies, len(m.shingles)) for m in indexed_sets]
    ).T
    index = OverlapIndex([member.shingles for member in indexed_sets])
    links = np.zeros(len(indexed_sets), np.int64)
    component_ids = ids.copy()

    for i, member in enumerate(tile):
        num_preceding = min(i, len(indexed_sets))
        if not (member.probes and num_preceding):
            continue
        overlaps = index.overlaps(member.shingles)[:num_preceding]
        similarity = overlaps / (
            sizes[:num_preceding] + len(member.shingles) - overlaps
        )
        matches = np.flatnonzero(similarity >= threshold)
        if not len(matches):
            continue
        links[matches] += member.copies
        # One edge per matched connected component is enough; those components are then merged.
        matched_components = component_ids[matches]
        root_id = int(matched_components[0])
        yield member.doc_id, int(copies[matches].sum()), root_id
        for other_id in set(matched_components[matched_components != root_id].tolist()):
            yield member.doc_id, 0, other_id
            component_ids[component_ids == other_id] = root_id
        if member.resides:
            component_ids[i] = root_id
    yield from ((int(ids[i]), int(links[i]), None) for i in np.flatnonzero(links))
