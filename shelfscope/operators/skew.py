"""Skew-resistant grouping, ranking and joins for data with hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum row count for which the library adds a broadcast hint.
BROADCAST_ROWS = 100_000

# Maximum number of 64-bit masks that a Bloom filter broadcasts.
FILTER_BUCKETS = 2**20

# Offsets of the hash fields that select a key's Bloom filter bits. The low bits select the bucket.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)

_SALT_COL = "_salt"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with all columns. Each task shuffles one row per key."""
    return _pick_one_per_key(rows, keys, order_by, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with all columns. Each task shuffles one row per key."""
    return _pick_one_per_key(rows, keys, order_by, F.max)


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark pushes a row-number limit below the shuffle, so each task shuffles at most ``n`` rows per
    group. This only applies up to ``windowGroupLimitThreshold``; for larger ``n``, groups are
    salted and the limit is first applied per salt.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str | Column) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= n
        )

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(rows, *group_cols, _salt(rows, rows.columns))
    return take_top_n(rows, *group_cols)


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is small enough."""
    return F.broadcast(table) if max_rows <= BROADCAST_ROWS else table


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible and definite non-matches for ``wanted``.

    The first result holds the rows whose key may be in ``wanted``; the second holds the rest.
    This is a blocked Bloom filter: each key in ``wanted`` sets four bits in its hash bucket's mask.
    Only the masks are broadcast, so the broadcast size is bounded regardless of the key count. The
    false positive rate is about 0.02% with a million keys and 6% with ten million.
    """
    key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
    bucket = F.pmod(key_hash, F.lit(FILTER_BUCKETS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BLOOM_BIT_OFFSETS
    ]
    bits = [F.call_function("shiftleft", one, position) for position in bit_positions]
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bucket_masks = F.broadcast(
        wanted.groupBy(bucket.alias("_bucket")).agg(F.bit_or(key_mask).alias("_mask"))
    )
    might_contain = (bucket == F.col("_bucket")) & (
        F.col("_mask").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(bucket_masks, might_contain, "semi"), rows.join(
        bucket_masks, might_contain, "anti"
    )


def prefilter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is definitely not in ``wanted``, to reduce the size of a later shuffle."""
    return split_by_bloom_filter(rows, wanted, key)[0]


def lookup_join(
    requests: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    request_id: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Left join requests, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup table is broadcast if ``max_rows`` shows it is small. Otherwise requests are salted
    by their ID, and each lookup row is replicated only for the salts that occur with its key: a
    hot key is spread across all tasks, while a key that occurs once is not replicated.
    """
    if max_rows is not None and max_rows <= BROADCAST_ROWS:
        return requests.join(F.broadcast(lookup_table), list(on), "left")
    salted = requests.withColumn(_SALT_COL, _salt(requests, [request_id]))
    replicated = salted.select(*on, _SALT_COL).distinct().join(lookup_table, list(on))
    return salted.join(replicated, [*on, _SALT_COL], "left").drop(_SALT_COL)


def get_min_keys_for_balance(rows: DataFrame) -> int:
    """Return the key count needed to balance a shuffle. Keys are hashed, so each partition needs several."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pick_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Aggregating one struct is faster than min_by with two, but does not support map columns.
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*rows.columns)


def _salt(rows: DataFrame, columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(get_min_keys_for_balance(rows)))
