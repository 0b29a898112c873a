"""Pre-filter a large table by the join keys of a smaller one before joining them."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from studiolake.functions.masks import bit_mask

# Keys are one or two fixed-width columns, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def filter_by_keys(
    df: DataFrame, lookup: DataFrame, *key: str, key_count: int | None = None
) -> DataFrame:
    """Semi-join ``df`` to the keys in ``lookup``, which should be cheap to scan.

    The lookup keys are counted unless ``key_count`` provides an upper bound. Small key sets are
    broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, using a plan that lets
    Spark split skewed partitions.
    """
    keys = lookup.select(*key)
    can_broadcast = (
        keys.count() if key_count is None else key_count
    ) <= MAX_BROADCAST_KEYS
    keys = broadcast(keys) if can_broadcast else keys.distinct().hint("rebalance")
    return df.join(keys, list(key), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the keys in ``lookup``.

    Use this when the key set is too large to broadcast. Each key sets a bit in a Bloom filter of
    bounded size, so only possible matches need a shuffle for the exact join. Null keys are treated
    as equal.
    """
    key_hash = xxhash64(*[col(name).try_cast(df.schema[name].dataType) for name in key])
    slot = pmod(shiftright(key_hash, 6), lit(MAX_BROADCAST_KEYS))
    key_mask = bit_mask(key_hash.bitwiseAND(63))
    bloom_filter = lookup.groupBy(slot.alias("_slot")).agg(
        bit_or(key_mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    may_match = (col("_bits").bitwiseAND(key_mask) != 0).eqNullSafe(True)
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def prune_by_key_ranges(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a few integer key ranges that cover all keys in ``lookup``.

    Predicate pushdown lets the scan skip files and row groups outside the ranges. Keys are
    bucketed by the log2 of their distance from the maximum, so there are at most 65 ranges and
    one old id among recent ones does not pull in every row in between.
    """
    max_key = lookup.agg(F.max(key)).scalar()
    distance = max_key.cast("double") - col(key).cast("double")
    bucketed_keys = lookup.select(
        key, floor(log2(distance + 1)).alias("magnitude")
    ).dropna()
    key_ranges = (
        bucketed_keys.groupBy("magnitude").agg(F.min(key), F.max(key)).collect()
    )
    range_predicates = [
        col(key).between(lower, upper) for _, lower, upper in key_ranges
    ]
    return df.filter(reduce(or_, range_predicates, lit(False)))


def prune_below_min_booking_id(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drop records whose ``booking_id`` is below the minimum in ``lookup``.

    This never changes the result of joining the two on ``booking_id``. When ids increase over time
    and the lookup ids are recent, the lower bound prunes most historical rows at scan time.
    """
    return records.filter(col("booking_id") >= lookup.agg(F.min("booking_id")).scalar())
