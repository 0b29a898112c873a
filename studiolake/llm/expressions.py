"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    log2,
    octet_length,
    regexp_count,
    sequence,
    size,
    struct,
    to_json,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 32 * 2**20


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas in ``body`` use it."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(
    array_col: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative numbers.

    Each pass doubles the window that an element covers, so the scan is O(n log n).
    Appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return let(array_col, scan)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a subsequent join back to the input rows.

    The key is itself emitted as an aggregate, which forces the small result to be reshuffled for
    that join. Spark can only split skewed partitions when both sides of the join are shuffled.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("_group")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` measures at most ``MAX_BROADCAST_BYTES``.

    Measuring runs a job, so ``df`` should be cheap to scan. Broadcasting avoids shuffling the
    texts. Larger DataFrames fall back to a shuffle join, where Spark splits skewed partitions.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
