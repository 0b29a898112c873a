"""Data skew helpers that avoid processing all rows of a hot key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    unix_seconds,
)

from studiolake.functions.shapes import sum_columns
from studiolake.session import get_parallelism
from studiolake.sources.folders import checkpoint

ROWS_PER_CHUNK = 100_000


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of identical rows each row represents: ``copies``, or 1 if the column is absent."""
    return (col("copies") if "copies" in df.columns else lit(1)).cast("long")


def repeat_rows(df: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column.

    Large counts are split into chunks, which are repartitioned across tasks before being exploded.
    """
    copies = get_row_weight(df)
    offsets = sequence(lit(0), copies - 1, lit(rows_per_chunk))
    chunks = df.filter(copies > 0).withColumn("_offset", explode(offsets))
    chunk_size = least(copies - col("_offset"), lit(rows_per_chunk)).cast("int")
    return (
        chunks.repartition(get_parallelism(df.sparkSession), *chunks.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop("copies", "_offset", "_copy")
    )


def compute_running_totals(
    deltas: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    amount_cols: Sequence[str],
    slice_minutes: int = 60,
) -> DataFrame:
    """Sum amounts per key and timestamp, and add inclusive running totals as ``<amount>_total``.

    A window over a key's full history would sort a hot key in one task. Instead, the history is
    split into time slices that are summed independently. Each slice starts from an opening balance,
    computed from just one row per slice. Timestamps must not be null.
    """
    timestamp_totals = (
        deltas.groupBy(*keys, timestamp_col)
        .agg(*sum_columns(*amount_cols))
        .withColumn("_slice", floor(unix_seconds(timestamp_col) / (60 * slice_minutes)))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = (
        timestamp_totals.groupBy(*keys, "_slice")
        .agg(*sum_columns(*amount_cols))
        .withColumns({name: F.sum(name).over(preceding_window) for name in amount_cols})
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first(timestamp_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timestamp_totals.unionByName(opening_balances, allowMissingColumns=True)
        .withColumns(
            {f"{name}_total": F.sum(name).over(running_window) for name in amount_cols}
        )
        .filter(col(timestamp_col).isNotNull())
    )


def add_prefix_counts(
    df: DataFrame, order_cols: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a column per condition counting preceding matches in the total order given by ``order_cols``.

    Rows are range-partitioned evenly, even if that splits a key. Each partition is counted in its
    own task and offset by the totals of earlier partitions, collected as one row per partition.
    """
    partitioned = checkpoint(df).repartitionByRange(*order_cols)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    count_aggs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    totals = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*count_aggs).collect()
    }
    partition_window = Window.partitionBy("_range").orderBy(*order_cols)
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_preceding(name: str) -> Column:
        counts = [
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        ]
        offsets = lit(list(accumulate(counts, initial=0)))
        return offsets[col("_range")] + count_if(conditions[name]).over(
            preceding_window
        )

    return partitioned.withColumns(
        {name: count_preceding(name) for name in conditions}
    ).drop("_range")
