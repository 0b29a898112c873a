"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RUNTIME_SETTINGS = {
    # Split skewed partitions in a row-level join even when an aggregation on the join key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Approximate Parquet compression ratio for IDs and timestamps. Without it, Spark
    # underestimates tables with millions of rows and broadcasts them.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Use a shuffled hash join to avoid a sort when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike INT96, microsecond timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Rows of IDs and timestamps are 10 to 20 times larger in a hash table than in a file or a shuffle,
# so Spark's default partition sizes would need gigabytes of memory per task.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from the cluster configuration."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    apply_defaults(spark, RUNTIME_SETTINGS)
    return spark


def apply_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting unless it is already set explicitly on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use for small inputs with a high cost per row."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that jobs on small tables use idle cores.

    Waits for all actions to finish before returning or raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of report rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
