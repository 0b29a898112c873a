"""Scale the number of shuffle partitions with the size of the input tables."""

from threading import Lock

from pyspark.sql import SparkSession

# Measured as Parquet file size; about 300,000 bookings.
BYTES_PER_PARTITION = 4 * 2**20
MAX_PARTITIONS = 8000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LAST_TUNED_PARTITIONS_KEY = "studiolake.fittedPartitions"
_LOCK = Lock()


def tune_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Increase the initial shuffle partition count to suit a table, unless the user has set it.

    AQE coalesces small partitions, but never splits those of an aggregation. With a
    fixed partition count, a task's hash tables would grow with the input.
    """
    target_count = min(table_bytes // BYTES_PER_PARTITION, MAX_PARTITIONS)
    with _LOCK:
        configured_count = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        current_count = int(
            configured_count or spark.conf.get("spark.sql.shuffle.partitions")
        )
        if target_count > current_count and configured_count in (
            None,
            spark.conf.get(_LAST_TUNED_PARTITIONS_KEY, None),
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, str(target_count))
            spark.conf.set(_LAST_TUNED_PARTITIONS_KEY, str(target_count))
