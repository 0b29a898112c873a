"""File stream sources and exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studiolake.session import apply_defaults
from studiolake.sources.folders import Folder, get_shared_folder
from studiolake.sources.schemas import SOURCE_SCHEMAS, to_ddl
from studiolake.sources.store import Batch, TableStore

# Rows may arrive arbitrarily late, so state never expires. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, Batch, Folder], None]


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files in ``<folder>/<table>/`` and its subfolders.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch; the rest go into later batches.
        interval: Trigger interval, such as ``"1 minute"``. If omitted, a stream processes
            the available files and stops, which suits scheduled jobs.
    """

    folder: str | PathLike
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        return (
            spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[table]))
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", True)
            # By default Spark ignores a late file that is over a week older than the newest.
            .option("maxFileAge", "36500d")
            .parquet(f"{self.folder}/{table}")
        )


def start_table_writer(
    table: str,
    store: TableStore,
    feed: Feed,
    stream_df: DataFrame,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Start a query that passes each batch's changed rows and a scratch folder to ``write_batch``.

    The checkpoint is stored alongside the table, so a restarted query resumes. Spark replays an
    interrupted batch; it is written only if it has not been committed to the table yet.

    Raises:
        ValueError: The table exists but its checkpoint is missing, so new batches cannot be
            distinguished from committed ones.
    """
    checkpoint_path = f"{table}/progress"
    if store.exists(table) and not store.root.has(checkpoint_path):
        raise ValueError(
            f"cannot resume {table}: {store.root.path_of(checkpoint_path)} is missing"
        )
    apply_defaults(store.spark, STATE_SETTINGS)

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch("stream", batch_id)
        if store.has_applied(table, batch):
            # The rows must still be computed, or the batch's state would never be saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            with get_shared_folder(store.spark).scratch("batch") as scratch:
                write_batch(batch_df, batch, scratch)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.root.path_of(checkpoint_path))
        .foreachBatch(write_batch_once)
        .trigger(**trigger)
        .start()
    )
