"""Helpers for Hadoop-compatible file systems and the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Compresses IDs and timestamps better than Spark's default codec.
PARQUET_CODEC = "zstd"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A directory at a Hadoop path, such as ``/data/x``, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.has(name):
            return []
        return sorted(
            s.getPath().getName() for s in self._files.listStatus(self._entry(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so that readers never see a partial write.

        Raises:
            FileExistsError: The target already exists.
        """
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to a new Parquet directory and reading it back."""
        df.write.option("compression", PARQUET_CODEC).parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def keep_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize like ``keep`` and also return the row count observed during the write."""
        observation = Observation()
        materialized_df = self.keep(
            name, df.observe(observation, count("*").alias("rows"))
        )
        return materialized_df, observation.get["rows"]

    def hand_over(self, name: str, target_dir: "Folder", new_name: str) -> bool:
        """Try to move an entry to another directory by renaming it; return whether it was moved."""
        if self._files.getUri() != target_dir._files.getUri():
            return False
        destination = target_dir._entry(new_name)
        self._files.mkdirs(destination.getParent())
        return self._files.rename(self._entry(name), destination)

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subdirectory and delete it on exit."""
        name = generate_unique_name(prefix)
        self._files.mkdirs(self._entry(name))
        try:
            yield Folder(self.spark, self.path_of(name))
        finally:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._to_path(self.path_of(name))


def generate_unique_name(prefix: str) -> str:
    """Generate a directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory for intermediate results, which must be accessible to all executors.

    A local session with no checkpoint directory gets a temporary one, deleted at process exit.

    Raises:
        RuntimeError: The session runs on a cluster with no checkpoint directory configured.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="studiolake-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    folder = Folder(spark, path)
    if not (sc.getCheckpointDir() or "").startswith(folder.path):
        sc.setCheckpointDir(folder.path)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no output target."""
    return get_shared_folder(spark).path_of(generate_unique_name(prefix))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action for DataFrames created in this block.

    Otherwise the files remain until garbage collection and accumulate across successive steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
