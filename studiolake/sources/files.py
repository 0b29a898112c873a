"""Read Parquet tables whose files may have different schemas."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from studiolake.functions.shapes import union_all
from studiolake.session import create_report_df, get_parallelism
from studiolake.sources.folders import Folder
from studiolake.sources.schemas import Schema, SchemaError, conform_to_schema, to_ddl
from studiolake.sources.sizing import tune_shuffle_partitions

FOOTER_READERS = 64
# Up to this many files, reading footers on the driver is faster than launching a Spark job.
FEW_FILES = 512


def read_conformed(
    spark: SparkSession,
    path: str,
    table: str,
    schema: Schema,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read a table and conform it to its declared schema, checking every file's footer.

    Spark would infer the schema from a single file and read missing columns as null. Instead,
    files are grouped by schema and conformed per group, so a default applies only to files that
    lack the column. Also tunes the session's shuffle partitions to the table's size.

    Raises:
        SchemaError: No files are found, or a file lacks a column that has no default.
    """
    try:
        declared_df = spark.read.schema(to_ddl(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SchemaError(f"table {table} is missing: no data at {path}") from error
    groups = _group_paths_by_spark_schema(spark, declared_df.inputFiles())
    if not groups:
        raise SchemaError(f"table {table} is missing: no data at {path}")
    table_dir = Folder(spark, path)
    if table_dir.has(""):
        tune_shuffle_partitions(spark, table_dir.size(""))
    declared_ddl = ",".join(
        f"{name} {data_type.upper()}" for name, data_type in schema.items()
    )
    if list(groups) == [declared_ddl]:
        return declared_df

    def read_group(ddl: str, files: list[str]) -> DataFrame:
        reader = spark.read.schema(ddl)
        df = (
            reader.parquet(*files, basePath=path)
            if len(groups) > 1
            else reader.parquet(path)
        )
        return conform_to_schema(df, table, schema, defaults)

    return union_all(read_group(*group) for group in groups.items())


def group_files_by_schema(spark: SparkSession, addresses: list[str]) -> list[list[str]]:
    """Group Parquet file URIs by schema, reading the footers on the executors.

    A file that a task cannot open, e.g. on a Hadoop-only file system, gets its own group. The
    driver collects only one hash per file, on top of the file listing that Spark already holds.
    """

    def get_schema_fingerprint(uri: str) -> str:
        try:
            filesystem, file_path = FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            file_schema = pq.read_metadata(file_path, filesystem=filesystem).schema
        except (OSError, pa.ArrowException):
            return uri
        return hashlib.sha256(repr(list(file_schema)).encode()).hexdigest()

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                map(get_schema_fingerprint, batch["address"].to_pylist()), pa.string()
            )
            yield batch.append_column("kind", fingerprints)

    files_df = create_report_df(spark, zip(addresses), "address string").repartition(
        get_parallelism(spark)
    )
    fingerprint_table = files_df.mapInArrow(
        add_fingerprints, "address string, kind string"
    ).toArrow()
    return (
        fingerprint_table.group_by("kind")
        .aggregate([("address", "list")])["address_list"]
        .to_pylist()
    )


def _group_paths_by_spark_schema(
    spark: SparkSession, addresses: list[str]
) -> dict[str, list[str]]:
    """Group file paths by Spark schema DDL, converted from one footer per group of files."""
    has_many_files = len(addresses) > FEW_FILES
    uri_groups = (
        group_files_by_schema(spark, addresses)
        if has_many_files
        else [[uri] for uri in addresses]
    )
    jvm = spark._jvm
    session_state = spark._jsparkSession.sessionState()
    hadoop_conf = session_state.newHadoopConf()
    to_uri = getattr(jvm, "java.net.URI")
    to_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    metadata_converter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    schema_converter = getattr(
        jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )(session_state.conf())
    skip_row_groups = metadata_converter.SKIP_ROW_GROUPS

    def read_schema_ddl(uris: list[str]) -> str:
        path = to_path(to_uri(uris[0]))
        file_schema = (
            read_footer(hadoop_conf, path, skip_row_groups)
            .getFileMetaData()
            .getSchema()
        )
        return schema_converter.convert(file_schema).asNullable().toDDL()

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        for ddl, uris in zip(
            pool.map(read_schema_ddl, uri_groups), uri_groups, strict=True
        ):
            paths_by_schema[ddl].extend(map(unquote, uris))
    return paths_by_schema
