"""Tests for the JDBC connector, using an embedded database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id
from studiolake.functions.clock import parse_interval_seconds, format_interval
from studiolake.session import create_report_df
from studiolake.sources.operational import Sources
from tests.comparing import assert_same_rows, collect_rows


def load_tables_into_database(url, spark, data_dir, tables):
    for table in tables:
        Sources.from_files(spark, data_dir)[table].write.jdbc(url, table)


def list_table_names(spark, url):
    query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    return {row[0].lower() for row in spark.read.jdbc(url, query).collect()}


def test_parallel_read_preserves_null_and_extreme_keys(
    spark, awkward, database, database_url
):
    load_tables_into_database(database_url, spark, awkward, ["cancellations"])
    result_df = database.read("cancellations")
    assert (
        result_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )
    assert_same_rows(result_df, Sources.from_files(spark, awkward)["cancellations"])


@pytest.mark.parametrize(
    "key", ["if(id = 0, 9000000000000, id)", "id * id * id * 1024", "-id"]
)
def test_parallel_read_balances_partitions_for_skewed_ids(spark, database, key):
    database.replace("ids", spark.range(4000).selectExpr(f"{key} AS id"))
    partition_counts = collect_rows(
        database.read("ids").groupBy(spark_partition_id()).count()
    )
    assert sum(count for _, count in partition_counts) == 4000
    assert (
        max(count for _, count in partition_counts) <= 1.5 * 4000 / database.connections
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_parallel_read_splits_hot_key_by_next_column(spark, database, hot):
    visits_df = spark.range(3000).selectExpr(
        f"if(id % 2 = 0, {hot}, id) AS member", "id AS visit"
    )
    database.replace("visits", visits_df)
    result_df = database.read("visits")
    assert_same_rows(result_df, visits_df)
    partition_counts = collect_rows(result_df.groupBy(spark_partition_id()).count())
    assert (
        max(count for _, count in partition_counts) <= 2.2 * 3000 / database.connections
    )


def test_failed_load_preserves_existing_rows(spark, database, database_url):
    database.execute(
        "CREATE TABLE scores (id BIGINT PRIMARY KEY)", "INSERT INTO scores VALUES (7)"
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace("scores", create_report_df(spark, [(1,), (1,)], "id bigint"))
    assert_same_rows(database.read("scores"), [(7,)])
    assert list_table_names(spark, database_url) == {"scores"}


def test_duplicates_staged_by_task_retry_are_not_loaded(spark, database, monkeypatch):
    original_write = database._write
    duplicate_dfs = iter([spark.range(2)])

    def write_with_task_retry(table, df):
        original_write(table, df.union(next(duplicate_dfs, df.limit(0))))

    monkeypatch.setattr(database, "_write", write_with_task_retry)
    database.replace("numbers", spark.range(4))
    assert_same_rows(database.read("numbers"), [(0,), (1,), (2,), (3,)])


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain SQL name"):
        database.read("members; DROP TABLE members")


def test_interval_seconds_round_trip_through_string(spark):
    df = create_report_df(
        spark, [(n,) for n in (None, 0, -59, -3661, 10**10)], "lead bigint"
    )
    assert_same_rows(
        df.select(parse_interval_seconds(format_interval(col("lead")))), df
    )
