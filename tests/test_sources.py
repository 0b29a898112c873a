"""Tests for reading, conforming, auditing and extracting the operational tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from studiolake import plain_sql
from studiolake.jobs.extract import profile_defaults, source_extract
from studiolake.plans.quality import source_keys
from studiolake.plans.tables import fact_bookings
from studiolake.policy import DEFAULT_POLICY
from studiolake.sources import files
from studiolake.sources.folders import checkpoint, get_shared_folder
from studiolake.sources.operational import Sources
from studiolake.sources.schemas import (
    EXTRACTED_TABLES,
    SOURCE_SCHEMAS,
    SchemaError,
    conform_to_schema,
)
from tests import datasets
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import day, rows


def test_extract_copies_all_values_and_overwrites_previous_extract(
    spark, empty, awkward, store
):
    for folder in (awkward, empty, awkward):
        report_df = source_extract(spark, folder, store)
        assert_matches_sql(
            report_df, plain_sql.load_statement("source_extract"), folder
        )
    original = Sources.from_files(spark, awkward)
    extracted = Sources.from_tables(store)
    for table in EXTRACTED_TABLES:
        assert extracted[table].dtypes == list(SOURCE_SCHEMAS[table].items())
        assert_same_rows(extracted[table], original[table])


def test_missing_table_error_includes_table_name(spark, tmp_path, store):
    for sources in (Sources.from_files(spark, tmp_path), Sources.from_tables(store)):
        with pytest.raises(SchemaError, match="table members is missing"):
            sources["members"]


def test_extract_reports_missing_column_before_writing(spark, gym, store):
    folder = gym()
    datasets.write_table(folder / "payments.parquet", "payments", [], omit=["amount"])
    with pytest.raises(SchemaError, match="payments lacks the column.* amount"):
        source_extract(spark, folder, store)
    assert not any(map(store.exists, EXTRACTED_TABLES))


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, gym):
    tables = datasets.small_gym()
    folder = gym(**tables)
    for table, omit in {"members": ["join_date"], "bookings": ["booked_at"]}.items():
        datasets.write_table(folder / f"{table}.parquet", table, tables[table], omit)
    sources = Sources.from_files(spark, folder, defaults=DEFAULT_POLICY)
    assert sources["members"].dtypes == list(SOURCE_SCHEMAS["members"].items())
    assert_same_rows(
        profile_defaults(sources, DEFAULT_POLICY),
        [
            ("members", "join_date", 4, 0, 4),
            ("members", "is_active", 4, 0, 1),
            ("schedules", "status", 6, 6, 0),
            ("bookings", "booked_at", 8, 0, 8),
            ("payments", "payment_date", 4, 0, 0),
        ],
    )


@pytest.mark.parametrize("bare_file", ["a bare.parquet", "z bare.parquet"])
@pytest.mark.parametrize("few_files", [files.FEW_FILES, 0])
def test_defaults_apply_only_to_files_missing_the_column(
    spark, tmp_path, monkeypatch, bare_file, few_files
):
    monkeypatch.setattr(files, "FEW_FILES", few_files)
    folder = tmp_path / "members.parquet"
    columns = "member_id join_date is_active"
    explicit_rows = [(1, day("2020-01-01"), False), (2, None, None)]
    datasets.write_table(
        folder / "full.parquet", "members", rows(columns, *explicit_rows)
    )
    datasets.write_table(
        folder / bare_file, "members", rows("member_id", (3,)), columns.split()[1:]
    )
    members_df = Sources.from_files(spark, tmp_path, defaults=DEFAULT_POLICY)["members"]
    assert_same_rows(
        members_df.select(*columns.split()),
        [*explicit_rows, (3, DEFAULT_POLICY.as_of, True)],
    )
    with pytest.raises(SchemaError, match="join_date, is_active"):
        Sources.from_files(spark, tmp_path)["members"]


def test_groups_files_by_schema_and_isolates_unreadable_files(spark, tmp_path):
    expected_groups = [["unknown://bucket/a.parquet"], ["unknown://bucket/b.parquet"]]
    for omit in ([], ["email"], ["phone"]):
        paths = [
            tmp_path / f"{num_rows}% without {omit}.parquet" for num_rows in range(3)
        ]
        for num_rows, path in enumerate(paths):
            datasets.write_table(
                path, "members", rows("member_id", *zip(range(num_rows))), omit
            )
        expected_groups.append([path.as_uri() for path in paths])
    actual_groups = files.group_files_by_schema(
        spark, [uri for group in expected_groups for uri in group]
    )
    assert sorted(map(sorted, actual_groups)) == sorted(expected_groups)


def test_report_raises_on_missing_column_instead_of_reading_nulls(spark, gym):
    folder = gym()
    datasets.write_table(folder / "attendance.parquet", "check_ins", [])
    with pytest.raises(
        SchemaError, match="attendance lacks the column.* booking_id, status"
    ):
        fact_bookings(spark, folder)


def test_conform_to_schema_reorders_casts_and_converts_nan_to_null(spark):
    df = spark.range(1).select(
        lit(float("nan")).alias("RATE"), "id", lit("x").alias("more")
    )
    conformed_df = conform_to_schema(df, "example", {"id": "int", "rate": "double"})
    assert conformed_df.dtypes == [("id", "int"), ("rate", "double")]
    assert collect_rows(conformed_df) == [(0, None)]


def test_key_audit_detects_null_and_duplicate_primary_keys(spark, gym):
    folder = gym(
        members=rows("member_id", (1,), (1,), (1,), (None,)),
        check_ins=rows("member_id schedule_id", (1, 1), (1, 1), (1, None), (2, 1)),
    )
    report_df = source_keys(spark, folder)
    assert_same_rows(
        report_df.filter("NOT passed").drop("passed"),
        [
            ("members", "key_not_null", 1),
            ("members", "key_unique", 2),
            ("check_ins", "key_not_null", 1),
            ("check_ins", "key_unique", 1),
        ],
    )


def test_scratch_folders_are_removed_on_failure(spark):
    shared_folder = get_shared_folder(spark)
    with pytest.raises(ZeroDivisionError), shared_folder.scratch("test") as scratch:
        assert scratch.keep("numbers", spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert not scratch.has("numbers")


def test_checkpoints_use_shared_folder(spark):
    shared_folder = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir.startswith(shared_folder.path)
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_reads_reordered_columns_and_partition_columns(spark, small_gym, tmp_path):
    members_df = Sources.from_files(spark, small_gym)["members"]
    reordered_df = members_df.select(*reversed(members_df.columns)).withColumn(
        "more", lit(1)
    )
    reordered_df.write.partitionBy("membership_tier").parquet(
        f"{tmp_path}/members.parquet"
    )
    assert_same_rows(Sources.from_files(spark, tmp_path)["members"], members_df)
