"""End-to-end CLI tests covering argument parsing, exit codes and output tables."""

import pytest

from studiolake import cli, plain_sql
from studiolake.sources.database import Database
from studiolake.sources.operational import Sources
from studiolake.sources.store import TableStore
from tests import datasets
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    return lambda command: cli.main([*command.split(), "--as-of", "2024-07-01"])


def test_extract_to_publish_end_to_end(
    spark, run, small_gym, tmp_path, database, database_url
):
    landing, warehouse, output = (
        tmp_path / name for name in ("landing", "warehouse", "output")
    )
    source_args = f"--source {landing} --landing"
    assert run(f"extract --source {small_gym} --target {landing}") == 0
    assert run(f"refresh {source_args} --target {warehouse}") == 0
    assert run(f"validate --target {warehouse}") == 0
    assert (
        run(
            f"report executive_page {source_args} --warehouse {warehouse} --output {output}"
        )
        == 0
    )
    report_df = spark.read.parquet(str(output))
    assert_matches_sql(report_df, plain_sql.load_statement("executive_page"), small_gym)
    assert (
        run(f"publish {source_args} --warehouse {warehouse} --target {database_url}")
        == 0
    )
    view_df = database.read("vw_churn_implication")
    assert_matches_sql(
        view_df, plain_sql.load_statement("churn_implication"), small_gym
    )


def test_failed_check_exits_with_status_1_and_writes_nothing(
    run, awkward, tmp_path, capsys
):
    assert run(f"refresh --source {awkward} --target {tmp_path / 'warehouse'}") == 1
    assert "fact_bookings" in capsys.readouterr().out
    assert not (tmp_path / "warehouse").exists()


def test_missing_input_exits_with_status_2(run, tmp_path, caplog):
    assert run(f"report dim_classes --source {tmp_path} --preview 5") == 2
    assert "table classes is missing" in caplog.text
    assert run(f"validate --target {tmp_path}") == 2


def test_merge_stream_and_model_commands_write_tables(spark, run, small_gym, tmp_path):
    feed = tmp_path / "feed"
    target = tmp_path / "target"
    bookings = datasets.small_gym()["bookings"]
    datasets.write_table(feed / "bookings" / "all.parquet", "bookings", bookings)
    path_args = f"--source {small_gym} --target {target}"
    assert run(f"merge-bookings {path_args} --delivery first") == 0
    assert run(f"merge-members {path_args} --output {tmp_path / 'changes'}") == 0
    assert run(f"stream daily_bookings {path_args} --feed {feed}") == 0
    assert (
        run(f"train early_churn_score {path_args} --output {tmp_path / 'scores'}") == 0
    )
    assert run(f"score-members {path_args} --warehouse {target} --preview 5") == 0
    tables = ("fact_bookings", "dim_members", "daily_bookings", "early_churn_model")
    assert list(map(TableStore(spark, target).count, tables)) == [8, 4, 8, 1]


@pytest.mark.parametrize(
    "command",
    [
        "report dim_members",
        "score-members --target t",
        "merge-members --target t",
        "merge-members --target t --preview 5",
        "train no_show_risk --target t",
    ],
)
def test_commands_require_explicit_output_option(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(f"{command} --source s")


def test_merge_fails_fast_on_unusable_output_path(run, small_gym, tmp_path):
    assert (
        run(
            f"merge-members --source {small_gym} --target {tmp_path}/t --output {tmp_path}"
        )
        == 2
    )
    assert not (tmp_path / "t").exists()


def test_source_and_target_use_separate_schemas(
    spark, run, small_gym, database, database_url
):
    database.execute("CREATE SCHEMA gym", "CREATE SCHEMA landing")
    Sources.from_files(spark, small_gym)["classes"].write.jdbc(
        database_url, "gym.classes"
    )
    jdbc_args = f"--source {database_url} --source-schema gym --target {database_url} --schema landing"
    assert run(f"extract {jdbc_args} --connections 2 --tables classes") == 0
    assert Database(spark, database_url, schema="landing").count("classes") == 3
