"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from studiolake.session import start_session
from studiolake.sources.database import Database
from studiolake.sources.folders import generate_unique_name
from studiolake.sources.store import TableStore
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "studiolake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a half-hour offset with DST to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the path to a realistic gym dataset with about 32,000 bookings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def small_gym(tmp_path_factory) -> Path:
    """Write a valid dataset that covers boundary cases and is small enough to verify by hand."""
    return datasets.write_tables(tmp_path_factory.mktemp("small"), datasets.small_gym())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Write a dirty dataset in which only the primary key constraints hold."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_dirty_dataset()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Write every source table with no rows."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def gym(tmp_path_factory):
    """Return a factory that writes tables and returns their directory. Omitted tables are empty."""
    return lambda **tables: datasets.write_tables(
        tmp_path_factory.mktemp("gym"), tables
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def counted_files(spark, monkeypatch) -> list[str]:
    """Record a DataFrame's input files on every subsequent count() or collect() call."""
    input_files, df_class = [], type(spark.range(0))

    def track_input_files(action):
        return lambda df: input_files.extend(df.inputFiles()) or action(df)

    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, track_input_files(getattr(df_class, name)))
    return input_files


@pytest.fixture
def database_url(spark) -> str:
    """Create an empty in-memory Derby database and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{generate_unique_name('test')}"
    Database(spark, f"{url};create=true").execute()
    return url


@pytest.fixture
def database(spark, database_url) -> Database:
    return Database(spark, database_url)
