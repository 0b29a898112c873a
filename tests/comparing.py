"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from studiolake.sources.schemas import SOURCE_SCHEMAS

DUCKDB_TYPES = {"int": "integer", "string": "varchar"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a folder's operational tables registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, with timestamps as naive UTC regardless of time zone settings."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, counting duplicates and tolerating float summation error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match a DuckDB query over a folder's tables."""
    relation = connect_duckdb(folder).sql(sql)
    expected_schema = [
        (name, str(dtype).lower().replace(" ", ""))
        for name, dtype in zip(relation.columns, relation.types, strict=True)
    ]
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(df, relation.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        repr(None if isinstance(value, float) else value) for value in row
    )
    return non_float_key, tuple(
        round(value, 7) for value in row if isinstance(value, float)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
