"""Read and overwrite SQL database tables over JDBC."""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack, closing
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from studiolake.session import run_concurrently
from studiolake.sources.folders import checkpoint

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3
SPANS_PER_COUNT = 256
NOTES_TABLE = "load_notes"
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class _KeyRange(NamedTuple):
    lowest: int
    highest: int
    rows: int


class Database:
    """JDBC access to the tables of one database schema, with parallel reads and writes.

    Args:
        url: The JDBC URL.
        properties: Connection properties such as ``user`` and ``password``, and any of Spark's
            JDBC options. There are no default credentials.
        schema: The database schema. Defaults to the connection's current schema.
        connections: Maximum number of tasks that read or write one table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.schema = schema and _validate_identifier(schema)
        self.connections = connections
        self.location = f"{url} {(schema or '').lower()}"
        self._url = url
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._properties = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }

    def exists(self, table: str) -> bool:
        """Return whether the schema has a table or view with this name."""
        with self._connect() as connection:
            schema, name = self._catalog_names(connection, table)
            with closing(
                connection.getMetaData().getTables(None, schema, name, None)
            ) as matches:
                while matches.next():
                    if matches.getString("TABLE_NAME") == name:
                        return True
        return False

    def foreign_keys(self, table: str) -> int:
        """Return the number of foreign key constraints declared on a table."""
        with self._connect() as connection:
            names = self._catalog_names(connection, table)
            with closing(
                connection.getMetaData().getImportedKeys(None, *names)
            ) as fk_columns:
                return sum(
                    fk_columns.getInt("KEY_SEQ") == 1
                    for _ in iter(fk_columns.next, False)
                )

    def takes_text(self, table: str, column: str) -> bool:
        """Return whether a column is loaded from strings, i.e. has a character or interval type."""
        _, sql_type = self._columns(table).get(column, ("", ""))
        return bool(re.search("char|text|clob|interval", sql_type))

    def notes(self, tables: Iterable[str]) -> dict[str, dict]:
        """Return the latest load metadata for each of the given tables that has any."""
        if not self.exists(NOTES_TABLE):
            return {}
        raw_notes = dict(
            self._ask(f"SELECT table_name, note FROM {self._qualified(NOTES_TABLE)}")
        )
        return {
            table: json.loads(raw_notes[table])
            for table in tables
            if table in raw_notes
        }

    def read(self, table: str) -> DataFrame:
        """Read a full table, range-partitioned on its integer columns if it has any.

        Each range is read in its own transaction. For a consistent view, read from a replica or
        snapshot that receives no writes.
        """
        name = self._qualified(table)
        df = self._scan(name)
        keys = [
            self._quoted(f.name)
            for f in df.schema
            if isinstance(f.dataType, IntegralType)
        ]
        if keys:
            target_rows = self.count(table) / self.connections
            df = self._scan(
                name, self._even_ranges(name, keys, target_rows, within="1 = 1")
            )
            df = df.coalesce(self.connections)
        return df.toDF(*[column.lower() for column in df.columns])

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._rows_in(self._qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite or create a single table; see :meth:`replace_all`."""
        self.replace_all({table: df})

    def replace_all(
        self, tables: Mapping[str, DataFrame], metadata: Mapping | None = None
    ) -> None:
        """Overwrite or create the given tables. Existing rows are preserved on failure.

        List parent tables before the tables that reference them. Executors write to staging
        tables, then one transaction clears the targets in reverse order, loads them in order and
        records ``metadata``. The targets keep their constraints, grants and dependent views.
        """
        with ExitStack() as cleanup:
            staged = run_concurrently(
                self.spark, lambda t: self._stage(t, tables[t], cleanup), tables
            )
            self.execute(
                *self._emptying(list(tables)),
                *[
                    self._filling(table, staged[table], tables[table].columns)
                    for table in tables
                ],
                *(self._noting(tables, metadata) if metadata else []),
            )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _even_ranges(
        self, table: str, keys: Sequence[str], target_rows: float, within: str
    ) -> list[str]:
        """Build predicates that partition rows matching ``within`` into about ``target_rows`` each.

        A skewed value of the first key, including null, that exceeds the target is split further
        on the next key.
        """
        key, *remaining_keys = keys
        buckets = self._fine_spans(table, key, target_rows, within)
        skewed = [b for b in buckets if remaining_keys and b.rows > max(target_rows, 1)]
        skew_filters = [f"{key} = {bucket.lowest}" for bucket in skewed]
        base_filters = [
            within,
            *(f"({key} <> {b.lowest} OR {key} IS NULL)" for b in skewed),
        ]
        null_count = self._rows_in(f"{table} WHERE {within} AND {key} IS NULL")
        bounds, cumulative_rows = [], null_count
        if remaining_keys and null_count > max(target_rows, 1):
            skew_filters.append(f"{key} IS NULL")
            base_filters.append(f"{key} IS NOT NULL")
            cumulative_rows = 0
        for bucket in sorted(set(buckets) - set(skewed)):
            if cumulative_rows >= target_rows * (len(bounds) + 1):
                bounds.append(bucket.lowest)
            cumulative_rows += bucket.rows
        ranges = [
            f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
        ]
        if bounds:
            ranges = [
                f"({key} < {bounds[0]} OR {key} IS NULL)",
                *ranges,
                f"{key} >= {bounds[-1]}",
            ]
        predicates = [
            " AND ".join([*base_filters, condition])
            for condition in ranges or ["1 = 1"]
        ]
        for skew_filter in skew_filters:
            predicates += self._even_ranges(
                table, remaining_keys, target_rows, f"{within} AND {skew_filter}"
            )
        return predicates

    def _fine_spans(
        self, table: str, key: str, target_rows: float, within: str
    ) -> list[_KeyRange]:
        """Build a key histogram whose buckets hold at most ``target_rows / 2`` rows or one value.

        IDs may be sparse or have outliers, so equal-width ranges would be skewed. The database
        counts the rows per bucket, and oversized buckets are subdivided and counted again.
        """

        def query_buckets(clauses: str = "") -> list[_KeyRange]:
            aggregates = f"MIN({key}), MAX({key}), COUNT({key})"
            stats = self._ask(
                f"SELECT {aggregates} FROM {table} WHERE {within} {clauses}"
            )
            return [_KeyRange(*map(int, row)) for row in stats if int(row[2])]

        pending, buckets = query_buckets(), []
        while pending:
            min_key, max_key, row_count = bucket = pending.pop()
            if row_count <= target_rows / 2 or min_key == max_key:
                buckets.append(bucket)
            else:
                width = (max_key - min_key) // SPANS_PER_COUNT + 1
                range_filter = f"AND {key} BETWEEN {min_key} AND {max_key}"
                pending += query_buckets(
                    f"{range_filter} GROUP BY {key} - MOD({key}, {width})"
                )
        return buckets

    def _stage(self, table: str, df: DataFrame, cleanup: ExitStack) -> str:
        """Write a DataFrame to a new staging table and return the table's name.

        A task that is lost after committing is retried and inserts duplicate rows. To catch this,
        the staged row count is validated, and a mismatch triggers a retry with a new table.
        """
        df = checkpoint(df)
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{table}_stage_{uuid.uuid4().hex[:12]}"
            cleanup.callback(self._drop_staging, staging_table)
            self._write(staging_table, df)
            if self.count(staging_table) == expected_count:
                if not self.exists(table):
                    self._write(table, df.limit(0))
                return staging_table
            log.warning("staging %s gave a wrong number of rows", table)
        raise RuntimeError(f"could not stage {table} in {STAGING_ATTEMPTS} attempts")

    def _drop_staging(self, staging_table: str) -> None:
        if self.exists(staging_table):
            self.execute(f"DROP TABLE {self._qualified(staging_table)}")

    def _emptying(self, tables: list[str]) -> list[str]:
        """Build the statements that clear the tables in reverse order.

        TRUNCATE avoids a row scan and can be rolled back in PostgreSQL. Other databases may commit
        it implicitly, so they use DELETE.
        """
        names = [self._qualified(table) for table in reversed(tables)]
        if names and self._url.startswith("jdbc:postgresql:"):
            return [f"TRUNCATE {', '.join(names)}"]
        return [f"DELETE FROM {name}" for name in names]

    def _filling(self, table: str, staging_table: str, columns: list[str]) -> str:
        target_schema = self._columns(table)
        target_columns, exprs = [], []
        for column in columns:
            target_column, sql_type = target_schema.get(column.lower(), (column, ""))
            expr = self._quoted(column)
            target_columns.append(self._quoted(target_column))
            exprs.append(
                f"CAST({expr} AS {sql_type})"
                if sql_type.startswith("interval")
                else expr
            )
        target = self._qualified(table)
        source = self._qualified(staging_table)
        return f"INSERT INTO {target} ({', '.join(target_columns)}) SELECT {', '.join(exprs)} FROM {source}"

    def _noting(self, tables: Iterable[str], metadata: Mapping) -> list[str]:
        notes_table = self._qualified(NOTES_TABLE)
        payload = json.dumps(metadata).replace("'", "''")
        if not self.exists(NOTES_TABLE):
            self.execute(
                f"CREATE TABLE {notes_table} (table_name VARCHAR(128), note VARCHAR(2000))"
            )
        statements = []
        for table in map(_validate_identifier, tables):
            statements.append(f"DELETE FROM {notes_table} WHERE table_name = '{table}'")
            statements.append(
                f"INSERT INTO {notes_table} VALUES ('{table}', '{payload}')"
            )
        return statements

    def _columns(self, table: str) -> dict[str, tuple[str, str]]:
        """Map each lowercase column name to its exact database name and lowercase SQL type."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            query = f"SELECT * FROM {self._qualified(table)} WHERE 1 = 0"
            metadata = cursor.executeQuery(query).getMetaData()
            columns = [
                (
                    metadata.getColumnName(index),
                    metadata.getColumnTypeName(index).lower(),
                )
                for index in range(1, metadata.getColumnCount() + 1)
            ]
        return {name.lower(): (name, sql_type) for name, sql_type in columns}

    def _rows_in(self, relation: str) -> int:
        return int(self._ask(f"SELECT COUNT(*) FROM {relation}")[0][0])

    def _ask(self, query: str) -> list[list[str | None]]:
        """Fetch a small query result as strings on the driver, without running a Spark job."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                list(map(result_set.getString, indexes))
                for _ in iter(result_set.next, False)
            ]

    def _catalog_names(self, connection, table: str) -> tuple[str, str]:
        fold_case = (
            str.upper
            if connection.getMetaData().storesUpperCaseIdentifiers()
            else str.lower
        )
        return (
            fold_case(self.schema) if self.schema else connection.getSchema()
        ), fold_case(_validate_identifier(table))

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read
        return reader.jdbc(
            self._url, relation, predicates=predicates, properties=self._properties
        )

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self._url, self._qualified(table), properties=self._properties)

    def _connect(self):
        """Connect via Spark's connection factory, so drivers passed with ``--jars`` are found."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        scala_properties = self.spark._jvm.PythonUtils.toScalaMap(self._properties)
        options = jdbc.JDBCOptions(self._url, "unused", scala_properties)
        return closing(self._dialect.createConnectionFactory(options).apply(-1))

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _qualified(self, table: str) -> str:
        return (
            f"{self.schema}.{_validate_identifier(table)}"
            if self.schema
            else _validate_identifier(table)
        )


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name
