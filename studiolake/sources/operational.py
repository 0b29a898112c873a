"""Access to the operational tables in Parquet files, a database or a landing store."""

from collections.abc import Callable, Iterable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from studiolake.policy import Policy
from studiolake.session import (
    RUNTIME_SETTINGS,
    TASK_SIZE_SETTINGS,
    apply_defaults,
    run_concurrently,
)
from studiolake.sources.database import Database
from studiolake.sources.files import read_conformed
from studiolake.sources.folders import Folder
from studiolake.sources.schemas import (
    SOURCE_SCHEMAS,
    SchemaError,
    get_column_defaults,
    conform_to_schema,
)
from studiolake.sources.store import TableStore


class Sources:
    """Operational tables by name, as in ``sources["members"]``, with their declared schemas.

    Tables are opened lazily, so a job needs only the tables that it reads. ``live``
    indicates that a table's rows may change between Spark scans, as in a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        live: bool = False,
    ):
        apply_defaults(spark, RUNTIME_SETTINGS | TASK_SIZE_SETTINGS)
        self.spark = spark
        self._live = live
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the named tables overridden by the given DataFrames."""

        def open_table(table: str) -> DataFrame:
            return tables[table] if table in tables else self._open_table(table)

        new_sources = Sources(self.spark, open_table, self._live)
        new_sources._opened = self._opened | tables
        return new_sources

    def reopened(self) -> "Sources":
        """Return a copy that reopens each table to pick up newly arrived files."""
        return Sources(self.spark, self._open_table, self._live)

    def settled(self, tables: Iterable[str], scratch: Folder) -> "Sources":
        """Eagerly snapshot only the given tables, so that every scan returns the same rows.

        Live tables are materialized once in ``scratch``; file-based tables are not copied.
        """

        def snapshot_table(table: str) -> DataFrame:
            return scratch.keep(table, self[table]) if self._live else self[table]

        return Sources(
            self.spark, run_concurrently(self.spark, snapshot_table, tables).__getitem__
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, folder: str | PathLike, defaults: Policy | None = None
    ) -> "Sources":
        """Read ``<folder>/<table>.parquet`` after validating the columns of each file.

        A missing column is an error, unless ``defaults`` is given and the operational
        database has a default for it.
        """
        column_defaults = get_column_defaults(defaults) if defaults else {}

        def open_table(table: str) -> DataFrame:
            path = f"{folder}/{table}.parquet"
            return read_conformed(
                spark, path, table, SOURCE_SCHEMAS[table], column_defaults.get(table)
            )

        return cls(spark, open_table)

    @classmethod
    def from_tables(cls, backend: Database | TableStore) -> "Sources":
        """Read the tables of a SQL database, or of the landing store of an earlier extract."""

        def open_table(table: str) -> DataFrame:
            if not backend.exists(table):
                raise SchemaError(f"table {table} is missing from the source")
            return conform_to_schema(backend.read(table), table, SOURCE_SCHEMAS[table])

        return cls(backend.spark, open_table, live=isinstance(backend, Database))


Source = str | PathLike | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Open a folder of Parquet tables, or return an existing ``Sources`` unchanged."""
    return source if isinstance(source, Sources) else Sources.from_files(spark, source)
