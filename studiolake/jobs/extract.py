"""Extract the operational tables into a landing store and profile the result."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studiolake.functions.shapes import union_all
from studiolake.operators.audits import profile_columns, count_default_usage
from studiolake.policy import Policy
from studiolake.session import run_concurrently
from studiolake.sources.operational import Source, Sources, open_sources
from studiolake.sources.schemas import EXTRACTED_TABLES, get_column_defaults
from studiolake.sources.warehouse import Holder, Target, open_target


def source_extract(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    tables: Sequence[str] = EXTRACTED_TABLES,
) -> DataFrame:
    """Overwrite the landing copies of the operational tables; return row and null counts.

    No filtering or cleaning is applied. All tables are opened before any is written, so a
    missing table or column raises ``SchemaError`` and leaves the previous extract intact.
    """
    source_dfs = run_concurrently(
        spark, open_sources(spark, source).__getitem__, tables
    )
    landing = open_target(spark, target, "landing")
    run_concurrently(
        spark, lambda table: landing.replace(table, source_dfs[table]), tables
    )
    return profile_stored_tables(landing, tables)


def profile_stored_tables(store: Holder, tables: Iterable[str]) -> DataFrame:
    """Return the ordinal position, row count and null count of each column in the given tables."""
    return union_all(profile_columns(table, store.read(table)) for table in tables)


def profile_defaults(sources: Sources, policy: Policy) -> DataFrame:
    """Count null and default values in each column that has a database default."""
    defaults = get_column_defaults(policy)
    return union_all(
        count_default_usage(table, sources[table], defaults[table])
        for table in defaults
    )
