"""Reshaping helpers to build and explode structs, sum columns and union DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def build_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals. Strings are literals, not column names."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_structs(*structs: Column) -> Column:
    """Explode structs into one row each, with their fields as columns. Use in a ``select``."""
    return inline(array(*structs))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
