"""Shared fixtures for the corpus tests."""

import pytest

from studiolake.session import create_report_df
from tests.llm.texts import TEXT_SCHEMA


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for DataFrames of up to two partitions, by default with (doc_id, text)."""
    return lambda rows, schema=TEXT_SCHEMA: create_report_df(
        spark, rows, schema
    ).coalesce(2)
