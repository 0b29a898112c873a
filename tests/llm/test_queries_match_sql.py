"""SQL-expressible parts of the corpus queries match DuckDB on realistic and edge-case texts."""

import random

import duckdb
import pytest

from studiolake.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    replace_random_words,
    generate_text,
    write_corpus,
)

QUERIES_BY_STATEMENT = {
    "unigram_scores": queries.suffix_tree_scores,
    "text_statistics": queries.fertility_quality,
    "near_duplicates": queries.near_duplicates,
    "archived_pages": queries.archived_pages,
}


@pytest.fixture(scope="module")
def corpus(sample, tmp_path_factory) -> str:
    """Extend the sample corpus with edge cases and exact and near duplicates under negative IDs."""
    rng = random.Random(18)
    original = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "e" * 99,
        original,
        replace_random_words(rng, original, 1),
    ] * 2
    extra_rows = list(enumerate(texts, -len(texts)))
    sample_rows = {
        name: duckdb.read_parquet(f"{sample}/{name}.parquet").fetchall()
        for name in SCHEMAS
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=sample_rows["documents"]
        + [(key, text, None, None, None) for key, text in extra_rows],
        pages=sample_rows["pages"] + [(key, None, text) for key, text in extra_rows],
    )


@pytest.mark.parametrize("name", QUERIES_BY_STATEMENT)
def test_query_matches_sql(spark, corpus, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.get_reference_sql(name))
    assert_same_rows(
        QUERIES_BY_STATEMENT[name](spark, corpus).select(*expected.columns),
        expected.fetchall(),
    )
