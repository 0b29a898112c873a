"""Each stage filters or transforms the expected rows; jobs handle edge cases and empty tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from studiolake.llm import queries
from studiolake.llm.licenses import scan_licenses
from studiolake.llm.mixing import mix_sources
from studiolake.llm.pii import find_pii, mask_pii
from studiolake.llm.preferences import format_preferences
from studiolake.session import run_concurrently
from studiolake.sources.folders import Folder
from tests.comparing import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    replace_random_words,
    generate_text,
    write_corpus,
)

QUERIES = [
    queries.license_scan,
    queries.suffix_tree_scores,
    queries.personal_data,
    queries.language_predictions,
    queries.fertility_quality,
    queries.near_duplicates,
    queries.source_mix,
    queries.archived_pages,
    queries.benchmark_contamination,
]


def test_each_stage_drops_or_transforms_expected_rows(spark, tmp_path):
    rng = random.Random(17)
    languages = {key: ("aa", "bb")[key % 2] for key in range(60)}
    texts = {
        key: generate_text(rng, 120, language) for key, language in languages.items()
    }
    benchmark_text = generate_text(rng, 30)
    # The email address is synthetic.
    texts[0] += " ann@example.org"
    texts |= {
        100: None,
        101: "1234",
        102: texts[2],
        103: replace_random_words(rng, texts[4], 1),
    }
    texts[104] = f"{generate_text(rng, 50)} {benchmark_text}"
    rows = [
        (k, t, languages.get(k), (None, "web")[k % 3 > 0], None)
        for k, t in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[6]], benchmark=[(1, benchmark_text)]
    )
    colliding_columns = dict.fromkeys(
        ["score", "kept", "pii", "rate", "text_hash"], lit("own")
    )
    documents_df = queries.read_table(spark, corpus_dir, "documents").withColumns(
        colliding_columns
    )

    dropped_by_stage = {}
    stage_store = Folder(spark, tmp_path / "stages")
    *filters, (_, mix) = corpus_pipeline.STAGES
    for name, stage in filters:
        output_df = stage_store.keep(name, stage(spark, documents_df, corpus_dir))
        assert output_df.dtypes == documents_df.dtypes
        dropped_ids = Counter(collect_rows(documents_df.select("doc_id"))) - Counter(
            collect_rows(output_df.select("doc_id"))
        )
        dropped_by_stage[name], documents_df = (
            sorted(key for (key,) in dropped_ids.elements()),
            output_df,
        )
    assert list(dropped_by_stage.values()) == [[100, 101], [6, 102, 103], [104], []]

    texts[0] = texts[0].replace("ann@example.org", "[EMAIL]")
    mixed_rows = mix(spark, documents_df, corpus_dir).collect()
    assert all(
        row.text == texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 20, None: 40}, abs=7
    )


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    jobs = [*QUERIES, corpus_pipeline.run]
    results = run_concurrently(
        spark, lambda job: job(spark, corpus_dir).collect(), jobs
    )
    assert results == {job: [] for job in jobs}


def test_all_queries_preserve_row_count_on_edge_cases(spark, tmp_path):
    rows = [
        (key, text) for i, text in enumerate(EDGE_CASE_TEXTS) for key in (i, 0, None)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(key, text, text and text[:1], text, None) for key, text in rows],
        pages=[(key, text, text) for key, text in rows],
        benchmark=rows,
    )
    row_counts = run_concurrently(
        spark, lambda query: len(query(spark, corpus_dir).collect()), QUERIES
    )
    assert row_counts == dict.fromkeys(QUERIES, len(rows))


def test_all_queries_handle_invalid_utf8(spark, tmp_path):
    # Deliberately corrupted text.
    invalid_utf8 = lit(b"one two \xff three \xc3 four five a@b.co \xe2\x82").cast(
        "string"
    )
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        columns = [
            (invalid_utf8 if dtype == "string" else col("id")).alias(c)
            for c, dtype in fields
        ]
        spark.range(2).select(*columns).write.parquet(f"{tmp_path}/{name}.parquet")
    row_counts = run_concurrently(
        spark, lambda query: len(query(spark, str(tmp_path)).collect()), QUERIES
    )
    assert row_counts == dict.fromkeys(QUERIES, 2)


def test_native_operators_avoid_python_udfs_and_unnecessary_shuffles(table, capsys):
    documents_df = table([], SCHEMAS["documents"])
    turns_df = table([], "conv_id long, turn long, role string, text string")

    def get_query_plan(df) -> str:
        df.explain("extended")
        return capsys.readouterr().out

    mixed_df = mix_sources(
        documents_df, table([("web", 1.5)], "source string, rate double")
    )
    for df in (
        scan_licenses(documents_df),
        find_pii(documents_df),
        mask_pii(documents_df),
        mixed_df,
    ):
        assert not re.search(
            "Python|InArrow|InPandas|Exchange hash", get_query_plan(df)
        )
    assert not re.search(
        "Python|InArrow|InPandas",
        get_query_plan(format_preferences(turns_df, turns_df)),
    )
