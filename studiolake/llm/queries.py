"""Queries that apply the corpus operators to a folder's tables, returning one row per input row.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from studiolake import plain_sql
from studiolake.llm.decontamination import find_contamination
from studiolake.llm.expressions import broadcast_if_small, word_count
from studiolake.llm.fertility import measure_texts
from studiolake.llm.language_id import identify_languages, train_language_code
from studiolake.llm.language_model import score_texts, train_suffix_tree
from studiolake.llm.licenses import scan_licenses
from studiolake.llm.minhash import MinHash
from studiolake.llm.mixing import (
    choose_seeds,
    mix_sources,
    allocate_token_budget,
    source_sizes,
)
from studiolake.llm.near_duplicates import cluster_near_duplicates
from studiolake.llm.pii import CORE_RECOGNIZERS, find_pii
from studiolake.llm.quality import compute_fertility_bands, apply_quality_rules
from studiolake.llm.warc import PAGE_ID_HEADER, read_archives, write_archives
from studiolake.operators.skew import add_prefix_counts
from studiolake.session import RUNTIME_SETTINGS, apply_defaults
from studiolake.sources.folders import checkpoint, new_shared_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder, applying the session defaults for skewed joins."""
    apply_defaults(spark, RUNTIME_SETTINGS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Load the reference DuckDB SQL for a query, or for its exactly reproducible columns."""
    return plain_sql.load_statement(name, [Path(__file__).parent / "sql"])


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold of ``num_folds`` deterministic folds."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licence, all detected licences and the matching sentences."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    list_cols = [
        array_join(name, ",").alias(name) for name in ("licenses", "license_sentences")
    ]
    return scanned.select("doc_id", "license", *list_cols)


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on 6/7 of the corpus.

    ``base_score`` is the score of the add-one unigram baseline, which the tree should outperform.
    """
    documents = read_table(spark, folder, "documents")
    model = train_suffix_tree(documents.filter(~is_held_out(7)))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, formatted as ``kind:start:end``.

    Spans of the four core kinds are also counted and hashed, so two scans are cheap to compare.
    """
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        array_max("pii.score").alias("max_score"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3/4 of the corpus."""
    documents = read_table(spark, folder, "documents")
    model = train_language_code(documents.filter(~is_held_out(4)))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def fertility_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's counts and fertility, and apply its language's quality rules."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    metrics = checkpoint(measure_texts(documents).drop("text"))
    return apply_quality_rules(metrics, compute_fertility_bands(metrics)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason"),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a shingle similarity of 85% or more."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(min_percent=85)
    )


def sampling_key() -> Column:
    """Return a document's sampling key: its id, or a hash of its text if the id is null."""
    return coalesce("doc_id", xxhash64("text"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """Checkpoint the columns needed to plan a source mix, so words are counted only once."""
    return checkpoint(
        documents.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            sampling_key().alias("key"),
            word_count(col("text")).alias("size"),
        )
    )


def alternating_rates(doc_sizes: DataFrame) -> DataFrame:
    """Compute rates and seeds for a corpus-sized mix, cycling weights 1, 2, 3 by source name."""
    sizes = source_sizes(doc_sizes, col("size")).withColumn("unnamed", isnull("source"))
    ranked = add_prefix_counts(sizes, ["unnamed", "source"], {"rank": lit(True)})
    weighted = ranked.withColumn("weight", col("rank") % 3 + 1)
    rates = allocate_token_budget(weighted, budget_share=1, max_rate=3)
    return choose_seeds(doc_sizes, rates, col("size"), "key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document using :func:`alternating_rates`."""
    doc_sizes = document_sizes(read_table(spark, folder, "documents"))
    rates = alternating_rates(doc_sizes)
    sampled = (
        mix_sources(doc_sizes, rates, "key")
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    targets = broadcast_if_small(rates.withColumnRenamed("source", "rated"))
    return (
        doc_sizes.join(sampled, "row", "left")
        .join(targets, col("source").eqNullSafe(col("rated")))
        .fillna({"taken": 0})
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "weight",
            "rate",
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, then read back each record's metadata.

    Revisit records take their size and digest from the response they reference.
    """
    archives = write_archives(
        read_table(spark, folder, "pages"), new_shared_path(spark, "warc")
    )
    get_header = col("headers").getItem
    records = checkpoint(
        read_archives(archives).select(
            get_header(PAGE_ID_HEADER.lower()).cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            get_header("warc-type").alias("record_type"),
            coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
                "response"
            ),
            "status",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit)
    originals = responses.select(
        "response", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    revisits = revisits.join(originals.distinct(), "response", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and highest-coverage item."""
    documents = read_table(spark, folder, "documents")
    matches = find_contamination(documents, read_table(spark, folder, "benchmark"))
    best_match = F.min(
        struct(-col("coverage"), "item_id", size("tiles").alias("n_tiles"))
    )
    by_document = matches.groupBy(col("doc_id").alias("found_in")).agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        best_match["item_id"].alias("item_id"),
        best_match["n_tiles"].alias("n_tiles"),
    )
    return (
        documents.select("doc_id")
        .join(by_document, col("doc_id").eqNullSafe(col("found_in")), "left")
        .fillna(0, ["n_items", "coverage", "n_tiles"])
        .withColumn("contaminated", col("n_items") > 0)
        .select("doc_id", "contaminated", "n_items", "coverage", "item_id", "n_tiles")
    )
