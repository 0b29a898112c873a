"""Build a training data mix from raw documents in five stages, persisting each stage's output.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input columns. Texts are never truncated, extra columns are passed through
regardless of their names, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from studiolake.llm.decontamination import drop_contaminated
from studiolake.llm.language_id import drop_unidentified, train_language_code
from studiolake.llm.mixing import mix_sources
from studiolake.llm.near_duplicates import drop_near_duplicates
from studiolake.llm.pii import mask_pii
from studiolake.llm.queries import (
    alternating_rates,
    document_sizes,
    sampling_key,
    read_table,
)
from studiolake.session import RUNTIME_SETTINGS, apply_defaults, start_session
from studiolake.sources.folders import Folder, new_shared_path

# The operators process a few megabytes at a time. Larger Arrow batches would only increase memory
# usage, both in the executor and in its Python workers.
SETTINGS = RUNTIME_SETTINGS | {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled rows and drop documents with no confident match.

    Null texts and texts with no letters are dropped. A null label only excludes its row from
    training; with no labels at all, nothing is identified. Duplicates are kept or dropped together.
    """
    apply_defaults(spark, SETTINGS)
    return drop_unidentified(docs, train_language_code(docs))


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 80%), keeping the first per group.

    Duplicate rows are reduced to one. Rows with a null id or no words never match another row.
    """
    apply_defaults(spark, SETTINGS)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the corpus's benchmark table.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts are kept.
    """
    apply_defaults(spark, SETTINGS)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped. A null text stays null and has a null length.
    """
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` indexes the copies.

    Null is treated as its own source, a null text has zero words, and duplicates count separately.
    Rows with a null id use their text as the sampling key.
    """
    return mix_sources(docs, alternating_rates(document_sizes(docs)), sampling_key())


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared folder."""
    stage_outputs = Folder(spark, new_shared_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_outputs.keep(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
