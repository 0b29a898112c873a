"""Test the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
import time
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from studiolake.llm import language_model
from studiolake.llm.branches import extract_phrases
from studiolake.llm.hash_index import HashIndex
from studiolake.llm.language_model import score_texts, train_suffix_tree
from studiolake.llm.packing import pack, record_count, unpack
from studiolake.llm.queries import suffix_tree_scores
from studiolake.llm.suffix_tree import tokenise
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, words_of

BOUNDARY_TOKEN = " "


class ReferenceSuffixTree:
    """Pure-Python reference model. Contexts are tuples of words, with the most recent last."""

    def __init__(self, texts, max_depth, min_count, discount=0.9):
        self.max_depth = max_depth
        self.discount = discount
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.counts[context][token] += 1
        frequent = [
            c for c, counts in self.counts.items() if c and counts.total() >= min_count
        ]
        divergent = [
            context for context in frequent if self.divergence(context) >= 0.01
        ]
        self.states = {
            context[start:] for context in divergent for start in range(len(context))
        }

    def events(self, text):
        tokens = [BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN]
        for i in range(1, len(tokens)):
            depths = range(min(i, self.max_depth) + 1)
            yield [tuple(tokens[i - depth : i]) for depth in depths], tokens[i]

    def smoothed(self, context, count, total, parent_prob):
        backoff_mass = self.discount * len(self.counts[context])
        return (max(count - self.discount, 0) + backoff_mass * parent_prob) / total

    def divergence(self, context):
        counts = self.counts[context]
        parent_counts = self.counts[context[1:]]
        total = counts.total()
        parent_total = parent_counts.total()
        nats = 0
        for token, count in counts.items():
            parent_prob = parent_counts[token] / parent_total
            nats += count * math.log(
                self.smoothed(context, count - 1, total - 1, parent_prob) / parent_prob
            )
        return nats / total

    def score(self, text):
        unigrams = self.counts[()]
        denominator = unigrams.total() + len(unigrams) + 1
        num_tokens = 0
        num_known = 0
        unigram_score = 0
        score = 0
        for contexts, token in self.events(text):
            prob = (unigrams[token] + 1) / denominator
            num_tokens = num_tokens + 1
            num_known = num_known + (token in unigrams)
            unigram_score = unigram_score + math.log10(prob)
            for context in (context for context in contexts if context in self.states):
                counts = self.counts[context]
                prob = self.smoothed(context, counts[token], counts.total(), prob)
            score += math.log10(prob)
        return num_tokens, num_known, unigram_score, score


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate synthetic text where some words depend on the previous word or the two before it."""
    words = [0, 0, 0]
    for _ in range(length):
        successor = words[-1] + 1 if words[-1] % 2 else (words[-2] + words[-3]) % 7
        words.append(successor if rng.random() < 0.6 else int(rng.paretovariate(0.5)))
    return " ".join(f"w{word}" for word in words[3:])


@pytest.mark.parametrize(
    ("max_depth", "share"), [(3, 0.002), (1, 1e-5), (0, 1e-5), (3, 0.05), (3, 1.0)]
)
def test_scores_match_reference(table, monkeypatch, max_depth, share):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1000)
    rng = random.Random(2)
    train_texts = EDGE_CASE_TEXTS + [
        generate_markov_text(rng, rng.randrange(80)) for _ in range(300)
    ]
    texts = (
        train_texts[:40]
        + [generate_markov_text(rng, 50) for _ in range(20)]
        + [generate_markov_text(rng, 5000), "never seen"]
    )
    reference = ReferenceSuffixTree(train_texts, max_depth, min_count=8)
    model = train_suffix_tree(
        table(enumerate(train_texts)), max_depth=max_depth, trunk_share=share
    )
    assert model.train_tokens == reference.counts[()].total()
    assert model.state_count == len(reference.states)
    assert {len(state) for state in reference.states} == set(range(1, max_depth + 1))

    scores = sorted(collect_rows(score_texts(table(enumerate(texts)), model)))
    for (_, *actual), text in zip(scores, texts, strict=True):
        expected = reference.score(text)
        assert actual[:3] == pytest.approx(expected[:3], rel=1e-12)
        assert actual[3] == pytest.approx(expected[3], rel=1e-6)


def test_scores_match_reference_with_multiple_shards_per_partition(
    spark, table, monkeypatch
):
    rng = random.Random(6)
    cores = spark.sparkContext.defaultParallelism
    texts = [generate_markov_text(rng, 49) for _ in range(16 * cores)]
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    reference = ReferenceSuffixTree(texts, max_depth=3, min_count=8)
    model = train_suffix_tree(table(enumerate(texts)), trunk_share=0.05)
    assert model.shards == 8 * cores
    assert model.counts.rdd.getNumPartitions() < model.shards
    assert model.state_count == len(reference.states)
    scores = score_texts(table(enumerate(texts)), model).orderBy("doc_id").collect()
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(text)[3] for text in texts]
    )


def test_shard_lookups_do_not_rebuild_hash_index(table, monkeypatch):
    rng = random.Random(7)
    texts = [generate_markov_text(rng, 50) for _ in range(100)]
    model = train_suffix_tree(table(enumerate(texts)), trunk_share=0.05)
    counts = {row.shard: [row.records] for row in model.counts.collect()}
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    events, phrases, _ = language_model._build_lookup_requests(
        batch, 0, model.tree, model.shards
    )
    monkeypatch.setattr(
        HashIndex, "__init__", Mock(side_effect=AssertionError("grouped again"))
    )
    for request in events.to_pylist() + phrases.to_pylist():
        shard = request["shard"]
        records = request["records"]
        scorer = language_model._build_shard_scorer(
            shard, counts.get(shard, []), model.tree, model.shards
        )
        assert len(scorer([records])) == record_count(records)


def test_retains_states_from_small_source_in_large_corpus(table):
    # Among two million tokens, one synthetic text just meets the minimum count and one misses it.
    texts = ["uno dos tres", "eins zwei drei"]
    small_df = table(enumerate([texts[0]] * 8 + [texts[1]] * 7))
    large_df = table(enumerate(["a " * 20_000] * 100))
    model = train_suffix_tree(small_df.union(large_df))
    scores_df = score_texts(table(enumerate(texts)), model).orderBy("doc_id")
    at_threshold, below_threshold = scores_df.collect()
    assert at_threshold.score > -2 > at_threshold.unigram_score
    assert below_threshold.score < -10


def test_training_and_scoring_clean_up_shuffle_files(table):
    def list_shuffle_files() -> set[Path]:
        local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))

    rng = random.Random(4)
    docs_df = table(enumerate(generate_markov_text(rng, 80) for _ in range(100)))
    shuffled_df = docs_df.repartition(2)
    shuffled_df.collect()
    initial_files = list_shuffle_files()
    scores_df = score_texts(docs_df, train_suffix_tree(docs_df))
    assert initial_files and len(scores_df.collect()) == 100
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files


def test_unknown_contexts_rarely_trigger_branch_lookups(table):
    model = train_suffix_tree(table(enumerate(["a b c"] * 20)), trunk_share=1.0)
    tokens = tokenise(pa.array([" ".join(f"w{i}" for i in range(1000))]))
    lookups, _ = extract_phrases(
        model.tree.symbols(tokens), model.tree.states(tokens), model.tree
    )
    assert model.tree.branch_states.sum() > 0 and len(lookups) < 200


def test_independent_tokens_produce_no_states(table):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=20_000)) for _ in range(3)]
    assert not train_suffix_tree(
        table(enumerate(texts)), max_depth=2
    ).tree.retained.any()


def test_empty_model_scores_every_row(table):
    docs_df = table([(None, "a b"), (1, None), (1, None), (1, "a")]).withColumn(
        "score", lit(5)
    )
    assert_same_rows(
        score_texts(docs_df, train_suffix_tree(table([]))),
        [
            (None, 3, 0, 0.0, 0.0),
            (1, 1, 0, 0.0, 0.0),
            (1, 1, 0, 0.0, 0.0),
            (1, 2, 0, 0.0, 0.0),
        ],
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    held_out_df = suffix_tree_scores(spark, str(sample)).filter("held_out")
    unigram_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert unigram_score < score < 0


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.booleans(), st.sampled_from([0, 1, 2**64 - 1]), st.floats(-9, 0))
    )
)
def test_pack_unpack_round_trip(rows):
    records = np.array(rows, "?, <u8, <f8")
    assert unpack(pack(records, [0, len(rows) // 2]), records.dtype).tolist() == rows
