"""Test that source mixing targets match exact arithmetic and the sampled output meets them."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from studiolake.llm import expressions
from studiolake.llm.mixing import choose_seeds, mix_sources, compute_repetition_rates
from studiolake.llm.queries import source_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import write_corpus

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def compute_exact_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: rank % 3 + 1 for rank, name in enumerate(sources)}, {}
    while True:
        budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: Fraction(budget * w, sum(weights.values()))
            for name, w in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_caps_targets_at_three_times_source_size_and_redistributes_excess(
    spark, tmp_path
):
    rng = random.Random(13)
    counts = {
        "hot": 9000,
        "B": 3,
        "a": 260,
        "": 400,
        "～": 900,
        "\U0001f600": 800,
        None: 300,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (key, "w " * rng.randrange(20), None, name, None)
        for key, name in enumerate(sources)
    ]
    rows.append((-1, None, None, "void", None))
    mixed_rows = source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert len(mixed_rows) == len(rows)

    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = {
        name: float(target) for name, target in compute_exact_targets(sizes).items()
    }
    for row in mixed_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (
            row.size * int(row.rate),
            row.size * min(int(row.rate) + 1, 3),
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.06)


@pytest.mark.parametrize("has_ids", [True, False])
def test_small_sources_meet_targets_within_tolerance(spark, tmp_path, has_ids):
    rng = random.Random(14)
    rows = [
        (
            n if has_ids else None,
            f"w{n} " * int(rng.lognormvariate(4, 1)),
            None,
            f"s{n % 12}",
            None,
        )
        for n in range(480)
    ]
    mixed_df = source_mix(spark, write_corpus(tmp_path, documents=rows))
    shares_df = mixed_df.groupBy("source").agg(
        (F.sum("taken") / first("target")).alias("share")
    )
    assert [row.share for row in shares_df.collect()] == pytest.approx(
        [1] * 12, abs=0.04
    )


def test_choose_seeds_minimises_sampling_error_per_source(table):
    rows = [
        (key, (None, "a", "b")[key % 3], key * key % 97 or None) for key in range(90)
    ]
    docs_df = table(rows, DOC_SIZE_SCHEMA)
    target_rates = {None: 0.5, "a": 1.25, "b": 2.0}
    rates_df = table(target_rates.items(), "source string, rate double")

    def compute_errors(mixed_df) -> dict:
        sampled_sizes = dict(collect_rows(mixed_df.groupBy("source").sum("size")))
        sizes = {
            name: sum(size or 0 for _, source, size in rows if source == name)
            for name in target_rates
        }
        return {
            name: abs(sampled_sizes[name] - target_rates[name] * sizes[name])
            for name in target_rates
        }

    seed_errors = [
        compute_errors(mix_sources(docs_df, rates_df, seed=seed)) for seed in range(4)
    ]
    seeded_rates_df = choose_seeds(
        docs_df.repartition(5), rates_df, col("size"), max_seeds=4
    )
    min_errors = {
        name: min(errors[name] for errors in seed_errors) for name in target_rates
    }
    assert (
        compute_errors(
            mix_sources(docs_df.withColumn("seed", lit("own")), seeded_rates_df)
        )
        == min_errors
    )


def test_sampling_is_independent_of_partitioning_and_join_strategy(table, monkeypatch):
    docs_df = table([(key, "a", 1) for key in range(2000)], DOC_SIZE_SCHEMA)
    rates_df = table([("a", 1.25)], "source string, rate double")
    mixed_rows = collect_rows(mix_sources(docs_df, rates_df))
    assert Counter(row[-1] for row in mixed_rows) == pytest.approx(
        {0: 2000, 1: 500}, abs=60
    )
    assert sorted(collect_rows(mix_sources(docs_df, rates_df, seed=1))) != sorted(
        mixed_rows
    )
    monkeypatch.setattr(expressions, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(mix_sources(docs_df.repartition(7), rates_df), mixed_rows)


def test_handles_nulls_duplicates_missing_weights_and_column_collisions(table):
    rows = [
        (None, None, 5),
        (None, None, 5),
        (1, "a", None),
        (2, "b", 10),
        (3, "c", 10),
    ]
    docs_df = table(rows, DOC_SIZE_SCHEMA).withColumns(
        {"rate": lit("own"), "copy": lit("old")}
    )
    weights_df = table(
        [(None, 1.0), (None, 0.5), ("a", 1.0), ("b", -1.0)],
        "source string, weight double",
    )
    rates_df = compute_repetition_rates(docs_df, weights_df, col("size"), max_rate=2)
    assert dict(collect_rows(rates_df.select("source", "rate"))) == {
        None: 2,
        "a": 0,
        "b": 0,
        "c": 0,
    }
    expected = [(None, None, 5, "own", copy_index) for copy_index in (0, 0, 1, 1)]
    assert_same_rows(mix_sources(docs_df, rates_df), expected)
