"""Near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from studiolake.llm import expressions, near_duplicates
from studiolake.llm.components import connected_components
from studiolake.llm.minhash import MinHash
from studiolake.llm.near_duplicates import (
    CROWDED_BUCKET,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    words_of,
)


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def cluster_by_brute_force(texts: dict[int, str | None], percent: int) -> list[tuple]:
    shingles = {
        key: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for key, words in zip(texts, map(words_of, texts.values()), strict=True)
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    labels = find_connected_components(texts, edges)
    return [(key, len(shingles[key]), labels[key], labels[key] == key) for key in texts]


def generate_near_duplicate_texts(rng: random.Random) -> list[str | None]:
    """Generate variants around the threshold, a chain of edits, boilerplate and edge cases."""
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    variants = [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(90)
    ]
    numbered_words = [f"n{i}" for i in range(104)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *variants,
        *[replace_random_words(rng, variant, 1) for variant in variants[:30]],
        *[f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)],
        *[generate_text(rng, 40) for _ in range(20)],
        *[" ".join(numbered_words[:length]) for length in (104, 89, 76, 61)],
        *[
            " ".join(numbered_words).replace("n", "m")[: 4 * length - 10]
            for length in (104, 88, 71)
        ],
    ]


@pytest.mark.parametrize(
    ("percent", "tile_nodes", "broadcast_bytes"), [(85, 7, 0), (80, 64, 10**6)]
)
def test_clusters_match_brute_force(
    table, monkeypatch, percent, tile_nodes, broadcast_bytes
):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", tile_nodes)
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", tile_nodes)
    monkeypatch.setattr(expressions, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(percent)
    texts = {
        rng.getrandbits(64) - 2**63: text for text in generate_near_duplicate_texts(rng)
    }
    clusters_df = cluster_near_duplicates(table(texts.items()), MinHash(percent))
    assert_same_rows(clusters_df, cluster_by_brute_force(texts, percent))


def generate_template_pages(
    rng: random.Random, body_word_counts: list[int]
) -> dict[int, str]:
    """Generate pages with a shared prefix, plus a copy of each with one extra word."""
    boilerplate = generate_text(rng, 150)
    pages = [
        f"{boilerplate} {generate_text(rng, num_words)}"
        for num_words in body_word_counts
    ]
    return dict(enumerate([*pages, *[f"{page} more" for page in pages]]))


def test_template_pages_with_near_duplicates_avoid_all_pairs_comparison(
    table, monkeypatch
):
    captured_tiles = []
    original_links = near_duplicates._links

    def spy_on_links(tiles, *args):
        captured_tiles.append(tiles)
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    texts = generate_template_pages(random.Random(15), [40] * 500)
    clusters_df = cluster_near_duplicates(table(texts.items()))
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"),
        [(key, key % 500) for key in texts],
    )
    assignments = collect_rows(captured_tiles[-1].select("leader", "node"))
    assert len(assignments) < len(texts)
    assert (
        max(Counter(leader for leader, _ in set(assignments)).values())
        <= CROWDED_BUCKET
    )


def test_template_pages_near_threshold_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 1)
    rng = random.Random(16)
    texts = generate_template_pages(rng, [rng.randint(14, 28) for _ in range(80)])
    texts |= dict(enumerate(generate_near_duplicate_texts(rng), len(texts)))
    assert_same_rows(
        cluster_near_duplicates(table(texts.items())), cluster_by_brute_force(texts, 80)
    )


def test_deduplication_handles_duplicate_ids_nulls_and_column_collisions(table):
    rng = random.Random(11)
    long_text = generate_text(rng, 60_000)
    short_text = generate_text(rng, 50)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, replace_random_words(rng, long_text, 99)),
        (3, short_text),
        (3, None),
        (4, short_text),
    ]
    rows += [(None, short_text), (None, short_text), (5, None), (6, None)]
    colliding_columns = dict.fromkeys(["kept", "row", "rows", "node"], lit("own"))
    documents_df = table(rows).withColumns(colliding_columns)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(k, "own") for k in (1, 3, None, None, 5, 6)],
    )


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(70)
    words = [f"w{i}" for i in range(1004)]
    shingles = minhash.shingle_sets(
        pa.array([" ".join(words[:size]) for size in (1004, 804, 304)])
    )
    signatures = minhash.minima(shingles)
    assert np.mean(signatures == signatures[0], axis=1) == pytest.approx(
        [1, 0.8, 0.3], abs=0.05
    )


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_lsh_bands_meet_target_false_negative_rate(percent):
    minhash = MinHash(percent)
    assert (
        1 - (percent / 100) ** minhash.band_rows
    ) ** minhash.bands <= minhash.miss_rate


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(12)
    path = rng.sample(range(-50, 50), 100)
    edges = list(zip(path, path[1:], strict=False)) + [
        (900, node) for node in range(700, 1000)
    ]
    edges += [(rng.randrange(100, 600), rng.randrange(100, 600)) for _ in range(300)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table([*edges, *edges, (None, 1)], "a long, b long")
    )
    assert sorted(collect_rows(components_df)) == sorted(
        pair for pair in expected.items() if len(set(pair)) > 1
    )


def test_chain_needing_many_iterations_converges_to_one_component(spark):
    chain_df = spark.range(20_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    assert collect_rows(
        connected_components(chain_df).groupBy("component").count()
    ) == [(0, 20_000)]
