"""Test greedy string tiling and decontamination against brute-force reference implementations."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from studiolake.llm import decontamination
from studiolake.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_contamination,
)
from studiolake.llm.tiling import greedy_tiles
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    replace_random_words,
    generate_text,
)


def reference_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []
    while True:
        longest = (0, 0, 0)
        for p, token in enumerate(pattern):
            for t in (t for t, text_token in enumerate(text) if text_token == token):
                length = 1
                while pattern[p + length] == text[t + length]:
                    length += 1
                longest = max(longest, (p, t, length), key=lambda tile: tile[2])
        p, t, length = longest
        if length < min_length:
            return tiles
        tiles.append(longest)
        pattern[p : p + length], text[t : t + length] = ["in a tile"] * length, [
            None
        ] * length


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(-1, 1), max_size=40)] * 2, st.integers(1, 4))
def test_karp_rabin_tiling_matches_reference(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def shuffle_chunks(rng: random.Random, text: str, chunk_size: int) -> str:
    words = text.split()
    chunks = [
        " ".join(words[i : i + chunk_size]) for i in range(0, len(words), chunk_size)
    ]
    return " FILLER, ".join(rng.sample(chunks, len(chunks))).title()


@pytest.mark.parametrize("bitmap_bits", [64, 2**20])
def test_find_contamination_matches_all_pairs_tiling(table, monkeypatch, bitmap_bits):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    monkeypatch.setattr(decontamination, "COMMON_SEED_ITEMS", 3)
    rng = random.Random(15)
    template = "which of the following statements is the right one"
    items = [generate_text(rng, rng.randint(10, 40)) for _ in range(8)]
    items += [
        f"{template} {generate_text(rng, size)}" for size in (3, 9, 10, 14, 14, 30)
    ]
    items += ["la " * 12, "too short", "", None]
    texts = [None, "", template, "la " * 5, "la " * 200, "too short"]
    for item in items[:14]:
        prefix = " ".join(
            item.split()[: (len(item.split()) + 1) // 2 + rng.randint(-1, 2)]
        )
        variants = [
            item,
            prefix,
            replace_random_words(rng, item, 3),
            *(shuffle_chunks(rng, item, n) for n in (5, 3)),
        ]
        texts += [
            f"{generate_text(rng, 10)} {variant}. {generate_text(rng, 10)}"
            for variant in variants
        ]

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            pattern, tokens = (
                re.findall(r"\w+", (value or "").lower()) for value in (item, text)
            )
            tiles = reference_tiles(pattern, tokens, 4)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(pattern)) >= 0.5
            ):
                expected.append((doc_id, item_id, coverage, tiles))
    benchmark_df = table(enumerate(items), SCHEMAS["benchmark"])
    actual = (
        find_contamination(table(enumerate(texts)), benchmark_df)
        .drop("text_hash")
        .collect()
    )
    assert sum(len(row[3]) > 2 for row in expected) > 10
    assert sorted(actual) == expected


def test_drop_contaminated_handles_null_keys_duplicates_and_column_collisions(table):
    rng = random.Random(16)
    item = generate_text(rng, 20, "cc")
    long_text = generate_text(rng, 100_000)
    clean_rows = [
        (1, long_text),
        (None, "other"),
        *[(2, text) for text in EDGE_CASE_TEXTS * 2],
    ]
    contaminated_rows = [
        (1, f"{long_text} {item}"),
        (None, item),
        (None, item),
        (3, "天地玄黄，宇宙洪荒。"),
    ]
    contaminated_rows.append((4, item.upper().replace(" ", "—")))
    items = [(None, item), (None, item), (None, "天地玄黄宇宙洪荒"), (7, None)]
    docs_df = table(clean_rows + contaminated_rows).withColumn("text_hash", lit("own"))
    clean_df = drop_contaminated(
        docs_df, table(items, SCHEMAS["benchmark"]), TilingConfig(4, 0.9)
    )
    assert_same_rows(clean_df, [(*row, "own") for row in clean_rows])
