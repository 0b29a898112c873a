"""Text metrics match a pure-Python reference; fertility bands separate prose from corrupt text."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from studiolake.llm import fertility
from studiolake.llm.fertility import (
    DEFAULT_VOCABULARIES,
    load_vocabulary,
    measure_texts,
)
from studiolake.llm.quality import compute_fertility_bands, apply_quality_rules
from studiolake.sources.folders import checkpoint
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, generate_text, words_of


def reference_counts(text: str | None) -> list[int]:
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def reference_fertility(text: str | None, vocabulary) -> list[float]:
    words = words_of(text, lower=False)
    tokens = [token for word in words for token in vocabulary.encode(word)]
    if not tokens:
        return [0, 0, 0, 0]
    probabilities = [count / len(tokens) for count in Counter(tokens).values()]
    return [
        len(tokens),
        sum(map(len, words)) / len(tokens),
        vocabulary.is_fallback[tokens].mean(),
        -sum(p * math.log2(p) for p in probabilities),
    ]


def test_text_metrics_match_reference(table, monkeypatch):
    monkeypatch.setattr(fertility, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(fertility, "_REMEMBERED_WORDS", 300)
    rng = random.Random(8)
    fragments = [
        "a",
        "A",
        "b",
        "#|",
        "\U0001f9ff",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)
    ]
    texts += [generate_text(rng, 100, language) for language in SYLLABLES] + [
        generate_text(rng, 30_000)
    ]
    files = [Path(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_VOCABULARIES]
    vocabularies = [load_vocabulary(file.suffix, file.read_bytes()) for file in files]
    rows = collect_rows(measure_texts(table(enumerate(texts))).drop("doc_id", "script"))
    assert len(rows) == len(texts)
    for text, *metrics in rows:
        assert metrics[:5] == reference_counts(text)
        expected = np.mean(
            [reference_fertility(text, vocab) for vocab in vocabularies], axis=0
        )
        assert metrics[5:] == pytest.approx(expected)


@pytest.fixture(scope="module")
def reasons(table):
    rng = random.Random(9)
    rows = [
        ("usual", generate_text(rng, 300, lang), lang)
        for lang in ("aa", "dd")
        for _ in range(60)
    ]
    rows += [("usual", rows[0][1], "aa")] * 100
    spam = " ".join("".join(rng.choices(["ing", "the"], k=9)) for _ in range(100))
    rows += [
        ("markup", generate_text(rng, 300).replace(" ", "#;~ "), "aa"),
        ("bytes", generate_text(rng, 300).replace(" ", "\U0001f9ff "), "aa"),
        ("spam", spam, "aa"),
        ("loop", "again and again " * 30, "aa"),
        ("short", generate_text(rng, 49), "aa"),
        ("null", None, None),
        ("unlabelled", generate_text(rng, 300, "dd"), None),
        (
            "unlabelled bytes",
            generate_text(rng, 300, "dd").replace(" ", "\U0001f9ff "),
            "rare",
        ),
        ("lone script", " ".join(f"λόγος{i}" for i in range(60)), "el"),
    ]
    documents_df = table(rows, "name string, text string, lang string")
    colliding_columns = dict.fromkeys(
        ["kept", "band", "language", "script", "n_words"], lit("clash")
    )
    metrics_df = checkpoint(measure_texts(documents_df.withColumns(colliding_columns)))
    results = collect_rows(
        apply_quality_rules(metrics_df, compute_fertility_bands(metrics_df)).select(
            "name", "reason"
        )
    )
    assert len(results) == len(rows)
    return results


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        ("usual", None),
        ("markup", "short_tokens"),
        ("bytes", "byte_fallback"),
        ("spam", "low_entropy"),
        ("loop", "repetitive"),
        ("short", "too_short"),
        ("null", "too_short"),
        ("unlabelled", None),
        ("unlabelled bytes", "byte_fallback"),
        ("lone script", None),
    ],
)
def test_quality_rules_use_language_or_script_thresholds(reasons, name, reason):
    assert {actual for case_name, actual in reasons if case_name == name} == {reason}
