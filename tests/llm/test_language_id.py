"""Test language identification: held-out accuracy, codeword distances and rejected inputs."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from studiolake.llm.language_id import (
    design_codewords,
    drop_unidentified,
    identify_languages,
    train_language_code,
)
from studiolake.llm.queries import language_predictions
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, generate_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(4)
    rows = [
        (generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    invalid_rows = [(None, "xx"), ("123", "xx"), (generate_text(rng, 60), None)]
    return train_language_code(table(rows + invalid_rows, LABELLED_SCHEMA))


def test_held_out_accuracy_exceeds_threshold(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    held_out_df = (
        language_predictions(spark, str(sample))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_random_codewords_distinguish_many_languages(table):
    rng = random.Random(5)
    alphabets = {
        f"l{i}": rng.sample("abcdefghijklmnopqrstuvwxyz", 9) for i in range(12)
    }

    def generate_examples(count: int):
        rows = [
            ("".join(rng.choices([*a, " "], k=300)), lang)
            for lang, a in alphabets.items()
        ]
        return rows + generate_examples(count - 1) if count else []

    classifier = train_language_code(table(generate_examples(10), LABELLED_SCHEMA))
    predictions_df = identify_languages(
        table(generate_examples(5), LABELLED_SCHEMA), classifier
    )
    assert predictions_df.filter("lang <> lang_pred OR ambiguous").count() == 0


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count):
    codewords = design_codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[np.triu_indices(count, 1)]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_corrects_single_bit_errors(model):
    for language_index, codeword in enumerate(model.codewords):
        flipped = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.losses(flipped).argmin(axis=1) == language_index).all()


def test_downweights_unreliable_bits(model):
    margins = np.array([model.codewords[0] + model.codewords[1]]) / 2
    differing_bits = np.flatnonzero(margins[0] == 0)
    margins[0, differing_bits[:2]] = model.codewords[0, differing_bits[:2]]
    margins[0, differing_bits[2:]] = model.codewords[1, differing_bits[2:]]
    reliability = np.full(model.codewords.shape, 1 / 7)
    reliability[1] = np.where(np.isin(range(7), differing_bits[:2]), 0, 1 / 5)
    assert replace(model, reliability=reliability).losses(margins).argmin() == 1


def test_mixed_language_text_is_flagged_ambiguous_and_dropped(table, model):
    rng = random.Random(6)
    aa_words = generate_text(rng, 400, "aa").split()
    bb_words = generate_text(rng, 400, "bb").split()
    mixed_df = table(
        [(i, " ".join(aa_words[i:] + bb_words[:i])) for i in range(0, 401, 5)]
    )
    predictions = identify_languages(mixed_df, model).collect()
    assert [(row.lang_pred, row.score > 0.9) for row in predictions[::80]] == [
        ("aa", True),
        ("bb", True),
    ]
    ambiguous = [row for row in predictions if row.ambiguous]
    assert ambiguous and all(
        120 < row.doc_id < 280 and row.score < 0.6 for row in ambiguous
    )
    assert {ambiguous[0].lang_pred, ambiguous[0].runner_up} == {"aa", "bb"}
    assert drop_unidentified(mixed_df, model).count() == len(predictions) - len(
        ambiguous
    )


def test_texts_without_letters_are_undetermined(table, model):
    assert model.languages == tuple(SYLLABLES)
    docs_df = table([(None, text) for text in EDGE_CASE_TEXTS]).withColumn(
        "score", lit("clash")
    )
    for row in identify_languages(docs_df, model).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)


def test_margins_are_independent_of_batching(model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(7), 100_000, "dd"),
        "the end",
    ]
    unbatched_margins = [
        model.margins(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.allclose(model.margins(pa.array(texts)), unbatched_margins)


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], ("und", 0.0, None, True)),
        ([("one", "aa")], ("aa", 1.0, None, False)),
        ([("same", "bb"), ("same", "aa")], ("aa", 0.5, "bb", True)),
    ],
)
def test_handles_degenerate_training_sets(table, labelled, expected):
    classifier = train_language_code(table(labelled, LABELLED_SCHEMA))
    assert collect_rows(identify_languages(table([(1, "text")]), classifier)) == [
        (1, "text", *expected)
    ]


def test_rejects_too_many_distinct_labels(table):
    with pytest.raises(ValueError, match="more than 2 values"):
        train_language_code(
            table([("x", lang) for lang in "abc"], LABELLED_SCHEMA), max_languages=2
        )
