"""The vectorised word splitter and array helpers match a pure-Python reference."""

import operator
from itertools import accumulate

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest

from studiolake.llm import expressions
from studiolake.llm.words import hash_windows, hash_words, slices_by_size
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, words_of

text_lists = st.lists(st.none() | st.text("abAÉé \n\x00 ", max_size=90), min_size=1)
deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def assert_one_to_one(values: list, hashes: list) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@deterministic_settings
@given(text_lists)
@example(EDGE_CASE_TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    hashed = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert hashed.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(
        [word for text in texts for word in words_of(text)], hashed.values.tolist()
    )


@deterministic_settings
@given(text_lists, st.integers(1, 4))
def test_windows_do_not_cross_text_boundaries(texts, width):
    windows = [
        tuple(words[start : start + width])
        for words in map(words_of, texts)
        for start in range(len(words) - width + 1)
    ]
    hashed = hash_windows(hash_words(pa.array(texts, pa.string())), width)
    assert_one_to_one(windows, hashed.values.tolist())


@deterministic_settings
@given(text_lists, st.integers(1, 100))
def test_slices_cover_every_text_once(texts, max_bytes):
    slices = slices_by_size(pa.array(texts, pa.string()), max_bytes)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


def test_prefix_scan_computes_running_sum_and_max_for_any_length(table):
    arrays = [
        [(7 * i) % 11 for i in range(size)] for size in (0, 1, 2, 3, 4, 7, 8, 9, 1000)
    ]
    df = table([(array,) for array in arrays], "numbers array<int>")
    scans = [
        expressions.prefix_scan(col("numbers"), op) for op in (operator.add, greatest)
    ]
    expected = [
        (list(accumulate(array)), list(accumulate(array, max))) for array in arrays
    ]
    assert collect_rows(df.select(*scans)) == expected


def test_broadcasts_only_below_size_threshold(table, monkeypatch):
    df = table([(1, "x" * 100)])
    assert expressions.broadcast_if_small(df) is not df
    monkeypatch.setattr(expressions, "MAX_BROADCAST_BYTES", 100)
    assert expressions.broadcast_if_small(df) is df
