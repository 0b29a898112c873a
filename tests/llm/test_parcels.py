"""Grouping, packing and chunking affect scoring performance but not its results."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studiolake.llm import language_model, packing
from studiolake.llm.hash_index import HashIndex, HashTable
from studiolake.llm.packing import pack, record_count, unpack
from studiolake.llm.suffix_tree import (
    ContextTree,
    find_frequent_contexts,
    sort_with_indices,
    tokenise,
)
from tests.llm.texts import EDGE_CASE_TEXTS, words_of

# Synthetic hashes, several of which differ only in their lowest bits.
hash_lists = st.lists(
    st.sampled_from([0, 1, 2, 2**40, 2**63, 2**63 + 1, 2**64 - 2, 2**64 - 1])
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def generate_mixed_records(size: int) -> np.ndarray:
    """Generate records with highly compressible, partly compressible and incompressible fields."""
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, size, np.uint64)
    boundary_values = rng.choice([-1, 0, 2**16 - 2, 2**16 - 1, 2**16], size)
    columns = [
        hashes,
        boundary_values,
        np.arange(size) - 5,
        rng.random(size),
        boundary_values > 0,
    ]
    return np.rec.fromarrays(columns, formats="<u8, <i8, <i4, <f4, ?")


def generate_sample_texts() -> list[str | None]:
    """Return the edge cases plus synthetic texts with a long-tailed word distribution."""
    rng = random.Random(5)
    lengths = [rng.randrange(30) for _ in range(200)]
    word_lists = (
        [f"w{int(rng.paretovariate(0.7))}" for _ in range(length)] for length in lengths
    )
    return EDGE_CASE_TEXTS + [" ".join(words) for words in word_lists]


def test_array_operation_count_is_independent_of_batch_size(monkeypatch):
    records = generate_mixed_records(5000)
    planes_spy = Mock(wraps=packing._planes)
    field_spy = Mock(wraps=packing._field)
    monkeypatch.setattr(packing, "_planes", planes_spy)
    monkeypatch.setattr(packing, "_field", field_spy)

    def count_calls(batch_size: int) -> int:
        calls_before = planes_spy.call_count + field_spy.call_count
        batches = pack(records, range(0, len(records), batch_size))
        assert unpack(batches, records.dtype).tolist() == records.tolist()
        return planes_spy.call_count + field_spy.call_count - calls_before

    assert count_calls(10) == count_calls(5000)


def test_batches_can_be_unpacked_individually_or_across_blocks():
    records = generate_mixed_records(3000)
    zeros = np.zeros(500, records.dtype)
    first, empty, last = pack(records, [0, 7, 7])
    assert [record_count(batch) for batch in (first, empty, last)] == [7, 0, 2993]
    combined = unpack([last, *pack(zeros, [0]), empty, first], records.dtype)
    assert (
        combined.tolist()
        == records[7:].tolist() + zeros.tolist() + records[:7].tolist()
    )
    assert unpack([first], records.dtype).tolist() == records[:7].tolist()
    assert unpack([], records.dtype).tolist() == []


@deterministic_settings
@given(hash_lists, hash_lists)
def test_hash_index_compares_all_64_bits(hashes, lookup_keys):
    index = HashIndex(np.array(hashes, np.uint64))
    distinct = sorted(set(hashes))
    assert index.keys.tolist() == distinct
    assert index.codes.tolist() == [distinct.index(value) for value in hashes]
    assert index.rows.tolist() == [hashes.index(value) for value in distinct]
    assert index.totals().tolist() == [hashes.count(value) for value in distinct]
    sums = [
        sum(row for row, key in enumerate(hashes) if key == value) for value in distinct
    ]
    assert index.totals(np.arange(len(hashes))).tolist() == sums
    codes = [
        distinct.index(value) if value in distinct else -1 for value in lookup_keys
    ]
    assert index.find(np.array(lookup_keys, np.uint64)).tolist() == codes


@deterministic_settings
@given(hash_lists, hash_lists, st.booleans())
def test_hash_table_handles_collisions_and_duplicates(hashes, lookup_keys, sparse):
    rows = HashTable(np.array(hashes, np.uint64), sparse).find(
        np.array(lookup_keys, np.uint64)
    )
    actual = [None if row == -1 else hashes[row] for row in rows]
    assert actual == [value if value in hashes else None for value in lookup_keys]


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 255, 256, 2**16 - 1, 2**16, 2**62])))
def test_sort_is_stable_for_any_key_size(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert sorted_keys.tolist() == sorted(keys)
    assert indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


def test_pruning_retains_all_frequent_contexts():
    texts = generate_sample_texts()
    padded_sequences = [[" ", *words_of(text)] for text in texts]
    levels = find_frequent_contexts(tokenise(pa.array(texts)), max_depth=3, min_count=4)
    for depth, (_, _, counts) in zip((1, 2, 3), levels, strict=True):
        ngram_counts = Counter(
            tuple(words[end - depth : end])
            for words in padded_sequences
            for end in range(depth, len(words) + 1)
        )
        assert sorted(counts) == sorted(
            count for count in ngram_counts.values() if count >= 4
        )


def test_lookup_requests_are_independent_of_chunk_size(monkeypatch):
    texts = generate_sample_texts()
    block = pa.record_batch({"key": range(len(texts)), "text": texts})
    contexts = np.insert(tokenise(pa.array(["w1 w2"])).values, 0, 0)
    tree = ContextTree(
        contexts, np.array([0, 1, 1, 1]), np.zeros(4, int), 0.9, max_depth=3
    )
    expected = list(language_model._build_lookup_requests(block, 0, tree, 3))
    monkeypatch.setattr(language_model, "_PIECE_BYTES", 1)
    assert list(language_model._build_lookup_requests(block, 0, tree, 3)) == expected
