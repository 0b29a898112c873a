"""Vectorised tokenisation and word hashing for Arrow text batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
_LONG_WORD_BYTES = 64
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that lowercase A-Z and replace word delimiters with spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([b]).isspace() else b for b in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else SPACE for b in range(256)
).lower()


class Sequences(NamedTuple):
    """A ragged array with one sequence per text, stored as flattened values and lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each sequence, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices, each at most ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound each task's memory usage."""
    for batch in batches:
        for row_slice in slices_by_size(batch[column], max_bytes):
            yield batch[row_slice]


def framed_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix`` and return the concatenated UTF-8 and offsets.

    Nulls are treated as empty strings.
    """
    framed = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), suffix, b""
    )
    offsets = np.frombuffer(framed.buffers()[1], np.int32, len(framed) + 1)
    return framed.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
) -> Sequences:
    """Compute a 64-bit hash of each word in each text. Null and empty texts have no words."""
    raw, offsets = framed_bytes(texts, b" ", b" " * 8)
    raw = raw.translate(translation_table)
    in_word = np.frombuffer(raw, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))

    def mix_chunk(
        hashes: np.ndarray, chunk_offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunk = uint64_view[chunk_offsets]
        chunk &= _LOW_BYTES.take(np.minimum(remaining_bytes, 8))
        chunk ^= hashes
        return splitmix64(chunk)

    hashes = mix_chunk(sizes.view(np.uint64) * _WINDOW_BASE, starts, sizes)
    pending = np.flatnonzero(sizes > 8)
    for hashed_bytes in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes.take(pending) - hashed_bytes
        hashes[pending] = mix_chunk(
            hashes.take(pending), starts.take(pending) + hashed_bytes, remaining_bytes
        )
        pending = pending.compress(remaining_bytes > 8)
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            raw[starts[index] : starts[index] + sizes[index]]
        )
    return Sequences(hashes, np.diff(np.searchsorted(starts, offsets)))


def extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each Karp-Rabin rolling hash by one word."""
    return hashes * _WINDOW_BASE + word_hashes


def hash_windows(words: Sequences, ngram_size: int) -> Sequences:
    """Hash the word n-grams of each text. Texts with fewer than ``ngram_size`` words have none."""
    num_windows = max(len(words.values) - ngram_size + 1, 0)
    hashes = words.values[:num_windows]
    for step in range(1, ngram_size):
        hashes = extend_hashes(hashes, words.values[step : step + num_windows])
    text_indices = words.owners
    within_one_text = (
        text_indices[:num_windows]
        == text_indices[ngram_size - 1 : ngram_size - 1 + num_windows]
    )
    return Sequences(
        hashes[within_one_text], np.maximum(words.lengths - ngram_size + 1, 0)
    )
