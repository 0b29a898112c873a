"""Shingle sets and their MinHash signatures, computed on batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from studiolake.llm.words import (
    Sequences,
    extend_hashes,
    hash_windows,
    hash_words,
    splitmix64,
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        shingle_words: Number of words per shingle.
        band_rows: Number of MinHash values per band. Higher values give fewer false positives
            per bucket.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no band. This
            determines the number of bands; more similar pairs are missed far less often.
        seed: Seed used to generate the hash functions.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to stay within ``miss_rate``."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values required of a candidate pair.

        A similar pair falls below this count with probability at most ``miss_rate / 100``.
        """
        num_hashes = self.bands * self.band_rows
        match_prob = self.min_percent / 100
        binomial_pmf = np.ones(1)
        for _ in range(num_hashes):
            binomial_pmf = np.convolve(binomial_pmf, [1 - match_prob, match_prob])
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate / 100))

    def is_similar(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold, given their overlap and sizes."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> Sequences:
        """Return the distinct shingles of each text as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
        A text with no words yields an empty set.
        """
        words = hash_words(texts)
        padding = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        shingles = hash_windows(
            Sequences(padded, words.lengths + padding), self.shingle_words
        )
        values = shingles.values
        text_ids = shingles.owners
        offsets = shingles.offsets.tolist()
        for start, end in zip(offsets, offsets[1:], strict=False):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (values[1:] != values[:-1]) | (text_ids[1:] != text_ids[:-1])
        return Sequences(
            values[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
        )

    def minima(self, sets: Sequences) -> np.ndarray:
        """Compute MinHash signatures with shape (sets, hash functions). Empty sets get zeros.

        The hash functions are x -> (a x + b) mod 2^32 with odd a. The minimum is determined by
        the high bits, on which this multiply-add family is universal.
        """
        num_hashes = self.bands * self.band_rows
        coeffs = splitmix64(
            np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        multipliers, addends = coeffs.astype(np.uint32).reshape(2, num_hashes)
        keys = (sets.values ^ (sets.values >> np.uint64(32))).astype(np.uint32)
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[non_empty]
        signatures = np.zeros((len(sets.lengths), num_hashes), np.uint32)
        hashed = np.empty_like(keys)
        for hash_idx, (multiplier, addend) in enumerate(
            zip(multipliers | 1, addends, strict=True)
        ):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            signatures[non_empty, hash_idx] = np.minimum.reduceat(hashed, starts)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into LSH bucket IDs with shape (sets, bands)."""
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = splitmix64(
                extend_hashes(buckets, signatures[:, row :: self.band_rows])
            )
        return buckets.view(np.int64)
