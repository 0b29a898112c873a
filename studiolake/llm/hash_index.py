"""Vectorized sort-based grouping and lookup of 64-bit hashes."""

from functools import cached_property

import numpy as np

from studiolake.llm.words import extend_hashes, splitmix64

# Chunk size that keeps the hashes and their intermediate arrays in the per-core CPU cache.
_CACHED_HASHES = 2**14
# Sentinel row index for a slot in which multiple hashes collide.
_COLLISION = -1


def combine_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Mix one symbol into each hash, giving well-distributed results even for small inputs."""
    combined = np.empty(len(hashes), np.uint64)
    for start in range(0, len(hashes), _CACHED_HASHES):
        chunk = slice(start, start + _CACHED_HASHES)
        combined[chunk] = splitmix64(
            extend_hashes(hashes[chunk].astype(np.uint64) + 1, symbols[chunk])
        )
    return combined


def partition_hashes(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign hashes to partitions by their low bits; per-partition indexes use the high bits."""
    return (
        (hashes & np.uint64(2**32 - 1)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def get_run_ids(bounds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each original row's run ID, given the run ``bounds`` after sorting by ``order``."""
    increments = np.zeros_like(order)
    run_ids = np.empty_like(order)
    increments[bounds[1:-1]] = 1
    run_ids[order] = np.cumsum(increments, out=increments)
    return run_ids


def run_sums(bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integer counts within each run."""
    prefix_sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(bounds))


class HashTable:
    """Maps distinct, well-distributed hashes to their row indices without sorting.

    A hash's high bits select its slot. Colliding hashes are rehashed into a smaller overflow
    table. A ``sparse`` table has a lower load factor and suits small, frequently queried key sets.
    """

    def __init__(self, hashes: np.ndarray, sparse: bool = False):
        self._keys, self._tables = hashes, []
        rows = np.arange(len(hashes), dtype=np.int32)
        extra_bits = 4 if sparse else 2
        while len(rows):
            # Empty slots point to row 0, whose key never matches a hash that maps to such a slot.
            table = np.zeros(2 ** (len(rows).bit_length() + extra_bits), np.int32)
            slots = _slot_indices(hashes, table)
            table[slots] = rows
            displaced = np.flatnonzero(table.take(slots) != rows)
            shared_slots = slots.take(displaced)
            keys = self._keys.take(rows.take(displaced))
            # Rehashing cannot separate duplicate keys, so keep one row for all of them.
            table[
                shared_slots.compress(self._keys.take(table.take(shared_slots)) != keys)
            ] = _COLLISION
            collisions = np.flatnonzero(table.take(slots) == _COLLISION)
            rows = rows.take(collisions)
            hashes = splitmix64(hashes.take(collisions))
            self._tables.append(table)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hash, or -1 if it is not in the table."""
        if not self._tables:
            return np.full(len(hashes), -1)
        rows = self._candidates(hashes, 0).astype(np.intp)
        rows |= -(self._keys.take(rows) != hashes).view(np.int8)
        return rows

    def _candidates(self, hashes: np.ndarray, level: int) -> np.ndarray:
        rows = self._tables[level].take(_slot_indices(hashes, self._tables[level]))
        if len(collisions := np.flatnonzero(rows == _COLLISION)):
            rows[collisions] = self._candidates(
                splitmix64(hashes.take(collisions)), level + 1
            )
        return rows


def _slot_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def find_frequent_hashes(
    hashes: np.ndarray, min_count: float
) -> tuple[np.ndarray, ...]:
    """Find the hashes that occur at least ``min_count`` times.

    Returns those hashes, their counts, and each input's index into them (-1 if infrequent).
    """
    sorted_hashes = np.sort(hashes)
    bounds = run_bounds(sorted_hashes)
    counts = np.diff(bounds)
    runs = np.flatnonzero(counts >= min_count)
    frequent = sorted_hashes.take(bounds.take(runs))
    return frequent, counts.take(runs), HashTable(frequent, sparse=True).find(hashes)


class HashIndex:
    """Dictionary-encodes well-distributed hashes as zero-based codes in ascending hash order."""

    def __init__(self, hashes: np.ndarray):
        # Pack the row index into the low bits, since a plain sort is faster than argsort.
        row_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        sort_keys = hashes & ~row_mask
        sort_keys |= np.arange(len(hashes), dtype=np.uint64)
        sort_keys.sort()
        sort_keys &= row_mask
        self._order = sort_keys.view(np.int64)
        sorted_hashes = hashes.take(self._order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            exact_order = np.argsort(sorted_hashes, kind="stable")
            self._order = self._order[exact_order]
            sorted_hashes = sorted_hashes[exact_order]
        self._bounds = run_bounds(sorted_hashes)
        self.keys = sorted_hashes.take(self._bounds[:-1])

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def codes(self) -> np.ndarray:
        """The code of each input hash."""
        return get_run_ids(self._bounds, self._order)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each code's first occurrence."""
        return self._order.take(self._bounds[:-1])

    def totals(self, counts: np.ndarray | None = None) -> np.ndarray:
        """Sum ``counts`` by code, or count the rows per code if ``counts`` is omitted."""
        if counts is None:
            return np.diff(self._bounds)
        return run_sums(self._bounds, counts.take(self._order))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the code of each hash, or -1 if it is not in the index."""
        return self._table.find(hashes)

    @cached_property
    def _table(self) -> HashTable:
        return HashTable(self.keys)
