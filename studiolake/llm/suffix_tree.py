"""Context tree for a probabilistic suffix tree, with vectorised operations on token blocks.

Each node is a context: the words immediately before a token. Its parent is the same context without
the oldest word, and node 0 is the empty context. An event is a (symbol, preceding node) pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from studiolake.llm.hash_index import (
    HashIndex,
    HashTable,
    partition_hashes,
    combine_hashes,
    find_frequent_hashes,
    run_bounds,
    get_run_ids,
    run_sums,
)
from studiolake.llm.packing import Records
from studiolake.llm.words import Sequences, extend_hashes, hash_words, splitmix64

ROOT = 0
# End-of-text symbol. When used as a context, it represents the start of a text.
BOUNDARY = np.uint64(0x5851F42D4C957F2D)

EVENT_DTYPE = np.dtype([("symbol", "<u8"), ("node", "<i4")])
COUNTED_EVENT_DTYPE = np.dtype([*EVENT_DTYPE.descr, ("count", "<i8")])
_SMALL_SYMBOLS = 2**16


def tokenise(texts: pa.Array) -> Sequences:
    """Hash the words of each text and append the boundary symbol."""
    words = hash_words(texts)
    return Sequences(
        np.insert(words.values, words.offsets[1:], BOUNDARY), words.lengths + 1
    )


def find_frequent_contexts(
    tokens: Sequences, max_depth: int, min_count: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (hashes, parent hashes, counts) of the frequent contexts at each depth from 1."""
    # Every text is preceded by a boundary; index -1 wraps to the one at the end of the block.
    oldest_tokens = hashes = np.roll(tokens.values, 1)
    positions = np.arange(len(hashes))
    parents = np.zeros(len(hashes), np.uint64)
    for depth in range(1, max_depth + 1):
        contexts, counts, context_indices = find_frequent_hashes(hashes, min_count)
        context_parents = np.zeros(len(contexts) + 1, np.uint64)
        if depth > 1:
            context_parents[context_indices + 1] = parents
        yield contexts, context_parents[1:], counts
        if depth < max_depth:
            # Only extend frequent contexts, since a child is never more frequent than its parent.
            extendable = np.flatnonzero(
                (context_indices >= 0) & (oldest_tokens != BOUNDARY)
            )
            positions = positions.take(extendable)
            parents = hashes.take(extendable)
            oldest_tokens = tokens.values.take(positions - (depth + 1))
            hashes = extend_hashes(parents, oldest_tokens)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative integer keys in ascending order, along with their stable sort indices.

    If the row indices fit in the keys' unused bits, a plain sort of the packed values is several
    times faster than argsort. One- and two-byte keys use radix sort, which is faster still.
    """
    row_bits = len(keys).bit_length()
    max_key = int(keys.max(initial=0))
    if max_key < 2**16:
        order = np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
        return np.arange(max_key + 1).repeat(np.bincount(keys, minlength=1)), order
    if max_key.bit_length() + row_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.left_shift(keys, row_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> row_bits, packed & (2**row_bits - 1)


def distinct_events(
    symbols: np.ndarray, nodes: np.ndarray
) -> tuple[Records, np.ndarray]:
    """Return the distinct events, grouped by symbol, and each input event's index into them."""
    keys, decode_keys = _encode_event_keys(symbols, nodes)
    keys, order = sort_with_indices(keys)
    bounds = run_bounds(keys)
    return Records(decode_keys(keys.take(bounds[:-1])), EVENT_DTYPE), get_run_ids(
        bounds, order
    )


def count_events(
    symbols: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None
) -> Records:
    """Sum the counts per distinct event. If ``counts`` is None, each occurrence counts as one."""
    keys, decode_keys = _encode_event_keys(symbols, nodes)
    keys, order = (np.sort(keys), None) if counts is None else sort_with_indices(keys)
    bounds = run_bounds(keys)
    totals = np.diff(bounds) if counts is None else run_sums(bounds, counts.take(order))
    return Records([*decode_keys(keys.take(bounds[:-1])), totals], COUNTED_EVENT_DTYPE)


def _encode_event_keys(
    symbols: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return a compact integer key per event and a function decoding keys to symbols and nodes."""
    large_indices = np.flatnonzero(symbols >= _SMALL_SYMBOLS)
    hash_index = HashIndex(symbols.take(large_indices))
    keys = symbols.astype(np.int64)
    vocab = np.concatenate(
        [np.arange(_SMALL_SYMBOLS, dtype=np.uint64), hash_index.keys]
    )
    node_bits = int(nodes.max(initial=0)).bit_length()
    keys[large_indices] = _SMALL_SYMBOLS + hash_index.codes
    keys <<= node_bits
    keys |= nodes
    return keys, lambda packed: [
        vocab.take(packed >> node_bits),
        packed & (2**node_bits - 1),
    ]


class EventCounts:
    """Lookup table of counts for the distinct events in one shard."""

    def __init__(self, events: Records):
        self._index = HashTable(combine_hashes(events["node"], events["symbol"]))
        self._counts = np.append(0, events["count"])

    def of(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the count of each (symbol, node) pair, or 0 if unseen."""
        return self._counts.take(self._index.find(combine_hashes(nodes, symbols)) + 1)


@dataclass(frozen=True)
class ContextTree:
    """The most frequent contexts (the tree's trunk), stored as arrays indexed by node.

    Attributes:
        contexts: Context hashes. A one-word context uses the word's hash.
        depths: Context length in words.
        parents: Parent node, whose context is one word shorter.
        discount: Amount subtracted from each count and reassigned to the parent's distribution.
        max_depth: Maximum context length in words, in either the trunk or a branch.
        totals: Number of occurrences of the context. Set after counting.
        successors: Number of distinct symbols following the context. Set after counting.
        retained: Whether the node is a model state. Set after pruning.
        branch_states: Number of states in the branches rooted at the node. Set after pruning.
        branch_filter: Packed bitset in which each branch state sets one bit. Not indexed by node.
    """

    contexts: np.ndarray
    depths: np.ndarray
    parents: np.ndarray
    discount: float
    max_depth: int
    totals: np.ndarray | None = None
    successors: np.ndarray | None = None
    retained: np.ndarray | None = None
    branch_states: np.ndarray | None = None
    branch_filter: np.ndarray | None = None

    @cached_property
    def _index(self) -> HashTable:
        return HashTable(self.contexts, sparse=True)

    @cached_property
    def _has_children(self) -> np.ndarray:
        """Mask of non-root nodes with children. False for contexts that reach a text's start."""
        return (np.bincount(self.parents, minlength=len(self.depths)) > 0) & (
            self.depths > 0
        )

    @cached_property
    def paths(self) -> np.ndarray:
        """Ancestor table indexed by (depth, node), with -1 at depths beyond the node's own."""
        paths = np.full((max(self.depths.max(), 1) + 1, len(self.depths)), -1)
        nodes = ancestors = np.arange(len(self.depths))
        for _ in paths:
            paths[self.depths[ancestors], nodes] = ancestors
            ancestors = self.parents[ancestors]
        return paths

    def states(self, tokens: Sequences, symbols: Sequences | None = None) -> np.ndarray:
        """Return the (retained) node matching the longest suffix of each token's history.

        Pass precomputed :meth:`symbols` to skip the lookup of one-word contexts.
        """
        states = self._if_retained(
            self._own_nodes((symbols or self.symbols(tokens)).values)
        )
        nodes = states = np.roll(states, 1)
        positions = np.arange(len(states))
        for depth in range(2, self.depths.max() + 1):
            extendable = np.flatnonzero(self._has_children.take(nodes))
            positions = positions.take(extendable)
            parents = self.contexts.take(nodes.take(extendable))
            nodes = self._index.find(
                extend_hashes(parents, tokens.values.take(positions - depth))
            )
            matched = np.flatnonzero(self._if_retained(np.maximum(nodes, ROOT)) > ROOT)
            positions = positions.take(matched)
            nodes = nodes.take(matched)
            states[positions] = nodes
        return states

    def symbols(self, tokens: Sequences) -> Sequences:
        """Replace word hashes with node ids where available, since ids pack more compactly."""
        nodes = self._index.find(tokens.values)
        values = nodes.view(np.uint64)
        rare_indices = np.flatnonzero(nodes <= ROOT)
        values[rare_indices] = tokens.values.take(rare_indices)
        return Sequences(values, tokens.lengths)

    def shards(self, events: Records, num_shards: int) -> np.ndarray:
        """Assign each event to a shard, co-located with the same symbol's shorter contexts.

        A rare symbol maps to one shard. A frequent symbol, which is itself a context, is salted
        with the preceding word; its count after the empty context is the total of its own node.
        """
        salt = self.paths[1].take(events["node"]) * (
            events["symbol"] < len(self.depths)
        )
        return partition_hashes(
            splitmix64(events["symbol"] + salt.view(np.uint64)), num_shards
        )

    def with_shorter_contexts(self, events: Records) -> Records:
        """Roll up event counts over each event's node and all its ancestors."""
        levels = [events]
        while len(events := events.take(np.flatnonzero(events["node"] != ROOT))):
            events["node"] = self.parents.take(events["node"])
            levels.append(events)
        events = Records.joined(levels)
        return count_events(events["symbol"], events["node"], events["count"])

    def tallies(self, events: Records) -> list[np.ndarray]:
        """Compute one shard's partial totals and distinct successor counts per node.

        Frequent symbols follow the root in many shards, so :meth:`counted` adds them instead.
        """
        nodes, size = events["node"], len(self.depths)
        is_shard_local = (nodes != ROOT) | (self._own_nodes(events["symbol"]) <= ROOT)
        return [
            np.bincount(nodes, events["count"], size),
            np.bincount(nodes, is_shard_local, size),
        ]

    def counted(self, totals: np.ndarray, successors: np.ndarray) -> "ContextTree":
        """Return a copy of the tree with the given :meth:`tallies`, summed over all shards."""
        successors = successors.astype(np.int64)
        successors[ROOT] += np.count_nonzero(self.depths == 1)
        return replace(self, totals=totals.astype(np.int64), successors=successors)

    def count(
        self, shard: EventCounts, symbols: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the count of each (symbol, node) pair across all training texts."""
        symbol_nodes = self._own_nodes(symbols)
        counts = self.totals.take(symbol_nodes)
        in_shard = np.flatnonzero((nodes != ROOT) | (symbol_nodes == ROOT))
        counts[in_shard] = shard.of(symbols.take(in_shard), nodes.take(in_shard))
        return counts

    def divergences(self, events: Records) -> np.ndarray:
        """Compute one shard's contribution to each node's KL divergence from its parent, in nats.

        Uses leave-one-out estimates. Otherwise every context would appear to differ from its
        parent simply because it has observed only a small part of the vocabulary.
        """
        shard = EventCounts(events)
        is_eligible = (events["node"] != ROOT) & (self.totals[events["node"]] > 1)
        events = events.take(np.flatnonzero(is_eligible))
        nodes, counts = events["node"], events["count"]
        parents = self.parents[nodes]
        totals = self.totals[nodes]
        parent_probs = (
            self.count(shard, events["symbol"], parents) / self.totals[parents]
        )
        probs = self._smoothed(counts - 1, totals - 1, nodes, parent_probs)
        return np.bincount(
            nodes, counts / totals * np.log(probs / parent_probs), len(self.depths)
        )

    def probabilities(
        self, shard: EventCounts, events: Records
    ) -> tuple[np.ndarray, ...]:
        """Return each event's smoothed probability and its symbol's count in all training texts."""
        symbols = events["symbol"]
        symbol_counts = self.count(shard, symbols, np.full(len(events), ROOT))
        probs = self.unigram_probabilities(symbol_counts)
        for ancestors in self.paths[1:].take(events["node"], axis=1):
            indices = np.flatnonzero(ancestors > ROOT)
            nodes = ancestors[indices]
            counts = shard.of(symbols[indices], nodes)
            probs[indices] = self._smoothed(
                counts, self.totals[nodes], nodes, probs[indices]
            )
        return probs, symbol_counts

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed root probabilities, reserving one out-of-vocabulary symbol."""
        return (counts + 1) / (self.totals[ROOT] + self.successors[ROOT] + 1)

    def _smoothed(self, counts, totals, nodes, parent_probs) -> np.ndarray:
        backoff_mass = self.discount * self.successors[nodes]
        return (
            np.maximum(counts - self.discount, 0) + backoff_mass * parent_probs
        ) / totals

    def _if_retained(self, nodes: np.ndarray) -> np.ndarray:
        return nodes if self.retained is None else nodes * self.retained.take(nodes)

    def _own_nodes(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols * (symbols < len(self.depths))).view(np.int64)
