"""Sharded suffix tree branches: the contexts that are too rare to be in the broadcast trunk.

A branch is keyed by a trunk node and one preceding word, and is stored in a single shard. Texts are
sent to it as phrases: a trunk node, the preceding words (most recent first), and the next symbol.
Level 0 holds the contexts that extend a trunk node by one word, level 1 by two, and so on.

Each shard aggregates its phrases once into context IDs and event counts. Pruning and scoring
reuse these without sorting again.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np

from studiolake.llm.hash_index import (
    HashIndex,
    HashTable,
    partition_hashes,
    combine_hashes,
    find_frequent_hashes,
)
from studiolake.llm.packing import Records, pack, unpack
from studiolake.llm.suffix_tree import (
    COUNTED_EVENT_DTYPE,
    EVENT_DTYPE,
    ContextTree,
    EventCounts,
    count_events,
)
from studiolake.llm.words import Sequences, extend_hashes

_NO_WORD = 0
# Sentinel parent ID for level 0 contexts, whose parent is a trunk node outside the shard.
_IN_TRUNK = -1
_CONTEXT_DTYPE = np.dtype([("hash", "<u8"), ("node", "<i4"), ("parent", "<i4")])
_SIZE_BYTES = 4

# P(symbol | context) = own + weight * P(symbol | trunk node)
REFINEMENT_DTYPE = np.dtype([("own", "<f4"), ("weight", "<f4")])


def phrase_dtype(max_depth: int) -> np.dtype:
    """Return the structured dtype of a phrase record."""
    word_fields = [(f"word{level}", "<u8") for level in range(max_depth)]
    return np.dtype([("node", "<i4"), *word_fields, ("symbol", "<u8")])


def extract_phrases(
    tokens: Sequences,
    nodes: np.ndarray,
    tree: ContextTree,
    shard_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, Records]:
    """Return the indices and phrases of tokens whose context may extend into a branch.

    ``shard_mask`` is a boolean mask selecting the branch shards to extract phrases for.
    """

    def passes_filter(hashes: np.ndarray) -> np.ndarray:
        slots, bits = get_filter_positions(hashes, len(tree.branch_filter))
        return tree.branch_filter.take(slots) & bits != 0

    depths = tree.depths.take(nodes)
    remaining = np.minimum(tokens.positions + 1, tree.max_depth) - depths
    prev_idx = np.arange(-1, len(nodes) - 1) - depths
    word = tokens.values.take(prev_idx, mode="wrap")
    hashes, mask = combine_hashes(nodes, word), remaining > 0
    if tree.branch_filter is not None:
        mask &= (tree.branch_states > 0).take(nodes) & passes_filter(hashes)
    if shard_mask is not None:
        mask &= shard_mask.take(partition_hashes(hashes, len(shard_mask)))
    indices = np.flatnonzero(mask)
    remaining, prev_idx, word, hashes = (
        arr.take(indices) for arr in (remaining, prev_idx, word, hashes)
    )

    rows, words = np.arange(len(indices)), np.full(
        (tree.max_depth, len(indices)), _NO_WORD, np.uint64
    )
    words[:1] = word
    for level in range(1, tree.max_depth):
        extendable = np.flatnonzero(remaining.take(rows) > level)
        rows = rows.take(extendable)
        word = tokens.values.take(prev_idx.take(rows) - level)
        if tree.branch_filter is not None:
            hashes = combine_hashes(hashes.take(extendable), word)
            passed = np.flatnonzero(passes_filter(hashes))
            rows, word, hashes = (arr.take(passed) for arr in (rows, word, hashes))
        words[level][rows] = word
    return indices, Records(
        [nodes.take(indices), *words, tokens.values.take(indices)],
        phrase_dtype(len(words)),
    )


def get_filter_positions(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context hash's word index and bit mask in a filter of ``size`` 64-bit words."""
    slots = (hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
    return slots.view(np.int64), np.uint64(1) << (hashes & np.uint64(63))


def build_phrase_index(phrases: Records) -> HashIndex:
    """Build an index that assigns the same code to identical phrases."""
    hashes = _branch_hashes(phrases)
    for field in _word_fields(phrases)[1:]:
        hashes = extend_hashes(hashes, phrases[field])
    return HashIndex(combine_hashes(hashes, phrases["symbol"]))


def assign_branch_shards(phrases: Records, num_shards: int) -> np.ndarray:
    """Return the shard ID of each phrase's branch."""
    return partition_hashes(_branch_hashes(phrases), num_shards)


def unpack_contexts(packed: bytes) -> Records:
    """Deserialize only the contexts (hash, trunk node, parent) from :meth:`Branches.packed`."""
    return unpack([_split_packed(packed)[0]], _CONTEXT_DTYPE)


class Branches:
    """The branches of one shard, using the same formulas as :class:`ContextTree`.

    Contexts are sorted by level, then by trunk node. An event's ``node`` is the ID (row index) of
    its context. Events are grouped by symbol, then sorted by context ID.
    """

    def __init__(self, contexts: Records, events: Records, discount: float):
        self._contexts = contexts
        self._events = events
        self._discount = discount

    @classmethod
    def counted(cls, phrases: Records, min_count: int, discount: float) -> "Branches":
        """Build a shard by counting events for contexts seen in at least ``min_count`` phrases."""
        contexts = []
        events = []
        deepest_ids = np.full(len(phrases), _IN_TRUNK, np.int32)

        def assign_context_ids(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            frequent, _, codes = find_frequent_hashes(hashes, min_count)
            example_rows, context_ids = np.full((2, len(frequent) + 1), -1)
            example_rows[codes + 1] = rows
            nodes = phrases["node"].take(example_rows[1:])
            parents = deepest_ids.take(example_rows[1:])
            order = np.argsort(nodes, kind="stable")
            context_ids[order + 1] = sum(map(len, contexts)) + np.arange(len(order))
            contexts.append(
                Records([frequent, nodes, parents], _CONTEXT_DTYPE).take(order)
            )
            return context_ids.take(codes + 1)

        for rows, context_ids in _iter_context_ids(phrases, assign_context_ids):
            deepest_ids[rows] = context_ids
            events.append(
                Records([phrases["symbol"].take(rows), context_ids], EVENT_DTYPE)
            )
        all_events = Records.joined(events)
        counts = count_events(all_events["symbol"], all_events["node"], None)
        return cls(Records.joined(contexts), counts, discount)

    @classmethod
    def unpacked(cls, packed: list[bytes], discount: float) -> "Branches":
        """Deserialize a shard's single :meth:`packed` value; an empty list gives an empty shard."""
        sections = [_split_packed(value) for value in packed]
        contexts = unpack([contexts for contexts, _ in sections], _CONTEXT_DTYPE)
        return cls(
            contexts,
            unpack([events for _, events in sections], COUNTED_EVENT_DTYPE),
            discount,
        )

    def packed(self) -> bytes:
        """Serialize the shard as length-prefixed contexts followed by events."""
        (contexts,), (events,) = pack(self._contexts, [0]), pack(self._events, [0])
        return b"".join([len(contexts).to_bytes(_SIZE_BYTES), contexts, events])

    def trunk_events(self) -> tuple[Records, np.ndarray]:
        """Return the distinct trunk events for level 0 and each level 0 event's index into them."""
        rows = np.flatnonzero(self._parents == _IN_TRUNK)
        symbols = self._events["symbol"].take(rows)
        nodes = self._contexts["node"].take(self._numbers.take(rows))
        is_new = np.ones(len(rows), bool)
        is_new[1:] = (symbols[1:] != symbols[:-1]) | (nodes[1:] != nodes[:-1])
        return (
            Records([symbols, nodes], EVENT_DTYPE).take(np.flatnonzero(is_new)),
            np.cumsum(is_new) - 1,
        )

    def divergent(self, trunk_probs: np.ndarray, min_divergence: float) -> "Branches":
        """Prune to the contexts that diverge enough from their parents, plus their suffixes.

        ``trunk_probs`` holds, for each level 0 event, the relative frequency of its symbol given
        its trunk node.
        """
        counts = self._events["count"]
        totals = self._totals.take(self._numbers)
        child_rows = np.flatnonzero(self._parents != _IN_TRUNK)
        parent_probs = np.empty(len(counts))
        parents = self._parents.take(child_rows)
        symbols = self._events["symbol"].take(child_rows)
        is_parent = np.bincount(parents, minlength=len(self._contexts)) > 0
        parent_probs[self._parents == _IN_TRUNK] = trunk_probs
        parent_counts = EventCounts(self._events_after(is_parent)).of(symbols, parents)
        parent_probs[child_rows] = parent_counts / self._totals.take(parents)

        discounted = np.maximum(counts - 1 - self._discount, 0)
        probs = (
            discounted + self._spare.take(self._numbers) * parent_probs
        ) / np.maximum(totals - 1, 1)
        terms = counts / totals * np.log(probs / parent_probs)
        divergences = np.bincount(self._numbers, terms) * (self._totals > 1)
        return self._cut_to(divergences >= min_divergence)

    def refinements(self, phrases: Records) -> Records:
        """Compute the interpolation terms this shard applies to each phrase's trunk probability."""
        probs = np.zeros(len(phrases))
        backoff_weights = np.ones(len(phrases))
        for rows, context_ids in _iter_context_ids(
            phrases, lambda _, hashes: self._index.find(hashes)
        ):
            counts = self._counts.of(phrases["symbol"].take(rows), context_ids)
            totals = self._totals.take(context_ids)
            backoff_mass = self._spare.take(context_ids)
            probs[rows] = (
                np.maximum(counts - self._discount, 0) + backoff_mass * probs[rows]
            ) / totals
            backoff_weights[rows] *= backoff_mass / totals
        return Records([probs, backoff_weights], REFINEMENT_DTYPE)

    @cached_property
    def _index(self) -> HashTable:
        return HashTable(self._contexts["hash"], sparse=True)

    @cached_property
    def _counts(self) -> EventCounts:
        return EventCounts(self._events)

    @cached_property
    def _numbers(self) -> np.ndarray:
        """The context ID of each event."""
        return self._events["node"].astype(np.intp)

    @cached_property
    def _parents(self) -> np.ndarray:
        """The parent ID of each event's context."""
        return self._contexts["parent"].take(self._numbers)

    @cached_property
    def _totals(self) -> np.ndarray:
        return np.bincount(self._numbers, self._events["count"])

    @cached_property
    def _spare(self) -> np.ndarray:
        """The backoff mass of each context: the total discount subtracted from its counts."""
        return self._discount * np.bincount(self._numbers)

    def _events_after(self, context_mask: np.ndarray) -> Records:
        return self._events.take(np.flatnonzero(context_mask.take(self._numbers)))

    def _cut_to(self, keep_mask: np.ndarray) -> "Branches":
        """Prune to the selected contexts and their suffixes, preserving all their counts."""
        suffixes = self._contexts["parent"][keep_mask]
        while len(suffixes := suffixes[suffixes != _IN_TRUNK]):
            keep_mask[suffixes] = True
            suffixes = self._contexts["parent"].take(suffixes)
        contexts = self._contexts.take(np.flatnonzero(keep_mask))
        events = self._events_after(keep_mask)
        new_ids = np.append(np.cumsum(keep_mask) - 1, _IN_TRUNK)
        contexts["parent"], events["node"] = (
            new_ids[contexts["parent"]],
            new_ids[events["node"]],
        )
        return Branches(contexts, events, self._discount)


def _split_packed(packed: bytes) -> tuple[memoryview, memoryview]:
    size = int.from_bytes(packed[:_SIZE_BYTES])
    payload = memoryview(packed)[_SIZE_BYTES:]
    return payload[:size], payload[size:]


def _word_fields(phrases: Records) -> tuple[str, ...]:
    return phrases.dtype.names[1:-1]


def _branch_hashes(phrases: Records) -> np.ndarray:
    """Return the hash of each phrase's branch key."""
    return combine_hashes(phrases["node"], phrases["word0"])


def _iter_context_ids(
    phrases: Records, resolve_ids: Callable
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and context IDs of the phrases that reach each level.

    IDs come from ``resolve_ids(rows, hashes)``. A phrase is dropped as soon as its ID is -1.
    """
    rows = np.arange(len(phrases))
    hashes = _branch_hashes(phrases)
    for level, field in enumerate(_word_fields(phrases)):
        if level > 0:
            words = phrases[field].take(rows)
            extendable = np.flatnonzero(words != _NO_WORD)
            rows = rows.take(extendable)
            hashes = combine_hashes(hashes.take(extendable), words.take(extendable))
        context_ids = resolve_ids(rows, hashes)
        matched = np.flatnonzero(context_ids >= 0)
        rows = rows.take(matched)
        hashes = hashes.take(matched)
        yield rows, context_ids.take(matched)
