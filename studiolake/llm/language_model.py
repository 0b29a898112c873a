"""Train a word-level probabilistic suffix tree and score texts with it.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996): a context is a candidate if it meets
a minimum count, and becomes a state if its next-word distribution diverges enough from its
parent's. The most frequent contexts would be hot keys, so they are broadcast as the tree's trunk,
and their next-word counts are sharded by word. All other contexts form the branches, which are
sharded by context. Both shard types are roughly equal in size and stay distributed.

One row per token would make the shuffles many times larger than the corpus. Instead, each block of
texts sends each shard one compressed message containing its events or phrases. During scoring,
these messages are lookup requests, and the responses are regrouped by block. A size-bounded Bloom
filter skips lookups for contexts that are definitely not states; it has no false negatives.

Training and scoring run in several passes, each releasing its shuffle data before the next starts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, bit_or, col, lit, pmod, xxhash64

from studiolake.functions.shapes import union_all
from studiolake.llm.branches import (
    REFINEMENT_DTYPE,
    Branches,
    assign_branch_shards,
    get_filter_positions,
    unpack_contexts,
    build_phrase_index,
    phrase_dtype,
    extract_phrases,
)
from studiolake.llm.hash_index import run_bounds
from studiolake.llm.packing import Records, pack, record_count, unpack
from studiolake.llm.suffix_tree import (
    COUNTED_EVENT_DTYPE,
    EVENT_DTYPE,
    ROOT,
    ContextTree,
    EventCounts,
    count_events,
    distinct_events,
    find_frequent_contexts,
    sort_with_indices,
    tokenise,
)
from studiolake.llm.words import Sequences, split_batches
from studiolake.session import get_parallelism
from studiolake.sources.folders import checkpoint, get_shared_folder, shuffles_released

BLOCK_BYTES = 6 * 2**20
SHARD_TOKENS = 1_000_000
TRAINING_PASSES = 2
SCORING_PASSES = 4
FILTER_BITS_PER_STATE = 8
MAX_FILTER_WORDS = 2**21
# Small enough for the arrays built from one chunk of text to fit in the CPU cache.
_PIECE_BYTES = 2**19
# Amortise Python task startup and teardown, which are significant relative to one shard's work.
_SHARDS_PER_TASK = 4

Batches = Iterator[pa.RecordBatch]
# Returns one response record for each record in a list of request payloads.
LookupHandler = Callable[[list[bytes]], Records]

# A message with a null block holds a shard's counts. A message with keys holds a block's layout:
# for each token, whether it starts a text, its event index, and its 1-based phrase index (0 if it
# has no phrase).
_MESSAGE_SCHEMA = "shard int, block long, keys array<long>, records binary"
_LAYOUT_DTYPE = np.dtype([("begins_text", "?"), ("event", "<u4"), ("phrase", "<u4")])
_COUNT_DTYPE = np.dtype([("count", "<i8")])
_RESPONSE_DTYPE = np.dtype([("log_probability", "<f4"), ("symbol_count", "<i8")])
_SCORES_SCHEMA = (
    "key long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained suffix tree: the trunk plus one message of packed counts per shard.

    The first ``shards`` shards hold the trunk events; the next ``shards`` hold the branches.
    """

    tree: ContextTree
    counts: DataFrame
    shards: int

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.tree.totals[ROOT])

    @property
    def state_count(self) -> int:
        """The number of states, excluding the empty context."""
        return int(self.tree.retained[1:].sum() + self.tree.branch_states.sum())


def train_suffix_tree(
    documents: DataFrame,
    text: str = "text",
    max_depth: int = 3,
    trunk_share: float = 1e-5,
    min_count: int = 8,
    min_divergence: float = 0.01,
    discount: float = 0.9,
) -> SuffixTreeModel:
    """Train a suffix tree on every token of every row, including duplicate rows.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
    Null texts are treated as empty. A model trained on no rows gives every token probability 1.

    Args:
        documents: Training documents.
        text: Name of the text column.
        max_depth: Maximum context length in words.
        trunk_share: Frequency threshold for broadcasting a context, as a fraction of all tokens.
            At most 2 * max_depth / trunk_share contexts are broadcast. All occurrences of a rarer
            context go to a single shard. Does not affect which contexts become states.
        min_count: Minimum number of tokens that a context must precede.
        min_divergence: Minimum divergence from its parent, in nats, for a context to become a
            state. Suffixes of a state are also states.
        discount: Between 0 and 1; see :class:`ContextTree`.
    """
    spark = documents.sparkSession
    texts_df = documents.select(col(text).alias("text"))
    with shuffles_released(spark), get_shared_folder(spark).scratch(
        "suffix-tree"
    ) as scratch:
        tree, num_tokens = _build_trunk(texts_df, max_depth, trunk_share, discount)
        shards = math.ceil(max(get_parallelism(spark) / 2, num_tokens / SHARD_TOKENS))
        counts_df = union_all(
            scratch.keep(
                f"pass-{pass_shards[0]}",
                _count_successors(texts_df, tree, shards, min_count, pass_shards),
            )
            for pass_shards in _split_into_passes(range(2 * shards))
        )
        events_df = checkpoint(counts_df.filter(col("shard") < shards))
        tree = tree.counted(
            *_sum_by_node(
                events_df, tree, _compute_node_counts, ["total", "successors"]
            )
        )
        states_df = union_all(
            checkpoint(
                _prune_branches(
                    counts_df, events_df, tree, shards, min_divergence, pass_shards
                )
            )
            for pass_shards in _split_into_passes(range(shards, 2 * shards))
        )
        (divergence,) = _sum_by_node(
            events_df, tree, _compute_divergences, ["divergence"]
        )
        (branch_states,) = _sum_by_node(
            states_df, tree, _compute_branch_sizes, ["states"]
        ).astype(np.int64)
        retained = (tree.totals >= min_count) & (divergence >= min_divergence) | (
            branch_states > 0
        )
        retained[np.maximum(tree.paths[:, retained], ROOT)] = True
        tree = replace(tree, retained=retained, branch_states=branch_states)
        tree = replace(tree, branch_filter=_build_branch_filter(states_df, tree))
    return SuffixTreeModel(tree, events_df.union(states_df), shards)


def score_texts(
    documents: DataFrame,
    model: SuffixTreeModel,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row of scores per input row, even if its integer key is null or duplicated.

    - ``n_tokens``: the full text's word count plus the end-of-text token; 1 if null or empty.
    - ``n_known``: the number of those tokens seen in training.
    - ``unigram_score``: the text's log10 probability using only the empty context.
    - ``score``: its log10 probability when each token is predicted from its longest state.

    Other columns are ignored. Event lookups are deduplicated per block, so no word or phrase
    becomes a hot key. Scores are computed eagerly, and ``documents`` must return the same rows on
    every scan.
    """
    get_tree = _broadcast_tree(documents.sparkSession, model.tree)
    shards = model.shards

    def build_requests(batches: Batches) -> Batches:
        tree = get_tree()
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(split_batches(batches, BLOCK_BYTES)):
            yield from _build_lookup_requests(
                block, partition_id << 32 | block_index, tree, shards
            )

    def score_pass(pass_df: DataFrame) -> DataFrame:
        # Sort so that a retried task assigns rows to the same blocks.
        requests_df = pass_df.sortWithinPartitions("key", "text").mapInArrow(
            build_requests, _MESSAGE_SCHEMA
        )
        responses_df = _resolve_lookups(
            requests_df,
            model.counts,
            shards,
            lambda *args: _build_shard_scorer(*args, get_tree(), shards),
        )
        by_block = responses_df.repartition(
            get_parallelism(pass_df.sparkSession), "block"
        ).groupBy("block")
        return by_block.applyInArrow(
            lambda messages: _aggregate_scores(messages, get_tree(), shards),
            _SCORES_SCHEMA,
        )

    texts_df = documents.select(
        col(key).cast("long").alias("key"), col(text).alias("text")
    )
    pass_id = pmod(xxhash64("key", "text"), lit(SCORING_PASSES))
    with shuffles_released(documents.sparkSession):
        score_dfs = [
            checkpoint(score_pass(texts_df.filter(pass_id == n)))
            for n in range(SCORING_PASSES)
        ]
    return union_all(score_dfs).withColumnRenamed("key", key)


def _build_trunk(
    texts_df: DataFrame, max_depth: int, trunk_share: float, discount: float
) -> tuple[ContextTree, int]:
    """Return a tree covering all contexts with frequency >= ``trunk_share``, and the token count.

    Each block emits only contexts that reach half the threshold locally. A context's omitted counts
    total less than half the global threshold, so the emitted counts of any qualifying context still
    sum to at least the other half.
    """

    def count_frequent_contexts(batches: Batches) -> Batches:
        for block in split_batches(batches, BLOCK_BYTES):
            tokens = Sequences(
                *map(np.concatenate, zip(*_iter_token_chunks(block), strict=True))
            )
            block_size = len(tokens.values)
            yield pa.record_batch(
                {"depth": [0], "context": [0], "parent": [0], "n": [block_size]}
            )
            frequent_contexts = find_frequent_contexts(
                tokens, max_depth, block_size * trunk_share / 2
            )
            for depth, (hashes, parents, counts) in enumerate(frequent_contexts, 1):
                columns = {
                    "depth": np.full(len(hashes), depth),
                    "context": hashes.view(np.int64),
                    "parent": parents.view(np.int64),
                    "n": counts,
                }
                yield pa.record_batch(columns)

    partial_df = texts_df.mapInArrow(
        count_frequent_contexts, "depth long, context long, parent long, n long"
    )
    counts_df = checkpoint(
        partial_df.groupBy("depth", "context", "parent").agg(F.sum("n").alias("n"))
    )
    num_tokens = counts_df.filter(col("depth") == 0).agg(F.sum("n")).first()[0] or 0
    candidates_df = counts_df.filter(
        (col("depth") > 0) & (col("n") >= num_tokens * trunk_share / 2)
    )
    # Give single words and frequent contexts small IDs, which pack into fewer bytes.
    sort_keys = [("depth", "ascending"), ("n", "descending"), ("context", "ascending")]
    table = candidates_df.toArrow().sort_by(sort_keys)
    depths, contexts, parents = (
        np.insert(table[name].to_numpy(), ROOT, 0)
        for name in ("depth", "context", "parent")
    )
    parent_nodes = pc.index_in(parents, pa.array(contexts)).to_numpy()
    return (
        ContextTree(
            contexts.view(np.uint64), depths, parent_nodes, discount, max_depth
        ),
        num_tokens,
    )


def _split_into_passes(shards: range) -> list[range]:
    return [
        shards[offset::TRAINING_PASSES]
        for offset in range(min(TRAINING_PASSES, len(shards)))
    ]


def _get_task_count(spark: SparkSession, shards: int) -> int:
    """Return a task count that groups shards into tasks without leaving cores idle."""
    cores = spark.sparkContext.defaultParallelism
    return max(min(shards, cores), math.ceil(shards / _SHARDS_PER_TASK))


def _repartition_by_shard(
    messages_df: DataFrame, column: str, pass_shards: range
) -> DataFrame:
    """Distribute the shards of one pass round-robin across partitions."""
    num_tasks = _get_task_count(messages_df.sparkSession, len(pass_shards))
    shard_index = (col(column) - pass_shards.start) / pass_shards.step
    return messages_df.repartitionById(num_tasks, shard_index.cast("int") % num_tasks)


def _group_records_by(batches: Batches, column: str) -> dict[int, list[bytes]]:
    """Group a task's packed records by ``column``, ordered by shard within each group."""
    messages = (row for batch in batches for row in batch.to_pylist())
    records = defaultdict(list)
    for message in sorted(messages, key=lambda parcel: parcel["shard"]):
        records[message[column]].append(message["records"])
    return records


def _count_successors(
    texts_df: DataFrame,
    tree: ContextTree,
    shards: int,
    min_count: int,
    pass_shards: range,
) -> DataFrame:
    """Aggregate next-word counts over all texts for the shards of one pass."""
    get_tree = _broadcast_tree(texts_df.sparkSession, tree)

    def compute_partial_counts(batches: Batches) -> Batches:
        tree = get_tree()
        shard_mask = np.isin(np.arange(2 * shards), pass_shards)
        for block in split_batches(batches, BLOCK_BYTES):
            events, phrases = [], []
            for tokens, nodes in _iter_symbols_and_nodes(block, tree):
                chunk_events = Records([tokens.values, nodes], EVENT_DTYPE)
                events.append(
                    chunk_events.take(
                        np.flatnonzero(
                            shard_mask.take(tree.shards(chunk_events, shards))
                        )
                    )
                )
                phrases.append(
                    extract_phrases(tokens, nodes, tree, shard_mask[shards:])[1]
                )
            if len(events := Records.joined(events)):
                events = count_events(events["symbol"], events["node"], None)
                yield _build_event_messages(events, None, tree, shards)[0]
            # Skip map-side aggregation: a branch is below the trunk's frequency threshold, so it is
            # not a hot key, and too few of its phrases repeat within a block to benefit.
            if len(phrases := Records.joined(phrases)):
                yield _build_phrase_messages(phrases, None, None, tree, shards)[0]

    def merge_partial_counts(batches: Batches) -> Batches:
        tree = get_tree()
        for shard, records in _group_records_by(batches, "shard").items():
            if shard < shards:
                partial_counts = unpack(records, COUNTED_EVENT_DTYPE)
                events = count_events(
                    partial_counts["symbol"],
                    partial_counts["node"],
                    partial_counts["count"],
                )
                yield _pack_messages(
                    [shard], [None], tree.with_shorter_contexts(events)
                )
            else:
                phrases = unpack(records, phrase_dtype(tree.max_depth))
                yield _build_branch_message(
                    shard, Branches.counted(phrases, min_count, tree.discount)
                )

    partial_df = texts_df.mapInArrow(compute_partial_counts, _MESSAGE_SCHEMA)
    return _repartition_by_shard(partial_df, "shard", pass_shards).mapInArrow(
        merge_partial_counts, _MESSAGE_SCHEMA
    )


def _prune_branches(
    counts_df: DataFrame,
    events_df: DataFrame,
    tree: ContextTree,
    shards: int,
    min_divergence: float,
    pass_shards: range,
) -> DataFrame:
    """Prune the branches of one pass, keeping only their states.

    Each branch shard looks up the trunk counts it needs, using its shard ID as the block ID.
    """
    get_tree = _broadcast_tree(counts_df.sparkSession, tree)
    offset = col("shard") - pass_shards.start
    branches_df = counts_df.filter(
        (col("shard") >= pass_shards.start) & (offset % pass_shards.step == 0)
    )

    def build_requests(batches: Batches) -> Batches:
        tree = get_tree()
        for message in (message for batch in batches for message in batch.to_pylist()):
            trunk_events, _ = Branches.unpacked(
                [message["records"]], tree.discount
            ).trunk_events()
            if len(trunk_events):
                yield _build_event_messages(
                    trunk_events, message["shard"], tree, shards
                )[0]

    def build_count_handler(_: int, records: list[bytes]) -> LookupHandler:
        tree = get_tree()
        event_counts = EventCounts(unpack(records, COUNTED_EVENT_DTYPE))

        def handle_requests(payloads: list[bytes]) -> Records:
            trunk_events = unpack(payloads, EVENT_DTYPE)
            return Records(
                [
                    tree.count(
                        event_counts, trunk_events["symbol"], trunk_events["node"]
                    )
                ],
                _COUNT_DTYPE,
            )

        return handle_requests

    def select_states(batches: Batches) -> Batches:
        tree = get_tree()
        for shard, (*responses, records) in _group_records_by(batches, "block").items():
            branches = Branches.unpacked([records], tree.discount)
            trunk_events, event_indices = branches.trunk_events()
            ranks = _invert_permutation(
                sort_with_indices(tree.shards(trunk_events, shards))[1]
            )
            frequencies = unpack(responses, _COUNT_DTYPE)["count"].take(
                ranks
            ) / tree.totals.take(trunk_events["node"])
            yield _build_branch_message(
                shard,
                branches.divergent(frequencies.take(event_indices), min_divergence),
            )

    responses_df = _resolve_lookups(
        branches_df.mapInArrow(build_requests, _MESSAGE_SCHEMA),
        events_df,
        shards,
        build_count_handler,
    )
    messages_df = responses_df.union(
        branches_df.withColumn("block", col("shard").cast("long"))
    )
    return _repartition_by_shard(messages_df, "block", pass_shards).mapInArrow(
        select_states, _MESSAGE_SCHEMA
    )


def _build_branch_filter(states_df: DataFrame, tree: ContextTree) -> np.ndarray:
    """Build a Bloom filter of the branch states. Saturation only causes extra lookups."""
    num_words = min(
        int(tree.branch_states.sum()) * FILTER_BITS_PER_STATE // 64 + 1,
        MAX_FILTER_WORDS,
    )

    def compute_bitmasks(batches: Batches) -> Batches:
        for payload in (
            payload for batch in batches for payload in batch["records"].to_pylist()
        ):
            slots, bits = get_filter_positions(
                unpack_contexts(payload)["hash"], num_words
            )
            yield pa.record_batch(
                {"slot": slots.astype(np.int32), "bits": bits.view(np.int64)}
            )

    bitmasks_df = states_df.mapInArrow(compute_bitmasks, "slot int, bits long")
    slot_masks = bitmasks_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bitset.view(np.uint64)


def _compute_node_counts(tree: ContextTree, parcel: bytes) -> list[np.ndarray]:
    return tree.tallies(unpack([parcel], COUNTED_EVENT_DTYPE))


def _compute_divergences(tree: ContextTree, parcel: bytes) -> list[np.ndarray]:
    return [tree.divergences(unpack([parcel], COUNTED_EVENT_DTYPE))]


def _compute_branch_sizes(tree: ContextTree, parcel: bytes) -> list[np.ndarray]:
    return [np.bincount(unpack_contexts(parcel)["node"], minlength=len(tree.depths))]


def _sum_by_node(
    counts_df: DataFrame,
    tree: ContextTree,
    metric_fn: Callable,
    metric_names: list[str],
):
    """Sum the per-node arrays returned by ``metric_fn(tree, payload)`` across all shards."""
    get_tree = _broadcast_tree(counts_df.sparkSession, tree)

    def compute_partial_sums(batches: Batches) -> Batches:
        tree = get_tree()
        values = np.zeros((len(metric_names), len(tree.depths)))
        for payload in (
            payload for batch in batches for payload in batch["records"].to_pylist()
        ):
            values += metric_fn(tree, payload)
        nodes = np.flatnonzero(values.any(axis=0))
        yield pa.record_batch([nodes, *values[:, nodes]], ["node", *metric_names])

    schema = ", ".join(["node long", *(f"{name} double" for name in metric_names)])
    partial_df = counts_df.mapInArrow(compute_partial_sums, schema)
    totals = (
        partial_df.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in metric_names])
        .toArrow()
    )
    sums = np.zeros((len(metric_names), len(tree.depths)))
    sums[:, totals["node"].to_numpy()] = [
        totals[name].to_numpy() for name in metric_names
    ]
    return sums


def _iter_token_chunks(block: pa.RecordBatch) -> Iterator[Sequences]:
    """Tokenise a block, yielding one chunk of texts at a time."""
    return (tokenise(chunk["text"]) for chunk in split_batches([block], _PIECE_BYTES))


def _iter_symbols_and_nodes(
    block: pa.RecordBatch, tree: ContextTree
) -> Iterator[tuple[Sequences, np.ndarray]]:
    """Yield each chunk's symbols and the trunk node for the context preceding each symbol."""
    for tokens in _iter_token_chunks(block):
        symbols = tree.symbols(tokens)
        yield symbols, tree.states(tokens, symbols)


def _build_lookup_requests(
    block: pa.RecordBatch, block_id: int, tree: ContextTree, shards: int
) -> Batches:
    events = []
    phrases = []
    begins_text = []
    phrase_positions = []
    num_tokens = 0
    for tokens, nodes in _iter_symbols_and_nodes(block, tree):
        positions, chunk_phrases = extract_phrases(tokens, nodes, tree)
        events.append(Records([tokens.values, nodes], EVENT_DTYPE))
        phrases.append(chunk_phrases)
        begins_text.append(tokens.positions == 0)
        phrase_positions.append(num_tokens + positions)
        num_tokens += len(nodes)

    events = Records.joined(events)
    events, inverse_indices = distinct_events(events["symbol"], events["node"])
    messages, order = _build_event_messages(events, block_id, tree, shards)
    yield messages
    event_indices = _invert_permutation(order).take(inverse_indices)
    phrase_indices = np.zeros(num_tokens, np.uint32)

    if len(phrases := Records.joined(phrases)):
        index = build_phrase_index(phrases)
        messages, order = _build_phrase_messages(
            phrases, index.rows, block_id, tree, shards
        )
        yield messages
        phrase_indices[np.concatenate(phrase_positions)] = (
            _invert_permutation(order).take(index.codes) + 1
        )

    layout = Records(
        [np.concatenate(begins_text), event_indices, phrase_indices], _LAYOUT_DTYPE
    )
    layout_shard = sum(divmod(block_id, 2**32)) % shards
    yield _pack_messages(
        [layout_shard], [block_id], layout, keys=block["key"].to_pylist()
    )


def _resolve_lookups(
    requests_df: DataFrame,
    counts_df: DataFrame,
    shards: int,
    handler_factory: Callable[[int, list[bytes]], LookupHandler],
) -> DataFrame:
    """Resolve lookup requests against each shard's counts, passing layout messages through.

    A shard's counts are sorted ahead of its requests. Each task processes its shards sequentially.
    """

    def split_by_shard(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["shard"].to_numpy())):
                yield batch[start:end]

    def resolve_partition(batches: Batches) -> Batches:
        current_shard = None
        for batch in split_by_shard(batches):
            if (shard := batch["shard"][0].as_py()) != current_shard:
                shard_counts = batch.filter(batch["block"].is_null())
                current_shard = shard
                handler = handler_factory(shard, shard_counts["records"].to_pylist())
            yield batch.filter(batch["keys"].is_valid())
            requests = batch.filter(
                pc.and_(batch["block"].is_valid(), batch["keys"].is_null())
            )
            for chunk in split_batches([requests], BLOCK_BYTES // 2, "records"):
                payloads = chunk["records"].to_pylist()
                offsets = np.cumsum([0, *map(record_count, payloads[:-1])])
                yield _pack_messages(
                    chunk["shard"], chunk["block"], handler(payloads), offsets
                )

    num_tasks = _get_task_count(counts_df.sparkSession, shards)
    return (
        requests_df.union(counts_df)
        .repartitionById(num_tasks, col("shard") % num_tasks)
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(resolve_partition, _MESSAGE_SCHEMA)
    )


def _build_shard_scorer(
    shard: int, records: list[bytes], tree: ContextTree, shards: int
) -> LookupHandler:
    """Build a handler returning log probabilities (trunk shard) or refinements (branch shard)."""
    if shard >= shards:
        branches = Branches.unpacked(records, tree.discount)
        return lambda payloads: branches.refinements(
            unpack(payloads, phrase_dtype(tree.max_depth))
        )
    event_counts = EventCounts(unpack(records, COUNTED_EVENT_DTYPE))

    def handle_requests(payloads: list[bytes]) -> Records:
        probabilities, counts = tree.probabilities(
            event_counts, unpack(payloads, EVENT_DTYPE)
        )
        return Records([np.log10(probabilities), counts], _RESPONSE_DTYPE)

    return handle_requests


def _aggregate_scores(messages: pa.Table, tree: ContextTree, shards: int) -> pa.Table:
    """Aggregate one block's lookup responses into per-text scores."""
    layout_message = messages.filter(messages["keys"].is_valid())
    keys = layout_message["keys"][0].values
    layout = unpack(layout_message["records"].to_pylist(), _LAYOUT_DTYPE)
    responses = messages.filter(messages["keys"].is_null()).sort_by("shard")
    records = responses["records"].to_pylist()
    split = np.searchsorted(responses["shard"], shards)
    trunk_responses = unpack(records[:split], _RESPONSE_DTYPE)
    refinements = unpack(records[split:], REFINEMENT_DTYPE)
    event_indices = layout["event"].astype(np.intp)
    text_offsets = np.flatnonzero(layout["begins_text"])

    scores = trunk_responses["log_probability"].take(event_indices).astype(float)
    positions = np.flatnonzero(layout["phrase"] > 0)
    token_refinements = refinements.take(layout["phrase"][positions] - 1)
    scores[positions] = np.log10(
        token_refinements["own"] + token_refinements["weight"] * 10 ** scores[positions]
    )
    counts = trunk_responses["symbol_count"].take(event_indices)
    return pa.table(
        {
            "key": keys,
            "n_tokens": np.diff(text_offsets, append=len(layout)),
            "n_known": np.add.reduceat(counts > 0, text_offsets, dtype=np.int64),
            "unigram_score": np.add.reduceat(
                np.log10(tree.unigram_probabilities(counts)), text_offsets
            ),
            "score": np.add.reduceat(scores, text_offsets),
        }
    )


def _broadcast_tree(
    spark: SparkSession, tree: ContextTree
) -> Callable[[], ContextTree]:
    """Broadcast a tree as plain arrays and return a function that rebuilds it inside a task."""
    broadcast_fields = spark.sparkContext.broadcast(
        [getattr(tree, field.name) for field in fields(tree)]
    )
    return lambda: ContextTree(*broadcast_fields.value)


def _pack_messages(
    shards, blocks, records: Records, offsets=(0,), keys=None
) -> pa.RecordBatch:
    """Split ``records`` at the given start ``offsets`` and pack each slice into a message."""
    return _build_message_batch(shards, blocks, pack(records, offsets), keys)


def _build_branch_message(shard: int, branches: Branches) -> pa.RecordBatch:
    return _build_message_batch([shard], [None], [branches.packed()])


def _build_message_batch(
    shards, blocks, payloads: list[bytes], keys=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "block": pa.array(blocks, pa.int64()),
            "keys": pa.array([keys] * len(payloads), pa.list_(pa.int64())),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _build_event_messages(
    events: Records, block: int | None, tree: ContextTree, shards: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Pack events by trunk shard, returning the messages and the events' sort order."""
    shard_ids, order = sort_with_indices(tree.shards(events, shards))
    return _pack_messages_by_shard(events.take(order), shard_ids, block), order


def _build_phrase_messages(
    phrases: Records,
    rows: np.ndarray | None,
    block: int | None,
    tree: ContextTree,
    shards: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Pack the phrases at ``rows`` (all if None) by shard; return the messages and sort order."""
    node_bits = len(tree.depths).bit_length()
    sort_keys = assign_branch_shards(phrases, shards) << node_bits | phrases["node"]
    sort_keys, order = sort_with_indices(
        sort_keys if rows is None else sort_keys.take(rows)
    )
    shard_ids = shards + (sort_keys >> node_bits)
    rows = order if rows is None else rows.take(order)
    return _pack_messages_by_shard(phrases.take(rows), shard_ids, block), order


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.arange(len(order), dtype=np.uint32)
    return ranks


def _pack_messages_by_shard(
    records: Records, shard_ids: np.ndarray, block: int | None
) -> pa.RecordBatch:
    offsets = run_bounds(shard_ids)[:-1]
    return _pack_messages(shard_ids[offsets], [block] * len(offsets), records, offsets)
