"""Near-duplicate clustering using MinHash LSH, exact verification and connected components.

A single bucket may hold a large part of the corpus, so its pairs are never materialized:

1. Collapse texts with identical shingle sets into one node.
2. Group nodes that share a band into buckets. Prune a node from an oversized bucket if too many of
   its shingles are exclusive to it for any match to be possible. This removes collisions caused
   by boilerplate.
3. Compare each node with the leader (most representative node) of each of its buckets. This
   connects a group of near duplicates in linear time.
4. Apply the bound from step 2 to the components found so far. This prunes templated pages that
   have near duplicates, and therefore almost no exclusive shingles.
5. Compare candidates that share a leader but are still in different components, in tiles of
   bounded size, so no edge between components is missed.

Every comparison filters on signatures first, then computes the exact overlap of the shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from studiolake.llm.components import connected_components
from studiolake.llm.expressions import broadcast_if_small, aggregate_by_key
from studiolake.llm.minhash import MinHash
from studiolake.llm.words import split_batches
from studiolake.session import get_parallelism
from studiolake.sources.folders import checkpoint

CROWDED_BUCKET = 64
# Approximate number of nodes on each side of a tile; fewer if their shingle sets are large.
TILE_NODES = 64
TILE_SHINGLES = 1_000_000

_BLOCK_BYTES = 2**19
_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
_PROFILE_SCHEMA = "node long, n_shingles long, signature binary, shingles array<long>"


def cluster_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one (key, n_shingles, component_id, kept) row for each row of ``documents``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. Two
    documents share an edge if their shingle sets meet the similarity threshold. ``component_id``
    is the smallest integer key in the connected component, and that document is marked ``kept``.

    Null texts and texts with no words match nothing. Rows with a null key also match nothing; they
    are kept and have a null component. Rows with the same key are treated as one document with the
    union of their edges. Other columns are ignored.
    """
    texts = documents.select(
        col(key).cast("long").alias("doc_id"), col(text).alias("text")
    )
    sketches = checkpoint(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, method), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    nodes = checkpoint(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    duplicated_nodes = nodes.where(col("copies") > 1).select("fingerprint", "node")
    exact_edges = (
        valid_sketches.join(duplicated_nodes, "fingerprint")
        .select("doc_id", "node")
        .toDF("a", "b")
    )

    members = checkpoint(_find_shared_buckets(nodes))
    candidate_ids = broadcast_if_small(
        members.select(col("node").alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
    profiles = checkpoint(
        candidate_texts.mapInArrow(
            lambda batches: _compute_profiles(batches, method), _PROFILE_SCHEMA
        )
    )

    candidates = checkpoint(_find_candidates(members, profiles, method))
    leader_components = connected_components(
        _links(_build_leader_tiles(candidates), profiles, method)
    )
    unresolved = checkpoint(
        _find_unresolved_candidates(candidates, leader_components, profiles, method)
    )
    cross_edges = _links(_build_cross_component_tiles(unresolved), profiles, method)
    components = connected_components(
        exact_edges.union(leader_components).union(cross_edges)
    )

    component = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        col("doc_id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each cluster from :func:`cluster_near_duplicates`.

    If several rows share that key, the one with the smallest hash is kept. All rows with a null
    key are kept. Rows are returned unchanged.
    """
    clusters = cluster_near_duplicates(documents, method, key, text).where(
        col(key).isNotNull()
    )
    key_stats = clusters.groupBy(key).agg(
        F.min("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = checkpoint(key_stats.where(~col("kept") | (col("rows") > 1)))
    duplicate_keys = affected_keys.where("kept").select(key)

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select(key))
        return documents.join(keys, documents[key] == keys[key], how)

    unaffected_rows = filter_by_keys(affected_keys, "left_anti")
    if duplicate_keys.isEmpty():
        return unaffected_rows
    rows = filter_by_keys(duplicate_keys, "left_semi").select(struct("*").alias("row"))
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unaffected_rows.union(
        rows.groupBy(col("row")[key]).agg(min_hash_row).select("row.*")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BLOCK_BYTES):
        sets = method.shingle_sets(batch["text"])
        buckets = method.buckets(method.minima(sets))
        digests = [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(sets.values, sets.offsets[1:-1])
        ]
        offsets = np.arange(len(batch) + 1) * method.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "fingerprint": pa.array(digests, pa.binary()),
                "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
            }
        )


def _compute_profiles(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield full shingle sets and signatures truncated to the low byte of each MinHash value."""
    for batch in split_batches(batches, _BLOCK_BYTES):
        sets = method.shingle_sets(batch["text"])
        signatures = [row.tobytes() for row in method.minima(sets).astype(np.uint8)]
        profiles = {
            "node": batch["doc_id"],
            "n_shingles": sets.lengths,
            "signature": pa.array(signatures, pa.binary()),
            "shingles": pa.ListArray.from_arrays(
                sets.offsets, sets.values.view(np.int64)
            ),
        }
        yield pa.record_batch(profiles).filter(sets.lengths > 0)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, crowded) rows for buckets that contain more than one node."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = aggregate_by_key(members, "bucket", count("*").alias("count")).where(
        col("count") > 1
    )
    is_oversized = (col("count") > CROWDED_BUCKET).alias("crowded")
    return members.join(bucket_sizes, "bucket").select("bucket", "node", is_oversized)


def _find_candidates(
    members: DataFrame, profiles: DataFrame, method: MinHash
) -> DataFrame:
    """Pair nodes with their bucket leaders, returning distinct (leader, node, least, load) rows.

    ``least`` is the size of the node's smallest shingle set, and ``load`` is the fraction of a
    tile that the node occupies.

    A shingle exclusive to one node across all oversized buckets cannot be part of any overlap in
    them. The remaining shingles and the smallest set in the bucket give an upper bound on that
    node's similarity. The node with the fewest exclusive shingles becomes the bucket's leader.
    """
    oversized_profiles = profiles.join(
        members.where("crowded").select("node").distinct(), "node"
    )
    node_shingles = oversized_profiles.select(
        "node", explode("shingles").alias("shingle")
    )
    sizes = profiles.groupBy("node").agg(
        F.sum("n_shingles").alias("size"), F.min("n_shingles").alias("least")
    )
    size = col("size")
    max_overlap = col("size") - col("own")

    def can_match(min_other_size: Column) -> Column:
        passes_bound = method.is_similar(
            max_overlap, size, greatest(max_overlap, min_other_size)
        )
        has_multiple_texts = col("least") < size
        return ~col("crowded") | passes_bound | has_multiple_texts

    node_stats = sizes.join(
        _count_exclusive_shingles(node_shingles, "node"), "node", "left"
    ).fillna({"own": 0})
    eligible = checkpoint(members.join(node_stats, "node").where(can_match(lit(0))))
    leader = F.min(struct("own", "node"))["node"].alias("leader")
    leaders = aggregate_by_key(
        eligible, "bucket", leader, F.min("least").alias("smallest")
    )
    pairs = eligible.join(leaders, "bucket").where(col("node") != col("leader"))
    load = greatest(lit(1 / TILE_NODES), size / TILE_SHINGLES).alias("load")
    return (
        pairs.where(can_match(col("smallest")))
        .select("leader", "node", "least", load)
        .distinct()
    )


def _count_exclusive_shingles(held: DataFrame, group_col: str) -> DataFrame:
    """Count, per ``group_col`` value, the shingles that appear in exactly one input row."""
    return (
        held.groupBy("shingle")
        .agg(F.min(group_col).alias(group_col), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy(group_col)
        .agg(count("*").alias("own"))
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame, profiles: DataFrame, method: MinHash
) -> DataFrame:
    """Return (leader, node, load, component) rows for candidates that may match another component.

    A cross-component match can only involve shingles that the candidate's component shares with
    other components, so their count gives an upper bound on its similarity. Shingles are
    deduplicated within each component before counting.
    """
    assigned = candidates.join(components, "node", "left")
    assigned = assigned.withColumn("component", coalesce("component", "node"))
    leader_stats = aggregate_by_key(
        assigned,
        "leader",
        (F.min("component") < F.max("component")).alias("divided"),
        (count("*") > CROWDED_BUCKET).alias("crowded"),
        F.min("least").alias("smallest"),
    )
    assigned = checkpoint(assigned.join(leader_stats.where("divided"), "leader"))

    oversized_members = assigned.where("crowded").select("node", "component").distinct()
    oversized_profiles = profiles.join(oversized_members, "node")
    component_shingles = oversized_profiles.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    counts = component_shingles.groupBy("component").agg(count("*").alias("held"))
    counts = counts.join(
        _count_exclusive_shingles(component_shingles, "component"), "component", "left"
    ).fillna({"own": 0})
    counts = broadcast_if_small(checkpoint(counts))

    max_overlap = col("held") - col("own")
    sizes = [greatest(max_overlap, col(name)) for name in ("least", "smallest")]
    can_match = ~col("crowded") | method.is_similar(max_overlap, *sizes)
    unresolved = assigned.join(counts, "component", "left").where(can_match)
    return unresolved.select("leader", "node", "load", "component")


def _assign_node_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _build_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that each compare a leader with one block of its candidates."""
    block_counts = checkpoint(
        candidates.groupBy("leader").agg(ceil(F.sum("load")).alias("blocks"))
    )
    targets = candidates.join(block_counts, "leader").select(
        "leader", _assign_node_block(col("blocks")).alias("tile"), "node"
    )
    probes = block_counts.select(
        "leader", explode(sequence(lit(0), col("blocks") - 1)), col("leader")
    )
    tile_columns = {"component": col("node"), "probes": col("node") == col("leader")}
    return targets.union(probes).withColumns(tile_columns)


def _build_cross_component_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles covering all cross-component pairs among each leader's candidates.

    Candidates in the leader's largest (major) component are only targets, since they need not be
    compared with each other. Those in the other (minor) components are assigned to the first
    blocks, each of which probes itself and all later blocks.
    """
    loads = candidates.groupBy("leader", "component").agg(F.sum("load").alias("load"))
    block_counts = loads.groupBy("leader").agg(
        count("*").alias("components"),
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        ceil(F.max("load")).alias("settled_blocks"),
    )
    block_counts = checkpoint(block_counts.where(col("components") > 1))

    minor_blocks = col("stray_blocks")
    major_blocks = col("settled_blocks")
    is_minor = col("component") != col("largest")
    num_blocks = minor_blocks + major_blocks
    node_block = when(is_minor, _assign_node_block(minor_blocks)).otherwise(
        minor_blocks + _assign_node_block(major_blocks)
    )

    def assign_tile(
        probe_block: Column, target_block: Column, is_probe: bool
    ) -> Column:
        return struct(
            (probe_block * num_blocks + target_block).alias("tile"),
            lit(is_probe).alias("probes"),
        )

    probe_blocks = sequence(lit(0), least(node_block, minor_blocks - 1))
    target_tiles = transform(
        probe_blocks, lambda block: assign_tile(block, node_block, False)
    )
    probe_tiles = transform(
        sequence(node_block, num_blocks - 1),
        lambda block: assign_tile(node_block, block, True),
    )
    assignments = when(is_minor, concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return candidates.join(block_counts, "leader").select(
        "leader", "node", "component", inline(assignments)
    )


def _links(tiles: DataFrame, profiles: DataFrame, method: MinHash) -> DataFrame:
    """Return verified edges (a, b) between components, at most n - 1 per tile of n components."""
    min_agreement = method.min_agreement

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        is_probe = tile["probes"].to_numpy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signatures = signatures.reshape(len(tile), -1)
        codes, uniques = pd.factorize(pc.list_flatten(tile["shingles"]).to_numpy())
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        in_probe_set = np.zeros(len(uniques), bool)
        edges = []
        for probe in np.flatnonzero(is_probe):
            is_candidate = (signatures == signatures[probe]).sum(
                axis=1
            ) >= min_agreement
            in_probe_set[sets[probe]] = True
            for target in np.flatnonzero(is_candidate & ~is_probe):
                edge = components[probe], components[target]
                if edge[0] == edge[1]:
                    continue
                overlap = np.count_nonzero(in_probe_set[sets[target]])
                if method.is_similar(overlap, sizes[probe], sizes[target]):
                    edges.append(edge)
                    components[components == max(edge)] = min(edge)
            in_probe_set[sets[probe]] = False
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    tile_profiles = tiles.join(profiles, "node")
    tile_profiles = tile_profiles.repartition(
        get_parallelism(tiles.sparkSession), "leader", "tile"
    )
    return tile_profiles.groupBy("leader", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
