"""Detect benchmark items in a corpus, including reordered copies, using greedy string tiling.

A seed is an n-gram of ``min_tile`` tokens. The corpus is scanned once, without shuffling its text:

1. A bounded-size bitmap built from the benchmark seeds filters out nearly all corpus seeds.
2. The remaining seeds are joined to the benchmark seeds, so the benchmark can be of any size.
3. Each (document, item) pair that shares enough seeds is tiled. Every tile consists of shared
   seeds, so tiling needs only the joined seeds and not the document text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from studiolake.llm.expressions import broadcast_if_small
from studiolake.llm.tiling import greedy_tiles
from studiolake.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Sequences,
    split_batches,
    hash_windows,
    hash_words,
)
from studiolake.sources.folders import checkpoint

MAX_BITMAP_BITS = 2**28
# Seeds in more items than this (e.g. question templates) do not normally generate candidate pairs.
COMMON_SEED_ITEMS = 16

_BLOCK_BYTES = 2**19
_IDEOGRAPH_OR_PUNCTUATION = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7F]"
_TILE_FIELDS = ("item_start", "text_start", "length")


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Attributes:
        min_tile: Minimum number of consecutive tokens that count as a match.
        min_coverage: Minimum fraction of the item's tokens that tiles must cover.
    """

    min_tile: int = 4
    min_coverage: float = 0.5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) that it contains.

    The columns are ``key``, ``text_hash`` (``xxhash64`` of the text, to distinguish rows with
    duplicate or null keys), ``item_id``, ``coverage``, and ``tiles``: (item_start, text_start,
    length) in tokens, longest first. Tokens are lower-cased runs of letters and digits, or single
    ideographs. Null texts, empty texts and items shorter than a tile never match. Duplicate rows
    in either input count once, and other columns are ignored.
    """
    items = checkpoint(_prepare_benchmark_items(benchmark, config))
    seeds = checkpoint(_build_seed_index(items, config))
    texts = documents.select(
        struct(col(key).alias("key"), xxhash64(text).alias("hash")).alias("document"),
        make_valid_utf8(text).alias("text"),
    )
    hits = checkpoint(_find_seed_matches(texts, seeds, config))

    blocking_hits = hits.join(seeds.filter("telling"), "seed")
    common_seeds = (
        blocking_hits.select("document", "item")
        .distinct()
        .join(seeds.filter("not telling"), "item")
    )
    shared_seeds = blocking_hits.unionByName(
        common_seeds.join(hits, ["document", "seed"])
    )
    pairs = shared_seeds.groupBy("document", "item").agg(
        collect_set(struct("text_starts", "item_start")).alias("shared"),
        F.sum("reach").alias("reach"),
    )
    candidates = pairs.filter(col("reach") >= config.min_coverage - 1e-9)
    tiled = candidates.join(items.drop("seeds"), "item").select(
        "document",
        "item_id",
        F.size("tokens").alias("item_tokens"),
        _match_tiles(col("tokens"), col("shared"), config.min_tile).alias("tiles"),
    )
    covered_tokens = aggregate("tiles", lit(0), lambda acc, tile: acc + tile["length"])
    return (
        checkpoint(tiled)
        .select(
            col("document.key").alias(key),
            col("document.hash").alias("text_hash"),
            "item_id",
            (covered_tokens / col("item_tokens")).alias("coverage"),
            "tiles",
        )
        .filter(col("coverage") >= config.min_coverage)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`; keep the rest as is, even duplicates."""
    flagged = find_contamination(documents, benchmark, config, key, text)
    flagged = broadcast_if_small(flagged.select(key, "text_hash").distinct())
    same_text = xxhash64(documents[text]) == flagged["text_hash"]
    return documents.join(
        flagged, documents[key].eqNullSafe(flagged[key]) & same_text, "left_anti"
    )


def _tokenize(texts: pa.Array) -> Sequences:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _IDEOGRAPH_OR_PUNCTUATION, r" \1 "
    )
    return hash_words(normalized, PUNCTUATION_SPLIT_TABLE)


def _prepare_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Return (item, item_id, tokens, seeds) rows; ``item`` is unique even if ``item_id`` is not."""

    @arrow_udf("tokens array<long>, seeds array<long>")
    def tokenize_items(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        fields = {"tokens": tokens, "seeds": hash_windows(tokens, config.min_tile)}
        arrays = [
            pa.ListArray.from_arrays(seq.offsets, seq.values.view(np.int64))
            for seq in fields.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(fields))

    distinct_items = benchmark.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).distinct()
    item_key = xxhash64("item_id", "text").alias("item")
    return distinct_items.select(
        item_key, "item_id", inline(array(tokenize_items("text")))
    )


def _build_seed_index(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Return one (item, seed, item_start, reach, telling) row per distinct seed of each item.

    ``reach`` is an upper bound on the seed's contribution to the item's coverage. ``telling`` marks
    the seeds used as blocking keys: a document that contains an item shares at least one with it.
    Common seeds are blocking keys only if they alone could meet ``min_coverage`` for that item.
    """
    size = F.size("tokens").alias("size")
    occurrences = items.select("item", size, posexplode("seeds").alias("start", "seed"))
    seeds = occurrences.groupBy("item", "size", "seed").agg(
        collect_list("start").alias("starts")
    )
    common_flags = seeds.groupBy("seed").agg(
        (count("*") > COMMON_SEED_ITEMS).alias("common")
    )
    seeds = seeds.join(common_flags, "seed")

    def get_token_positions(start: Column) -> Column:
        return sequence(start, start + config.min_tile - 1)

    covered_positions = flatten(
        transform(flatten(collect_list("starts")), get_token_positions)
    )
    common_coverage = (
        seeds.filter("common")
        .groupBy("item")
        .agg(F.size(array_distinct(covered_positions)).alias("common_tokens"))
    )
    common_meets_threshold = col("common_tokens") / col("size") >= config.min_coverage
    return seeds.join(common_coverage, "item", "left").select(
        "item",
        "seed",
        array_min("starts").alias("item_start"),
        (F.size("starts") * config.min_tile / col("size")).alias("reach"),
        (~col("common") | common_meets_threshold).alias("telling"),
    )


def _find_seed_matches(
    texts: DataFrame, seeds: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return (document, seed, text_starts) rows for the corpus seeds that pass the bitmap filter.

    A benchmark too large for the bitmap only sends more false positives to the join.
    """
    slot_bits = min(max(1024 * seeds.count(), 64), MAX_BITMAP_BITS).bit_length() - 1
    slots = seeds.select(shiftrightunsigned("seed", 64 - slot_bits).alias("slot"))
    flags = expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("flags")
    nonzero_words = (
        slots.groupBy(shiftright("slot", 6).alias("word")).agg(flags).toArrow()
    )
    bitmap_words = np.zeros(2**slot_bits // 64, "<i8")
    bitmap_words[nonzero_words["word"].to_numpy()] = nonzero_words["flags"].to_numpy()
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_words.view(np.uint8))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _BLOCK_BYTES):
            ngrams = hash_windows(_tokenize(block["text"]), config.min_tile)
            slot = (ngrams.values >> np.uint64(64 - slot_bits)).view(np.int64)
            hits = np.flatnonzero(bitmap.value[slot >> 3] >> (slot & 7) & 1)
            doc_idx = np.searchsorted(ngrams.offsets, hits, "right") - 1
            order = np.lexsort((ngrams.values[hits], doc_idx))
            hits, doc_idx = hits[order], doc_idx[order]
            hashes = ngrams.values[hits].view(np.int64)
            run_starts = np.flatnonzero(
                np.diff(doc_idx, prepend=-1) | np.diff(hashes, prepend=0)
            )
            positions = (hits - ngrams.offsets[doc_idx]).astype(np.int32)
            yield pa.record_batch(
                {
                    "document": block["document"].take(doc_idx[run_starts]),
                    "seed": hashes[run_starts],
                    "text_starts": pa.ListArray.from_arrays(
                        np.append(run_starts, len(hits)), positions
                    ),
                }
            )

    document_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        scan_partition, f"document {document_type}, seed long, text_starts array<int>"
    )


def _match_tiles(item_tokens: Column, shared_seeds: Column, min_tile: int) -> Column:
    def tile_pair(tokens: list[int], matches: list[dict]) -> list[tuple]:
        token_by_pos = {
            start + offset: tokens[seed["item_start"] + offset]
            for seed in matches
            for start in seed["text_starts"]
            for offset in range(min_tile)
        }
        # Collapse the gap after each run of shared seeds into a single placeholder token.
        positions = sorted(token_by_pos.keys() | {pos + 1 for pos in token_by_pos})
        tiles = greedy_tiles(
            tokens, [token_by_pos.get(pos) for pos in positions], min_tile
        )
        return [
            (item_start, positions[start], length)
            for item_start, start, length in tiles
        ]

    @arrow_udf(f"array<struct<{', '.join(f'{name}: int' for name in _TILE_FIELDS)}>>")
    def tile_pairs(items: pa.Array, seeds: pa.Array) -> pa.Array:
        tiles = [
            tile_pair(item.as_py(), matches.as_py())
            for item, matches in zip(items, seeds, strict=True)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int32()) for name in _TILE_FIELDS]))
        )

    return tile_pairs(item_tokens, shared_seeds)
