"""Mixing sources to target weights by repeating and sampling documents, with built-ins only.

Only totals per source are shuffled. The documents are joined to their source's rate and copied
where they lie, so a source that holds most of the corpus costs nothing extra.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from studiolake.llm.expressions import broadcast_if_small
from studiolake.sources.folders import checkpoint


def compute_repetition_rates(
    documents: DataFrame,
    weights: DataFrame,
    tokens: Column,
    source: str = "source",
    budget_share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Total the ``tokens`` of the documents by source, then apply :func:`share_budget`."""
    sizes = source_sizes(documents, tokens, source)
    stated = weights.groupBy(col("source").alias("named")).agg(
        F.max("weight").alias("weight")
    )
    weighted = sizes.join(stated, col("source").eqNullSafe(col("named")), "left")
    return allocate_token_budget(weighted, budget_share, max_rate)


def source_sizes(
    documents: DataFrame, tokens: Column, source: str = "source"
) -> DataFrame:
    """One row of (source, source_size) per source. Null is a source, and null tokens count 0."""
    sized = documents.select(col(source).alias("source"), tokens.alias("tokens"))
    return sized.groupBy("source").agg(
        coalesce(F.sum("tokens"), lit(0)).alias("source_size")
    )


def allocate_token_budget(
    sources: DataFrame, budget_share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Share out ``budget_share`` times all tokens among rows of (source, source_size, weight).

    Adds each source's ``target`` of tokens and the ``rate`` at which its documents must be taken
    for that. No rate exceeds ``max_rate``; what a source cannot take goes to the others by weight,
    and is left over only if all are full. A source without tokens, or whose weight is null or not
    positive, gets 0.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = checkpoint(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    size = col("source_size")
    weight = col("weight")
    limit = size * float(max_rate)

    # Raising the tokens per unit of weight only ever fills more sources, so this comes to rest.
    level, filled = 0.0, None
    while True:
        full = (weight > 0) & (weight * level >= limit)
        totals = sources.agg(
            count_if(full).alias("filled"),
            F.sum(size * float(budget_share) - when(full, limit).otherwise(0)).alias(
                "left"
            ),
            F.sum(when(~full, weight)).alias("open_weight"),
        ).first()
        if totals.filled == filled or not totals.open_weight:
            break
        level = max(level, totals.left / totals.open_weight)
        filled = totals.filled

    target = least(weight * level, limit)
    rate = when(size == 0, 0.0).when(full, float(max_rate)).otherwise(target / size)
    return sources.withColumns({"target": target, "rate": rate})


def choose_seeds(
    documents: DataFrame,
    rates: DataFrame,
    tokens: Column,
    key: str | Column = "doc_id",
    source: str = "source",
    typical_miss: float = 0.002,
    max_seeds: int = 1024,
) -> DataFrame:
    """Add to ``rates`` the ``seed`` under which a source's draws come nearest to its target.

    Independent draws can miss a small source's target by a third. The best of n seeds misses by
    about an nth of their standard deviation, so each source tries as many as bring that down to
    ``typical_miss`` of its target, and a large one needs only seed 0. Of equally good seeds the
    least wins. The price is that a document holding much of its source is taken if it fits rather
    than by chance. Null tokens count 0.
    """
    sized = documents.select(key, source, coalesce(tokens, lit(0))).toDF(
        "key", "of", "tokens"
    )
    same_source = col("of").eqNullSafe(col("source"))
    fraction = col("rate") % 1

    square = col("tokens").cast("decimal(19)") * col("tokens")
    totals = sized.groupBy("of").agg(
        F.sum("tokens").alias("size"), F.sum(square).alias("squares")
    )
    deviation = sqrt(fraction * (1 - fraction) * col("squares"))
    needed = ceil(try_divide(deviation, typical_miss * col("rate") * col("size")))
    tries = least(greatest(needed, lit(1)), lit(max_seeds)).cast("int").alias("tries")
    plans = totals.join(rates.select("source", "rate"), same_source)
    plans = broadcast_if_small(
        checkpoint(plans.select("source", "rate", "size", tries))
    )

    is_drawn = _uniform_hash(col("seed"), col("key"), col("of")) < fraction
    miss = F.abs(F.sum(col("tokens") * is_drawn.cast("int")) - fraction * col("size"))
    best = (
        sized.join(plans, same_source)
        .withColumn("seed", explode(sequence(lit(0), col("tries") - 1)))
        .groupBy("of", "rate", "size", "seed")
        .agg(miss.alias("miss"))
        .groupBy("of")
        .agg(F.min(struct("miss", "seed"))["seed"].alias("seed"))
    )
    return checkpoint(rates.drop("seed").join(best, same_source, "left").drop("of"))


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    key: str | Column = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Emit each document floor(rate) times, and once more with the probability of the fraction.

    ``rates`` has one row of (source, rate) per source; documents of other sources are not taken.
    The seeds of :func:`choose_seeds`, if it has them, take the place of ``seed``.

    The result has the documents' columns and ``copy``, counting from 0, which replaces a column
    of that name. The draw is a hash of seed, key and source, so reruns and retried tasks agree
    however the rows are partitioned. Rows with equal or null keys are each emitted, on one draw.
    """
    seeds = col("seed") if "seed" in rates.columns else lit(seed)
    lookup = broadcast_if_small(
        rates.select("source", "rate", seeds.alias("seed"))
    ).alias("rates")
    own_key = col(f"documents.`{key}`") if isinstance(key, str) else key
    own_source = col(f"documents.`{source}`")
    joined = documents.drop("copy").alias("documents")
    joined = joined.join(lookup, own_source.eqNullSafe(col("rates.source")))

    rate = col("rates.rate")
    draw = _uniform_hash(col("rates.seed"), own_key, own_source)
    copies = floor(rate).cast("int") + (draw < rate % 1).cast("int")
    numbers = when(copies > 0, sequence(lit(0), copies - 1))
    return joined.select("documents.*", explode(numbers).alias("copy"))


def _uniform_hash(seed: Column, key: Column, source: Column) -> Column:
    """A number from 0 up to 1 that is evenly spread over keys."""
    return shiftrightunsigned(xxhash64(seed, key, source), 11) / 2.0**53
