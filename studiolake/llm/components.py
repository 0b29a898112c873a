"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Minimum neighbours
are aggregated and joined back, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from studiolake.llm.expressions import aggregate_by_key
from studiolake.sources.folders import (
    checkpoint,
    get_shared_folder,
    generate_unique_name,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node reachable over the undirected edges (a, b).

    Returns a (node, component) row for every node except the smallest in each component.
    Duplicate edges, self-loops and edges with a null endpoint are ignored.

    Each iteration is written to a table in the shared folder so Spark plans with its actual size.
    A checkpoint would propagate the size estimate, which every iteration raises to the fourth
    power; after a dozen iterations, computing the estimate takes longer than processing the edges.
    """
    pairs = edges.filter(col("a") != col("b"))
    pairs = pairs.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    with get_shared_folder(edges.sparkSession).scratch("components") as scratch_dir:
        pairs = scratch_dir.keep(generate_unique_name("pass"), pairs.distinct())
        while not _has_converged(pairs):
            pairs = scratch_dir.keep(
                generate_unique_name("pass"), _small_star(_large_star(pairs))
            )
        return checkpoint(pairs.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by_key(edges, "high", F.min("low")).toDF(
        "centre", "smallest"
    )
    joined = edges.join(min_neighbours, col("low") == col("centre"), "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_by_key(edges, "high", F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = edges.join(min_neighbours, "high")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), F.sum("is_high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).count() == 0
