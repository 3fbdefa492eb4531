"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("first"))
    return (both.filter("low > high").join(smallest, "high")
            .select(F.col("low").alias("high"), F.least("high", "first").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("first"))
    moved = (edges.join(smallest, "high").filter("low > first")
             .select(F.col("low").alias("high"), F.col("first").alias("low")))
    return moved.unionByName(smallest.select("high", F.col("first").alias("low"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("high", "low")
    row = edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF))),
                    F.bit_xor(mixed)).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges`` that has a link.

    ``component`` is the smallest node reachable over the links of columns
    ``a`` and ``b``; a component's smallest node is listed with itself.  Links
    with a NULL end and links of a node to itself are ignored.  An empty table
    gives an empty result.

    Each round shortens every path by re-linking neighbours to the smallest
    one they know, so long chains settle in a number of rounds that grows with
    the logarithm of their length, in whatever order their ids come.  A node
    with very many links is only ever aggregated (with map-side combining) and
    joined, never gathered; every round is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
