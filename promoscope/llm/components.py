"""Connected components of an edge table by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour, then every
node's smaller neighbours likewise, until no edge changes. A round is a grouped minimum
and a join on the node, so nodes with very many edges combine before the shuffle and
their join partitions can be split; nothing but one checksum per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.session import stored


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _distinct_pairs(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _distinct_pairs(moved.unionByName(low.select("a", F.col("low").alias("b"))))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long) that has a neighbour.

    ``component`` is the smallest node of the component. Repeated edges, both directions
    and self-loops are allowed; an empty table gives an empty table.
    """
    edges = stored(_distinct_pairs(edges.select("a", "b")), "components")
    before = _checksum(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
