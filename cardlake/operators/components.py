"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates two steps until no edge changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest chain, and the number of
    edges never grows.  Minima are partial aggregates and each round's edges
    are stored, so a node with very many neighbours is reduced where its rows
    are and split in the joins.  NULL ends and loops are ignored.
    """
    plain = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    current = stored(plain.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     "components")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.min("b").alias("_m"))
                          .select(F.col("a").alias("_a"), F.least("_m", "a").alias("_m")), "components")
        large = (both.filter(F.col("b") > F.col("a")).join(smallest, F.col("a") == F.col("_a"))
                 .select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct())
        large = stored(large, "components")
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), "_m"),
                          "components")
        joined = large.join(smallest, F.col("a") == F.col("_a"))
        small = (joined.filter(F.col("b") != F.col("_m")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
                 .unionByName(smallest.select(F.col("_a").alias("a"), F.col("_m").alias("b"))).distinct())
        current = stored(small, "components")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
