"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.sources.shared import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to.

    Returns ``(node, component)``, one row per node that has an edge to
    another node; self loops, repeated edges and nulls are ignored.  Each round
    links every node's larger neighbours, then its smaller ones, to the
    smallest node around it, until each component is a star around its smallest
    node.  That takes a logarithmic number of rounds, also on long chains.
    Minima are combined before the shuffle, and joins let adaptive execution
    split a node that has very many edges.
    """
    a, b = F.col("a"), F.col("b")
    current = stage_table(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    seen = _digest(current)
    while seen[0]:
        both = current.unionByName(current.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        outer = both.join(smallest, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        smallest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(smallest, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        current = stage_table(
            inner.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = _digest(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return row[0], row[1]
