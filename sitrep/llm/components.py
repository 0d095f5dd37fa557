"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.session import cut_lineage


def _lowest(edges: DataFrame, low: Column) -> DataFrame:
    """``low`` per node ``a``, written first: Spark splits the joins on a node with many links only then."""
    return cut_lineage(edges.groupBy("a").agg(low.alias("low")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    low = _lowest(both, F.least(F.min("b"), F.col("a")))
    return both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges, F.min("b"))
    moved = edges.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round rewires every node towards the smallest node it can see, so the number of
    rounds grows with the logarithm of a component's diameter. Links stay in shuffled
    tables throughout: the driver sees only a row count and a checksum per round.
    Links with a NULL end and links from a node to itself are ignored, repeated links count
    once, and an empty table gives an empty result.
    """
    edges = cut_lineage(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = cut_lineage(_small_star(cut_lineage(_large_star(edges))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
