"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, the component being its smallest node.

    Alternates two steps until only stars are left: every node hands its smaller
    neighbours' minimum to its larger neighbours, then to its smaller ones.
    Both keep the components and shrink the graph to stars in a number of
    rounds that grows with the logarithm of its size.  A node with very many
    neighbours only ever meets them in sums and in joins that can be split.
    No edges give no rows.
    """
    edges = _clean(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    edges = stored(edges, "edges")
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")), "neighbour-minimum")
        larger = (both.filter("b > a").join(low, "a")
                  .select(F.col("b").alias("a"), F.least("low", "a").alias("b")))
        edges = stored(_clean(larger), "edges")
        low = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "neighbour-minimum")
        smaller = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_clean(smaller.union(low)), "edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none itself."""
    torn = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a")
    chained = edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").select("a")
    return torn.union(chained).isEmpty()


def _clean(edges: DataFrame) -> DataFrame:
    return edges.filter("a > b").distinct()
