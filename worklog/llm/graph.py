"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklog.llm.rows import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest node among its first node and that node's neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Every round first moves the larger neighbours of each node to the smallest
    one, then the smaller ones, so that components turn into stars around
    their smallest node in a number of rounds that grows with the logarithm
    of their size.  Returns ``node`` and ``component``, the smallest node too.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        edges = stored(small.filter("a <> b").distinct())
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
