"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import written


def _to_smallest(edges: DataFrame, keep_centre: bool) -> DataFrame:
    """Re-hang the neighbours ``b`` of each ``a`` on the smallest of them all."""
    # Written, so that the join below reads plain files on both sides and a node with very many edges can be split.
    least = written(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest-neighbour")
    hung = edges.join(least, "a")
    if keep_centre:
        pairs = F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))
        return hung.select(F.explode(pairs).alias("e")).select("e.a", "e.b").filter("a > b").distinct()
    return hung.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) with a neighbour; the component is its smallest node.

    Alternates two steps that hang every node's larger, then its smaller
    neighbours on the smallest one, until only stars are left.  The number of
    edges never grows, and the rounds grow with the logarithm of the longest
    path.  Loops and repeated edges don't matter.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = written(edges.select(larger, smaller).distinct(), "edges")
    before = None
    while True:
        mark = tuple(edges.filter("a > b").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or not mark[0]:
            stars = edges.filter("a > b").select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(edges.select("b", "b")).distinct()
        before = mark
        both = edges.filter("a > b").union(edges.filter("a > b").select("b", "a"))
        edges = written(_to_smallest(written(_to_smallest(both, False), "edges"), True), "edges")
