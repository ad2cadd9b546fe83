"""Connected components of a graph given as an edge table.

Each pass links every node to the smallest node it can see, first through its
larger neighbours and then through its smaller ones. Paths shorten as they are
followed, so the number of passes grows with the logarithm of the longest
chain, and the edge table never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import Intermediate


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Self-links and repeated edges are allowed; rows with a null end are
    ignored. A node whose only edge is a self-link is left out.
    """
    state = Intermediate(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "components")
    seen = None
    while True:
        mark = state.frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            return state.frame.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.frame.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        after = Intermediate(_link_smaller(_link_larger(state.frame)), "components")
        state.drop()
        state, seen = after, mark
