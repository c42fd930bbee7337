"""Connected components of a graph given as pairs, for graphs with long chains and with very popular nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node each node knows: the larger neighbours, or the node and its smaller ones."""
    if larger:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least"))


def connected(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it can reach, for every node of `edges` (`a`, `b`) but the smallest ones.

    Two kinds of star steps take turns until nothing moves; the number of turns grows with the logarithm of the nodes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    mark = None
    while True:
        edges = stored(edges, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38)"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        for larger in (True, False):
            edges = _stars(edges, larger).where("a > b").distinct()
