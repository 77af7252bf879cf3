"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenstat.sources.storage import checkpointed


def _with_lowest(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Joined by sorting: both sides lie by node already, and a broadcast would
    bring a table to the driver in every round, however short."""
    return edges.join(lowest.hint("merge"), "a")


def _star(edges: DataFrame, keep: Column) -> DataFrame:
    """Attach the neighbours of every node chosen by ``keep`` to the smallest
    node around it. Only links are joined, never the members of a group with
    each other, so the number of rows stays within that of the links."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return (_with_lowest(edges, lowest).where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b"))


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), each linked node with the smallest node it reaches:
    (node, component). Self-links and repeats are harmless; a node without a
    link to another one has no row.

    Alternates two steps until nothing changes: first every node hangs its
    larger neighbours under its smallest neighbour, then its smaller ones.
    Rounds grow with the logarithm of the longest chain. Each round is
    checkpointed to the shared folder, which cuts the lineage.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a")).distinct()
        # every link now points from the larger to the smaller node
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        under = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b"))))
        small = _with_lowest(large, lowest).select(under.alias("link")).select("link.*").where("a <> b").distinct()
        edges = checkpointed(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
