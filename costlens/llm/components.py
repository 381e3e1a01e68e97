"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the edges (``a``, ``b``); the root is the component's smallest node.

    Each pass joins every neighbour of a node to the smallest one, first among
    the larger neighbours, then among the smaller, until nothing changes: the
    number of passes grows with the logarithm of the longest path. Minima are
    partial aggregates and neighbours are matched by a join, so a node with
    very many neighbours is never held by one task. Passes are checkpointed.
    """
    now = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = larger.union(least.where("a <> m")).distinct()
        floor = kept.groupBy("a").agg(F.min("b").alias("m"))
        smaller = kept.join(floor, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = checkpointed(smaller.union(floor.select("a", "m")).distinct())
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots).distinct()
