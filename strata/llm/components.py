"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch


def connected(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: link a node's larger neighbours
    to its least neighbour, then link its smaller ones to the least.  Long
    chains halve each time.  Minima are grouped before they are joined back, so
    a node with very many neighbours is never gathered in one task.
    """
    current = scratch.save(edges.where("a <> b").select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    state = None
    while True:
        both = current.union(current.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high")
                 .select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                 .where("low <> high").distinct())
        previous, current = current, scratch.save(small)
        scratch.drop(previous)
        count, total = current.agg(
            F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if (count, total) == state:
            break
        state = (count, total)
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
