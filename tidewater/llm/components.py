"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) of every linked node but the roots.

    ``links`` holds pairs of ids in its two columns, in any direction, repeated
    or not. Each round hangs all larger neighbours of a node under its smallest
    neighbour, then all smaller ones, until only stars around the roots are
    left; the number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = written(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = written(
            small.union(low.select("node", F.col("low"))).where("node != root").distinct(), "edges")
