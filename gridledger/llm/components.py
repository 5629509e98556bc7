"""Connected components of a graph that fits on no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``: bigint) with the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Minima are
    grouped sums with a map-side combine and neighbours are reached by joins, so
    a node with very many links burdens no single task. Returns ``node`` and
    ``component``; nodes without links to others do not appear.
    """
    stars = scratch.save(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.groupBy("node").agg(F.min("root").alias("component")).unionByName(
                stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            )
        before, old = state, stars
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        stars = scratch.save(
            large.join(least, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("x"))
            .select(F.col("x.node").alias("node"), F.col("x.least").alias("root"))
            .where("node != root")
            .distinct()
        )
        scratch.drop(old)
