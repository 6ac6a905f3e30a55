"""Connected components of links between long node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Alternates large-star and small-star steps: first every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour. The
    links shrink to one star per component in a logarithmic number of steps, and
    no step gathers a component in one task.
    """
    pairs = written(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        large = (both.where("other > node").join(lowest, "node")
                 .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = (large.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                 .union(lowest.select("high", F.col("lowest").alias("low"))).distinct())
        pairs = written(small, "links")
