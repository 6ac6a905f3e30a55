"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.sources.workspace import checkpoint_dir


def _to_lowest(near: DataFrame) -> DataFrame:
    """``near`` (node, other) with the lowest of each node and its others; a node with many others is combined before the shuffle."""
    lowest = near.groupBy("node").agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
    return near.join(lowest, "node")


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, first) for every member of ``links`` (a, b) but the first of its group; first is the smallest of the group.

    Each step links a node's larger neighbours, then its smaller ones, to the smallest
    of them all. That shortens chains by a constant factor, so even long ones take
    few steps, and no group is ever gathered in one task.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("first")).distinct().checkpoint()
    before, state = None, ()
    while state != before:
        before = state
        up = pairs.select(F.col("member").alias("node"), F.col("first").alias("other"))
        down = pairs.select(F.col("first").alias("node"), F.col("member").alias("other"))
        larger = _to_lowest(up.union(down)).where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct()
        smaller = _to_lowest(larger)
        pairs = (smaller.select(F.explode(F.array("node", "other")).alias("member"), F.col("lowest").alias("first"))
                 .where("member <> first").distinct().checkpoint())
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("member", "first"))).first())
    return pairs
