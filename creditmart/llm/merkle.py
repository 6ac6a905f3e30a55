"""Merkle manifests: one root that stands for a whole table, and a proof for each row.

The rows of each tree (say, of each source) are leaves in a fixed order. Every 16
consecutive nodes are hashed into one, until a single node is left, the subroot.
The subroots form one more tree, whose root stands for the table.

Leaves are dealt into aligned blocks, and each block hashes its own subtree. Blocks
then exchange roots like the wires of a butterfly network: in each round, a block
meets those of up to 15 neighbouring subtrees, and all of them hash the common
parent. So every block learns all siblings on its way to the root while it climbs,
and nothing has to be sent back down. Nothing but a block's own leaves and path is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import written

FANOUT = 16
#: Leaves of a block: two levels of the tree.
BLOCK_LEAVES = FANOUT**2
PATH = "array<struct<place: bigint, siblings: array<string>>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two different rows read the same."""
    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def parent(node: Column, level: Column) -> Column:
        siblings, place = level["siblings"], level["place"].cast("int")
        return node_digest(F.concat(F.slice(siblings, 1, place), F.array(node), F.slice(siblings, place + 1, FANOUT)))

    return F.aggregate(proof, leaf, parent)


def node_digest(run: Column) -> Column:
    return F.sha2(F.array_join(run, ""), 256)


def step(place: Column, run: Column) -> Column:
    """One level of a proof: the node's place in its run, and the run's other nodes."""
    at = place.cast("int")
    return F.struct(place.cast("long").alias("place"),
                    F.concat(F.slice(run, 1, at), F.slice(run, at + 2, FANOUT)).alias("siblings"))


def in_order(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, order, leaf, ...) with their place in their tree, from 0, and its number of leaves.

    Ranges of the order are numbered separately, so a tree with most of the rows
    is no single task's work.
    """
    sort = ["tree", "order", "leaf"]
    sorted_ = written(leaves.repartitionByRange(*sort).sortWithinPartitions(*sort)
                      .withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("n_leaves"))
    return sorted_.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def exchange(nodes: DataFrame, width: int) -> DataFrame:
    """One round: ``nodes`` (tree, node, n_nodes, hash, path), whose hashes stand for subtrees of ``width`` nodes, climb one level.

    A node sends its hash to one node of each neighbouring subtree. The last
    subtree may be smaller; its nodes then serve several receivers each.
    """
    node, n, run = F.col("node"), F.col("n_nodes"), width * FANOUT
    digit, low = F.floor(node % run / width), node % width
    inside = lambda first: F.least(F.lit(width), n - first)
    first_of_run = node - node % run
    sent = nodes.withColumn("first", F.explode(F.sequence(
        first_of_run, F.least(first_of_run + (run - width), n - 1), F.lit(width).cast("long"))))
    receivers = F.when(low < inside(F.col("first")), F.sequence(
        F.col("first") + low, F.col("first") + inside(F.col("first")) - 1, inside(node - low)))
    sent = sent.withColumn("receiver", F.explode(receivers))
    met = sent.groupBy("tree", F.col("receiver").alias("node")).agg(
        F.array_sort(F.collect_list(F.struct(digit.alias("digit"), "hash"))).alias("met"),  # 16 at most
        F.first(F.when(F.col("receiver") == node, F.struct("n_nodes", "hash", "path")), ignorenulls=True).alias("own"))
    climbs, hashes = F.col("own.n_nodes") > width, F.col("met.hash")
    return met.select(
        "tree", "node", F.col("own.n_nodes").alias("n_nodes"),
        F.when(climbs, node_digest(hashes)).otherwise(F.col("own.hash")).alias("hash"),
        F.when(climbs, F.concat("own.path", F.array(step(F.floor(node % run / width), hashes)))).otherwise(F.col("own.path")).alias("path"))


def climbed(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` after all rounds, where the largest tree has ``most`` nodes: each has its tree's root and its path to it."""
    width = 1
    while width < most:
        nodes, width = exchange(nodes, width), width * FANOUT
    return nodes


def build_manifest(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with their subroot, the root, and their proof.

    ``tree`` names the column whose values have a tree each; their subroots are
    ordered by it as text, null first. In a tree, leaves are ordered by ``order``,
    null first, and equal ones by ``leaf``, their digest. A proof has one entry for
    each level up to the root: ``place`` in its run of nodes, and the other nodes of
    the run. ``folded`` leads from a leaf and its proof to the root. Equal rows have
    a leaf each. An empty table has no rows here either. Other columns stay as they
    are, whatever their names; ones called subroot, root or proof are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null first
    placed = in_order(leaves.select(key.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row")))

    block = F.floor(F.col("place") / BLOCK_LEAVES)
    n = F.col("n_leaves")
    parents = F.transform(F.sequence(F.lit(0), F.floor((F.size("low") - 1) / FANOUT).cast("int")),
                          lambda i: node_digest(F.slice("low", i * FANOUT + 1, FANOUT)))
    blocks = written(
        placed.groupBy("tree", block.alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves"), F.first("n_leaves").alias("n_leaves"))
        .withColumn("low", F.col("leaves.leaf")).withColumn("high", F.when(n > 1, parents).otherwise(F.col("low")))
        .select("tree", "node", "n_leaves", "leaves", "high", F.when(n > FANOUT, node_digest("high")).otherwise(F.col("high")[0]).alias("hash")), "blocks")

    nothing = F.array().cast(PATH)
    n_nodes = F.ceil(n / BLOCK_LEAVES)
    most = blocks.agg(F.max(n_nodes)).first()[0] or 0
    paths = climbed(blocks.select("tree", "node", n_nodes.alias("n_nodes"), "hash", nothing.alias("path")), most)
    paths = written(paths.select("tree", "node", F.col("hash").alias("subroot"), "path"), "paths")

    subroots = in_order(paths.where("node = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("subroot").alias("leaf")))
    most = subroots.agg(F.max("n_leaves")).first()[0] or 0
    tops = subroots.select("tree", F.col("place").alias("node"), F.col("n_leaves").alias("n_nodes"), F.col("leaf").alias("hash"), nothing.alias("path"))
    tops = climbed(tops, most).select("node", F.col("hash").alias("root"), F.col("path").alias("top"))
    tops = subroots.join(tops, F.col("place") == F.col("node")).select(F.col("order").alias("tree"), "root", "top")

    place = F.col("one.place") % BLOCK_LEAVES
    run = F.floor(place / FANOUT)
    local = F.concat(
        F.when(n > 1, F.array(step(place % FANOUT, F.slice("leaves.leaf", (run * FANOUT + 1).cast("int"), F.lit(FANOUT))))).otherwise(nothing),
        F.when(n > FANOUT, F.array(step(run, F.col("high")))).otherwise(nothing))
    return (blocks.drop("hash").join(paths, ["tree", "node"]).join(tops, "tree").withColumn("one", F.explode("leaves"))
            .select("one.row.*", "subroot", "root", F.concat(local, "path", "top").alias("proof")))
