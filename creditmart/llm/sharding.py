"""Jump consistent hashing of documents into shards, with built-in functions only.

A key's shard depends on the key and the number of shards alone. When a shard is
appended, a key either stays where it is or moves into the new shard, so about
1/(n+1) of the rows move. No ring or lookup table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import written

#: Constants of the published algorithm: the generator's multiplier, its modulus and the 31 bits used per jump.
MULTIPLIER, MODULUS, JUMP_BITS = 2862933555777941757, 2**64, 33

#: Rows of one input partition that are numbered together.
BLOCK_ROWS = 65_536


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of an integer key. A null key counts as 0.

    The 64-bit generator runs in exact decimals, because products of longs
    overflow. Each jump goes forward, so ``shards`` steps always suffice and
    steps after the last jump leave the state as it is.
    """
    unsigned = "decimal(20,0)"
    start = F.coalesce(key.cast(unsigned), F.lit(0).cast(unsigned))
    start = F.when(start < 0, start + F.lit(str(MODULUS)).cast(unsigned)).otherwise(start).cast(unsigned)
    state = F.struct(start.alias("seed"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def step(now: Column, _: Column) -> Column:
        seed = ((now["seed"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1).cast("decimal(1,0)"))
                % F.lit(str(MODULUS)).cast(unsigned)).cast(unsigned)
        low = F.lit(2**JUMP_BITS).cast("decimal(10,0)")
        high = ((seed - seed % low) / low).cast("double")
        jump = F.floor((now["next"] + 1) * (F.lit(float(2**31)) / (high + 1))).cast("long")
        moved = F.struct(seed.alias("seed"), now["next"].alias("shard"), jump.alias("next"))
        return F.when(now["next"] < shards, moved).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state, step, lambda now: now["shard"].cast("int"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Put every document into a shard and give it a slot there.

    Returns one row per row of ``documents``: doc_id, size (UTF-8 bytes of the
    text, plus 8 for its header), text_crc32, law, shard, slot (0, 1, 2 ... in
    each shard, in input order) and grown_shard (the shard if there were one
    more). A null text has no bytes and the checksum 0; rows with equal or null
    doc_id share a shard; other columns are ignored.

    Slots need no sort of a whole shard: blocks of input rows are counted, and a
    row's slot is its place in its block plus the rows of earlier blocks.
    """
    row = F.monotonically_increasing_id()
    rows = written(documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        row.alias("row"),
        F.floor(row / BLOCK_ROWS).alias("block"),
    ), "shards")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "block").count()
               .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    return (rows.withColumn("place", place).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("place") + F.col("offset")).cast("long").alias("slot"), "grown_shard"))
