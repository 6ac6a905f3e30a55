"""Nearest neighbours by multiprobe p-stable hashing.

Every vector, scaled to length 1, is projected on random normal directions, and
each projection falls into a slot. A table's slots together name a bucket. A
query looks into its own bucket and into buckets one slot off, those most likely
to hold near vectors first: a slot is likely if the query lies close to its
edge. Candidates of all tables are then compared exactly, in blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.minhash import FACTOR, mixed
from creditmart.llm.tables import written

#: Tables, directions in each, width of a slot, and buckets that a query visits in each table.
TABLES, DIRECTIONS, SLOT_WIDTH, PROBES = 6, 5, 1.5, 60
#: Vectors of a bucket, and queries, that meet in one task.
BLOCK_ROWS = 4_096
SEED = 17


def slots(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each vector in each direction, and how far into the slot it lies (0 to 1)."""
    random = np.random.default_rng((SEED, table, vectors.shape[1]))
    directions, offsets = random.normal(size=(vectors.shape[1], DIRECTIONS)), random.uniform(0, SLOT_WIDTH, DIRECTIONS)
    place = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions + offsets) / SLOT_WIDTH
    return np.floor(place).astype(np.int64), place - np.floor(place)


def bucket_keys(slot: np.ndarray, table: int, dimensions: int) -> np.ndarray:
    keys = np.full(slot.shape[:-1], table * 65_536 + dimensions, np.uint64)
    for i in range(DIRECTIONS):
        keys = mixed(keys * FACTOR + slot[..., i].astype(np.uint64))
    return keys.view(np.int64)


def probed_slots(slot: np.ndarray, inside: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` most promising buckets of each vector, as slots, its own first."""
    steps = np.array(list(itertools.product((0, -1, 1), repeat=DIRECTIONS)))
    distance = (inside**2) @ (steps == -1).T + ((1 - inside) ** 2) @ (steps == 1).T
    return slot[:, None, :] + steps[np.argsort(distance, axis=1, kind="stable")[:, :probes]]


def hashed(vectors: DataFrame, probes: int) -> DataFrame:
    """(bucket, id, vector), one row for each table and visited bucket."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, lengths = batch.column("vector"), batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = pa.array(np.flatnonzero(lengths == length))
                own = column.take(rows)
                matrix = own.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
                for table in range(TABLES):
                    slot, inside = slots(matrix, table)
                    keys = bucket_keys(probed_slots(slot, inside, probes), table, int(length))
                    for first in range(0, keys.shape[0], 1_000):
                        part = np.arange(first, min(first + 1_000, keys.shape[0])).repeat(keys.shape[1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys[first:first + 1_000].ravel()), batch.column("id").take(rows).take(pa.array(part)), own.take(pa.array(part))],
                            ["bucket", "id", "vector"])

    return vectors.mapInArrow(visit, "bucket long, id long, vector array<float>")


def nearest_in_buckets(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): for each query and bucket, the nearest vectors of each block.

    A large bucket is cut into blocks on both sides, and every pair of blocks is a task of its own.
    """
    many = index.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("i_blocks"))
    asked = queries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("q_blocks"))
    blocks = many.join(asked, "bucket")

    def dealt(rows: DataFrame, own: str, other: str, i: str, j: str) -> DataFrame:
        block: Column = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return (rows.join(blocks, "bucket").withColumn(i, block)
                .withColumn(j, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("bucket", "i", "j", "id", "vector"))

    def compare(left, right):
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, query_ids = right.column("id").to_numpy(), left.column("id").to_numpy()
            one, all_ = (t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(t.num_rows, -1)
                         for t in (left, right))
            sizes, own = np.linalg.norm(all_, axis=1), np.linalg.norm(one, axis=1)
            some = min(len(ids), 3 * k)
            for first in range(0, len(one), 512):
                part = slice(first, first + 512)
                rough = one[part] @ all_.T / sizes
                rough[query_ids[part, None] == ids] = -np.inf
                near = np.argpartition(-rough, some - 1, axis=1)[:, :some]
                # products of single rows are the same in every block, so equal vectors tie exactly
                score = (one[part][:, None, :] * all_[near]).sum(axis=2) / (own[part, None] * sizes[near])
                order = np.lexsort((ids[near], -score), axis=1)[:, :k + 1]
                near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
                other = ids[near] != query_ids[part, None]
                found["query_id"].append(np.repeat(query_ids[part], other.sum(axis=1)))
                found["vec_id"].append(ids[near][other])
                found["score"].append(score[other])
        return pa.table({name: np.concatenate([np.zeros(0, np.float64 if name == "score" else np.int64), *parts]) for name, parts in found.items()})

    keys = ["bucket", "i", "j"]
    return dealt(queries, "q_blocks", "i_blocks", "j", "i").groupBy(*keys).cogroup(
        dealt(index, "i_blocks", "q_blocks", "i", "j").groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """The ``k`` nearest vectors by cosine of every row whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id and embedding (array<float>). Returns query_id, rank
    (1 is nearest; ties go to the smaller vec_id), vec_id and score, or all
    candidates if there are fewer. Rows with a null vec_id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part. Of
    rows that share a vec_id, one takes part. Only vectors of equal length are
    compared. Other columns are ignored.

    Of equal vectors only the k + 1 smallest vec_ids can be an answer, so a large
    group of copies adds no more to its bucket. Queries whose buckets hold too few
    candidates are compared with all vectors.
    """
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0))
             .groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(parts.cast("array<float>")).alias("vector")))
    valid = written(valid, "vectors")
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = written(valid.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy"), "index")
    asking = valid.where(F.col("id") % every == 0)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def merged(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = written(merged(nearest_in_buckets(hashed(asking, PROBES), hashed(index, 1), k)), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = written(asking.join(full, "id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    everywhere = F.size("vector").cast("long").alias("bucket")
    rest = merged(nearest_in_buckets(short.select(everywhere, "id", "vector"), index.select(everywhere, "id", "vector"), k))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
