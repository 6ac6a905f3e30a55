"""Near-duplicate documents: groups linked by similar sets of word shingles.

1. Texts with the same set of shingles form one class, kept once from here on.
2. Each class has a HyperMinHash sketch, cut into bands. Classes that share a
   band are candidates. Each is linked to the first one of its band, which keeps
   the number of links linear, and the linked classes form clusters.
3. Inside a cluster, every two classes are compared unless they are already
   known to be connected: by sketch, and on their full sets if that leaves a
   doubt. A large cluster is cut into blocks, and pairs of blocks are compared in
   separate tasks. A task returns at most one link per class.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.characters import text_slices
from creditmart.llm.components import connected_components
from creditmart.llm.minhash import BANDS, REGISTERS, band_keys, estimated_similarity, mixed, shingle_sets, sketches
from creditmart.llm.tables import written
from creditmart.llm.words import WORD_PATTERN

SHINGLE_WORDS, MIN_PERCENT = 5, 80
#: A block of a cluster holds about so many classes and shingles at most.
BLOCK_CLASSES, BLOCK_SHINGLES = 1_000, 2_000_000


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """row, doc_id, fingerprint (of the text), n_shingles, set_a and set_b (128 bits that stand for the set) and bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                starts, shingles = shingle_sets(texts, shingle_words)
                keys = band_keys(sketches(starts, shingles))
                sums = [np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(seed)))))[starts])
                        for seed in (1, 2)]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("fingerprint"), pa.array(np.diff(starts)),
                     *[pa.array(s.view(np.int64)) for s in sums],
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))],
                    ["row", "doc_id", "fingerprint", "n_shingles", "set_a", "set_b", "bands"])

    return documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("fingerprint"), "text",
    ).mapInArrow(sketch, "row long, doc_id long, fingerprint long, n_shingles long, set_a long, set_b long, bands array<long>")


def linked_classes(nodes: np.ndarray, blocks: np.ndarray, texts: pa.Array, shingle_words: int, min_percent: int) -> list[tuple]:
    """Links that connect all similar classes, comparing across blocks if there are two."""
    starts, shingles = shingle_sets(texts, shingle_words)
    sizes = np.diff(starts)
    registers = sketches(starts, shingles)
    _, shingles = np.unique(shingles, return_inverse=True)
    marks = np.zeros(len(shingles) + 1, np.int32)
    group, links, across = np.arange(len(nodes)), [], blocks.min() != blocks.max()
    share = min_percent / 100
    slack = 5 * np.sqrt(share * (1 - share) / REGISTERS)
    for one in range(len(nodes)):
        others = np.flatnonzero((group != group[one]) & (np.minimum(sizes, sizes[one]) * 100 >= min_percent * np.maximum(sizes, sizes[one])))
        others = others[blocks[others] != blocks[one]] if across else others[others > one]
        sure = (sizes[others] < 4 * REGISTERS) | (sizes[one] < 4 * REGISTERS)  # too small to be judged by their sketches
        if not sure.all():
            others = others[sure | (estimated_similarity(registers[one], registers[others], sizes[one], sizes[others]) >= share - slack)]
        if not len(others):
            continue
        marks[shingles[starts[one]:starts[one + 1]]] = 1
        for first in range(0, len(others), 256):
            part = others[first:first + 256]
            own = np.concatenate([shingles[starts[i]:starts[i + 1]] for i in part])
            common = np.add.reduceat(marks[own], np.concatenate(([0], np.cumsum(sizes[part])[:-1])))
            for other in part[100 * common >= min_percent * (sizes[one] + sizes[part] - common)]:
                if group[other] != group[one]:
                    links.append((int(nodes[one]), int(nodes[other])))
                    group[group == group[other]] = group[one]
        marks[shingles[starts[one]:starts[one + 1]]] = 0
        if not across and (group == group[0]).all():
            break
    return links


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of near-duplicates among ``documents`` (doc_id, text).

    Two documents are linked if their sets share at least ``min_percent`` of
    their shingles. Returns one row per row of ``documents``: doc_id,
    fingerprint (of the text), n_shingles, component_id (the smallest doc_id that
    links reach, itself included), kept (whether that is its own) and group (a
    number that only rows of one group share, whatever their doc_ids). A text that
    is null or has no words is linked with nothing. Rows with null doc_id take
    part; their group has a null component_id only if all its doc_ids are null.
    Other columns are ignored.
    """
    rows = written(sketch_documents(documents, shingle_words), "sketches")
    classes = written(rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "classes")
    chosen = classes.select("node").join(rows, F.col("node") == F.col("row"))

    banded = chosen.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(banded.join(leaders, "band").select(F.col("leader").alias("a"), F.col("node").alias("b")))

    members = written(clusters.join(chosen.select("node", "doc_id", "fingerprint", "n_shingles"), "node"), "clusters")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    tasks = (members.join(blocks, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("node", "block", F.col("doc_id").alias("of"), F.col("fingerprint").alias("print"), "component",
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    # always a merge join: the list of clusters grows with the corpus, so it is never broadcast
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").hint("merge").join(
        tasks, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("print")))

    def compare(table):
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)  # equal rows may stand twice
        own = table.take(first)
        links = linked_classes(nodes, own.column("block").to_numpy(), own.column("text"), shingle_words, min_percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = texts.select("component", "i", "j", "node", "block", "text").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")
    groups = connected_components(links)
    known = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(firsts, "component").select("set_a", "set_b", "component_id", "component", F.lit(True).alias("found"))
    component = F.when(F.col("found"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.drop("bands").join(known, ["set_a", "set_b"], "left")
            .select("doc_id", "fingerprint", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), F.coalesce("component", "row").alias("group")))


def keep_one_of_each(documents: DataFrame, **parameters) -> DataFrame:
    """``documents`` with one row of each group, the one with the smallest doc_id, and all its columns.

    Texts without words are groups of their own, so all of them stay.
    """
    groups = group_near_duplicates(documents, **parameters).where("n_shingles > 0")
    chosen = (groups.groupBy("group").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"))
              .select(F.col("first.doc_id").alias("chosen id"), F.col("first.fingerprint").alias("chosen text")))
    fingerprint = F.xxhash64("text")
    same_row = Window.partitionBy("doc_id", fingerprint).orderBy(F.lit(1))
    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    return (documents.where(has_words)
            .join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen id")) & (fingerprint == F.col("chosen text")), "left_semi")
            .withColumn("copy number", F.row_number().over(same_row)).where("`copy number` = 1").drop("copy number")
            .union(documents.where(~has_words)))
