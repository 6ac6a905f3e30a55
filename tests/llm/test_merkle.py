"""Merkle manifests against hashing whole trees in one place, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from creditmart.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, path string, root string, place string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes):
    """All levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings_of(levels, place):
    found = []
    for level in levels[:-1]:
        first = place - place % 16
        found += [node for i, node in enumerate(level[first:first + 16], first) if i != place]
        place //= 16
    return found


@pytest.fixture(scope="module")
def rows():
    sizes = {"a": 4_400, "b": 4_096, "c": 257, "d": 256, "é": 17, "e": 16, "": 2, None: 1}
    made = [(i * 7 % 10_007, source, f"text {i} of {source}") for source, n in sizes.items() for i in range(n)]
    made += [(3, "g", "twice"), (3, "g", "twice"), (3, "g", None), (None, "g", ""), (None, "g", "no id")]
    return made


def test_roots_and_proofs(spark, rows):
    documents = spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in rows], SCHEMA).repartition(5)
    manifest = merkle.build_manifest(
        documents.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))), "source", "doc_id")
    found = manifest.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows) and {r["tree"] for r in found} == {"clash"}

    trees = {}
    for doc_id, source, text in rows:
        trees.setdefault(source, []).append(((doc_id is not None, doc_id or 0), leaf(doc_id, source, text)))
    trees = {source: levels_of([node for _, node in sorted(own)]) for source, own in trees.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    top = levels_of([trees[source][-1][0] for source in order])
    expected = sorted((node, trees[source][-1][0], top[-1][0], siblings_of(trees[source], i) + siblings_of(top, order.index(source)))
                      for source in order for i, node in enumerate(trees[source][0]))
    assert sorted((r["leaf"], r["subroot"], r["root"], [s for level in r["proof"] for s in level["siblings"]]) for r in found) == expected
    assert all(r["folded"] == r["root"] for r in found)


def test_a_changed_row_breaks_its_proof_alone(spark, rows):
    documents = spark.createDataFrame(rows[:600], "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))
    manifest = merkle.build_manifest(documents.select(
        "doc_id", "source", merkle.leaf_digest(F.col("text")).alias("leaf"), merkle.leaf_digest(changed).alias("now")), "source", "doc_id")
    broken = manifest.where(merkle.folded(F.col("now"), F.col("proof")) != F.col("root")).collect()
    assert [r["doc_id"] for r in broken] == [7]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "abc")], "doc_id long, source string, leaf string")
    row = merkle.build_manifest(one, "source", "doc_id").first()
    assert (row["subroot"], row["root"], row["proof"]) == ("abc", "abc", [])
    assert merkle.build_manifest(one.limit(0), "source", "doc_id").count() == 0
