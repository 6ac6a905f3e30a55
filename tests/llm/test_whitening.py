"""Whitened embeddings against a full decomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from creditmart.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def test_leading_components():
    random = np.random.default_rng(1)
    spread = random.normal(size=(40, 40))
    turned, _ = np.linalg.qr(spread)
    cases = [spread @ spread.T, turned @ np.diag([5.0] * 6 + [1.0] * 34) @ turned.T,  # clusters of equal values
             np.eye(12), np.diag(np.arange(9.0)), np.array([[3.0]]), np.array([[1.0, 2], [2, 1]]), 1e12 * spread @ spread.T,
             turned[:, :3] @ turned[:, :3].T]
    for matrix in cases:
        k = min(8, len(matrix))
        values, vectors = leading_components(matrix, k)
        size = np.abs(matrix).max()
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:k], abs=1e-12 * size * len(matrix))
        assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-12
        assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * size * len(matrix)


def test_whitening_equals_a_full_decomposition(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 12)) * np.arange(1, 13)).astype(np.float32)
    vectors[100:200] = vectors[0]  # copies
    rows = [(i if i else None, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (904, [float("inf")] * 12)]
    found = whiten(spark.createDataFrame(rows + [(*r, "clash", "clash") for r in odd], SCHEMA).repartition(4), 5).collect()
    assert len(found) == 5 * len(vectors)

    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, own = np.linalg.eigh(centred.T @ centred / len(x))
    values, own = values[::-1][:5], own[:, ::-1][:, :5]
    expected = centred @ own / np.sqrt(values)
    result = np.zeros((len(x), 5))
    apart = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for r in found:
        result[r["vec_id"] or 0, r["component"] - 1] = r["whitened"]
        assert r["deviation"] == apart[r["vec_id"] or 0] and r["n"] == len(x) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(centred.T @ centred / len(x)))
    assert np.abs(result * np.sign((result * expected).sum(axis=0)) - expected).max() < 1e-9


def test_no_variance_and_other_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0]), (4, [7.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r["vec_id"], r["component"]): r["whitened"] for r in whiten(frame).collect()}
    assert {k: v for k, v in found.items() if k[0] < 3} == {(1, 1): None, (1, 2): None, (2, 1): None, (2, 2): None}
    assert abs(found[3, 1]) == abs(found[4, 1]) == 1 and found[3, 1] == -found[4, 1]
    assert whiten(frame.limit(0)).count() == 0
