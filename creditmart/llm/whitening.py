"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

Spark adds up exact sums and then the covariance of the centred vectors. Only that
matrix, of one row and column per dimension, reaches the Spark driver. There, its
leading eigenvectors are found without decomposing all of it: Householder
reflections make it tridiagonal, Sturm counts tell how many eigenvalues lie above a
number, so that bisection closes in on each, and inverse iteration gives the
vectors, kept orthogonal where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry c counts as the whole number floor(1024 c) + 100000.
UNITS, SHIFT = 1024, 100_000
#: Vectors handled at once.
BLOCK_ROWS = 4_096
#: Eigenvalues closer than this share of the largest are a cluster.
CLUSTER = 1e-3
#: A pivot that counts as zero, in matrices whose largest entry is 1.
TINY = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections, and these."""
    a, mirrors = matrix.astype(np.float64).copy(), []
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        mirrors.append(mirror)
        inner = a[i + 1:, i + 1:]
        p = inner @ mirror
        q = 2 * (p - (mirror @ p) * mirror)
        inner -= np.outer(mirror, q) + np.outer(q, mirror)
        a[i + 1:, i] -= 2 * mirror * (mirror @ a[i + 1:, i])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def values_above(limits: np.ndarray, diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each limit: the positive terms of its Sturm sequence."""
    term, count = np.ones(len(limits)), np.zeros(len(limits), np.int64)
    for d, e in zip(diagonal, [0.0, *off]):
        term = d - limits - e * e / term
        term = np.where(np.abs(term) < TINY**2, -(TINY**2), term)
        count += term > 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, by bisection."""
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = values_above(middle, diagonal, off) > np.arange(k)
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solved(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a tridiagonal system, by elimination with row exchanges. A zero pivot counts as a tiny one."""
    n = len(diagonal)
    upper, x = np.zeros((n, 3)), right.copy()
    row = [diagonal[0], off[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(row[0]):
            row, below, x[i], x[i + 1] = below, row, x[i + 1], x[i]
        row[0] = row[0] if abs(row[0]) > TINY else TINY
        share = below[0] / row[0]
        upper[i] = row
        row = [below[1] - share * row[1], below[2] - share * row[2], 0.0]
        x[i + 1] -= share * x[i]
    upper[-1] = [row[0] if abs(row[0]) > TINY else TINY, 0, 0]
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - upper[i, 1] * (x[i + 1] if i + 1 < n else 0) - upper[i, 2] * (x[i + 2] if i + 2 < n else 0)) / upper[i, 0]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values, random = leading_values(diagonal, off, k), np.random.default_rng(3)
    vectors = np.zeros((k, len(diagonal)))
    for i, value in enumerate(values):
        near = [j for j in range(i) if values[j] - value <= CLUSTER * max(abs(values[0]), np.finfo(np.float64).tiny)]
        vector = random.normal(size=len(diagonal))
        for _ in range(5):
            vector = solved(diagonal - value, off, vector / np.linalg.norm(vector))
            for _ in range(2):
                for j in near:
                    vector -= (vectors[j] @ vector) * vectors[j]
                vector /= np.linalg.norm(vector)
        vectors[i] = vector
    for i in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, i + 1:]
        part -= 2 * np.outer(part @ mirrors[i], mirrors[i])
    return values * scale, vectors


@dataclass
class Fit:
    """What is known of the vectors of one length: their number, sums, variance and leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """One column per component. One without variance has only NaN."""
        spread = np.where(self.values > self.trace * len(self.sums) * np.finfo(np.float64).eps, self.values, np.nan)
        return self.centred(x) @ self.vectors.T / np.sqrt(spread)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(vec_ids, whole-number vectors), of equal length in each block."""
    for batch in batches:
        column, lengths = batch.column("vector"), batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for first in range(0, len(rows), BLOCK_ROWS):
                part = pa.array(rows[first:first + BLOCK_ROWS])
                flat = column.take(part).flatten().to_numpy(zero_copy_only=False)
                yield batch.column("vec_id").take(part), (np.floor(UNITS * flat).astype(np.int64) + SHIFT).reshape(len(part), length)


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors, the sum over all blocks of a matrix computed from each.

    Tasks add up their own blocks, and Spark adds the matrices row by row.
    """
    def add_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, x in blocks(batches):
            found = measure(x)
            totals[x.shape[1]] = totals[x.shape[1]] + found if x.shape[1] in totals else found
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(len(total), length), "line": np.arange(len(total)),
                                              "total": [line.tobytes() for line in total]})

    def add_all(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(line, kind) for line in table.column("total").to_pylist())
        return pa.table({"length": table.column("length")[:1], "line": table.column("line")[:1], "total": [total.tobytes()]})

    kind = measure(np.zeros((1, 1), np.int64)).dtype
    schema = "length long, line long, total binary"
    lines = vectors.mapInArrow(add_own, schema).groupBy("length", "line").applyInArrow(add_all, schema).collect()
    lines.sort(key=lambda r: (r["length"], r["line"]))
    return {length: np.stack([np.frombuffer(r["total"], kind) for r in lines if r["length"] == length]) for length in {r["length"] for r in lines}}


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vectors`` (vec_id, embedding) projected on their leading components, with variance 1 in each.

    Returns one row per vector and component (from 1, by falling variance): vec_id,
    component, n (vectors of the fit), deviation (exact: the sum over dimensions of
    (n x - sum of x)^2, null beyond the range of a long), whitened, explained (share
    of all variance) and identity_error (how far the covariance of the results is
    from the identity at most).

    Vectors that are null, empty or hold null or non-finite entries take no part.
    Equal rows each count. Vectors of different lengths are fitted apart. A component
    without any variance has a null result. Entries must be smaller than 2^40. Other
    columns are ignored.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    valid = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sums = {length: (int(total[0, -1]), total[0, :-1]) for length, total in added_up(
        valid, lambda x: np.append(x.sum(axis=0), len(x))[None, :]).items()}

    def products(x: np.ndarray) -> np.ndarray:
        n, total = sums.get(x.shape[1], (1, 0))
        centred = (n * x - total) / n
        return centred.T @ centred / n

    fits = {}
    for length, covariance in added_up(valid, products).items():
        values, own = leading_components(covariance, min(components, length))
        fits[length] = Fit(*sums[length], values, own, float(np.trace(covariance)))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        if x.shape[1] not in fits:
            return np.zeros((1, 1))
        result = fits[x.shape[1]].whitened(x)
        return result.T @ result / fits[x.shape[1]].n

    for length, covariance in added_up(valid, whitened_products).items():
        errors = np.abs(covariance - np.eye(len(covariance)))
        fits[length].identity_error = None if np.isnan(errors).all() else float(np.nanmax(errors))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in blocks(batches):
            fit = fits[x.shape[1]]
            k, apart = len(fit.values), fit.n * x - fit.sums
            fits_long = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            result, share = fit.whitened(x).ravel(), fit.values / fit.trace if fit.trace else np.full(k, np.nan)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(result), fit.n)), pa.array(np.repeat((apart**2).sum(axis=1), k), mask=np.repeat(~fits_long, k)),
                pa.array(result, from_pandas=True), pa.array(np.tile(share, len(x)), from_pandas=True),
                pa.array([fit.identity_error] * len(result), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = valid.schema["vec_id"].dataType.simpleString()
    return valid.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
