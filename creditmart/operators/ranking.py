"""Exact ranks and running sums at scale.

A window ordered over a whole group (a label class, a split) would put every
row of that group in one task. Instead rows are cut into ``buckets`` ordered
ranges; the per-(group, bucket) totals -- a table of at most
``groups x buckets`` rows -- are turned into running totals and joined back,
and only the rows of one (group, bucket) are ordered together. The results are
exact whatever the cut points.

Two ways to form buckets:

* ``quantile_buckets``: ranges of a numeric key cut at approximate quantiles
  and assigned by binary search, so equal keys always share a bucket (for
  scores and values);
* ``hash_buckets``: ranges of a seeded hash, for a reproducible shuffle that
  depends neither on partitioning nor on the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_BUCKETS = 256
#: Rows of a hash bucket, on average, when their number is not given.
BUCKET_ROWS = 500_000


def _group_cols(partition_cols: Sequence[str]) -> list[str]:
    return list(partition_cols) if partition_cols else []


def quantile_buckets(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``: the ordered range of ``key`` the row falls in, cut at approximate quantiles.

    The cut points (at most ``buckets - 1`` numbers) come from one
    ``percentile_approx`` aggregate; rows are assigned with MLlib's
    ``Bucketizer`` (a binary search per row). Equal keys always share a bucket
    and a higher bucket only holds higher keys, which is all the exact running
    sums need; the quantile cuts only keep the buckets balanced.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    as_double = df.withColumn("_key", F.col(key).cast("double"))
    cuts = as_double.agg(F.percentile_approx("_key", fractions, 10000)).collect()[0][0] if fractions else None
    splits = sorted({float(c) for c in (cuts or []) if c is not None and c == c and abs(c) != float("inf")})
    if not splits:
        return as_double.drop("_key").withColumn(BUCKET, F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")], inputCol="_key", outputCol=BUCKET, handleInvalid="keep"
    )
    return bucketizer.transform(as_double).withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_key")


def hash_buckets(df: DataFrame, seed: int, buckets: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``_hash`` (a seeded 64-bit hash of the row) and ``_bucket``, the part of the hash range it lies in."""
    cols = list(cols) if cols else df.columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return df.withColumn("_hash", h).withColumn(BUCKET, F.floor((F.col("_hash") / F.lit(2.0**64) + 0.5) * int(buckets)))


def exclusive_running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each row, the sums of ``value_cols`` over rows strictly before it within its group.

    The order is by ``_bucket`` first, then ``order_cols`` (which should make
    the order total). Adds ``<value>_before`` columns and drops ``_bucket``.
    """
    groups = _group_cols(partition_cols)
    keyed = df if groups else df.withColumn("_all", F.lit(0))
    gcols = groups or ["_all"]
    totals = keyed.groupBy(*gcols, BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_buckets = Window.partitionBy(*gcols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*gcols, BUCKET]
    offsets = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"_t_{v}").over(w_buckets), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    # Null-safe keys: a NULL group is a group like any other.
    matches = [keyed[k].eqNullSafe(offsets[f"_k{i}"]) for i, k in enumerate(keys)]
    joined = keyed.join(offsets, matches, "inner").drop(*[f"_k{i}" for i in range(len(keys))])
    w_rows = Window.partitionBy(*gcols, BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *keyed.columns,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w_rows), F.lit(0))).alias(f"{v}_before") for v in value_cols],
    ).drop(BUCKET)
    return out if groups else out.drop("_all")


def exact_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    seed: int,
    buckets: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """A 0-based position of each row within its group in a seeded pseudo-random order.

    The order is by (hash, every column), so the same rows get the same positions
    however the input is partitioned; identical rows are interchangeable. The
    number of buckets follows the number of rows unless it is given.
    """
    buckets = buckets or max(1, ceil(df.count() / BUCKET_ROWS))
    original = df.columns
    hashed = hash_buckets(df, seed, buckets, original).withColumn("_one", F.lit(1).cast("long"))
    ranked = exclusive_running_sums(hashed, partition_cols, ["_hash", *original], ["_one"])
    return ranked.withColumnRenamed("_one_before", rank_col).drop("_one", "_hash")
