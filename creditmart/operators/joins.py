"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a borrower holding
a third of all label rows would make one task do a third of the join. Here the
keys of the left side holding at least ``hot_share`` of its rows are found
with one aggregate (there are at most ``1 / hot_share`` of them, so they are
broadcast as a small table), and the join runs on the key plus a salt:

* a left row of a hot key gets a salt from the hash of the row, in
  ``[0, salt)``, so the rows of one hot key are spread over ``salt`` tasks;
* a right row of a hot key is copied once per salt value, so every salted
  left row still meets all of its partners;
* other rows keep salt 0 and join as usual. Rows with a NULL key never match, so
  they take no part in the join and are only added to the result of a left one.

``salt`` grows with the share of the hottest key so that no task receives
more than about ``hot_share`` of the left rows, up to ``max_salt``. The result
is exactly ``left.join(right, keys, how)``; when no key is hot it is that join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def join_splitting_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_share: float = 0.001,
    max_salt: int = 1024,
) -> DataFrame:
    """``left.join(right, keys, how)`` for ``how`` in ('inner', 'left'), with hot keys salted."""
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins are supported")
    keys = list(keys)
    joined = _salted_join(left.where(~_any_null(keys)), right, keys, how, hot_share, max_salt)
    return joined if how == "inner" else joined.unionByName(left.where(_any_null(keys)), allowMissingColumns=True)


def _salted_join(left: DataFrame, right: DataFrame, keys: list[str], how: str, hot_share: float, max_salt: int) -> DataFrame:
    spark = left.sparkSession
    out_cols = [*keys, *[c for c in left.columns if c not in keys], *[c for c in right.columns if c not in keys]]

    # One row per key, kept only while the two small reads into the Spark driver below use it.
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        stats = counts.agg(F.sum("_n").alias("total"), F.max("_n").alias("top")).collect()[0]
        total, top = int(stats["total"] or 0), int(stats["top"] or 0)
        threshold = max(1.0, hot_share * total)
        hot_rows = (
            counts.where(F.col("_n") >= F.lit(threshold)).select(*keys).collect()  # at most 1 / hot_share keys
            if top >= threshold
            else []
        )
    finally:
        counts.unpersist()
    if not hot_rows:
        return left.join(right, keys, how).select(*out_cols)

    salt = int(min(max_salt, max(2, math.ceil(top / threshold))))
    hot = F.broadcast(spark.createDataFrame(hot_rows, left.select(*keys).schema).withColumn("_hot", F.lit(True)))

    flagged_left = left.join(hot, keys, "left")
    spread = flagged_left.withColumn(
        "_salt",
        F.when(
            F.coalesce(F.col("_hot"), F.lit(False)),
            F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt)),
        ).otherwise(F.lit(0)),
    ).drop("_hot")
    flagged_right = right.join(hot, keys, "left")
    copies = F.when(F.coalesce(F.col("_hot"), F.lit(False)), F.sequence(F.lit(0), F.lit(salt - 1))).otherwise(
        F.array(F.lit(0))
    )
    replicated = flagged_right.withColumn("_salt", F.explode(copies)).drop("_hot")
    return spread.join(replicated, [*keys, "_salt"], how).select(*out_cols)


def latest_known(moments: DataFrame, rows: DataFrame, key: str, moment: str, available: Column, latest: Sequence[str]) -> DataFrame:
    """For each (``key``, ``moment``), the latest of the ``rows`` of its key that were available before it.

    ``available`` is the date from whose next day on a row counts. Among those that
    count, the greatest by the ``latest`` columns wins. Returns one row per distinct
    pair of ``moments``, with the row found as the struct ``known``, null where there
    is none. Moments and rows are put in one order and read once, so no pair of them
    is ever formed; a key's rows lie together in one task.
    """
    asked = moments.where(F.col(key).isNotNull() & F.col(moment).isNotNull()).select(key, moment).distinct()
    row = F.struct(*latest, *[c for c in rows.columns if c not in latest])
    timeline = asked.select(key, F.col(moment).alias("_at"), F.lit(False).alias("_is_row"), F.lit(None).alias("_row")).unionByName(
        rows.where(F.col(key).isNotNull()).select(key, available.alias("_at"), F.lit(True).alias("_is_row"), row.alias("_row")))
    so_far = Window.partitionBy(key).orderBy("_at", "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.withColumn("known", F.max("_row").over(so_far)).where(~F.col("_is_row")).select(key, F.col("_at").alias(moment), "known")
