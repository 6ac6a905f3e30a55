"""Distribution profiling: frequencies, histograms, kernel densities, exact quantiles, correlations, PSI.

Every profile is computed in a bounded number of passes. Per-feature summary
statistics (a handful of numbers per feature) are collected and applied as
literals; data rows are unpivoted to (feature, value) only after they have
been reduced to bin indices or distinct values, and counted with map-side
combining.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from creditmart.operators.ranking import exclusive_running_sums, quantile_buckets

HISTOGRAM_SCHEMA = StructType(
    [
        StructField("feature", StringType()),
        StructField("bin", IntegerType()),
        StructField("bin_start", DoubleType()),
        StructField("bin_end", DoubleType()),
    ]
)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> list:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n).collect()


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.desc("row_count"), F.asc(col))


def _finite(c: Column) -> Column:
    v = c.cast("double")
    return F.when(~F.isnan(v), v)


def feature_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float, int]]:
    """(min, max, non-null count) per feature from one aggregate; a few numbers per feature."""
    aggs = []
    for c in features:
        v = _finite(F.col(c))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.count(v).alias(f"{c}__n")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__min"], row[f"{c}__max"], int(row[f"{c}__n"])) for c in features}


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    """(start, end, width) of an equal-width histogram; a constant feature spans value +- 0.5."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def _bin_index(v: Column, start: float | Column, width: float | Column, bins: int) -> Column:
    """Equal-width bin of a value, clamped to [0, bins - 1]; NULL stays NULL (``greatest`` would skip it)."""
    raw = F.floor((v - F.lit(start)) / F.lit(width)).cast("int")
    # the quotient can round across an edge: the edges themselves decide
    raw = (raw + F.when(v >= F.lit(start) + (raw + 1) * F.lit(width), 1).when(v < F.lit(start) + raw * F.lit(width), -1).otherwise(0)).cast("int")
    return F.when(v.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))


def histogram(df: DataFrame, features: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms of many features in one pass; empty bins are returned with count 0.

    Bin b covers [start + b*w, start + (b+1)*w); the maximum falls in the last
    bin. Features without values give no rows.
    """
    spark = df.sparkSession
    ranges = feature_ranges(df, features)
    present = [c for c in features if ranges[c][2] > 0]
    if not present:
        return spark.createDataFrame([], StructType([*HISTOGRAM_SCHEMA.fields, StructField("count", LongType())]))
    edges = {c: bin_edges(ranges[c][0], ranges[c][1], bins) for c in present}
    # One bin expression for all features: one for each would be too much code for Spark to compile.
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), _finite(F.col(c)).alias("value")) for c in present])))
    starts = spark.createDataFrame([(c, edges[c][0], edges[c][2]) for c in present], "feature string, start double, width double")
    pairs = values.where(F.col("value").isNotNull()).join(F.broadcast(starts), "feature").select(
        "feature", _bin_index(F.col("value"), F.col("start"), F.col("width"), bins).alias("bin"))
    counts = pairs.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine_rows = [
        (c, b, edges[c][0] + b * edges[c][2], edges[c][0] + (b + 1) * edges[c][2]) for c in present for b in range(bins)
    ]
    spine = spark.createDataFrame(spine_rows, HISTOGRAM_SCHEMA)
    return spine.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def kernel_density(
    df: DataFrame, features: Sequence[str], points: int = 200, bins: int = 30, batch_rows: int = 4096
) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points over [min, max], also scaled to histogram counts.

    Bandwidth h = s * n^(-1/5) with s the sample deviation; features with
    fewer than two values or no spread give no rows. Rows are first reduced to
    (feature, value, count) by a hash aggregate; each task then adds up the
    kernels of its distinct values at the grid points with NumPy, and Spark
    sums those partial curves per (feature, point). The grid parameters are a
    few numbers per feature, shipped with the task.
    """
    spark = df.sparkSession
    aggs = []
    for c in features:
        v = _finite(F.col(c))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.count(v).alias(f"{c}__n"),
                 F.stddev_samp(v).alias(f"{c}__s")]
    row = df.agg(*aggs).collect()[0]
    params: dict[str, tuple[int, float, float, float, float]] = {}
    for c in features:
        n, s, lo, hi = int(row[f"{c}__n"]), row[f"{c}__s"], row[f"{c}__min"], row[f"{c}__max"]
        # A column whose values are all equal has no spread, even when rounding leaves s a hair above 0.
        if n >= 2 and s is not None and s > 0 and hi > lo:
            params[c] = (n, s * n ** (-0.2), lo, (hi - lo) / (points - 1), bin_edges(lo, hi, bins)[2])
    schema = "feature string, point int, x double, density double, scaled double"
    if not params:
        return spark.createDataFrame([], schema)
    names = list(params)
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), _finite(F.col(c)).alias("v")) for c in names]))
    ).where(F.col("v").isNotNull())
    distinct = values.groupBy("feature", "v").agg(F.count(F.lit(1)).cast("double").alias("w"))

    def partial_curves(batches):
        import numpy as np
        import pandas as pd

        grid = np.arange(points, dtype="float64")
        for batch in batches:
            for feature, part in batch.groupby("feature", sort=False):
                _, h, lo, step, _ = params[feature]
                x = lo + grid * step
                v = part["v"].to_numpy()
                w = part["w"].to_numpy()
                total = np.zeros(points)
                for i in range(0, len(v), batch_rows):
                    z = (x[None, :] - v[i : i + batch_rows, None]) / h
                    total += (w[i : i + batch_rows, None] * np.exp(-0.5 * z * z)).sum(axis=0)
                yield pd.DataFrame({"feature": feature, "point": grid.astype("int32"), "k": total})

    sums = (
        distinct.mapInPandas(partial_curves, "feature string, point int, k double")
        .groupBy("feature", "point")
        .agg(F.sum("k").alias("k"))
    )
    grid_rows = [
        (c, p, lo + p * step, float(n), float(h), float(width))
        for c, (n, h, lo, step, width) in params.items()
        for p in range(points)
    ]
    grid = spark.createDataFrame(grid_rows, "feature string, point int, x double, n double, h double, width double")
    joined = grid.join(sums, ["feature", "point"], "left")
    density = F.coalesce(F.col("k"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return joined.select(
        "feature", "point", "x", density.alias("density"), (density * F.col("n") * F.col("width")).alias("scaled")
    )


def exact_quantile(df: DataFrame, col: str, q: float, buckets: int = 256) -> DataFrame:
    """Exact quantile with linear interpolation between order statistics; one row (quantile, value).

    Values are reduced to (value, count) pairs and ranked with bucketed running
    sums; only the total count reaches the Spark driver.
    """
    values = df.select(_finite(F.col(col)).alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    n = int(counts.agg(F.coalesce(F.sum("c"), F.lit(0))).collect()[0][0])
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(float(q), None)], "quantile double, value double")
    p = q * (n - 1)
    i = math.floor(p)
    j = min(i + 1, n - 1)
    ranked = exclusive_running_sums(quantile_buckets(counts, "v", buckets), [], ["v"], ["c"])

    def covers(k: int) -> Column:
        return (F.col("c_before") <= F.lit(k)) & (F.lit(k) < F.col("c_before") + F.col("c"))

    picked = ranked.where(covers(i) | covers(j)).agg(
        F.max(F.when(covers(i), F.col("v"))).alias("vi"), F.max(F.when(covers(j), F.col("v"))).alias("vj")
    )
    return picked.select(
        F.lit(float(q)).alias("quantile"),
        (F.col("vi") + F.lit(p - i) * (F.col("vj") - F.col("vi"))).alias("value"),
    )


def trim_upper_tail(df: DataFrame, col: str, q: float = 0.99) -> DataFrame:
    """Rows whose value is non-NULL and at most the exact ``q`` quantile (rows above are removed, not capped)."""
    bound = exact_quantile(df, col, q).collect()[0]["value"]
    if bound is None:
        return df.limit(0)
    return df.where(F.col(col).isNotNull() & (F.col(col).cast("double") <= F.lit(float(bound))))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair after listwise deletion, as (col_a, col_b, corr).

    The matrix comes from MLlib's ``Correlation`` (one distributed aggregate of
    the Gramian); only the k x k result reaches the Spark driver. NULL for a
    constant column or fewer than two rows, and exactly 1 on a defined diagonal.
    """
    spark = df.sparkSession
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True)))
    numeric = complete.select(*[F.col(c).cast("double").alias(c) for c in cols])
    stats = numeric.agg(
        F.count(F.lit(1)).alias("n"), *[(F.max(c) > F.min(c)).alias(c) for c in cols]
    ).collect()[0]
    defined = {c: stats["n"] >= 2 and bool(stats[c]) for c in cols}
    matrix = None
    if stats["n"] >= 2:
        vectors = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(numeric).select("_v")
        matrix = Correlation.corr(vectors, "_v", "pearson").collect()[0][0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            value = None
            if defined[a] and defined[b] and matrix is not None:
                value = 1.0 if i == j else float(matrix[i, j])
                if math.isnan(value):
                    value = None
            rows.append((a, b, value))
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def population_stability(
    df: DataFrame,
    features: Sequence[str],
    baseline: Column,
    period: Column,
    periods: Sequence,
    bins: int = 10,
    floor: float = 1e-4,
) -> DataFrame:
    """PSI of each feature for each period against the baseline rows.

    Bins are equal-width over the baseline [min, max] of each feature;
    values outside go to the first or last bin. Shares are floored at
    ``floor``; psi = sum over bins of (p - q) * ln(p / q). A period without
    non-NULL values of a feature gives no row.
    """
    spark = df.sparkSession
    ranges = feature_ranges(df.where(baseline), features)
    present = [c for c in features if ranges[c][2] > 0]
    schema = "feature string, snapshot_date date, psi double"
    if not present:
        return spark.createDataFrame([], schema)

    def bin_of(c: str) -> Column:
        lo, hi, _ = ranges[c]
        v = _finite(F.col(c))
        if hi == lo:
            return F.when(v.isNotNull(), F.when(v <= F.lit(lo), F.lit(0)).otherwise(F.lit(bins - 1)))
        return _bin_index(v, lo, (hi - lo) / bins, bins)

    tagged = df.where(baseline | period.isin(list(periods))).select(
        F.when(baseline, F.lit("base")).otherwise(F.lit("period")).alias("_side"),
        period.alias("snapshot_date"),
        *[bin_of(c).alias(c) for c in present],
    )
    pairs = tagged.select(
        "_side",
        "snapshot_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("bin")) for c in present])),
    ).where(F.col("bin").isNotNull())
    ref = (
        pairs.where(F.col("_side") == "base")
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("q_n"))
    )
    cur = (
        pairs.where((F.col("_side") == "period") & F.col("snapshot_date").isin(list(periods)))
        .groupBy("feature", "snapshot_date", "bin")
        .agg(F.count(F.lit(1)).alias("p_n"))
    )
    present_periods = cur.select("feature", "snapshot_date").distinct()
    spine = present_periods.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    full = spine.join(cur, ["feature", "snapshot_date", "bin"], "left").join(ref, ["feature", "bin"], "left")
    full = full.fillna(0, subset=["p_n", "q_n"])
    w_period = Window.partitionBy("feature", "snapshot_date")
    p = F.greatest(F.col("p_n") / F.sum("p_n").over(w_period), F.lit(floor))
    q = F.greatest(F.col("q_n") / F.sum("q_n").over(w_period), F.lit(floor))
    terms = full.select("feature", "snapshot_date", ((p - q) * F.log(p / q)).alias("t"))
    return terms.groupBy("feature", "snapshot_date").agg(F.sum("t").alias("psi"))
