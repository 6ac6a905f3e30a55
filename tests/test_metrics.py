"""Metrics, quantiles, scaler, splits and histograms against brute force and known values."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from creditmart.models.metrics import gini, roc_auc
from creditmart.models.splits import TimeWindows, class_quotas, stratified_folds, stratified_split
from creditmart.operators.profiling import correlation_matrix, exact_quantile, histogram, trim_upper_tail


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_known_value(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, s double")
    row = gini(df, "label", "s").collect()[0]
    assert row["auc"] == 0.875 and row["gini"] == 0.75


def test_auc_matches_brute_force_with_ties_and_groups(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 1), float(rng.randint(0, 30))) for g in ("a", "b") for _ in range(300)]
    rows += [("c", 1, 1.0), ("c", 1, 2.0)]
    df = spark.createDataFrame(rows, "g string, label int, s double").repartition(5)
    got = {r["g"]: r["auc"] for r in roc_auc(df, "label", "s", ["g"], buckets=4).collect()}
    for g in ("a", "b"):
        sub = [(l, s) for gg, l, s in rows if gg == g]
        assert abs(got[g] - brute_auc([l for l, _ in sub], [s for _, s in sub])) < 1e-12
    assert got["c"] is None


def test_auc_unchanged_by_monotone_rescaling(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(200)]
    df = spark.createDataFrame(rows, "label int, s double").withColumn("t", F.exp(F.col("s") * 3) + 5)
    a = roc_auc(df, "label", "s").collect()[0]["auc"]
    b = roc_auc(df, "label", "t").collect()[0]["auc"]
    assert abs(a - b) < 1e-12


def test_exact_quantile_and_trim(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "v double").repartition(3)
    assert abs(exact_quantile(df, "v", 0.99, buckets=8).collect()[0]["value"] - 99.01) < 1e-9
    assert trim_upper_tail(df, "v", 0.99).count() == 99
    values = [float(x) for x in np.random.default_rng(1).integers(0, 50, 777)]
    df2 = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.0, 0.37, 0.5, 0.99, 1.0):
        assert abs(exact_quantile(df2, "v", q, buckets=5).collect()[0]["value"] - float(np.quantile(values, q))) < 1e-9


def test_windows_of_training_date():
    w = TimeWindows.for_train_date("2024-09-01")
    assert (str(w.dev_start), str(w.dev_end), str(w.oot_start), str(w.oot_end)) == (
        "2023-07-01", "2024-06-30", "2024-07-01", "2024-08-31")


def test_split_sizes_and_stability(spark):
    assert class_quotas({0: 7, 1: 3}, 0.2) == {0: 6, 1: 2}
    rows = [(i, i % 7 == 0 and 1 or 0) for i in range(1000)] + [(5, 0)] * 3
    df = spark.createDataFrame(rows, "id int, label int")
    a = stratified_split(df.repartition(7), buckets=8)
    b = stratified_split(df.coalesce(1), buckets=8)
    assert sorted(a.collect()) == sorted(b.collect())
    n = df.count()
    counts = {(r["split"], r["label"]): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert counts[("test", 0)] + counts[("test", 1)] == -(-n * 2 // 10)
    folds = stratified_folds(a.where("split = 'train'"), buckets=8)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r["label"] == label]
        assert len(s) == 3 and max(s) - min(s) <= 1


def test_histogram_counts_and_constant_feature(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=500).tolist()
    df = spark.createDataFrame([(v, 3.0, None) for v in values] + [(None, None, None)] * 7, "x double, k double, e double")
    hist = histogram(df, ["x", "k", "e"], 30).collect()
    xs = sorted((r["bin"], r["count"]) for r in hist if r["feature"] == "x")
    assert len(xs) == 30 and sum(c for _, c in xs) == 500
    expected, _ = np.histogram(values, bins=30)
    assert [c for _, c in xs] == expected.tolist()
    ks = {r["bin"]: (r["count"], r["bin_start"]) for r in hist if r["feature"] == "k"}
    assert ks[15][0] == 500 and abs(ks[0][1] - 2.5) < 1e-12
    assert not [r for r in hist if r["feature"] == "e"]


def test_correlation_matrix_matches_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(60, 3))
    data[:, 2] = data[:, 0] * 2 + rng.normal(size=60) * 0.1
    df = spark.createDataFrame([tuple(map(float, r)) + (1.0,) for r in data], "a double, b double, c double, k double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    ref = np.corrcoef(data.T)
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert abs(got[(x, y)] - ref[i, j]) < 1e-9
    assert got[("k", "a")] is None and got[("k", "k")] is None and len(got) == 16


def test_kernel_density_matches_direct_sum(spark):
    from creditmart.operators.profiling import kernel_density

    rng = np.random.default_rng(9)
    xs = np.round(rng.normal(50, 10, 400), 1)
    df = spark.createDataFrame([(float(v), 7.0) for v in xs], "x double, k double").repartition(4)
    rows = kernel_density(df, ["x", "k"], 200, 30, batch_rows=64).collect()
    assert {r["feature"] for r in rows} == {"x"}
    got = {r["point"]: r for r in rows}
    assert len(got) == 200
    n, s = len(xs), xs.std(ddof=1)
    h = s * n ** -0.2
    grid = xs.min() + np.arange(200) * (xs.max() - xs.min()) / 199
    dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    width = (xs.max() - xs.min()) / 30
    for p in (0, 57, 199):
        assert abs(got[p]["x"] - grid[p]) < 1e-9
        assert abs(got[p]["density"] - dens[p]) < 1e-12
        assert abs(got[p]["scaled"] - dens[p] * n * width) < 1e-9


def test_running_sums_keep_null_groups(spark):
    from creditmart.operators.ranking import exact_rank

    df = spark.createDataFrame([(None, i) for i in range(5)] + [("a", i) for i in range(3)], "g string, v int")
    ranks = sorted((r["g"] or "", r["rank"]) for r in exact_rank(df, ["g"], 1, buckets=2).collect())
    assert ranks == [("", 0), ("", 1), ("", 2), ("", 3), ("", 4), ("a", 0), ("a", 1), ("a", 2)]


def test_ranks_do_not_depend_on_the_number_of_buckets(spark):
    from creditmart.operators.ranking import exact_rank

    df = spark.range(500).selectExpr("id % 2 g", "id v")
    few, many = ({(r["g"], r["v"]): r["rank"] for r in exact_rank(df.repartition(n), ["g"], 7, buckets=b).collect()}
                 for n, b in ((1, None), (5, 40)))
    assert few == many
    assert sorted(few.values()) == sorted([*range(250)] * 2)
