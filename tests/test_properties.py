"""Laws of the jobs without a fixed result: merges, sketches and drift against brute force."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from creditmart.operators.profiling import population_stability
from creditmart.operators.versions import latest_version, merge_latest, validity_history
from creditmart.plans.current_state import merge_into_history
from creditmart.sources.tables import read_financials, read_ledger
from oracle import rows_of_spark


def test_latest_version_is_batch_and_order_independent(spark, sf001):
    ledger = read_ledger(spark, sf001)
    keys = ["loan_id", "snapshot_date"]
    whole = rows_of_spark(latest_version(ledger, keys, "loaded_at"))
    parts = ledger.randomSplit([0.3, 0.3, 0.4], seed=3)
    current = None
    for part in reversed(parts):
        current = merge_latest(current, part, keys, "loaded_at").checkpoint()
    assert rows_of_spark(current) == whole
    assert rows_of_spark(merge_latest(current, ledger, keys, "loaded_at")) == whole


def test_history_merge_equals_full_build(spark, sf001, scratch_dir):
    fin = read_financials(spark, sf001)
    whole = rows_of_spark(validity_history(fin, "Customer_ID", "snapshot_date"))
    path = os.path.join(scratch_dir, "history")
    early, late = fin.where("snapshot_date < DATE '2024-01-01'"), fin.where("snapshot_date >= DATE '2024-01-01'")
    merge_into_history(spark, late, path)
    merged = merge_into_history(spark, early, path)
    assert rows_of_spark(merged.select("Customer_ID", "valid_from", "valid_to", "is_current")) == whole


def test_psi_matches_direct_computation(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(0, 1, 500)
    month = rng.normal(0.5, 1.2, 300)
    rows = [("base", float(v)) for v in base] + [("m1", float(v)) for v in month] + [("m1", None)]
    df = spark.createDataFrame(rows, "period string, x double")
    got = population_stability(df, ["x"], F.col("period") == "base", F.col("period"), ["m1"], 10).collect()
    lo, hi = base.min(), base.max()
    width = (hi - lo) / 10

    def shares(v):
        idx = np.clip(np.floor((v - lo) / width), 0, 9).astype(int)
        return np.maximum(np.bincount(idx, minlength=10) / len(v), 1e-4)

    p, q = shares(month), shares(base)
    expected = float(((p - q) * np.log(p / q)).sum())
    assert len(got) == 1 and math.isclose(got[0]["psi"], expected, rel_tol=1e-9)


def test_hot_key_join_equals_plain_join(spark):
    from creditmart.operators.joins import join_splitting_hot_keys

    # One key holds most left rows; NULL keys and unmatched keys are present.
    left_rows = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(200)] + [(None, 1), (None, 2)]
    right_rows = [("hot", "a"), ("hot", "b")] + [(f"k{i}", f"r{i}") for i in range(0, 40, 2)] + [(None, "n")]
    left = spark.createDataFrame(left_rows, "k string, v int")
    right = spark.createDataFrame(right_rows, "k string, r string")
    for how in ("left", "inner"):
        want = rows_of_spark(left.join(right, ["k"], how))
        assert rows_of_spark(join_splitting_hot_keys(left, right, ["k"], how, hot_share=0.1)) == want
        assert rows_of_spark(join_splitting_hot_keys(left, right, ["k"], how, hot_share=0.01, max_salt=7)) == want
        assert rows_of_spark(join_splitting_hot_keys(left, right, ["k"], how, hot_share=0.9)) == want


def test_feature_profile_agrees_with_its_parts(spark, sf001):
    from creditmart.plans import profile

    report = profile.feature_profile(spark, sf001).cache()
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {"histogram", "density", "occupation", "income_quantile", "trimmed_income_histogram", "correlation"}
    hist = rows_of_spark(
        report.where("section = 'histogram'").select(
            "feature", F.col("key").cast("int"), "x", "extra", F.col("value").cast("long")
        )
    )
    assert hist == rows_of_spark(profile.feature_histograms(spark, sf001))
    corr = rows_of_spark(report.where("section = 'correlation'").select("feature", "key", "value"))
    assert corr == rows_of_spark(profile.feature_mean_correlation(spark, sf001))
