"""Feature profiling report and feature drift.

The report covers the joined gold customer table: occupation frequencies,
30-bin histograms and Gaussian densities of the profiled features, the exact
99th percentile of income with the histogram of income below it, and the
correlation matrix of the twenty clickstream means. Drift compares monthly
clickstream distributions with the development window by PSI.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import features as fx
from creditmart.operators import profiling as pf
from creditmart.plans.features import kept_gold_features
from creditmart.plans.modeling import label_rows
from creditmart.sources import stores as st
from creditmart.sources.schemas import FEATURE_COLUMNS
from creditmart.sources.tables import read_clickstream
from creditmart.sources.workspace import checkpoint_dir

MEAN_COLUMNS = [f"{c}_mean" for c in FEATURE_COLUMNS]

# Numeric columns of the gold table that the profiling report charts.
PROFILED_FEATURES = [
    "Age",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Monthly_Balance",
    "Amount_invested_monthly",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Num_of_Loan",
    "Outstanding_Debt",
    "Total_EMI_per_month",
    "Credit_Utilization_Ratio",
    *MEAN_COLUMNS,
]


def profiled_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.feature_means_wide(kept_gold_features(spark, source_dir))


def occupation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each occupation among rows of the joined feature table, most frequent first."""
    return pf.value_counts(kept_gold_features(spark, source_dir), "Occupation")


def feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-bin equal-width histograms of the profiled features."""
    return pf.histogram(profiled_gold(spark, source_dir), PROFILED_FEATURES, 30)


def feature_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density curves of the profiled features, scaled to histogram counts."""
    return pf.kernel_density(profiled_gold(spark, source_dir), PROFILED_FEATURES, 200, 30)


def income_quantile_99(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 99th percentile of annual income in the joined feature table."""
    return pf.exact_quantile(kept_gold_features(spark, source_dir), "Annual_Income", 0.99)


def trimmed_income_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of annual income after removing rows above its 99th percentile."""
    trimmed = pf.trim_upper_tail(kept_gold_features(spark, source_dir), "Annual_Income", 0.99)
    return pf.histogram(trimmed, ["Annual_Income"], 30).drop("feature")


def feature_mean_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation matrix of the twenty clickstream feature means (listwise deletion)."""
    return pf.correlation_matrix(profiled_gold(spark, source_dir), MEAN_COLUMNS)


def feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every number behind the profiling report as one long table.

    Columns: ``section`` (histogram, density, occupation, income_quantile,
    trimmed_income_histogram, correlation), ``feature``, ``key`` (bin, point,
    category or column pair), ``x`` (bin start or grid point), ``value``
    (count, density, frequency, quantile or correlation) and ``extra`` (bin end
    or scaled density).
    """
    checkpoint_dir(spark)
    gold = profiled_gold(spark, source_dir)
    hist = pf.histogram(gold, PROFILED_FEATURES, 30).select(
        F.lit("histogram").alias("section"), "feature", F.col("bin").cast("string").alias("key"),
        F.col("bin_start").alias("x"), F.col("count").cast("double").alias("value"), F.col("bin_end").alias("extra"),
    )
    dens = pf.kernel_density(gold, PROFILED_FEATURES, 200, 30).select(
        F.lit("density").alias("section"), "feature", F.col("point").cast("string").alias("key"),
        "x", F.col("density").alias("value"), F.col("scaled").alias("extra"),
    )
    occ = pf.value_counts(gold, "Occupation").select(
        F.lit("occupation").alias("section"), F.lit("Occupation").alias("feature"), F.col("Occupation").alias("key"),
        F.lit(None).cast("double").alias("x"), F.col("row_count").cast("double").alias("value"),
        F.lit(None).cast("double").alias("extra"),
    )
    quant = pf.exact_quantile(gold, "Annual_Income", 0.99).select(
        F.lit("income_quantile").alias("section"), F.lit("Annual_Income").alias("feature"),
        F.col("quantile").cast("string").alias("key"), F.col("quantile").alias("x"), "value",
        F.lit(None).cast("double").alias("extra"),
    )
    trimmed = pf.histogram(pf.trim_upper_tail(gold, "Annual_Income", 0.99), ["Annual_Income"], 30).select(
        F.lit("trimmed_income_histogram").alias("section"), "feature", F.col("bin").cast("string").alias("key"),
        F.col("bin_start").alias("x"), F.col("count").cast("double").alias("value"), F.col("bin_end").alias("extra"),
    )
    corr = pf.correlation_matrix(gold, MEAN_COLUMNS).select(
        F.lit("correlation").alias("section"), F.col("col_a").alias("feature"), F.col("col_b").alias("key"),
        F.lit(None).cast("double").alias("x"), F.col("corr").alias("value"), F.lit(None).cast("double").alias("extra"),
    )
    out = hist
    for part in (dens, occ, quant, trimmed, corr):
        out = out.unionByName(part)
    return out


def feature_drift_psi(
    spark: SparkSession,
    source_dir: str,
    baseline_start="2023-07-01",
    baseline_end="2024-06-30",
    months_start="2024-07-01",
    months_end="2024-12-01",
) -> DataFrame:
    """PSI of each clickstream feature for each month after the development window (10 bins)."""
    clicks = read_clickstream(spark, source_dir)
    baseline = F.col("snapshot_date").between(F.lit(st.to_date(baseline_start)), F.lit(st.to_date(baseline_end)))
    months: list[dt.date] = st.month_list(months_start, months_end)
    return pf.population_stability(clicks, FEATURE_COLUMNS, baseline, F.col("snapshot_date"), months, 10)


def label_feature_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per label month: labels with and without a same-month clickstream row of their borrower.

    Labels are counted per (borrower, month) and clickstream keys are
    de-duplicated before the join, so the join meets one row per key on each
    side whatever the number of loans or restatements.
    """
    labels = label_rows(spark, source_dir)
    per_key = labels.groupBy("Customer_ID", "snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    keys = read_clickstream(spark, source_dir).select("Customer_ID", "snapshot_date").distinct().withColumn("_hit", F.lit(1))
    joined = per_key.join(keys, ["Customer_ID", "snapshot_date"], "left")
    return joined.groupBy("snapshot_date").agg(
        F.sum("_n").cast("long").alias("label_rows"),
        F.sum(F.when(F.col("_hit") == 1, F.col("_n")).otherwise(F.lit(0))).cast("long").alias("with_features"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(F.lit(0))).cast("long").alias("without_features"),
    )
