"""Model metrics computed as Spark aggregates.

ROC AUC is exact (the Mann-Whitney statistic with ties counted one half): rows
are first collapsed to positive/negative counts per distinct score, then the
negatives ranked below each score come from bucketed running sums, so no group
is ever sorted in a single task and nothing but the final numbers is
collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.operators.ranking import BUCKET_ROWS, exclusive_running_sums, quantile_buckets


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Positive and negative row counts per group and distinct score (NULL scores and labels drop)."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("_score"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("_neg"),
        )
    )


def auc_from_counts(
    counts: DataFrame, by: Sequence[str], score: str = "_score", pos: str = "_pos", neg: str = "_neg",
    buckets: int | None = None,
) -> DataFrame:
    """Exact AUC per group from (score, positive weight, negative weight) rows, one row per distinct score.

    AUC = sum over scores of pos(s) * (negatives below s + neg(s) / 2), divided
    by (positives x negatives); NULL when a group lacks either class. The number of
    buckets follows the number of rows unless it is given.
    """
    by = list(by)
    buckets = buckets or max(1, ceil(counts.count() / BUCKET_ROWS))
    bucketed = quantile_buckets(counts, score, buckets)
    running = exclusive_running_sums(bucketed, by, [score], [neg])
    contribution = F.col(pos) * (F.col(f"{neg}_before") + F.col(neg) / F.lit(2.0))
    grouped = running.groupBy(*by) if by else running.groupBy()
    result = grouped.agg(
        F.sum(contribution).alias("_num"),
        F.sum(pos).alias("_p"),
        F.sum(neg).alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n")))
    return result.select(*by, auc.alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label`` per group; every row counts, repeats included."""
    return auc_from_counts(score_counts(df, label, score, by), by, buckets=buckets)


def gini_expr(auc: Column) -> Column:
    """2 * AUC - 1 rounded to 3 decimals, halves to even."""
    return F.bround(F.lit(2.0) * auc - F.lit(1.0), 3)


def gini(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    aucs = roc_auc(df, label, score, by)
    return aucs.select(*by, "auc", gini_expr(F.col("auc")).alias("gini"))


def hard_label_auc(df: DataFrame, label: str, predicted: Column, by: Sequence[str] = ()) -> DataFrame:
    """(TPR + TNR) / 2 of predicted classes per group; NULL when a group lacks a class.

    This is the ROC AUC of a 0/1 prediction, the score used to rank search
    candidates.
    """
    pred = F.coalesce(predicted.cast("int"), F.lit(0))
    grouped = df.groupBy(*by) if by else df.groupBy()
    stats = grouped.agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_p"),
        F.sum(F.when((F.col(label) == 1) & (pred == 1), 1).otherwise(0)).alias("_tp"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_n"),
        F.sum(F.when((F.col(label) == 0) & (pred == 0), 1).otherwise(0)).alias("_tn"),
    )
    value = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        (F.col("_tp") / F.col("_p") + F.col("_tn") / F.col("_n")) / F.lit(2.0),
    )
    return stats.select(*by, value.alias("hard_auc"))


def label_rate_summary(df: DataFrame, split_col: str, label: str = "label") -> DataFrame:
    """Rows and mean label (2 decimals, halves to even) per split."""
    return df.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.bround(F.avg(F.col(label).cast("double")), 2).alias("label_rate"),
    )
