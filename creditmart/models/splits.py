"""Out-of-time windows, stratified train/test split and stratified folds.

Sizes are exact: the test share is ``ceil(test_ratio * n)`` rows and each class
gets its proportional share of the training rows (largest remainder). Which
rows go where follows a seeded hash order, so the same input gives the same
split however it is partitioned.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.operators.ranking import exact_rank
from creditmart.sources.stores import add_months, to_date


@dataclass(frozen=True)
class TimeWindows:
    """Development and out-of-time windows of a training date, both ends included."""

    train_date: dt.date
    dev_start: dt.date
    dev_end: dt.date
    oot_start: dt.date
    oot_end: dt.date

    @classmethod
    def for_train_date(cls, train_date, train_months: int = 12, oot_months: int = 2) -> "TimeWindows":
        d = to_date(train_date)
        oot_start = add_months(d, -oot_months)
        oot_end = d - dt.timedelta(days=1)
        dev_start = add_months(oot_start, -train_months)
        dev_end = oot_start - dt.timedelta(days=1)
        return cls(d, dev_start, dev_end, oot_start, oot_end)


def out_of_time_split(df: DataFrame, windows: TimeWindows, date_col: str = "snapshot_date") -> DataFrame:
    """Add ``window`` = 'dev' or 'oot' by date; rows outside both windows drop."""
    day = F.col(date_col)
    window = F.when(day.between(F.lit(windows.dev_start), F.lit(windows.dev_end)), F.lit("dev")).when(
        day.between(F.lit(windows.oot_start), F.lit(windows.oot_end)), F.lit("oot")
    )
    return df.withColumn("window", window).where(F.col("window").isNotNull())


def class_quotas(class_counts: dict[int, int], test_ratio: float) -> dict[int, int]:
    """Training rows per class: m = n - ceil(test_ratio * n) shared by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    test = math.ceil(round(test_ratio * n, 9))
    m = n - test
    exact = {k: m * c / n for k, c in class_counts.items()}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    short = m - sum(quotas.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), k))[:short]:
        quotas[k] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str = "label", test_ratio: float = 0.2, seed: int = 88, buckets: int | None = None
) -> DataFrame:
    """Add ``split`` = 'train' or 'test', keeping the class shares of ``label`` in both parts.

    Only the per-class counts (one row per class) reach the Spark driver.
    """
    counts = {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect() if r[label] is not None}
    quotas = class_quotas(counts, test_ratio)
    ranked = exact_rank(df, [label], seed, buckets, "_rank")
    quota = F.lit(0)
    for k, q in quotas.items():
        quota = F.when(F.col(label) == k, F.lit(q)).otherwise(quota)
    split = F.when(F.col("_rank") < quota, F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(df: DataFrame, label: str = "label", k: int = 3, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that, within each class, fold sizes differ by at most one."""
    ranked = exact_rank(df, [label], seed, buckets, "_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(int(k))).cast("int")).drop("_rank")
