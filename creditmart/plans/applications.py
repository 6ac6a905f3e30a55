"""The modelling table of a loan application: nothing in it was learned after the loan began.

A model that decides on applications may only see what was on file before the loan
started. Each label is therefore joined to the newest behavioural snapshot that both
describes a day before the start and had landed by then. A snapshot that arrives or
is restated later never changes the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.delinquency import default_flag, utc_date
from creditmart.models.splits import TimeWindows, out_of_time_split
from creditmart.operators.joins import join_splitting_hot_keys, latest_known
from creditmart.operators.loans import at_loan_age
from creditmart.plans.labels import LabelStores, read_silver
from creditmart.plans.modeling import TRAIN_DATE, label_store, model_version, modelling_root, window_source
from creditmart.sources import stores as st
from creditmart.sources.schemas import FEATURE_COLUMNS
from creditmart.sources.tables import read_clickstream

COLUMNS = ["loan_id", "Customer_ID", "snapshot_date", "label", "window", "loan_start_date", "feature_date", *FEATURE_COLUMNS]


def labels_with_start(silver: DataFrame, windows: TimeWindows, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Label rows of the two windows, each with the start date of its loan."""
    labels = at_loan_age(silver, mob).withColumn("label", default_flag(F.col("dpd"), dpd))
    return out_of_time_split(labels, windows).select("loan_id", "Customer_ID", "snapshot_date", "label", "window", "loan_start_date")


def join_known_features(labels: DataFrame, clickstream: DataFrame) -> DataFrame:
    """``labels`` with the features known before each loan's start; every label row stays, once."""
    clicks = clickstream.select("Customer_ID", F.col("snapshot_date").alias("feature_date"), "loaded_at", *FEATURE_COLUMNS)
    available = F.greatest("feature_date", utc_date(F.col("loaded_at")))
    known = latest_known(labels, clicks, "Customer_ID", "loan_start_date", available, ["feature_date", "loaded_at"])
    features = known.select("Customer_ID", "loan_start_date", *[F.col(f"known.{c}").alias(c) for c in ("feature_date", *FEATURE_COLUMNS)])
    return join_splitting_hot_keys(labels, features, ["Customer_ID", "loan_start_date"], "left").select(*COLUMNS)


def application_training_set(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Labels of the development and out-of-time windows with the features known before each loan began; kept for training."""
    labels, clicks, windows = label_store(spark, source_dir), read_clickstream(spark, source_dir), TimeWindows.for_train_date(train_date)
    silver = read_silver(spark, LabelStores.for_source(spark, source_dir).silver).where(
        F.col("snapshot_date").between(F.lit(windows.dev_start), F.lit(windows.oot_end)))
    return st.kept_table(
        spark, modelling_root(spark, source_dir), f"application_set_{model_version(train_date)}",
        window_source(labels, clicks, windows, whole=True), lambda: join_known_features(labels_with_start(silver, windows), clicks))
