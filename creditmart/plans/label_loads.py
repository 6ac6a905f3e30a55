"""The label store over time: every monthly load applied once, and an audit of what is stored.

``apply_monthly_loads`` keeps bronze, silver and label stores of its own, with one
folder for each (load month, snapshot date). The folders are the record of which loads
a month was built from: a load writes its own folders and touches no others, whether it
brings the newest month, late rows or restated ones.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from creditmart.functions.delinquency import label_definition, utc_date
from creditmart.operators import loans
from creditmart.plans import labels as lb
from creditmart.sources import stores as st
from creditmart.sources.schemas import LABEL_COLUMNS, LEDGER_SCHEMA
from creditmart.sources.tables import read_ledger
from creditmart.sources.workspace import store_root

LOAD_KEYS = ["load_month", "snapshot_date"]


def _of_loads(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    return st.read_store(spark, store, StructType([*schema.fields, StructField("load_month", DateType())]))


def _write_loads(rows: DataFrame, store: str, again: list[dt.date]) -> None:
    """Replace the folders of some loads. Months that a load of ``again`` no longer has rows for are emptied."""
    (rows.hint("rebalance", *LOAD_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LOAD_KEYS).parquet(store))
    if again:
        parts = lambda df: {tuple(r) for r in loans.in_dates(df, again, "load_month").select(*LOAD_KEYS).distinct().collect()}
        for part in parts(rows.sparkSession.read.parquet(store)) - parts(rows):
            rows.limit(0).drop(*LOAD_KEYS).write.mode("overwrite").parquet(st.partition_path(store, list(zip(LOAD_KEYS, part))))


def apply_monthly_loads(
    spark: SparkSession, ledger: DataFrame, stores: lb.LabelStores, months: list[dt.date],
    dpd: int = 30, mob: int = 6, loads_per_job: int = 12,
) -> list[dt.date]:
    """Apply the loads of ``ledger`` that ``stores`` don't hold yet, in order; returns their months.

    A load is all rows that landed in one calendar month (UTC). Several loads share a
    job, and each is recorded once all three layers are written; a stop before that
    only repeats the job, which writes the same folders again. A load whose rows have
    changed since is applied anew.
    """
    rows = loans.in_dates(ledger.select(*LEDGER_SCHEMA.names), months).withColumn(
        "load_month", F.trunc(utc_date(F.col("loaded_at")), "MM"))
    found = st.row_signatures(rows, "load_month", lb.LEDGER_KEY)
    sources = {st.partition_label([("load_month", m)]): f"{lb.RULES_VERSION}-{s}" for m, s in found.items()}
    done = st.finished_partitions(spark, stores.root, "loads", sources)
    known = st.finished_partitions(spark, stores.root, "loads")
    pending = sorted(m for m in found if st.partition_label([("load_month", m)]) not in done)
    for first in range(0, len(pending), loads_per_job):
        group = pending[first:first + loads_per_job]
        again = [m for m in group if st.partition_label([("load_month", m)]) in known]
        _write_loads(loans.in_dates(rows, group, "load_month"), stores.bronze, again)
        bronze = loans.in_dates(_of_loads(spark, stores.bronze, LEDGER_SCHEMA), group, "load_month")
        _write_loads(loans.silver_loans(bronze), stores.silver, again)
        silver = loans.in_dates(_of_loads(spark, stores.silver, lb.SILVER_SCHEMA), group, "load_month")
        _write_loads(loans.label_rows(silver, dpd, mob, "load_month"), stores.gold, again)
        st.mark_finished(spark, stores.root, "loads", {st.partition_label([("load_month", m)]): 0 for m in group}, sources)
    return pending


def load_log(spark: SparkSession, stores: lb.LabelStores) -> DataFrame:
    """What each load brought for each month, and the month's label rows before and after it, from the stored data."""
    loaded = _of_loads(spark, stores.bronze, LEDGER_SCHEMA).groupBy(*LOAD_KEYS).agg(F.count("*").alias("loaded_rows"))
    added = _of_loads(spark, stores.gold, lb.LABEL_SCHEMA).groupBy(*LOAD_KEYS).agg(
        F.count("*").alias("added"), F.sum("label").cast("long").alias("defaults"))
    so_far = Window.partitionBy("snapshot_date").orderBy("load_month")  # one row per load
    after = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return loaded.join(added, LOAD_KEYS, "left").select(
        *LOAD_KEYS, "loaded_rows", (after("added") - F.coalesce("added", F.lit(0))).alias("label_rows_before"),
        after("added").alias("label_rows_after"), after("defaults").alias("defaults_after"))


def replay_monthly_loads(spark: SparkSession, source_dir: str, start=lb.BACKFILL_START, end=lb.BACKFILL_END) -> DataFrame:
    """Bring the label store up to date load by load, and log what each load changed."""
    stores = lb.LabelStores(os.path.join(store_root(spark, source_dir), "monthly_loads"))
    apply_monthly_loads(spark, read_ledger(spark, source_dir), stores, st.month_list(start, end))
    return load_log(spark, stores)


def replayed_labels(spark: SparkSession, stores: lb.LabelStores) -> DataFrame:
    """All labels of the loads applied so far."""
    return _of_loads(spark, stores.gold, lb.LABEL_SCHEMA).select(*LABEL_COLUMNS)


# ---------------------------------------------------------------------------
# Audit


def audit_label_stores(
    spark: SparkSession, ledger: DataFrame, stores: lb.LabelStores, start=lb.BACKFILL_START, end=lb.BACKFILL_END, dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Rows of each month in the ledger and in each layer, counted where they are stored; nothing is repaired.

    A month is flagged unless bronze and silver hold as many rows as the ledger, and
    gold as many as the ledger has at month on book ``mob``.
    """
    months = st.month_list(start, end)

    def rows(df: DataFrame, name: str) -> DataFrame:
        return loans.in_dates(df, months).groupBy("snapshot_date").agg(F.count("*").alias(name))

    labels = lb.read_labels(spark, stores.gold).where(F.col("label_def") == label_definition(dpd, mob))
    report = st.month_spine(spark, start, end)
    for counted in (rows(ledger, "raw_rows"), rows(lb.read_bronze(spark, stores.bronze), "bronze_rows"),
                    rows(lb.read_silver(spark, stores.silver), "silver_rows"), rows(labels, "gold_rows"),
                    rows(loans.at_loan_age(ledger, mob, "installment_num"), "expected_gold_rows")):
        report = report.join(counted, "snapshot_date", "left")
    report = report.fillna(0)
    agree = (F.col("raw_rows") == F.col("bronze_rows")) & (F.col("bronze_rows") == F.col("silver_rows")) & (
        F.col("gold_rows") == F.col("expected_gold_rows"))
    return report.withColumn("layers_disagree", ~agree)


def label_backfill_audit_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of the backfilled label stores as they stand; they are built first only if there has been no backfill."""
    stores, ledger = lb.LabelStores.for_source(spark, source_dir), read_ledger(spark, source_dir)
    if not st.finished_partitions(spark, stores.root, "gold"):
        lb.backfill_label_stores(spark, ledger, stores)
    return audit_label_stores(spark, ledger, stores)
