"""Stores across loads: a second load meets the state that the first one left. All ledger rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creditmart.plans import label_loads, labels
from creditmart.plans.applications import join_known_features
from creditmart.plans.current_state import merge_into_history, upsert_latest
from creditmart.plans.labels import LabelStores, backfill_label_stores, read_labels
from creditmart.sources import stores as st
from creditmart.sources.schemas import CLICKSTREAM_SCHEMA, FEATURE_COLUMNS, LEDGER_SCHEMA
from creditmart.sources.tables import read_ledger
from creditmart.streaming.jobs import stream_default_alerts
from oracle import rows_of_spark

MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)


def ledger_row(loan, month, loaded, overdue=0.0, age=6):
    return (loan, "CUS_1", dt.date(2023, 12, 1), 10, age, 1000.0, 100.0, 0.0, overdue, 900.0, month, loaded)


@pytest.fixture()
def loads(spark):
    """A load of two months, and one that restates a loan of May and brings a late one."""
    first = [ledger_row("A", MAY, dt.datetime(2024, 5, 2)), ledger_row("B", MAY, dt.datetime(2024, 5, 2)), ledger_row("C", JUNE, dt.datetime(2024, 6, 2))]
    second = [ledger_row("A", MAY, dt.datetime(2024, 7, 2), 300.0), ledger_row("D", MAY, dt.datetime(2024, 7, 3), age=5)]
    return [spark.createDataFrame(rows, LEDGER_SCHEMA) for rows in (first, first + second)]


def files(store):
    return {os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names if name.endswith(".parquet")}


def test_a_second_load_rebuilds_its_months_only(spark, scratch_dir, loads):
    stores = LabelStores(scratch_dir)
    backfill_label_stores(spark, loads[0], stores)
    before = files(scratch_dir)
    backfill_label_stores(spark, loads[0].repartition(3), stores)
    assert files(scratch_dir) == before  # the same rows in other files change nothing
    result = backfill_label_stores(spark, loads[1], stores)
    assert sorted((r["loan_id"], r["label"]) for r in result.labels.collect()) == [("A", 0), ("A", 1), ("B", 0), ("C", 0)]
    changed = before ^ files(scratch_dir)
    assert changed and all("snapshot_date=2024-05-01" in name for name in changed)


def test_each_load_is_applied_once(spark, scratch_dir, loads):
    stores, months = LabelStores(scratch_dir), [MAY, JUNE]
    assert label_loads.apply_monthly_loads(spark, loads[0], stores, months) == [MAY, JUNE]
    before = files(scratch_dir)
    assert label_loads.apply_monthly_loads(spark, loads[1], stores, months) == [dt.date(2024, 7, 1)]
    assert before < files(scratch_dir)  # nothing that was there is rewritten
    log = sorted(tuple(r) for r in label_loads.load_log(spark, stores).collect())
    assert log == [(MAY, MAY, 2, 0, 2, 0), (JUNE, JUNE, 1, 0, 1, 0), (dt.date(2024, 7, 1), MAY, 2, 2, 3, 1)]
    assert label_loads.apply_monthly_loads(spark, loads[1], stores, months) == []
    other = LabelStores(os.path.join(scratch_dir, "backfill"))
    assert rows_of_spark(label_loads.replayed_labels(spark, stores)) == rows_of_spark(backfill_label_stores(spark, loads[1], other).labels)


def test_a_changed_load_replaces_what_it_brought(spark, scratch_dir, loads):
    stores, months = LabelStores(scratch_dir), [MAY, JUNE]
    in_may = F.when(F.col("loan_id") == "C", F.lit(dt.datetime(2024, 5, 3))).otherwise(F.col("loaded_at"))
    label_loads.apply_monthly_loads(spark, loads[0].withColumn("loaded_at", in_may), stores, months)
    label_loads.apply_monthly_loads(spark, loads[0].where("loan_id = 'A'"), stores, months)
    assert [r["loan_id"] for r in label_loads.replayed_labels(spark, stores).collect()] == ["A"]


def test_audit_flags_the_damaged_month_and_repairs_nothing(spark, scratch_dir, loads):
    stores = LabelStores(scratch_dir)
    backfill_label_stores(spark, loads[1], stores)
    flagged = lambda: [r["snapshot_date"] for r in label_loads.audit_label_stores(spark, loads[1], stores).where("layers_disagree").collect()]
    assert flagged() == []
    for store in (stores.silver, stores.gold):
        month = spark.read.parquet(store).where(F.col("snapshot_date") == F.lit(JUNE))
        month.union(month).checkpoint().write.mode("append").partitionBy(*[c for c in ("snapshot_date", "label_def") if c in month.columns]).parquet(store)
        assert flagged() == flagged() == [JUNE]


def test_current_state_merges_loads(spark, scratch_dir, loads):
    store = os.path.join(scratch_dir, "current")
    upsert_latest(spark, loads[0], store, LEDGER_SCHEMA, "loan_id")
    june = {f for f in files(store) if "2024-06-01" in f}
    late = loads[1].where("loaded_at > '2024-07-01'")  # only the new rows arrive
    merged = upsert_latest(spark, late, store, LEDGER_SCHEMA, "loan_id")
    assert {(r["loan_id"], r["overdue_amt"]) for r in merged.collect()} == {("A", 300.0), ("B", 0.0), ("C", 0.0), ("D", 0.0)}
    assert june == {f for f in files(store) if "2024-06-01" in f}


def test_history_merges_loads(spark, scratch_dir):
    profiles = lambda *rows: spark.createDataFrame(list(rows), "Customer_ID string, snapshot_date date")
    store = os.path.join(scratch_dir, "history")
    merge_into_history(spark, profiles(("X", MAY), ("Y", MAY)), store)
    before = files(store)
    merged = merge_into_history(spark, profiles(("X", JUNE)), store)
    assert {tuple(r) for r in merged.collect()} == {("X", MAY, JUNE, False), ("X", JUNE, None, True), ("Y", MAY, None, True)}
    assert len(before - files(store)) == 1


def test_jobs_over_a_folder_meet_their_earlier_state(spark, scratch_dir, loads):
    folder = os.path.join(scratch_dir, "loan_ledger.parquet")
    loads[0].write.parquet(folder)
    assert labels.backfill_labels(spark, scratch_dir).count() == 3
    assert stream_default_alerts(spark, scratch_dir).count() == 0
    loads[1].exceptAll(loads[0]).write.mode("append").parquet(folder)
    assert labels.incremental_label_refresh(spark, scratch_dir, "2024-07-01 00:00:00").count() == 3
    assert read_labels(spark, LabelStores.for_source(spark, scratch_dir).gold).count() == 4
    assert labels.ledger_latest_version(spark, scratch_dir).count() == 4
    assert [r["loan_id"] for r in stream_default_alerts(spark, scratch_dir).collect()] == ["A"]
    assert read_ledger(spark, scratch_dir).count() == 5


def test_later_landings_never_change_an_application(spark):
    start = dt.date(2024, 3, 1)
    labels_ = spark.createDataFrame(
        [("A", "X", JUNE, 1, "dev", start), ("A", "X", JUNE, 1, "dev", start), ("B", "X", JUNE, 0, "dev", dt.date(2024, 2, 1)),
         ("C", None, JUNE, 0, "dev", start), ("D", "X", JUNE, 0, "dev", None), ("E", "Y", JUNE, 0, "dev", start)],
        "loan_id string, Customer_ID string, snapshot_date date, label int, window string, loan_start_date date")

    def click(day, loaded, value):
        return ("X", day, value, *[None] * (len(FEATURE_COLUMNS) - 1), loaded)

    known = [click(dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), 1), click(dt.date(2024, 2, 1), dt.datetime(2024, 2, 2), 2),
             click(dt.date(2024, 2, 1), dt.datetime(2024, 2, 29, 23, 59, 59, 999999), 3), click(dt.date(2024, 1, 1), dt.datetime(2024, 2, 29), 4)]
    late = [click(dt.date(2024, 2, 1), dt.datetime(2024, 3, 1), 5), click(start, dt.datetime(2024, 2, 1), 6)]
    for rows in (known, known + late):
        found = join_known_features(labels_, spark.createDataFrame(rows, CLICKSTREAM_SCHEMA)).collect()
        assert sorted((r["loan_id"], r["feature_date"], r["fe_1"]) for r in found if r["fe_1"]) == [
            ("A", dt.date(2024, 2, 1), 3), ("A", dt.date(2024, 2, 1), 3), ("B", dt.date(2024, 1, 1), 1)]
        assert len(found) == 6
