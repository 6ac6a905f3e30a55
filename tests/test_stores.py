"""Store writes: named partitions are replaced, emptied months are cleared, backfills resume."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from creditmart.plans.labels import LabelStores, backfill_label_stores, read_labels
from creditmart.sources import stores as st
from creditmart.sources.tables import csv_scan, read_ledger
from oracle import rows_of_spark


def test_month_list_and_spine(spark):
    assert st.month_list("2023-01-15", "2023-03-01") == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    assert st.month_list("2023-03-15", "2023-02-01") == []
    assert [r[0] for r in st.month_spine(spark, "2023-01-15", "2023-03-01").collect()] == st.month_list(
        "2023-01-15", "2023-03-01")
    assert st.month_spine(spark, "2023-03-15", "2023-02-01").count() == 0


def test_replace_partitions_empties_and_keeps(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    df = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "v int, snapshot_date date")
    st.replace_partitions(df, store, ["snapshot_date"], [(d1,), (d2,), (d3,)])
    counts = st.replace_partitions(df.where(F.col("v") == 1), store, ["snapshot_date"], [(d1,), (d2,)])
    assert counts == {"snapshot_date=2024-01-01": 1, "snapshot_date=2024-02-01": 0}
    got = sorted(tuple(r) for r in spark.read.parquet(store).collect())
    assert got == [(1, d1), (3, d3)]


def test_backfill_is_idempotent_and_resumes(spark, sf001, scratch_dir):
    ledger = read_ledger(spark, sf001)
    full = LabelStores(os.path.join(scratch_dir, "full"))
    first = rows_of_spark(backfill_label_stores(spark, ledger, full, months_per_job=24).labels)
    again = rows_of_spark(backfill_label_stores(spark, ledger, full).labels)
    assert first == again
    # A run stopped after its first months resumes without redoing them and ends with the same rows.
    part = LabelStores(os.path.join(scratch_dir, "part"))
    backfill_label_stores(spark, ledger, part, "2023-01-01", "2023-06-01", months_per_job=3)
    done_before = st.finished_partitions(spark, part.root, "gold")
    resumed = backfill_label_stores(spark, ledger, part, months_per_job=7)
    assert rows_of_spark(resumed.labels) == first
    assert all(st.finished_partitions(spark, part.root, "gold")[k] == v for k, v in done_before.items())
    assert rows_of_spark(read_labels(spark, part.gold)) == first


def test_csv_round_trip(spark, scratch_dir):
    # Text with commas and quotes is made up for the test.
    df = spark.createDataFrame([("a, b", 'say "hi"', 1.5), (None, "", None)], "x string, y string, z double")
    path = os.path.join(scratch_dir, "export")
    st.csv_sink(df, path)
    back = csv_scan(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_incremental_refresh_empties_an_affected_month(spark, scratch_dir):
    import datetime as dt

    from creditmart.plans.labels import refresh_label_months
    from creditmart.sources.schemas import LEDGER_SCHEMA

    def row(loan, inst, snap, loaded):
        return (loan, "CUS_1", dt.date(2023, 12, 1), 10, inst, 1000.0, 100.0, 0.0, 0.0, 900.0, snap, loaded)

    june, may = dt.date(2024, 6, 1), dt.date(2024, 5, 1)
    first = spark.createDataFrame(
        [row("A", 6, june, dt.datetime(2024, 6, 2)), row("B", 6, may, dt.datetime(2024, 5, 2))], LEDGER_SCHEMA
    )
    stores = LabelStores(os.path.join(scratch_dir, "refresh"))
    backfill_label_stores(spark, first, stores)
    assert {r["snapshot_date"] for r in read_labels(spark, stores.gold).collect()} == {may, june}
    # A later load restates June: the loan is no longer at month on book 6 there.
    later = first.unionByName(spark.createDataFrame([row("A", 5, june, dt.datetime(2025, 2, 1))], LEDGER_SCHEMA))
    corrected = later.where(~((later.loan_id == "A") & (later.installment_num == 6)))
    affected, labels = refresh_label_months(spark, corrected, stores, "2025-01-01 00:00:00")
    assert affected == [june] and labels.count() == 0
    assert [r["snapshot_date"] for r in read_labels(spark, stores.gold).collect()] == [may]
