"""Sources named by a URI, as on a cluster: new files are seen, streams read table folders, written state is safe."""

from __future__ import annotations

import os

from creditmart.plans import labels
from creditmart.sources import stores as st
from creditmart.streaming import jobs


def _uri_source(spark, sf001, scratch_dir, rows):
    folder = os.path.join(scratch_dir, "loan_ledger.parquet")
    spark.read.parquet(os.path.join(sf001, "loan_ledger.parquet")).where(rows).write.mode("append").parquet(folder)
    return f"file://{scratch_dir}"


def test_backfill_sees_new_files_of_a_uri_source(spark, sf001, scratch_dir):
    source = _uri_source(spark, sf001, scratch_dir, "snapshot_date < '2023-12-01'")
    first = labels.backfill_labels(spark, source).count()
    _uri_source(spark, sf001, scratch_dir, "snapshot_date >= '2023-12-01'")
    assert labels.backfill_labels(spark, source).count() > first


def test_stream_reads_a_table_folder_by_uri(spark, sf001, scratch_dir):
    source = _uri_source(spark, sf001, scratch_dir, "true")
    expected = spark.read.parquet(os.path.join(sf001, "loan_ledger.parquet")).count()
    assert jobs.stream_ledger_landing(spark, source).count() == expected


def test_csv_export_keeps_white_space(spark, scratch_dir):
    rows = [("ends in a space ", "a,b"), (" starts with one", 'says "hi"'), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string")
    st.csv_sink(df, os.path.join(scratch_dir, "out"))
    from creditmart.sources.tables import csv_scan

    back = csv_scan(spark, os.path.join(scratch_dir, "out"), df.schema)
    assert {tuple(r) for r in back.collect()} == set(rows)
