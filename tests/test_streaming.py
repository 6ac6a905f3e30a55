"""Streams restarted after new files land resume from their checkpoints: no row lost, none repeated."""

from __future__ import annotations

import os


from creditmart.streaming import jobs as streams
from creditmart.streaming import jobs_sql
from oracle import assert_same_rows


def _land(spark, source_dir: str, landing: str, part: int, parts: int) -> None:
    """Copy one slice of the ledger, in load-time order, into the landing folder as its own file."""
    ledger = spark.read.parquet(os.path.join(source_dir, "loan_ledger.parquet"))
    ordered = ledger.orderBy("loaded_at", "loan_id", "snapshot_date")
    rows = ordered.collect()
    size = -(-len(rows) // parts)
    chunk = rows[part * size : (part + 1) * size]
    target = os.path.join(landing, "loan_ledger.parquet", f"part-{part}")
    spark.createDataFrame(chunk, ledger.schema).coalesce(1).write.parquet(target)



def test_gold_label_stream_resumes(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, sf001, landing, 0, 2)
    first = streams.stream_gold_labels(spark, landing).count()
    _land(spark, sf001, landing, 1, 2)
    final = streams.stream_gold_labels(spark, landing)
    assert final.count() >= first
    assert_same_rows(final, sf001, jobs_sql.STREAM_GOLD_LABELS_SQL)


def test_alert_stream_resumes(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for part in range(3):
        _land(spark, sf001, landing, part, 3)
        alerts = streams.stream_default_alerts(spark, landing)
    assert_same_rows(alerts, sf001, jobs_sql.STREAM_DEFAULT_ALERTS_SQL)
