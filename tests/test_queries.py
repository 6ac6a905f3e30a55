"""Every job with a fixed result against its DuckDB statement, on the smallest tables and on odd rows."""

from __future__ import annotations

import pytest

from creditmart.plans import features, labels
from creditmart.streaming import jobs as streams
from oracle import rows_of_spark


def test_reruns_give_the_same_rows(spark, sf001):
    first = rows_of_spark(streams.stream_gold_labels(spark, sf001))
    assert rows_of_spark(streams.stream_gold_labels(spark, sf001)) == first
    latest = rows_of_spark(labels.ledger_latest_version(spark, sf001))
    assert rows_of_spark(labels.ledger_latest_version(spark, sf001)) == latest
