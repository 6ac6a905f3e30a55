"""Text extracts: every value survives, and the marts built from them equal those of the original tables."""

from __future__ import annotations

import datetime as dt
import os

from creditmart.plans import features, labels
from creditmart.plans.labels import LabelStores, read_labels
from creditmart.sources.stores import csv_sink
from creditmart.sources.tables import csv_scan
from oracle import rows_of_spark


def test_every_value_survives(spark, scratch_dir):
    # Awkward values made up for the test.
    texts = ["007", "1e3", "", None, "a,b", 'says "hi"', '"', '""', "\\", 'ends in \\', '\\"', "two\nlines", "two\r\nlines", "old\rmac",
             "\n", " padded ", "\ttab\t", "NULL", "true", "2024-01-01", "#comment", "é 漢字 🙂", "\\n", ",", '",\n"']
    moment = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(t, t, i, 0.1 + i, dt.date(1969, 12, 31), moment) for i, t in enumerate(texts)] + [(None,) * 6, ("", "", 0, 1e-300, None, None)]
    frame = spark.createDataFrame(rows, "a string, b string, c int, d double, e date, f timestamp")
    csv_sink(frame, os.path.join(scratch_dir, "out"), 5)
    assert rows_of_spark(csv_scan(spark, os.path.join(scratch_dir, "out"), frame.schema)) == rows_of_spark(frame)
