"""Delinquency arithmetic on hand-built ledger rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt

from creditmart.operators.loans import gold_labels, silver_loans
from creditmart.sources.schemas import LEDGER_SCHEMA

D = dt.date


def _ledger(spark, cases):
    rows = []
    for i, (snap, overdue, due) in enumerate(cases):
        rows.append((f"L{i}", "CUS_1", D(2023, 1, 1), 10, 6, 10000.0, due, 0.0, overdue, 5000.0, snap,
                     dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


CASES = [
    # snapshot, overdue, due -> missed, first missed, dpd, label
    ((D(2023, 7, 1), 0.0, 1000.0), (0, None, 0, 0)),
    ((D(2023, 7, 1), 1000.0, 1000.0), (1, D(2023, 6, 1), 30, 1)),
    ((D(2023, 3, 1), 1000.0, 1000.0), (1, D(2023, 2, 1), 28, 0)),
    ((D(2024, 3, 1), 1000.0, 1000.0), (1, D(2024, 2, 1), 29, 0)),
    ((D(2023, 7, 1), 1500.0, 1000.0), (2, D(2023, 5, 1), 61, 1)),
    ((D(2023, 7, 1), 0.0, 0.0), (0, None, 0, 0)),
    ((D(2023, 7, 1), 500.0, 0.0), (0, None, None, 0)),
    ((D(2023, 7, 1), None, 1000.0), (0, None, 0, 0)),
    ((D(2023, 7, 1), -1500.0, 1000.0), (-1, None, 0, 0)),
    ((D(2023, 7, 1), 0.3, 0.1), (4, D(2023, 3, 1), 122, 1)),
]


def test_delinquency_edge_cases(spark):
    silver = silver_loans(_ledger(spark, [c[0] for c in CASES]))
    got = {r["loan_id"]: r for r in silver.collect()}
    labels = {r["loan_id"]: r["label"] for r in gold_labels(silver).collect()}
    for i, (_, (missed, first, dpd, label)) in enumerate(CASES):
        row = got[f"L{i}"]
        assert (row["installments_missed"], row["first_missed_date"], row["dpd"]) == (missed, first, dpd), i
        assert labels[f"L{i}"] == label, i


def test_silver_types_and_fill(spark):
    silver = silver_loans(_ledger(spark, [CASES[7][0]]))
    types = dict(silver.dtypes)
    assert types["overdue_amt"] == "float" and types["dpd"] == "int" and types["first_missed_date"] == "date"
    assert silver.collect()[0]["overdue_amt"] == 0.0
    assert silver.columns[-4:] == ["mob", "installments_missed", "first_missed_date", "dpd"]


def test_label_definition_and_mob_filter(spark):
    silver = silver_loans(_ledger(spark, [CASES[1][0]]))
    assert gold_labels(silver, 30, 6).collect()[0]["label_def"] == "30dpd_6mob"
    assert gold_labels(silver, 60, 3).count() == 0
