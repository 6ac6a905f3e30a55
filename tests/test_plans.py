"""Physical plans: filters reach the scans, store reads prune partitions, no Python runs row by row."""

from __future__ import annotations

import os

from creditmart.operators import loans
from creditmart.plans import portfolio
from creditmart.plans.labels import LabelStores, land_ledger_months, read_bronze
from creditmart.sources import stores as st
from creditmart.sources.tables import read_ledger

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_and_columns_reach_the_ledger_scan(spark, sf001):
    months = st.month_list("2024-01-01", "2024-03-01")
    labels = loans.gold_labels(loans.silver_loans(loans.in_dates(read_ledger(spark, sf001), months)))
    plan = _plan(labels)
    assert "PushedFilters: [IsNotNull(snapshot_date), In(snapshot_date" in plan or "In(snapshot_date" in plan
    assert "paid_amt" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert not any(node in plan for node in PYTHON_NODES)


def test_store_reads_prune_partitions(spark, sf001, scratch_dir):
    stores = LabelStores(os.path.join(scratch_dir, "labels"))
    months = st.month_list("2024-01-01", "2024-03-01")
    land_ledger_months(read_ledger(spark, sf001), stores.bronze, months)
    one_month = loans.at_snapshot(read_bronze(spark, stores.bronze), "2024-02-01")
    plan = _plan(one_month)
    partition_filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "snapshot_date" in partition_filters and "2024-02-01" in partition_filters
    assert {r["snapshot_date"].isoformat() for r in one_month.select("snapshot_date").distinct().collect()} == {"2024-02-01"}


def test_portfolio_reports_stay_on_the_jvm(spark, sf001):
    for job in (portfolio.customer_risk_profile, portfolio.vintage_default_curve, portfolio.portfolio_monthly_summary):
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_portfolio_reports_read_and_shuffle_only_what_they_need(spark, sf001):
    plan = _plan(portfolio.portfolio_monthly_summary(spark, sf001))
    columns = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "balance" in columns
    assert not any(c in columns for c in ("Customer_ID", "paid_amt", "loan_amt", "tenure"))
    assert plan.count("Exchange hashpartitioning") == 2  # latest versions, then totals by month
