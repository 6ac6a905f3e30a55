"""Loan ledger operators: typing, delinquency, default labels and loan-level views.

Every function maps DataFrames to DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditmart.functions import delinquency as d
from creditmart.operators.cleaning import enforce_schema
from creditmart.operators.versions import latest_version
from creditmart.sources.schemas import LABEL_COLUMNS, SILVER_LOAN_TYPES
from creditmart.sources.stores import to_date

def at_snapshot(df: DataFrame, snapshot_date, column: str = "snapshot_date") -> DataFrame:
    """Rows of exactly one date (a pushed-down equality filter)."""
    return df.where(F.col(column) == F.lit(to_date(snapshot_date)))


def in_dates(df: DataFrame, dates: Sequence[dt.date], column: str = "snapshot_date") -> DataFrame:
    """Rows whose date is one of ``dates`` (an IN filter the Parquet scan can push down)."""
    return df.where(F.col(column).isin([to_date(x) for x in dates]))


def in_date_range(df: DataFrame, start, end, column: str = "snapshot_date") -> DataFrame:
    """Rows dated in ``[start, end]``, both ends included (a range filter pushed to the scan)."""
    return df.where(F.col(column).between(F.lit(to_date(start)), F.lit(to_date(end))))


def month_starts(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    return df.where(d.is_month_start(F.col(column)))


def matured_loans(df: DataFrame, before="2024-01-01") -> DataFrame:
    """Loans that started strictly before ``before``; NULL start dates drop."""
    return df.where(F.col("loan_start_date") < F.lit(to_date(before)))


def at_loan_age(df: DataFrame, n: int, column: str = "mob") -> DataFrame:
    return df.where(F.col(column) == F.lit(int(n)))


def fill_numeric(df: DataFrame, value=0) -> DataFrame:
    """Replace NULL and NaN with ``value`` in every numeric column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.fillna(value, subset=numeric) if numeric else df


def silver_loans(ledger: DataFrame) -> DataFrame:
    """Type ledger rows and derive months on book, missed installments, first missed date and DPD.

    The order matters and is kept on purpose:

    * amounts are narrowed to 32-bit floats, then divided as doubles, so
      0.3 / 0.1 gives 4 missed installments;
    * the quotient falls back to 0 when undefined (zero or NULL due amount);
    * every numeric NULL then becomes 0 -- after the ratio, before DPD -- so a
      positive overdue amount with no positive missed count has a NULL DPD;
    * DPD counts calendar days, so one missed installment on 1 March is 28 or
      29 days.

    Each input row gives one output row; repeats and restated versions stay,
    and columns other than the typed ones pass through unchanged.
    """
    typed = enforce_schema(ledger, SILVER_LOAN_TYPES)
    derived = typed.withColumns(
        {
            "mob": d.month_on_book(F.col("installment_num")),
            "installments_missed": d.installments_missed(F.col("overdue_amt"), F.col("due_amt")),
        }
    )
    filled = fill_numeric(derived, 0)
    with_first = filled.withColumn(
        "first_missed_date", d.first_missed_date(F.col("snapshot_date"), F.col("installments_missed"))
    )
    return with_first.withColumn(
        "dpd", d.days_past_due(F.col("snapshot_date"), F.col("first_missed_date"), F.col("overdue_amt"))
    )


def gold_labels(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """One label per silver row observed at month on book ``mob``.

    ``label`` is 1 when ``dpd >= dpd`` and 0 otherwise, also for a NULL DPD; a
    loan that was late earlier but is current at ``mob`` is good. The label
    looks at the loan's own snapshot at that age, not at its history.
    """
    return label_rows(silver, dpd, mob)


def label_rows(silver: DataFrame, dpd: int, mob: int, *more: str) -> DataFrame:
    """The labels of ``gold_labels``, with the ``more`` named columns of their silver rows."""
    return (
        at_loan_age(silver, mob)
        .withColumns(
            {
                "label": d.default_flag(F.col("dpd"), dpd),
                "label_def": F.lit(d.label_definition(dpd, mob)),
            }
        )
        .select(*LABEL_COLUMNS, *more)
    )


def label_grid(silver: DataFrame, thresholds: Sequence[int], mobs: Sequence[int]) -> DataFrame:
    """Label rows for every (threshold, mob) definition in one pass over ``silver``.

    Rows at each requested mob are fanned out once per threshold (a fixed,
    small factor), so all definitions come from a single scan.
    """
    at_ages = silver.where(F.col("mob").isin([int(m) for m in mobs]))
    exploded = at_ages.withColumn("threshold", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])))
    return exploded.select(
        "loan_id",
        "Customer_ID",
        d.default_flag(F.col("dpd"), F.col("threshold")).alias("label"),
        d.label_definition_col(F.col("threshold"), F.col("mob")).alias("label_def"),
        "snapshot_date",
    )


def latest_loan_states(ledger: DataFrame) -> DataFrame:
    """Current state of each (loan, snapshot date): the row with the greatest ``loaded_at``."""
    return latest_version(ledger, ["loan_id", "snapshot_date"], "loaded_at")
