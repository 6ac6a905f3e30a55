"""Column expressions for loan delinquency.

All expressions are built-in Spark functions, so they stay inside whole-stage
codegen, and they use ``try_*`` forms so dirty rows give NULL rather than an
error whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_on_book(installment_num: Column) -> Column:
    """Months on book is the installment number itself, not a date difference."""
    return installment_num.try_cast("int")


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Overdue over due amount, rounded up; 0 when the quotient is NULL or undefined.

    The inputs are the 32-bit float amounts; they are divided as doubles, so
    0.3f / 0.1f is slightly above 3 and rounds up to 4 missed installments.
    """
    quotient = F.try_divide(overdue_amt.cast("double"), due_amt.cast("double"))
    return F.coalesce(F.ceil(quotient).try_cast("int"), F.lit(0))


def first_missed_date(snapshot_date: Column, missed: Column) -> Column:
    """The snapshot moved back ``missed`` calendar months; NULL unless ``missed > 0``."""
    return F.when(missed > 0, F.add_months(snapshot_date, -missed))


def days_past_due(snapshot_date: Column, first_missed: Column, overdue_amt: Column) -> Column:
    """Calendar days since the first missed installment when something is overdue, else 0.

    With an overdue amount but no positive missed count the first-missed date
    is NULL, and so is the result.
    """
    return F.when(overdue_amt > 0, F.datediff(snapshot_date, first_missed)).otherwise(F.lit(0)).cast("int")


def default_flag(dpd: Column, threshold: int | Column = 30) -> Column:
    """1 when ``dpd >= threshold``, else 0 (also for a NULL ``dpd``)."""
    threshold_col = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(dpd >= threshold_col, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_definition(dpd_threshold: int, mob: int) -> str:
    """Name of a label definition, such as ``30dpd_6mob``."""
    return f"{int(dpd_threshold)}dpd_{int(mob)}mob"


def label_definition_col(dpd_threshold: Column, mob: Column) -> Column:
    return F.format_string("%ddpd_%dmob", dpd_threshold, mob)


def is_month_start(date_col: Column) -> Column:
    return F.dayofmonth(date_col) == 1


#: Roll-rate buckets of missed installments.
MISSED_BUCKETS = ("0", "1", "2", "3+")


def missed_bucket(missed: Column) -> Column:
    """Roll-rate bucket of a missed-installment count: '0', '1', '2' or '3+'."""
    return (
        F.when(missed <= 0, F.lit("0"))
        .when(missed == 1, F.lit("1"))
        .when(missed == 2, F.lit("2"))
        .otherwise(F.lit("3+"))
    )


def micros_after_midnight_utc(ts: Column, day: Column) -> Column:
    """Microseconds from midnight UTC of ``day`` to ``ts``; independent of the session time zone."""
    return F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(86_400_000_000)


def utc_date(ts: Column) -> Column:
    """The calendar day of ``ts`` in UTC; independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
