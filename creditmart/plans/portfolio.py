"""Portfolio analytics over the loan ledger.

Most reports start from the current-state ledger (the latest loaded version of
each loan and snapshot date) at month starts, with the silver rules applied.
Per-borrower and per-loan figures are aggregated at (borrower, loan) grain
first, with map-side combining, so a borrower holding a large share of all
rows never lands in one task with all its rows; joins to customer tables then
meet one row per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmart.functions import delinquency as d
from creditmart.operators import features as fx
from creditmart.operators import loans
from creditmart.operators.groups import linked_groups
from creditmart.operators.versions import latest_per_key, latest_version
from creditmart.plans.labels import BACKFILL_END, BACKFILL_START
from creditmart.plans.modeling import label_rows
from creditmart.sources import stores as st
from creditmart.sources.tables import read_attributes, read_financials, read_ledger, read_source

DEFAULT_DPD = 30
WELL_FORMED_SSN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
#: What the silver rules and the choice of the latest version read.
STATE_COLUMNS = ("loan_id", "snapshot_date", "loaded_at", "installment_num", "due_amt", "overdue_amt")


def current_silver(ledger: DataFrame, *more: str) -> DataFrame:
    """Silver rules applied to the latest version of each (loan, month-start snapshot).

    Only ``STATE_COLUMNS`` and the ``more`` named ones are read and shuffled.
    """
    states = loans.month_starts(ledger).select(*STATE_COLUMNS, *more)
    return loans.silver_loans(loans.latest_loan_states(states))


def silver_range(ledger: DataFrame, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Silver rules applied to every raw row of the month starts of a range (repeats and versions kept)."""
    return loans.silver_loans(loans.in_dates(ledger, st.month_list(start, end)))


def is_bad(dpd: int = DEFAULT_DPD):
    return F.coalesce(F.col("dpd") >= F.lit(dpd), F.lit(False))


# ---------------------------------------------------------------------------
# Operators


def vintage_curve(silver: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Per (vintage, mob): loans present, loans bad at that mob, and loans bad at this or an earlier mob."""
    per_loan_mob = (
        silver.where(F.col("loan_start_date").isNotNull())
        .groupBy(F.col("loan_start_date").alias("vintage"), "mob", "loan_id")
        .agg(F.max(is_bad(dpd).cast("int")).alias("bad"))
    )
    w = Window.partitionBy("vintage", "loan_id").orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    with_ever = per_loan_mob.withColumn("ever_bad", F.max("bad").over(w))
    return with_ever.groupBy("vintage", "mob").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("bad").cast("long").alias("bad_loans"),
        F.sum("ever_bad").cast("long").alias("ever_bad_loans"),
        (F.sum("bad") / F.count(F.lit(1))).alias("bad_rate"),
    )


def monthly_position(silver: DataFrame, dpd: int = DEFAULT_DPD, by: Sequence[str] = ()) -> DataFrame:
    """Per snapshot (and ``by``): active loans, balance, positive overdue amount and loans ``dpd``+ days past due.

    ``silver`` has one row per loan and snapshot, so loans are counted without a distinct.
    """
    return silver.groupBy("snapshot_date", *by).agg(
        F.count("loan_id").alias("active_loans"),
        F.sum(F.col("balance").cast("double")).alias("total_balance"),
        F.sum(F.when(F.col("overdue_amt") > 0, F.col("overdue_amt").cast("double")).otherwise(F.lit(0.0))).alias(
            "total_overdue"
        ),
        F.count(F.when(is_bad(dpd), F.col("loan_id"))).alias("delinquent_loans"),
    )


def roll_rates(silver: DataFrame) -> DataFrame:
    """Counts of loans moving between missed-installment buckets from one month to the next.

    The previous row of a loan comes from a window over that loan's own rows
    (a few dozen at most), and counts only when it is exactly one calendar
    month earlier.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    bucketed = silver.select(
        "loan_id", "snapshot_date", d.missed_bucket(F.col("installments_missed")).alias("bucket")
    )
    paired = bucketed.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("_prev_date"),
        F.lag("bucket").over(w).alias("from_bucket"),
        F.col("bucket").alias("to_bucket"),
    ).where(F.col("_prev_date") == F.add_months("snapshot_date", -1))
    return paired.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))


def roll_rate_shares(rates: DataFrame) -> DataFrame:
    """``roll_rates`` as shares of each month's from-bucket, with a row for every to-bucket."""
    buckets = F.explode(F.array(*[F.lit(b) for b in d.MISSED_BUCKETS])).alias("to_bucket")
    whole = rates.groupBy("snapshot_date", "from_bucket").agg(F.sum("loans").alias("from_loans")).select("*", buckets)
    loans_moved = F.coalesce("loans", F.lit(0)).cast("long")
    return whole.join(rates, ["snapshot_date", "from_bucket", "to_bucket"], "left").select(
        "snapshot_date", "from_bucket", "to_bucket", loans_moved.alias("loans"), "from_loans", (loans_moved / F.col("from_loans")).alias("share"))


def segment_position(silver: DataFrame, products: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """``monthly_position`` by product and channel, by each alone, and in total.

    ``silver`` has one row per loan and snapshot. Loans of unknown product or channel
    are groups of their own, which their ``level`` tells apart from subtotals. The
    subtotals are added up from the finest groups, not from the loans again.
    """
    latest = latest_version(products.select("loan_id", "product", "channel", "loaded_at"), ["loan_id"], "loaded_at").drop("loaded_at")
    finest = monthly_position(silver.join(latest, "loan_id", "left"), dpd, ["product", "channel"])
    sums = [F.sum(c).alias(c) for c in ("active_loans", "total_balance", "total_overdue", "delinquent_loans")]
    month, product, channel = F.col("snapshot_date"), F.col("product"), F.col("channel")
    levels = finest.groupingSets([[month, product, channel], [month, product], [month, channel], [month]], month, product, channel).agg(
        F.element_at(F.array(*[F.lit(name) for name in ("segment", "product", "channel", "total")]), (F.grouping_id() + 1).cast("int")).alias("level"), *sums)
    return levels.select("snapshot_date", "level", "product", "channel", "active_loans", "total_balance", "total_overdue", "delinquent_loans",
                         (F.col("delinquent_loans") / F.col("active_loans")).alias("delinquent_share"))


def borrower_risk(silver: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Per borrower: loans, worst DPD, defaulted loans and last month seen (two-level aggregation)."""
    per_loan = (
        silver.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID", "loan_id")
        .agg(
            F.max("dpd").alias("_max_dpd"),
            F.max(is_bad(dpd).cast("int")).alias("_defaulted"),
            F.max("snapshot_date").alias("_last"),
        )
    )
    return per_loan.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("loans"),
        F.max("_max_dpd").alias("max_dpd"),
        F.sum("_defaulted").cast("long").alias("defaulted_loans"),
        F.max("_last").alias("last_snapshot_date"),
    )


def exposure_by(loans_at: DataFrame, customers: DataFrame, category: str) -> DataFrame:
    """Balance by a customer category. Both inputs have one row per loan and per customer.

    Loans are added up per customer before the join, so no customer is a hot key there.
    """
    per_customer = loans_at.groupBy("Customer_ID").agg(
        F.count("loan_id").alias("_loans"), F.sum(F.col("balance").cast("double")).alias("_balance"))
    joined = per_customer.join(customers.select("Customer_ID", category), "Customer_ID", "left")
    return joined.groupBy(category).agg(
        F.count("Customer_ID").alias("customers"),
        F.sum("_loans").alias("loans"),
        F.sum("_balance").alias("total_balance"),
    )


def default_rate_by(labels: DataFrame, customers: DataFrame, category: str) -> DataFrame:
    """Default rate of label rows by a customer category; labels are counted per customer before the join."""
    per_customer = labels.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("_labels"), F.sum("label").cast("long").alias("_defaults")
    )
    joined = per_customer.join(customers.select("Customer_ID", category), "Customer_ID", "left")
    out = joined.groupBy(category).agg(
        F.sum("_labels").cast("long").alias("labels"), F.sum("_defaults").cast("long").alias("defaults")
    )
    return out.withColumn("default_rate", F.col("defaults") / F.col("labels"))


def bad_rate_by_mob_of(silver: DataFrame, before="2024-01-01", dpd: int = DEFAULT_DPD) -> DataFrame:
    """Point-in-time share of matured loans ``dpd``+ days past due at each month on book."""
    matured = loans.matured_loans(silver, before)
    return (
        matured.groupBy("mob")
        .agg(F.count(F.lit(1)).alias("row_count"), F.avg(is_bad(dpd).cast("double")).alias("bad_rate"))
        .orderBy("mob")
    )


def final_outcome_of(silver: DataFrame, before="2024-01-01", installment: int = 10, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Share of matured loans ``dpd``+ days past due at a given installment, by start month."""
    rows = loans.matured_loans(silver, before).where(F.col("installment_num") == installment)
    out = rows.groupBy("loan_start_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(is_bad(dpd).cast("long")).alias("bad_rows")
    )
    return out.withColumn("bad_rate", F.col("bad_rows") / F.col("row_count"))


# ---------------------------------------------------------------------------
# Jobs over a source folder


def vintage_default_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default curve by loan vintage and month on book: bad now and ever so far."""
    return vintage_curve(current_silver(read_ledger(spark, source_dir), "loan_start_date"))


def portfolio_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly portfolio position of the current-state ledger."""
    return monthly_position(current_silver(read_ledger(spark, source_dir), "balance"))


def delinquency_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-month movement of loans between missed-installment buckets."""
    return roll_rates(current_silver(read_ledger(spark, source_dir)))


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per borrower: number of loans, worst DPD, defaulted loans and last month seen."""
    return borrower_risk(current_silver(read_ledger(spark, source_dir), "Customer_ID"))


def exposure_by_occupation(spark: SparkSession, source_dir: str, snapshot_date="2024-12-01") -> DataFrame:
    """Outstanding balance of one month by the borrower's latest occupation."""
    month = loans.at_snapshot(current_silver(read_ledger(spark, source_dir), "Customer_ID", "balance"), snapshot_date)
    latest = latest_per_key(fx.silver_attributes(read_attributes(spark, source_dir)), "Customer_ID", "snapshot_date")
    return exposure_by(month, latest, "Occupation").select("Occupation", "customers", "loans", "total_balance")


def persons(customers: DataFrame, attributes: DataFrame) -> DataFrame:
    """(Customer_ID, person) for all ``customers``; numbers of one person share ``person``.

    Numbers belong together when they differ only in spaces at their ends, or when
    ``attributes`` has them with the same well-formed social security number.
    """
    number = F.trim("Customer_ID")
    holders = attributes.where(F.col("SSN").rlike(WELL_FORMED_SSN) & F.col("Customer_ID").isNotNull()).select("SSN", number.alias("a")).distinct()
    links = holders.join(holders.groupBy("SSN").agg(F.min("a").alias("b")), "SSN").select("a", "b")
    return (customers.where("Customer_ID is not null").select("Customer_ID", number.alias("member")).distinct()
            .join(linked_groups(links), "member", "left").select("Customer_ID", F.coalesce("first", "member").alias("person")))


def exposure_by_person(spark: SparkSession, source_dir: str, snapshot_date="2024-12-01") -> DataFrame:
    """Outstanding balance of one month by person, with all customer numbers under which the person is known."""
    month = loans.at_snapshot(current_silver(read_ledger(spark, source_dir), "Customer_ID", "balance"), snapshot_date)
    attributes = read_attributes(spark, source_dir)
    known = persons(attributes.select("Customer_ID").union(month.select("Customer_ID")), attributes)
    owed = month.join(known, "Customer_ID").groupBy("person").agg(F.countDistinct("loan_id").alias("loans"), F.sum("balance").alias("total_balance"))
    numbers = known.groupBy("person").agg(F.array_sort(F.collect_set("Customer_ID")).alias("customer_ids"))
    return numbers.join(owed, "person", "left").select(
        F.col("customer_ids")[0].alias("person_id"), "customer_ids",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"), F.coalesce("total_balance", F.lit(0.0)).alias("total_balance"))


def default_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate of labelled loans by the borrower's latest credit mix."""
    latest = latest_per_key(fx.silver_financials(read_financials(spark, source_dir)), "Customer_ID", "snapshot_date")
    return default_rate_by(label_rows(spark, source_dir), latest, "Credit_Mix").select(
        "Credit_Mix", "labels", "defaults", "default_rate"
    )


def bad_rate_by_mob(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of matured loans 30+ days past due at each month on book, point in time."""
    return bad_rate_by_mob_of(silver_range(read_ledger(spark, source_dir)))


def final_outcome_bad_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of matured loans 30+ days past due at their tenth installment, by start month."""
    return final_outcome_of(silver_range(read_ledger(spark, source_dir)))


def roll_rate_matrix_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency roll rates as shares of the bucket that loans came from, ready to chart."""
    return roll_rate_shares(delinquency_roll_rates(spark, source_dir))


def product_segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly portfolio position by loan product and origination channel, with subtotals."""
    silver = current_silver(read_ledger(spark, source_dir), "balance")
    return segment_position(silver, read_source(spark, source_dir, "loan_products"))
