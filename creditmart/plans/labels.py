"""Label store jobs: bronze ledger, silver loans and gold default labels.

The ledger is landed, typed and labelled month by month into three
month-partitioned stores. A backfill processes its months in groups of
``months_per_job`` (one Spark job per group and layer), records each finished
month, and on a rerun or after a stop only processes months not yet finished.
Each group's ledger scan carries an ``IN`` filter on ``snapshot_date`` that
reaches the Parquet reader, and later layers read only their months' partitions
of the layer below.

Jobs named after a query take ``(spark, source_dir)``: the raw tables are read
from ``source_dir`` and the stores live in the session's workspace (see
``creditmart.sources.workspace``).
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from creditmart.functions import delinquency as d
from creditmart.operators import loans
from creditmart.operators.profiling import preview
from creditmart.plans.current_state import upsert_latest
from creditmart.sources import stores as st
from creditmart.sources.schemas import LABEL_COLUMNS, LEDGER_SCHEMA, SILVER_LOAN_TYPES
from creditmart.sources.tables import read_ledger
from creditmart.sources.workspace import store_root

log = logging.getLogger(__name__)

BACKFILL_START = "2023-01-01"
BACKFILL_END = "2024-12-01"
#: Ledger rows that are equal in these are copies.
LEDGER_KEY = ["loan_id", "snapshot_date", "loaded_at"]
#: To be raised when a rule of the layers changes: every month is then built anew.
RULES_VERSION = 1

SILVER_SCHEMA = StructType(
    [StructField(c, t) for c, t in SILVER_LOAN_TYPES.items()]
    + [StructField("loaded_at", LEDGER_SCHEMA["loaded_at"].dataType)]
    + [
        StructField("mob", IntegerType()),
        StructField("installments_missed", IntegerType()),
        StructField("first_missed_date", DateType()),
        StructField("dpd", IntegerType()),
    ]
)

LABEL_SCHEMA = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("label", IntegerType()),
        StructField("label_def", StringType()),
        StructField("snapshot_date", DateType()),
    ]
)


@dataclass(frozen=True)
class LabelStores:
    """Folders of the three label-store layers below one root."""

    root: str

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze", "loan_ledger")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver", "loans")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold", "labels")

    @property
    def current(self) -> str:
        return os.path.join(self.root, "current", "loan_ledger")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "LabelStores":
        return cls(store_root(spark, source_dir))


@dataclass
class BackfillResult:
    """The labels, rows per layer and partition, and the ledger rows behind each month (see ``month_sources``)."""

    labels: DataFrame
    counts: dict[str, dict[str, int]]
    sources: dict[dt.date, str]


def _chunks(items: list, size: int) -> list[list]:
    size = max(1, int(size))
    return [items[i : i + size] for i in range(0, len(items), size)]


def _month_key(m: dt.date) -> str:
    return st.partition_label([("snapshot_date", m)])


def _gold_key(m: dt.date, label_def: str) -> str:
    return st.partition_label([("snapshot_date", m), ("label_def", label_def)])


def month_sources(ledger: DataFrame, months: list[dt.date]) -> dict[dt.date, str]:
    """For each month, a text that changes when its ledger rows or the rules of the layers do."""
    found = st.row_signatures(loans.in_dates(ledger, months), "snapshot_date", LEDGER_KEY)
    return {m: f"{RULES_VERSION}-{found.get(m, 'none')}" for m in months}


# ---------------------------------------------------------------------------
# Layer steps


def land_ledger_months(ledger: DataFrame, bronze_store: str, months: list[dt.date]) -> dict[str, int]:
    """Bronze: copy the ledger rows dated exactly at ``months``, unchanged, replacing those months."""
    rows = loans.in_dates(ledger.select(*LEDGER_SCHEMA.names), months)
    return st.replace_partitions(rows, bronze_store, ["snapshot_date"], [(m,) for m in months], rebalance=True)


def read_bronze(spark: SparkSession, bronze_store: str) -> DataFrame:
    return st.read_store(spark, bronze_store, LEDGER_SCHEMA).select(*LEDGER_SCHEMA.names)


def read_silver(spark: SparkSession, silver_store: str) -> DataFrame:
    return st.read_store(spark, silver_store, SILVER_SCHEMA).select(*SILVER_SCHEMA.names)


def read_labels(spark: SparkSession, gold_store: str) -> DataFrame:
    return st.read_store(spark, gold_store, LABEL_SCHEMA).select(*LABEL_COLUMNS)


def build_silver_months(spark: SparkSession, stores: LabelStores, months: list[dt.date]) -> dict[str, int]:
    bronze = loans.in_dates(read_bronze(spark, stores.bronze), months)
    silver = loans.silver_loans(bronze).select(*SILVER_SCHEMA.names)
    return st.replace_partitions(silver, stores.silver, ["snapshot_date"], [(m,) for m in months])


def build_gold_months(
    spark: SparkSession, stores: LabelStores, months: list[dt.date], dpd: int, mob: int
) -> dict[str, int]:
    silver = loans.in_dates(read_silver(spark, stores.silver), months)
    labels = loans.gold_labels(silver, dpd, mob)
    label_def = d.label_definition(dpd, mob)
    return st.replace_partitions(
        labels, stores.gold, ["snapshot_date", "label_def"], [(m, label_def) for m in months]
    )


# ---------------------------------------------------------------------------
# Library entry points with explicit stores


def label_month(
    spark: SparkSession, ledger: DataFrame, stores: LabelStores, snapshot_date, dpd: int = 30, mob: int = 6
) -> dict[str, dict[str, int]]:
    """Rebuild all three layers for one month, replacing it in each store."""
    month = [st.to_date(snapshot_date)]
    counts = {"bronze": land_ledger_months(ledger, stores.bronze, month)}
    counts["silver"] = build_silver_months(spark, stores, month)
    counts["gold"] = build_gold_months(spark, stores, month, dpd, mob)
    return counts


def backfill_label_stores(
    spark: SparkSession,
    ledger: DataFrame,
    stores: LabelStores,
    start=BACKFILL_START,
    end=BACKFILL_END,
    dpd: int = 30,
    mob: int = 6,
    months_per_job: int = 12,
    force: bool = False,
) -> BackfillResult:
    """Build bronze, silver and gold for every month start of ``[start, end]``.

    Finished months are recorded per layer (and per label definition for gold)
    with the ledger rows they were built from. A rerun, or a run resumed after a
    stop, skips months whose rows are still the same; a stop between the write of
    a group and its record only repeats that group, whose overwrite gives the
    same partitions. ``force`` rebuilds every month.
    """
    months = st.month_list(start, end)
    sources = month_sources(ledger, months)
    label_def = d.label_definition(dpd, mob)
    counts: dict[str, dict[str, int]] = {"bronze": {}, "silver": {}, "gold": {}}
    layers = [
        ("bronze", _month_key, lambda group: land_ledger_months(ledger, stores.bronze, group)),
        ("silver", _month_key, lambda group: build_silver_months(spark, stores, group)),
        ("gold", lambda m: _gold_key(m, label_def), lambda group: build_gold_months(spark, stores, group, dpd, mob)),
    ]
    for layer, key, build in layers:
        by_key = {key(m): sources[m] for m in months}
        done = {} if force else st.finished_partitions(spark, stores.root, layer, by_key)
        pending = [m for m in months if key(m) not in done]
        counts[layer].update({key(m): done[key(m)] for m in months if key(m) in done})
        for group in _chunks(pending, months_per_job):
            written = build(group)
            st.mark_finished(spark, stores.root, layer, written, by_key)
            counts[layer].update(written)
            log.info("%s: %s", layer, written)
    labels = loans.in_dates(read_labels(spark, stores.gold), months).where(F.col("label_def") == label_def)
    return BackfillResult(labels, counts, sources)


def refresh_label_months(
    spark: SparkSession,
    ledger: DataFrame,
    stores: LabelStores,
    cutoff,
    start=BACKFILL_START,
    end=BACKFILL_END,
    dpd: int = 30,
    mob: int = 6,
) -> tuple[list[dt.date], DataFrame]:
    """Rebuild the label months that received ledger rows loaded after ``cutoff``.

    Affected months are month starts of the range with at least one row whose
    ``loaded_at`` is later than the cutoff (compared in UTC). Those months are
    recomputed from all their rows and replaced in all three stores -- an
    affected month whose labels come out empty is emptied. Other months are
    not touched. Returns the affected months and their labels.
    """
    months = st.month_list(start, end)
    # An aware UTC literal keeps the comparison independent of the session time zone and lets the
    # Parquet reader skip row groups loaded before the cutoff.
    affected_rows = (
        loans.in_dates(ledger, months)
        .where(F.col("loaded_at") > F.lit(_utc_datetime(cutoff)))
        .select("snapshot_date")
        .distinct()
        .collect()  # at most one row per month of the range
    )
    affected = sorted(r["snapshot_date"] for r in affected_rows)
    label_def = d.label_definition(dpd, mob)
    if affected:
        sources = month_sources(ledger, affected)
        for layer, key, written in (
            ("bronze", _month_key, land_ledger_months(ledger, stores.bronze, affected)),
            ("silver", _month_key, build_silver_months(spark, stores, affected)),
            ("gold", lambda m: _gold_key(m, label_def), build_gold_months(spark, stores, affected, dpd, mob)),
        ):
            st.mark_finished(spark, stores.root, layer, written, {key(m): sources[m] for m in affected})
    labels = loans.in_dates(read_labels(spark, stores.gold), affected).where(F.col("label_def") == label_def)
    return affected, labels


def _utc_datetime(value) -> dt.datetime:
    """A cutoff as an aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00").replace(" UTC", ""))
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


# ---------------------------------------------------------------------------
# Jobs over a source folder


def ingest_ledger_snapshot(spark: SparkSession, source_dir: str, snapshot_date="2024-06-01") -> DataFrame:
    """Land one month of the raw ledger into the bronze store, replacing that month only."""
    stores = LabelStores.for_source(spark, source_dir)
    counts = land_ledger_months(read_ledger(spark, source_dir), stores.bronze, [st.to_date(snapshot_date)])
    log.info("bronze rows landed: %s", counts)
    return loans.at_snapshot(read_bronze(spark, stores.bronze), snapshot_date)


def silver_loans(spark: SparkSession, source_dir: str, snapshot_date="2024-06-01") -> DataFrame:
    """Type one month of the ledger and derive months on book, missed installments, first missed date and DPD."""
    stores = LabelStores.for_source(spark, source_dir)
    month = [st.to_date(snapshot_date)]
    land_ledger_months(read_ledger(spark, source_dir), stores.bronze, month)
    counts = build_silver_months(spark, stores, month)
    log.info("silver rows: %s", counts)
    return loans.at_snapshot(read_silver(spark, stores.silver), snapshot_date)


def gold_labels(spark: SparkSession, source_dir: str, snapshot_date="2024-06-01", dpd: int = 30, mob: int = 6) -> DataFrame:
    """Label every loan at month on book ``mob`` in one snapshot: default when ``dpd`` or more days past due."""
    stores = LabelStores.for_source(spark, source_dir)
    label_month(spark, read_ledger(spark, source_dir), stores, snapshot_date, dpd, mob)
    return loans.at_snapshot(read_labels(spark, stores.gold), snapshot_date).where(
        F.col("label_def") == d.label_definition(dpd, mob)
    )


def backfill_labels(
    spark: SparkSession, source_dir: str, start=BACKFILL_START, end=BACKFILL_END, dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Bronze, silver and gold label stores for every month start of the range, resumable."""
    stores = LabelStores.for_source(spark, source_dir)
    result = backfill_label_stores(spark, read_ledger(spark, source_dir), stores, start, end, dpd, mob)
    return result.labels


def label_store_readback(spark: SparkSession, source_dir: str, preview_rows: int = 20) -> DataFrame:
    """Every month and definition of the label store as one table; logs its count and an ordered preview."""
    stores = LabelStores.for_source(spark, source_dir)
    backfill_label_stores(spark, read_ledger(spark, source_dir), stores)
    labels = read_labels(spark, stores.gold)
    log.info("label store rows: %d", labels.count())
    for row in preview(labels, preview_rows, ["snapshot_date", "loan_id"]):
        log.info("%s", row)
    return labels


def incremental_label_refresh(
    spark: SparkSession, source_dir: str, cutoff="2025-01-01 00:00:00", dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Recompute labels only for the months that received ledger rows after ``cutoff`` (UTC)."""
    stores = LabelStores.for_source(spark, source_dir)
    affected, labels = refresh_label_months(spark, read_ledger(spark, source_dir), stores, cutoff, dpd=dpd, mob=mob)
    log.info("months refreshed: %s", affected)
    return labels


def label_definition_grid(
    spark: SparkSession,
    source_dir: str,
    start=BACKFILL_START,
    end=BACKFILL_END,
    thresholds=(30, 60, 90),
    mobs=(3, 6),
) -> DataFrame:
    """Label and default counts for every (threshold, mob) definition and month, from one ledger scan."""
    months = st.month_list(start, end)
    silver = loans.silver_loans(loans.in_dates(read_ledger(spark, source_dir), months))
    grid = loans.label_grid(silver, thresholds, mobs)
    return grid.groupBy("label_def", "snapshot_date").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.sum("label").cast("long").alias("bad_labels"),
    )


def month_spine(spark: SparkSession, source_dir: str, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """First-of-month dates a backfill processes, with the ledger rows each month holds."""
    spine = st.month_spine(spark, start, end)
    months = st.month_list(start, end)
    counts = (
        loans.in_dates(read_ledger(spark, source_dir).select("snapshot_date"), months)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    return spine.join(counts, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("ledger_rows", F.lit(0)).cast("long").alias("ledger_rows")
    )


def snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per snapshot date of the raw ledger, mid-month dates included."""
    return (
        read_ledger(spark, source_dir)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def ledger_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state ledger: the latest loaded version of each loan and snapshot date, upserted into a table."""
    stores = LabelStores.for_source(spark, source_dir)
    return upsert_latest(spark, read_ledger(spark, source_dir), stores.current, LEDGER_SCHEMA, "loan_id")


def first_default_per_loan(spark: SparkSession, source_dir: str, dpd: int = 30) -> DataFrame:
    """Earliest month-start snapshot at which each loan is ``dpd``+ days past due, with its month on book."""
    silver = loans.silver_loans(loans.month_starts(read_ledger(spark, source_dir)))
    first = (
        silver.where(F.col("dpd") >= dpd)
        .groupBy("loan_id")
        .agg(F.min(F.struct("snapshot_date", "mob")).alias("_first"))
    )
    return first.select(
        "loan_id",
        F.col("_first.snapshot_date").alias("first_default_date"),
        F.col("_first.mob").alias("mob_at_default"),
    )


def backfill_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per layer and month by the label backfill (run or resumed first), from its progress records.

    One row per (layer, snapshot_date, label_def); ``label_def`` is NULL for
    the bronze and silver layers.
    """
    stores = LabelStores.for_source(spark, source_dir)
    result = backfill_label_stores(spark, read_ledger(spark, source_dir), stores)
    rows = []
    for layer, counts in result.counts.items():
        for label, n in counts.items():
            parts = dict(part.split("=", 1) for part in label.split("/"))
            rows.append((layer, st.to_date(parts["snapshot_date"]), parts.get("label_def"), int(n)))
    schema = "layer string, snapshot_date date, label_def string, row_count bigint"
    return spark.createDataFrame(rows, schema)
