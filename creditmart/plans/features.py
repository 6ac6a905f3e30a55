"""Feature store jobs: bronze copies, silver tables, the gold customer table and their audits.

The sources are landed unchanged into month-partitioned bronze stores (one per
source, partitioned by ``snapshot_month``), then cleaned into three silver
tables and joined into the gold table. Every layer is Parquet with declared
types, so nothing is re-read as text; each write observes its row count in the
same pass.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from creditmart.operators import features as fx
from creditmart.operators.loans import in_date_range
from creditmart.plans.current_state import merge_into_history, upsert_latest
from creditmart.sources import stores as st
from creditmart.sources.schemas import CLICKSTREAM_SCHEMA, RAW_SCHEMAS
from creditmart.sources.tables import read_attributes, read_clickstream, read_financials, read_source
from creditmart.sources.workspace import store_root

log = logging.getLogger(__name__)

FEATURE_START = "2023-01-01"
FEATURE_END = "2024-12-01"
FEATURE_SOURCES = ("financials", "attributes", "clickstream")
#: To be raised when a cleaning rule changes: stored feature tables are then built anew.
RULES_VERSION = 1


@dataclass(frozen=True)
class FeatureStores:
    root: str

    def bronze(self, source: str) -> str:
        return os.path.join(self.root, "bronze", source)

    def silver(self, name: str) -> str:
        return os.path.join(self.root, "silver", name)

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold", "features")

    @property
    def export(self) -> str:
        return os.path.join(self.root, "export", "gold_features_csv")

    def quarantine(self, name: str) -> str:
        return os.path.join(self.root, "quarantine", name)

    def current(self, name: str) -> str:
        return os.path.join(self.root, "current", name)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "FeatureStores":
        return cls(store_root(spark, source_dir))


def write_table(df: DataFrame, path: str, name: str) -> int:
    """Overwrite a whole table, observing its row count during the write."""
    obs = Observation(f"rows_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get.get("rows", 0))
    log.info("%s: %d rows written to %s", name, rows, path)
    return rows


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return in_date_range(df, start, end)


# ---------------------------------------------------------------------------
# Layer steps with explicit stores


def land_feature_sources(
    spark: SparkSession, sources: dict[str, DataFrame], stores: FeatureStores, start=FEATURE_START, end=FEATURE_END
) -> dict[str, dict[str, int]]:
    """Copy each source's rows dated in ``[start, end]`` unchanged into its bronze store, by month."""
    months = st.month_list(start, end)
    counts = {}
    for name, df in sources.items():
        rows = _in_range(df, start, end).withColumn("snapshot_month", F.trunc("snapshot_date", "MM"))
        counts[name] = st.replace_partitions(rows, stores.bronze(name), ["snapshot_month"], [(m,) for m in months])
    return counts


def read_bronze_source(spark: SparkSession, stores: FeatureStores, name: str, start=FEATURE_START, end=FEATURE_END):
    full = StructType([*RAW_SCHEMAS[name].fields, StructField("snapshot_month", DateType())])
    df = st.read_store(spark, stores.bronze(name), full)
    months = st.month_list(start, end)
    return df.where(F.col("snapshot_month").isin(months)).select(*RAW_SCHEMAS[name].names)


def build_feature_store(
    spark: SparkSession, sources: dict[str, DataFrame], stores: FeatureStores, start=FEATURE_START, end=FEATURE_END
) -> tuple[DataFrame, dict[str, object]]:
    """Bronze copies, three silver tables, then the gold table; returns the gold rows and stage counts."""
    counts: dict[str, object] = {"bronze": land_feature_sources(spark, sources, stores, start, end)}
    bronze = {name: read_bronze_source(spark, stores, name, start, end) for name in FEATURE_SOURCES}
    silver_builders = {
        "financials": fx.silver_financials,
        "attributes": fx.silver_attributes,
        "clickstream": fx.silver_clickstream,
    }
    for name, build in silver_builders.items():
        counts[f"silver_{name}"] = write_table(build(bronze[name]), stores.silver(name), f"silver_{name}")
    silver = {name: spark.read.parquet(stores.silver(name)) for name in FEATURE_SOURCES}
    gold = fx.gold_features(silver["financials"], silver["attributes"], silver["clickstream"])
    counts["gold"] = write_table(gold, stores.gold, "gold_features")
    return spark.read.parquet(stores.gold), counts


def gold_from_sources(fin: DataFrame, attrs: DataFrame, clicks: DataFrame) -> DataFrame:
    return fx.gold_features(fx.silver_financials(fin), fx.silver_attributes(attrs), fx.silver_clickstream(clicks))


def gold_features_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold customer table computed straight from the raw sources (a lazy plan)."""
    return gold_from_sources(
        read_financials(spark, source_dir), read_attributes(spark, source_dir), read_clickstream(spark, source_dir)
    )


def kept_gold_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold customer table as a stored one, for reports that read a few of its columns; built anew when a source has changed."""
    keys = ["Customer_ID", "snapshot_date"]
    sources = [st.table_signature(read_source(spark, source_dir, name), [*keys, "loaded_at"] if name == "clickstream" else keys)
               for name in FEATURE_SOURCES]
    return st.kept_table(spark, os.path.join(store_root(spark, source_dir), "reports"), "gold_features",
                         "-".join([str(RULES_VERSION), *sources]), lambda: gold_features_of(spark, source_dir))


# ---------------------------------------------------------------------------
# Jobs over a source folder


def silver_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and type the customer financial profiles and write the silver table."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(fx.silver_financials(read_financials(spark, source_dir)), stores.silver("financials"), "silver_financials")
    return spark.read.parquet(stores.silver("financials"))


def silver_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and type customer demographics and write the silver table."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(fx.silver_attributes(read_attributes(spark, source_dir)), stores.silver("attributes"), "silver_attributes")
    return spark.read.parquet(stores.silver("attributes"))


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer mean and sample deviation of the twenty clickstream features."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(fx.silver_clickstream(read_clickstream(spark, source_dir)), stores.silver("clickstream"), "silver_clickstream")
    return spark.read.parquet(stores.silver("clickstream"))


def gold_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide customer feature table of the three cleaned sources, written to the gold store."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(gold_features_of(spark, source_dir), stores.gold, "gold_features")
    return spark.read.parquet(stores.gold)


def feature_store_refresh(spark: SparkSession, source_dir: str, start=FEATURE_START, end=FEATURE_END) -> DataFrame:
    """Whole feature job: bronze copies of three sources, three silver tables, then the gold table."""
    stores = FeatureStores.for_source(spark, source_dir)
    sources = {name: read_source(spark, source_dir, name) for name in FEATURE_SOURCES}
    gold, counts = build_feature_store(spark, sources, stores, start, end)
    log.info("feature store counts: %s", counts)
    return gold


def ingest_feature_sources(spark: SparkSession, source_dir: str, start=FEATURE_START, end=FEATURE_END) -> DataFrame:
    """Land the three customer sources for a date range into bronze; rows landed per source and date."""
    stores = FeatureStores.for_source(spark, source_dir)
    sources = {name: read_source(spark, source_dir, name) for name in FEATURE_SOURCES}
    land_feature_sources(spark, sources, stores, start, end)
    landed = [
        read_bronze_source(spark, stores, name, start, end)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("source"), "snapshot_date", "row_count")
        for name in FEATURE_SOURCES
    ]
    return landed[0].unionByName(landed[1]).unionByName(landed[2])


def gold_features_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the gold table as headed, comma-separated text with the arrays spread into 40 fields."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(gold_features_of(spark, source_dir), stores.gold, "gold_features")
    gold = spark.read.parquet(stores.gold)
    st.csv_sink(fx.flatten_feature_arrays(gold), stores.export)
    log.info("gold features exported to %s", stores.export)
    return gold


def financials_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of removed financial rows, each with the first rule it fails."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(fx.financials_rejects(read_financials(spark, source_dir)), stores.quarantine("financials"), "financials_rejects")
    return spark.read.parquet(stores.quarantine("financials"))


def attributes_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of removed demographic rows, each with the first rule it fails."""
    stores = FeatureStores.for_source(spark, source_dir)
    write_table(fx.attributes_rejects(read_attributes(spark, source_dir)), stores.quarantine("attributes"), "attributes_rejects")
    return spark.read.parquet(stores.quarantine("attributes"))


def customer_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity history of customer financial profiles: one version per profile date."""
    stores = FeatureStores.for_source(spark, source_dir)
    return merge_into_history(spark, read_financials(spark, source_dir), stores.current("profile_history"))


def clickstream_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state clickstream: the latest loaded version of each customer and month."""
    stores = FeatureStores.for_source(spark, source_dir)
    return upsert_latest(spark, read_clickstream(spark, source_dir), stores.current("clickstream"), CLICKSTREAM_SCHEMA, "Customer_ID")


__all__ = [
    "FeatureStores",
    "attributes_rejects",
    "build_feature_store",
    "clickstream_latest_version",
    "customer_profile_history",
    "feature_store_refresh",
    "financials_rejects",
    "gold_features",
    "gold_features_csv_export",
    "gold_features_of",
    "ingest_feature_sources",
    "silver_attributes",
    "silver_clickstream",
    "silver_financials",
]
