"""Current-state tables: each load is merged into what earlier loads left behind.

A table is cut into partitions, and each partition remembers which incoming rows it
was merged with last. A load rewrites only partitions that it brings something new
for, so a repeated load changes nothing and costs no write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.operators.loans import in_dates
from creditmart.operators.versions import merge_latest, validity_history
from creditmart.sources import stores as st
from creditmart.sources.workspace import checkpoint_dir

HISTORY_SCHEMA = "Customer_ID string, valid_from date, valid_to date, is_current boolean, bucket int"
#: Parts of a history by customer; a load of few customers rewrites few of them.
HISTORY_BUCKETS = 64


def new_partitions(spark: SparkSession, incoming: DataFrame, store: str, by: str, keys: list[str]) -> dict[object, str]:
    """The partitions whose incoming rows differ from those merged last, and what they consist of now."""
    found = {value: source for value, source in st.row_signatures(incoming, by, keys).items() if value is not None}
    merged = st.finished_partitions(spark, store, "merged", {st.partition_label([(by, v)]): s for v, s in found.items()})
    return {value: source for value, source in found.items() if st.partition_label([(by, value)]) not in merged}


def replace_merged(merged: DataFrame, store: str, by: str, sources: dict[object, str]) -> None:
    counts = st.replace_partitions(merged, store, [by], [(value,) for value in sources], rebalance=True)
    st.mark_finished(merged.sparkSession, store, "merged", counts, {st.partition_label([(by, v)]): s for v, s in sources.items()})


def upsert_latest(spark: SparkSession, incoming: DataFrame, store: str, schema: StructType, key: str) -> DataFrame:
    """Merge rows into a table that holds the latest loaded version of each (``key``, snapshot_date).

    Rows equal in both and in loaded_at must be copies. The merged rows are
    checkpointed before the write, which never reads what it replaces.
    """
    checkpoint_dir(spark)
    incoming = incoming.select(*schema.names)
    sources = new_partitions(spark, incoming, store, "snapshot_date", [key, "snapshot_date", "loaded_at"])
    if sources:
        current = None
        if st.path_exists(spark, store):
            current = in_dates(st.read_store(spark, store, schema).select(*schema.names), list(sources))
        merged = merge_latest(current, in_dates(incoming, list(sources)), [key, "snapshot_date"], "loaded_at")
        replace_merged(merged if current is None else merged.checkpoint(), store, "snapshot_date", sources)
    return st.read_store(spark, store, schema).select(*schema.names)


def merge_into_history(spark: SparkSession, incoming: DataFrame, store: str) -> DataFrame:
    """Merge profile rows (Customer_ID, snapshot_date) into a validity history keyed by (Customer_ID, valid_from).

    The result equals a history built from all rows at once.
    """
    checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64("Customer_ID"), F.lit(HISTORY_BUCKETS)).cast("int")
    incoming = incoming.select("Customer_ID", "snapshot_date", bucket.alias("bucket"))
    sources = new_partitions(spark, incoming, store, "bucket", ["Customer_ID", "snapshot_date"])
    schema = StructType.fromDDL(HISTORY_SCHEMA)
    if sources:
        touched = F.col("bucket").isin(list(sources))
        earlier = st.read_store(spark, store, schema).where(touched).select("Customer_ID", F.col("valid_from").alias("snapshot_date"))
        known = earlier.unionByName(incoming.where(touched).drop("bucket"))
        history = validity_history(known, "Customer_ID", "snapshot_date").withColumn("bucket", bucket)
        replace_merged(history.checkpoint(), store, "bucket", sources)
    return st.read_store(spark, store, schema).drop("bucket")
