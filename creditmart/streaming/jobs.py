"""Structured Streaming versions of the ingest, label, alert, feature and scoring jobs.

Sources are Parquet landing folders read with the declared schema (a file
name pattern selects one table when several share a folder). Every query
keeps its progress in a checkpoint folder, so it can be stopped at any point
and restarted without losing or repeating rows:

* stateless jobs (landing, silver, labels) append to month-partitioned file
  sinks, whose commit log makes the output exactly-once;
* stateful jobs (alerts, running moments, monthly totals) keep per-key state
  in the checkpoint's state store and upsert each micro-batch's changed keys
  into a table with ``foreachBatch``, an idempotent merge.

The jobs run until the available input is drained (``availableNow``) and then
return the sink as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from creditmart.functions import delinquency as d
from creditmart.models import bank as mb
from creditmart.operators import features as fx
from creditmart.operators import loans
from creditmart.plans import modeling
from creditmart.plans.labels import LABEL_SCHEMA, SILVER_SCHEMA
from creditmart.sources import stores as st
from creditmart.sources.schemas import CLICKSTREAM_SCHEMA, FEATURE_COLUMNS, LEDGER_SCHEMA, PREDICTION_COLUMNS
from creditmart.sources.workspace import checkpoint_dir, store_root

ON_TIME_DAYS = 45


def stream_table(spark: SparkSession, source_dir: str, name: str, schema: StructType, batch_bytes: int = 4 * 2**30) -> DataFrame:
    """A streaming read of ``<source_dir>/<name>.parquet`` (a file in the folder, or a folder of files).

    A micro-batch takes as many new files as fit into ``batch_bytes``.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = os.path.join(source_dir, f"{name}.parquet")
    if st.is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def stream_root(spark: SparkSession, source_dir: str, job: str) -> str:
    return os.path.join(store_root(spark, source_dir), "streams", job)


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, partition_cols: list[str]) -> None:
    """Append a stateless stream to a partitioned Parquet sink until the input is drained."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.trigger(availableNow=True).start(sink).awaitTermination()


def run_upserts(
    stream: DataFrame, table: str, checkpoint: str, keys: list[str], schema_cols: list[str], buckets: int = 64
) -> None:
    """Run a stateful stream in update mode; each batch's changed keys replace their rows in ``table``.

    The table is partitioned by a hash bucket of the key, and a micro-batch
    rewrites only the buckets its changed keys fall in: the existing rows of
    those buckets minus the changed keys, plus the changed rows. Replaying a
    batch after a failure gives the same table.
    """
    spark = stream.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(int(buckets))).cast("int")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.select(*schema_cols).withColumn("_bucket", bucket).checkpoint()  # the stateful plan runs once
        touched = [r["_bucket"] for r in changed.select("_bucket").distinct().collect()]  # at most `buckets`
        if not touched:
            return
        current = st.read_store(spark, table, StructType([*changed.schema.fields]))
        kept = current.where(F.col("_bucket").isin(touched)).join(changed.select(*keys), keys, "left_anti")
        merged = kept.select(*changed.columns).unionByName(changed).checkpoint()
        st.replace_partitions(merged, table, ["_bucket"], [(b,) for b in touched], rebalance=True)

    (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _read_upserts(spark: SparkSession, table: str, stream: DataFrame, cols: list[str]) -> DataFrame:
    """The upserted table with the stream's column types; empty before the first batch."""
    schema = StructType([*[stream.schema[c] for c in cols], StructField("_bucket", IntegerType())])
    return st.read_store(spark, table, schema).select(*cols)


def _ledger_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_table(spark, source_dir, "loan_ledger", LEDGER_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs


def stream_ledger_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously land ledger rows into a bronze store partitioned by snapshot date."""
    root = stream_root(spark, source_dir, "ledger_landing")
    run_to_sink(_ledger_stream(spark, source_dir), f"{root}/bronze", f"{root}/_checkpoint", ["snapshot_date"])
    return st.read_store(spark, f"{root}/bronze", LEDGER_SCHEMA).select(*LEDGER_SCHEMA.names)


def stream_silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver loan rows with DPD derived continuously for month-start ledger rows."""
    root = stream_root(spark, source_dir, "silver_loans")
    silver = loans.silver_loans(loans.month_starts(_ledger_stream(spark, source_dir)))
    run_to_sink(silver, f"{root}/silver", f"{root}/_checkpoint", ["snapshot_date"])
    return st.read_store(spark, f"{root}/silver", SILVER_SCHEMA).select(*SILVER_SCHEMA.names)


def stream_gold_labels(spark: SparkSession, source_dir: str, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Default labels published continuously; a late row adds its label to its month's partition."""
    root = stream_root(spark, source_dir, "gold_labels")
    labels = loans.gold_labels(loans.silver_loans(loans.month_starts(_ledger_stream(spark, source_dir))), dpd, mob)
    run_to_sink(labels, f"{root}/labels", f"{root}/_checkpoint", ["snapshot_date", "label_def"])
    return st.read_store(spark, f"{root}/labels", LABEL_SCHEMA).select(*LABEL_SCHEMA.names)


def stream_default_alerts(spark: SparkSession, source_dir: str, dpd: int = 30) -> DataFrame:
    """One alert per loan: its earliest 30+ DPD snapshot and the load time of its first such row."""
    checkpoint_dir(spark)
    root = stream_root(spark, source_dir, "default_alerts")
    silver = loans.silver_loans(loans.month_starts(_ledger_stream(spark, source_dir)))
    alerts = (
        silver.where(F.col("dpd") >= dpd)
        .groupBy("loan_id")
        .agg(F.min("snapshot_date").alias("first_default_date"), F.min("loaded_at").alias("alerted_at"))
    )
    cols = ["loan_id", "first_default_date", "alerted_at"]
    run_upserts(alerts, f"{root}/alerts", f"{root}/_checkpoint", ["loan_id"], cols)
    return _read_upserts(spark, f"{root}/alerts", alerts, cols)


def stream_clickstream_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-customer mean and sample deviation of the clickstream features."""
    checkpoint_dir(spark)
    root = stream_root(spark, source_dir, "clickstream_moments")
    clicks = stream_table(spark, source_dir, "clickstream", CLICKSTREAM_SCHEMA)
    moments = fx.feature_moments(clicks, "Customer_ID", FEATURE_COLUMNS)
    cols = ["Customer_ID", *[f"{c}_{s}" for c in FEATURE_COLUMNS for s in ("mean", "std")]]
    run_upserts(moments, f"{root}/moments", f"{root}/_checkpoint", ["Customer_ID"], cols)
    return _read_upserts(spark, f"{root}/moments", moments, cols)


def stream_portfolio_watermarked(spark: SparkSession, source_dir: str, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Monthly ledger totals that give up on rows landing more than ``on_time_days`` after their snapshot.

    Each row is classified by its own load time, so a late row can never
    change the on-time figures whatever batch it arrives in; it is counted
    apart. The state is one row per month.
    """
    checkpoint_dir(spark)
    root = stream_root(spark, source_dir, "portfolio_watermarked")
    rows = loans.month_starts(_ledger_stream(spark, source_dir)).withWatermark("loaded_at", f"{on_time_days} days")
    on_time = d.micros_after_midnight_utc(F.col("loaded_at"), F.col("snapshot_date")) <= F.lit(
        on_time_days * 86_400_000_000
    )
    totals = rows.withColumn("_on_time", on_time).groupBy("snapshot_date").agg(
        F.sum(F.when(F.col("_on_time"), 1).otherwise(0)).cast("long").alias("on_time_rows"),
        F.sum(F.when(F.col("_on_time"), 0).otherwise(1)).cast("long").alias("late_rows"),
        F.sum(F.when(F.col("_on_time"), F.col("balance"))).alias("on_time_balance"),
    )
    cols = ["snapshot_date", "on_time_rows", "late_rows", "on_time_balance"]
    run_upserts(totals, f"{root}/totals", f"{root}/_checkpoint", ["snapshot_date"], cols)
    return _read_upserts(spark, f"{root}/totals", totals, cols)


def stream_score_new_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score arriving clickstream rows with the stored model and append them to a prediction store."""
    bank, version = modeling.ensure_model(spark, source_dir)
    model = mb.load_model(bank, version)
    root = stream_root(spark, source_dir, "score_new_months")
    clicks = stream_table(spark, source_dir, "clickstream", CLICKSTREAM_SCHEMA)

    def score_batch(batch: DataFrame, epoch_id: int) -> None:
        scored = modeling.score_rows(model, batch, version).withColumn("model_version", F.lit(version))
        # A replayed micro-batch replaces its own folders, so the store never doubles rows.
        (scored.withColumn("batch", F.lit(epoch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("model_version", "snapshot_date", "batch").parquet(f"{root}/predictions"))

    (
        clicks.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(score_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = StructType([*modeling.PREDICTION_SCHEMA.fields, StructField("model_version", StringType()),
                         StructField("batch", LongType())])
    return st.read_store(spark, f"{root}/predictions", schema).select(*PREDICTION_COLUMNS)
