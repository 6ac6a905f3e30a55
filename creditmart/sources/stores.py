"""Month-partitioned Parquet stores.

A store is a folder of Parquet files partitioned by ``snapshot_date`` (and for
some stores one more key such as ``label_def`` or ``model_name``). Writes name
the partitions they replace: every named partition is overwritten, the others
are left alone, and a named partition that comes out empty is emptied rather
than keeping older rows. Row counts per partition are observed during the same
pass that writes the data, so auditing costs no extra scan.

Reads use partition pruning: a filter on a partition column never lists or
opens other partitions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

PROGRESS_DIR = "_progress"


# ---------------------------------------------------------------------------
# Months


def to_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on the Spark driver for parameters (end of month clamps)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def month_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First days of the months from ``start``'s month through ``end``, inclusive.

    An end before the first of ``start``'s month gives an empty list. The list
    is a job parameter bounded by the date range, not data.
    """
    first = to_date(start).replace(day=1)
    last = to_date(end)
    months = []
    current = first
    while current <= last:
        months.append(current)
        current = add_months(current, 1)
    return months


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per month start from ``start``'s month through ``end`` (computed by Spark, no list on the Spark driver)."""
    first = F.trunc(F.lit(to_date(start)), "MM")
    last = F.lit(to_date(end))
    months = F.when(last >= first, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>")
    )
    return spark.range(1).select(F.explode(months).alias("snapshot_date"))


# ---------------------------------------------------------------------------
# Partition paths


_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def _escape_path_value(value: str) -> str:
    out = []
    for ch in value:
        if ch in _PATH_ESCAPES or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def _render(value: object) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


def partition_path(store: str, spec: Sequence[tuple[str, object]]) -> str:
    parts = [f"{name}={_escape_path_value(_render(value))}" for name, value in spec]
    return "/".join([store.rstrip("/"), *parts])


def partition_label(spec: Sequence[tuple[str, object]]) -> str:
    return "/".join(f"{name}={_render(value)}" for name, value in spec)


# ---------------------------------------------------------------------------
# Writes


def replace_partitions(
    df: DataFrame,
    store: str,
    partition_cols: Sequence[str],
    targets: Iterable[Sequence[object]],
    rebalance: bool = False,
) -> dict[str, int]:
    """Overwrite exactly the ``targets`` partitions of ``store`` with the rows of ``df``.

    ``targets`` are tuples of partition values in ``partition_cols`` order, a
    bounded list such as the months of a job. Rows of ``df`` outside the targets are
    not written. One dynamic-overwrite write replaces every target that received
    rows; one that received none is emptied. Returns the rows now in each target,
    keyed by its ``name=value/...`` label, counted while they were written.

    ``rebalance`` is for input whose tasks each hold rows of many partitions: it
    lets adaptive execution regroup rows by partition into files of a sensible
    size, splitting large months.
    """
    spark = df.sparkSession
    target_list = [tuple(t) for t in targets]
    if not target_list:
        return {}
    cols = list(partition_cols)
    if len(cols) == 1:
        selected = df.where(F.col(cols[0]).isin([t[0] for t in target_list]))
    else:
        selected = df.where(_any([_spec_condition(cols, t) for t in target_list]))
    if rebalance:
        selected = selected.hint("rebalance", *cols)
    seen = Observation()
    counters = [F.count_if(_spec_condition(cols, t)).alias(f"target {i}") for i, t in enumerate(target_list)]
    (
        selected.observe(seen, *counters)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(store)
    )
    counts, found = {}, seen.get
    for i, target in enumerate(target_list):
        spec = list(zip(cols, target))
        rows = int(found.get(f"target {i}") or 0)
        if not rows and path_exists(spark, partition_path(store, spec)):
            # A dynamic overwrite leaves partitions alone that it has no rows for.
            df.limit(0).drop(*cols).write.mode("overwrite").parquet(partition_path(store, spec))
        counts[partition_label(spec)] = rows
        log.info("store %s partition %s: %d rows", store, partition_label(spec), rows)
    return counts


def _spec_condition(cols: Sequence[str], values: Sequence[object]):
    cond = F.lit(True)
    for name, value in zip(cols, values):
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def _any(conditions):
    out = F.lit(False)
    for cond in conditions:
        out = out | cond
    return out


#: The text format of extracts and exports: UTC timestamps to the microsecond, quotes doubled, every line break kept.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_sink(df: DataFrame, path: str, file_rows: int = 0) -> None:
    """Overwrite a headed CSV folder; NULL is an empty field and empty text two quotes.

    ``file_rows`` bounds the rows of one file.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=file_rows)
        .csv(path)
    )


# ---------------------------------------------------------------------------
# Reads


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the cluster's Hadoop file system."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
    except Exception:
        return os.path.exists(path.removeprefix("file:"))


def read_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All partitions of a store with the declared schema; an absent store reads as empty."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store)


def kept_table(spark: SparkSession, root: str, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` below ``root``, built again only if the one there was built from another source."""
    path = os.path.join(root, name)
    if name not in finished_partitions(spark, root, "tables", {name: source}):
        build().write.mode("overwrite").parquet(path)
        mark_finished(spark, root, "tables", {name: 0}, {name: source})
    return spark.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(system.exists(hadoop_path) and system.getFileStatus(hadoop_path).isDirectory())


# ---------------------------------------------------------------------------
# Progress markers for resumable jobs
#
# A finished partition of a layer is recorded as an empty marker file below
# ``<store>/_progress/<layer>/``. Its name carries the partition label (hex
# encoded), the row count written, and the source the partition was built from: a
# short text that changes when the rows behind it do (see ``row_signatures``).
# Markers are created and listed through the cluster's Hadoop file system, so
# recording progress costs no Spark job.


def row_signatures(df: DataFrame, by: str, keys: Sequence[str]) -> dict[object, str]:
    """For each value of ``by`` (a bounded number, such as months), a text that changes when its rows do.

    ``keys`` must tell apart any two rows that differ. The text depends neither on
    the order of the rows nor on the files they lie in.
    """
    row = F.xxhash64(*keys)
    found = df.groupBy(by).agg(F.count("*").alias("n"), F.bit_xor(row).alias("mix"), F.sum(F.pmod(row, F.lit(2**20))).alias("total"))
    return {r[by]: hashlib.sha1(f"{r['n']} {r['mix']} {r['total']}".encode()).hexdigest()[:16] for r in found.collect()}


def table_signature(df: DataFrame, keys: Sequence[str]) -> str:
    """The same for a whole table."""
    return row_signatures(df.select(*keys, F.lit(1).alias("all rows")), "all rows", keys).get(1, "none")


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _marker_folder(store: str, layer: str) -> str:
    return f"{store.rstrip('/')}/{PROGRESS_DIR}/{layer}"


def finished_partitions(
    spark: SparkSession, store: str, layer: str, sources: dict[str, str] | None = None
) -> dict[str, int]:
    """Partitions of ``layer`` already finished in ``store``, with the rows last written.

    With ``sources``, only those that were built from the source given for them.
    """
    fs, folder = _hadoop(spark, _marker_folder(store, layer))
    if not fs.exists(folder):
        return {}
    latest: dict[str, tuple[int, int, str]] = {}
    for status in fs.listStatus(folder):
        fields = status.getPath().getName().split(".")
        if len(fields) == 4 and fields[1].isdigit() and fields[3].isdigit():
            label = bytes.fromhex(fields[0]).decode()
            record = (int(fields[3]), int(fields[1]), fields[2])
            latest[label] = max(record, latest.get(label, record))
    return {label: rows for label, (_, rows, source) in latest.items() if sources is None or sources.get(label, "") == source}


def mark_finished(
    spark: SparkSession, store: str, layer: str, counts: dict[str, int], sources: dict[str, str] | None = None
) -> None:
    """Record finished partitions; the newest record of a partition is the one that counts."""
    if not counts:
        return
    folder = _marker_folder(store, layer)
    fs, _ = _hadoop(spark, folder)
    jvm = spark.sparkContext._jvm
    written_at = time.time_ns() // 1000
    for label, n in counts.items():
        name = f"{label.encode().hex()}.{int(n)}.{(sources or {}).get(label, '')}.{written_at}"
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), True).close()
