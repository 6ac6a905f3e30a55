"""Version handling: latest loaded version per key, and validity histories.

Restated rows share a key and differ in ``loaded_at``. The latest version is
computed with a hash aggregate (``max_by`` over a struct of the row), which
combines map-side before the shuffle, instead of a window that would sort
every row of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; columns keep their order.

    Rows equal in the key and ``order_col`` must be identical copies, so which
    copy wins does not matter. Applying this again to its output, or to any
    batching of the input merged in turn, gives the same rows.
    """
    columns = df.columns
    payload = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload])
    reduced = df.groupBy(*keys).agg(F.max_by(row, F.col(order_col)).alias("_row"))
    return reduced.select(*[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in columns])


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Upsert ``incoming`` into a current-state table: the union reduced to the latest versions."""
    combined = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_version(combined, keys, order_col)


def validity_history(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Validity intervals per key, one version per distinct date.

    ``valid_to`` is the key's next later date (NULL for the latest) and
    ``is_current`` marks the open version. Versions are de-duplicated with a
    hash aggregate first, so the window afterwards only orders the few
    distinct dates of each key, however many rows a key has.
    """
    versions = df.select(F.col(key), F.col(date_col).alias("valid_from")).where(F.col("valid_from").isNotNull())
    versions = versions.groupBy(key, "valid_from").agg(F.lit(1).alias("_one")).drop("_one")
    w = Window.partitionBy(key).orderBy("valid_from")
    return versions.select(
        key,
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_per_key(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Each key's row with the greatest ``date_col`` (ties are identical copies)."""
    return latest_version(df, [key], date_col)
