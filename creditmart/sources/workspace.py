"""Where the jobs keep their stores when the caller names no location.

The jobs that take only ``(spark, source_dir)`` write their bronze, silver,
gold, model and prediction stores below a workspace folder:

1. the session setting ``creditmart.workspace`` when present;
2. else ``<spark.checkpoint.dir>/creditmart`` -- the shared folder the cluster
   names for reliable checkpoints;
3. else, only for a ``local`` master (tests, notebooks), a fresh temporary
   folder that also becomes the checkpoint directory.

A cluster without either setting is an error: a machine-local folder would
not be visible to the executors.

Stores are keyed by the path of the source folder alone, so they last: a job that
runs again after new files have landed, or with newer code, meets the state it left
behind. What was built from which rows is recorded in the stores themselves.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "creditmart.workspace"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary one only on a local master."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        _ensure_context_checkpoint(spark, configured)
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors "
            f"(or set {WORKSPACE_CONF})"
        )
    local = tempfile.mkdtemp(prefix="creditmart-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def _ensure_context_checkpoint(spark: SparkSession, directory: str) -> None:
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(directory)
    except Exception:
        pass


def workspace_root(spark: SparkSession) -> str:
    configured = _conf(spark, WORKSPACE_CONF)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "creditmart")


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding every store derived from ``source_dir``."""
    name = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return os.path.join(workspace_root(spark), f"src-{hashlib.sha1(name.encode()).hexdigest()[:12]}")


def new_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the workspace for one run's intermediate tables."""
    return os.path.join(workspace_root(spark), "scratch", f"{purpose}-{uuid.uuid4().hex[:12]}")
