"""Scans of the raw source tables.

Every raw table lives at ``<source_dir>/<name>.parquet`` (a file or a
directory of part files). Reads always apply the declared schema; CSV reads
take an explicit schema when one is known and only fall back to inference for
ad-hoc files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditmart.sources.schemas import RAW_SCHEMAS
from creditmart.sources.stores import CSV_FORMAT


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet column projection and predicate pushdown still apply: downstream
    ``select``/``where`` calls reach the scan as ``ReadSchema``/``PushedFilters``.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "loan_ledger")


def read_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "financials")


def read_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "attributes")


def read_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "clickstream")


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV file; fields written by ``csv_sink`` read back exactly.

    An unquoted empty field is NULL and a quoted empty field ``""`` is the
    empty string (the NULL marker is set to a character that never occurs, so
    the two stay apart).
    """
    reader = spark.read.options(**CSV_FORMAT, nullValue="\u0001", emptyValue="", multiLine=True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
