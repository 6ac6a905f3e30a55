"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmart.sources.tables import table_path
from creditmart.sources.workspace import new_scratch


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new scratch folder and read back.

    Later steps read the files, so a lost executor never repeats the work above
    and every step sees the same rows.
    """
    path = new_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    found.scratch_folder = path
    return found


def removed(table: DataFrame) -> None:
    """Delete the folder of a table that ``written`` returned, once nothing reads it any more."""
    jvm, context = table.sparkSession._jvm, table.sparkSession.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(table.scratch_folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
