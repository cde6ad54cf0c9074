"""Intermediate tables of the corpus operators.

A table that several later steps read, or that must survive the loss of an
executor, is written once under the cluster's shared checkpoint folder and
scanned back; the scan cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_location


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder for this run and read back."""
    return spark.read.schema(df.schema).parquet(write(spark, df, name))


def write(spark: SparkSession, df: DataFrame, name: str) -> str:
    """``df`` written to a new folder for this run; returns the folder."""
    location = scratch_location(spark, name)
    df.write.parquet(location)
    return location


def discard(spark: SparkSession, location: str) -> None:
    """Delete a folder that ``write`` returned in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
