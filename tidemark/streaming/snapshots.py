"""Versioned table snapshots for stream upserts without a table format.

Plain Parquet cannot update rows in place, and a path cannot be
overwritten while it is read. A stream that upserts into a table therefore
writes each micro-batch's merged table as a new version folder,
``<root>/version=<batch_id>``, next to the earlier ones. Spark marks a
completed folder with ``_SUCCESS``; readers take the highest completed
version. Re-running a batch after a restart rewrites only its own folder
from the version before it, so every batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write completed."""
    path, fs, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def read_latest(spark: SparkSession, root: str, schema: StructType,
                before: int | None = None) -> DataFrame:
    """The highest completed version (below ``before`` when given), or an
    empty frame with ``schema`` when there is none."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int, sort: list[str] | None = None) -> None:
    out = df.orderBy(*sort) if sort else df
    out.write.mode("overwrite").parquet(version_path(root, version))
