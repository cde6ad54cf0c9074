"""A stored table by month, for streams that change single rows.

A batch rewrites only the months it touches, into a new folder of its own. The
list of each month's current folder is a small table, written last: a version
counts once its list is complete, so readers see a batch whole or not at all,
and a batch that is run again after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import S, table_schema
from tidemark.streaming.snapshots import committed_versions, read_latest, write_version

MONTH = "month"
FOLDERS = table_schema((MONTH, S), ("folder", S))


def month_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Each month's current folder, in the latest version (below ``before``
    when given)."""
    return {row[MONTH]: row["folder"] for row in read_latest(spark, f"{root}/months", FOLDERS, before).collect()}


def read_months(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of the latest version."""
    return read_months(spark, sorted(month_folders(spark, root).values()), schema)


def upsert(spark: SparkSession, root: str, version: int, arrived: DataFrame,
           merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge dated rows into the table as its next version.

    ``merge`` gets the stored rows of the touched months with the new ones and
    returns what to keep; rows must not move to another month.
    """
    if version in committed_versions(spark, f"{root}/months"):
        return
    month = F.date_format("date", "yyyy-MM")
    arrived = arrived.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = sorted(row[0] for row in arrived.select(month).distinct().collect())
        folders = month_folders(spark, root, before=version)
        if touched:
            stored = read_months(spark, [folders[x] for x in touched if x in folders], arrived.schema)
            files = f"{root}/rows/version={version}"
            merge(stored.unionByName(arrived)).withColumn(MONTH, month).orderBy(MONTH, "ticker", "date") \
                .write.partitionBy(MONTH).mode("overwrite").parquet(files)
            folders |= {x: f"{files}/{MONTH}={x}" for x in touched}
    finally:
        arrived.unpersist()
    write_version(spark.createDataFrame(list(folders.items()), FOLDERS).coalesce(1), f"{root}/months", version)
