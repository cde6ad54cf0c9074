"""Writing and reading the canonical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_location


def write_sorted(df: DataFrame, location: str, mode: str = "overwrite",
                 fmt: str = "parquet") -> str:
    """Write ``df`` ordered by ticker, then date, replacing what is there.

    The global order range-partitions the rows, so each file covers a
    contiguous ticker range and Parquet statistics let ticker and date
    filters skip row groups.
    """
    df.orderBy("ticker", "date").write.mode(mode).format(fmt).save(location)
    return location


def write_and_reload(spark: SparkSession, df: DataFrame, name: str,
                     location: str | None = None, global_order: bool = True) -> DataFrame:
    """Write a table sorted by ticker and date, then scan it back. The scan
    cuts the lineage, so later steps start from the stored files.

    With ``global_order`` the files are range-partitioned (a sampling pass
    over the input first); without it the rows keep their partitioning and
    are sorted within each file, which is enough for an intermediate table
    whose input is already clustered by ticker.
    """
    location = location or scratch_location(spark, name)
    if global_order:
        write_sorted(df, location)
    else:
        df.sortWithinPartitions("ticker", "date").write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
