"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
every stage's result as Parquet and reads it back as the next one's input. All
but the last stage return rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, packing, simhash, toxicity
from tidemark.llm.storage import store


#: Column that tells documents apart while near duplicates are dropped.
ROW_KEY = "near_duplicate_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit(toxicity.training_rows(docs, labels))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group.

    Documents are told apart by id and text together, so those without an id,
    or different ones that share an id, are kept too. They come after the others
    of their group.
    """
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(spark, keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    order = F.struct(F.isnull("doc_id"), "doc_id", ROW_KEY)
    first = groups.withColumnRenamed("doc_id", ROW_KEY).join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY) \
        .groupBy("component_id").agg(F.min_by(ROW_KEY, order).alias(ROW_KEY)).select(ROW_KEY)
    return keyed.join(first, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.with_leaks(docs, items, "leaked_items").where(F.size("leaked_items") == 0) \
        .drop("leaked_items")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return packing.pack(spark, docs, packing.default_ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
