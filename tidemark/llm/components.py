"""Connected components of a graph held as an edge table.

Alternates two star operations until nothing changes: first every node's
larger neighbours are linked to its smallest neighbour, then every node and
its smaller neighbours are. Each round is a few joins and aggregations over
the edges; the depth of the graph shrinks exponentially, so a long chain of
links takes few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import discard, write


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not the
    smallest of its component; ``component`` is the smallest node id.

    Loops, repeated edges and edges with a null end are ignored.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a != b").distinct()
    folder, state = None, None
    while True:
        stored = write(spark, current, "links")
        if folder:
            discard(spark, folder)
        folder, current = stored, spark.read.schema(current.schema).parquet(stored)
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        current = _link_smaller(_link_larger(current))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the smallest of its neighbours
    and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b")) \
        .distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them;
    every edge (a, b) has b < a."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    others = edges.join(smallest, "a").where("b != smallest").select(F.col("b").alias("a"),
                                                                     F.col("smallest").alias("b"))
    return others.union(smallest.select("a", F.col("smallest").alias("b"))).distinct()
