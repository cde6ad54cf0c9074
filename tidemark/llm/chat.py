"""Chat logs to training text.

Chat services often log the whole conversation again after every turn. Such
snapshots are prefixes of the conversation's last state and would repeat its
first turns many times in training data. Every conversation gets a rolling
hash per turn; a conversation whose last hash is an inner hash of another one
is a prefix of it and is dropped. What remains is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns numbered and hashed in one task. A longer conversation is split.
TURNS_TOGETHER = 1024
#: Turns of one row of rendered text.
TURNS_PER_PART = 256
KEY = ["size", "prefix_a", "prefix_b"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Distinct turns with their position from 1, the conversation's size and
    two 64-bit hashes of everything up to the turn.

    Turns are ordered by number, then role and text. Blocks of turn numbers are
    numbered and hashed apart and put together from their totals, so no task
    holds a whole conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct() \
        .withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / TURNS_TOGETHER))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    blocks = Window.partitionBy("conv_id").orderBy("block")
    whole = Window.partitionBy("conv_id")
    before = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select(
        "conv_id", "block", (F.sum("n").over(blocks) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size"))
    hashed = rows.withColumn("place", F.row_number().over(in_block)).join(before, ["conv_id", "block"]) \
        .withColumn("position", F.col("before") + F.col("place")).drop("before", "place")
    running = Window.partitionBy("conv_id", "block").orderBy("position")
    said = [F.col("position"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    for name, seed in (("a", 1), ("b", 2)):
        hashed = hashed.withColumn(f"turn_{name}", F.xxhash64(F.lit(seed), *said))
    totals = hashed.groupBy("conv_id", "block").agg(*(F.bit_xor(f"turn_{x}").alias(f"total_{x}") for x in "ab"))
    earlier = totals.select("conv_id", "block", *(
        F.bit_xor(f"total_{x}").over(blocks).bitwiseXOR(F.col(f"total_{x}")).alias(f"earlier_{x}") for x in "ab"))
    return hashed.join(earlier, ["conv_id", "block"]).select(
        "conv_id", "position", "role", "text", "size",
        *(F.bit_xor(f"turn_{x}").over(running).bitwiseXOR(F.col(f"earlier_{x}")).alias(f"prefix_{x}") for x in "ab"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of a longer one; of equal
    conversations the smallest id."""
    ends = prefixes.where("position = size").groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where("position < size").select(F.col("position").alias("size"), "prefix_a", "prefix_b").distinct()
    return ends.join(inner, KEY, "left_anti").select("conv_id")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns, text) of every maximal conversation.

    A turn reads ``<|role|>``, a line break, its text, ``<|end|>`` and a line
    break. A conversation of more than ``TURNS_PER_PART`` turns has several
    parts, from 0. Turns without a conversation id are left out, repeated turns
    count once, and a null role or text is empty.
    """
    prefixes = turn_prefixes(turns)
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")),
                    F.lit("<|end|>\n"))
    return prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi") \
        .groupBy("conv_id", F.floor((F.col("position") - 1) / TURNS_PER_PART).alias("part")) \
        .agg(F.count("*").alias("turns"), F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")) \
        .select("conv_id", "part", "turns", F.array_join("lines.line", "").alias("text"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat log without snapshots, rendered for training."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
