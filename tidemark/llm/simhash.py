"""Near-duplicate groups of documents by SimHash and anchor-point covering.

Every text gets a 64-bit SimHash over its word shingles; texts whose
fingerprints differ in at most ``MAX_BITS`` bits are linked, and a group is
everything reachable over links.

Finding the links without comparing all pairs uses a covering code. The 64
bits are cut into three blocks, so two fingerprints within four bits of each
other are within one bit in at least one block. Per block the anchors are the
words of a Hamming code on 15 of its bits, extended by all values of the
others: every block value lies within one bit of an anchor (the covering
radius). A fingerprint is sent to its home anchor and, as a visitor, to every
anchor within the radius plus the block distance, so each close pair meets at
the home of either member. Only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: (first bit, width) of the blocks that anchors are defined on.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Bits of a block that carry the Hamming code; the others are kept as they are.
CODED_BITS = 15
HASHES_AT_ONCE = 1 << 16


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: bit i is set if it is set in over half
    of the hashed shingles, repeats included. Fewer words than a shingle make
    one shingle; a text without words gives zero."""
    words = data.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], islice(ends, size - 1, None))
    set_bits = np.zeros(64, dtype=np.int64)
    total = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    for _ in range(0, total, HASHES_AT_ONCE):
        hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED)
                              for a, b in islice(spans, HASHES_AT_ONCE)), dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; a null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py() or b"", shingle_words) for text in batch[1]],
                              dtype=np.uint64)
            yield pa.record_batch([batch[0], pa.array(values.view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def hamming_words() -> np.ndarray:
    """The words of the Hamming code on ``CODED_BITS`` bits: the values whose
    set bit positions, counted from one, cancel under exclusive or."""
    values = np.arange(1 << CODED_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODED_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return values[syndrome == 0]


def covering_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per value of the coded bits: its home code word, and all code words
    within two bits of it, padded with -1."""
    words = hamming_words()
    flips = [0] + [1 << i for i in range(CODED_BITS)]
    home = np.empty(1 << CODED_BITS, dtype=np.int64)
    for flip in flips:
        home[words ^ flip] = words
    values = np.arange(1 << CODED_BITS)
    near = np.stack([home[values ^ flip] for flip in flips], axis=1)
    near[np.bitwise_count(near ^ values[:, None]) > 2] = -1
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near.sort(axis=1)
    return home, near[:, (near >= 0).any(axis=0)]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, is_home) of every anchor that a fingerprint goes to."""
    home, near = covering_tables()
    rows, keys, homes = [], [], []
    everyone = np.arange(len(prints))
    for block, (first, width) in enumerate(BLOCKS):
        value = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        coded, kept = value & (1 << CODED_BITS) - 1, value >> CODED_BITS
        own = home[coded]

        def send(who: np.ndarray, word: np.ndarray, rest: np.ndarray, is_home: bool = False) -> None:
            rows.append(who)
            keys.append(block << 32 | rest << CODED_BITS | word)
            homes.append(np.full(len(who), is_home))

        send(everyone, own, kept, True)
        for column in near[coded].T:
            there = column >= 0
            send(everyone[there], column[there], kept[there])
        exact = own == coded
        for i in range(width - CODED_BITS):
            send(everyone, own, kept ^ 1 << i)
            for j in range(i):
                send(everyone[exact], own[exact], kept[exact] ^ (1 << i | 1 << j))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for the nodes of fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds distinct fingerprints as (node, fingerprint). The blocks
    are laid out for distances up to four bits. A pair can be found at up to
    three anchors, so rows may repeat. Both sides of the join are shuffled:
    Spark takes their size from the stored fingerprints, each of which goes to
    dozens of anchors, and would broadcast them through the driver.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, anchor, is_home = anchors(batch["fingerprint"].to_numpy().view(np.uint64))
            yield pa.record_batch([pa.array(anchor), pa.array(is_home), batch["node"].take(pa.array(row)),
                                   batch["fingerprint"].take(pa.array(row))],
                                  names=["anchor", "is_home", "node", "fingerprint"])

    placed = prints.select("node", "fingerprint").mapInArrow(
        sent, "anchor long, is_home boolean, node long, fingerprint long")
    hosts = placed.where("is_home").select("anchor", F.col("node").alias("a"), F.col("fingerprint").alias("f"))
    visitors = placed.where("not is_home").select("anchor", F.col("node").alias("b"),
                                                  F.col("fingerprint").alias("g"))
    close = (F.col("f") < F.col("g")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits)
    return hosts.hint("merge").join(visitors, "anchor").where(close).select("a", "b")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``: the SimHash as
    16 hex digits and the smallest id of the row's group.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows come back repeated. A row without an id takes part through
    its text; its group is named by the other members, or null without any.
    Copies collapse to one fingerprint before anything is compared, so a text
    that fills a third of the table costs one comparison row.
    """
    prints = store(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = store(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = close_pairs(nodes.where("node is not null"), max_bits)
    groups = connected_components(spark, links)
    named = nodes.join(groups.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
