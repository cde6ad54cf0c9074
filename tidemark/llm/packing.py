"""Packing of tokenised documents into fixed-length training sequences.

Every document is tokenised and closed with an end id. Whole sequences are cut
off its front; the rest, shorter than a sequence, is one piece. Which piece
lengths share a sequence is the cutting-stock problem: a linear program over
patterns (how many pieces of each length one sequence takes), whose columns are
generated on demand. A knapsack over the current length prices finds the best
missing pattern. The program sees only the histogram of piece lengths, so its
size depends on the sequence length and not on the corpus. The rounded pattern
table then seats every piece by arithmetic from its rank among the pieces of
its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import store

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Stop adding patterns when the program is within this share of its optimum.
LP_GAP = 0.001
#: Pieces ranked together in one task.
RANKED_TOGETHER = 1_000_000
CACHED_WORDS = 1_000_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = "<|endoftext|>"
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class WordCache(dict):
    """Token ids, as little-endian 32-bit integers, of text units that begin
    with their separating space."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={TEXT_END: len(ranks)})

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if TEXT_END in text \
            else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids

    def text_ids(self, text: str) -> bytes:
        """Ids of a text. The pre-tokeniser never joins characters across a
        single space, so words between single spaces are looked up alone; a
        text with a run of spaces is encoded whole."""
        if "  " in text or text.endswith(" "):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_cache(ranks_file: str) -> WordCache:
    """The cache of this Python worker, kept from task to task."""
    return WordCache(ranks_file)


def pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its document, the ids before it, its length, the
    CRC-32 of its ids and the document's token count with the end id. A null
    text has only the end id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_cache(ranks_file)
        for batch in batches:
            owner, start, length, crc, total = [], [], [], [], []
            for row, text in enumerate(batch[1]):
                ids = words.text_ids(text.as_py() or "") + END_ID.to_bytes(4, "little")
                tokens = len(ids) // 4
                for begin in range(0, tokens, sequence_tokens):
                    size = min(sequence_tokens, tokens - begin)
                    owner.append(row)
                    start.append(begin)
                    length.append(size)
                    crc.append(zlib.crc32(ids[4 * begin:4 * (begin + size)]))
                    total.append(tokens)
            yield pa.record_batch([batch[0].take(pa.array(owner, pa.int64())),
                                   *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(cut, PIECE)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The dearest set of sizes that fits into ``room``, by the unbounded
    knapsack recursion over the room; ``sizes`` ascend."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for space in range(1, room + 1):
        best[space], last[space] = best[space - 1], -1
        if n := fits[space]:
            values = best[space - sizes[:n]] + prices[:n]
            if values[i := int(values.argmax())] > best[space] + 1e-12:
                best[space], last[space] = values[i], i
    taken, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            taken[last[space]] += 1
            space -= sizes[last[space]]
    return float(best[room]), taken


def fullest_first(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, float]]:
    """Patterns that take the largest remaining pieces first, each used until
    one of its sizes runs out."""
    left, plan = demand.copy(), []
    while (open_sizes := np.flatnonzero(left)).size:
        taken, space = np.zeros(len(sizes), np.int64), room
        while (fitting := open_sizes[: np.searchsorted(sizes[open_sizes], space, side="right")]).size:
            i = fitting[-1]
            open_sizes = fitting[:-1]
            taken[i] = min(space // sizes[i], max(1, int(left[i])))
            space -= taken[i] * sizes[i]
        held = taken > 0
        shares = left[held] // taken[held] if left.dtype.kind == "i" else left[held] / taken[held]
        left[held] -= taken[held] * shares.min()
        if left.dtype.kind == "f":
            left[np.flatnonzero(held)[shares.argmin()]] = 0
        plan.append((taken, shares.min()))
    return plan


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int,
                     gap: float = LP_GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, within ``gap`` of
    the optimum of the linear program, by the revised simplex method with
    generated columns.

    The greedy patterns are the first basis: each uses up a size that no later
    one holds, so they are independent. No packing needs fewer sequences than
    the tokens fill, or than the prices prove; the search ends within ``gap`` of
    that, or when less than one sequence is left to gain.
    """
    start = fullest_first(sizes, demand.astype(float), room)
    columns = np.zeros((len(sizes), len(sizes)))
    used = np.zeros(len(sizes))
    spare = set(range(len(sizes)))
    held = np.array([pattern > 0 for pattern, _ in start])
    last_use = np.where(held.any(axis=0), len(start) - 1 - held[::-1].argmax(axis=0), -1)
    for i, (pattern, times) in enumerate(start):
        columns[:, i], used[i] = pattern, times
        spare.discard(int(np.flatnonzero(last_use == i)[0]))
    for i, size in enumerate(sorted(spare), start=len(start)):
        columns[size, i] = room // sizes[size]
    inverse = np.linalg.inv(columns)
    at_least = sizes @ demand / room
    while used.sum() * (1 - gap) > at_least and used.sum() - at_least >= 1:
        prices = inverse.sum(axis=0)
        worth, column = best_pattern(sizes, prices, room)
        if worth <= 1 + 1e-9:
            break
        at_least = max(at_least, prices @ demand / worth)
        change = inverse @ column
        rising = change > 1e-9
        ratios = np.where(rising, used / np.where(rising, change, 1), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        used = np.maximum(used - step * change, 0)
        used[leaves] = step
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        columns[:, leaves] = column
    return columns, used


def sequence_plan(sizes: np.ndarray, demand: np.ndarray, room: int = SEQUENCE_TOKENS) \
        -> list[tuple[np.ndarray, int]]:
    """(pieces of each size, number of sequences) that seat exactly ``demand``
    pieces. Pattern uses are rounded down; what is left, a few pieces per
    pattern, fills further sequences, largest pieces first."""
    if not len(sizes):
        return []
    columns, used = cutting_patterns(sizes, demand, room)
    plan, left = [], demand.copy()
    for pattern, times in zip(columns.T.round().astype(np.int64), used):
        held = pattern > 0
        n = min(int(times + 1e-6), int((left[held] // pattern[held]).min()))
        if n:
            plan.append((pattern, n))
            left -= pattern * n
    return plan + [(pattern, int(n)) for pattern, n in fullest_first(sizes, left, room)]


def seats(sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """Per piece length the blocks of its ranks, in order: first rank, pieces
    per sequence, first sequence, offset of the first of them."""
    table: dict[int, list[tuple[int, int, int, int]]] = {int(size): [] for size in sizes}
    ranks, first = dict.fromkeys(table, 0), 0
    for pattern, times in plan:
        offset = 0
        for i in np.flatnonzero(pattern):
            size, each = int(sizes[i]), int(pattern[i])
            table[size].append((ranks[size], each, first, offset))
            ranks[size] += each * times
            offset += size * each
        first += times
    return {size: np.array(blocks, np.int64) for size, blocks in table.items()}


def ranked(cut: DataFrame, rows: int) -> DataFrame:
    """``cut`` with the rank of every piece among those of its length. Lengths
    are split into slices, so a length that many documents share is ranked by
    many tasks; the slices' sizes give where each begins."""
    slices = max(1, -(-rows // RANKED_TOGETHER))
    sliced = cut.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    begins = sliced.groupBy("length", "slice").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start", "ids_crc32"))
    return sliced.withColumn("within", within).join(begins.drop("count"), ["length", "slice"]) \
        .withColumn("rank", F.col("before") + F.col("within") - 1).drop("slice", "within", "before")


def pack(spark: SparkSession, docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and offset there.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    The pieces of a sequence lie without gaps from offset 0. Each row of
    ``docs`` is packed, also repeated ones and those without an id; an empty
    table gives no pieces.
    """
    cut = store(spark, pieces(docs, ranks_file, id_col, text_col, sequence_tokens), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    sizes = np.array(sorted(counts), np.int64)
    demand = np.array([counts[int(size)] for size in sizes], np.int64)
    table = seats(sizes, sequence_plan(sizes, demand, sequence_tokens))

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for size in np.unique(length):
                here = np.flatnonzero(length == size)
                blocks = table[int(size)]
                block = blocks[np.searchsorted(blocks[:, 0], rank[here], side="right") - 1]
                turn, place = np.divmod(rank[here] - block[:, 0], block[:, 1])
                sequence[here], offset[here] = block[:, 2] + turn, block[:, 3] + place * size
            yield pa.record_batch([*(batch[name] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
                                   pa.array(sequence), pa.array(offset)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                         "sequence_id", "offset"])

    return ranked(cut, int(demand.sum())).mapInArrow(seated, f"{PIECE}, sequence_id long, offset long")


def default_ranks_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 1,024 tokens."""
    return pack(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), default_ranks_file())
