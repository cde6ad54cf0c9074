"""Exact nearest vectors by integer inner product, from a bit-sliced index.

Components are quantised to integers. A block of vectors is stored as bitmaps:
one per component and binary digit, with a bit for each vector. A query adds the
bitmaps of all components, weighted by the digits of its own, with bitwise
operations that handle 64 vectors at a time; the sum is again a set of bitmaps,
one per digit of the scores. The best vectors are picked from the most
significant digit downward, and of those that tie at the boundary the smallest
ids win. Every query meets every block, in tiles of a block group and a batch of
queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import store

TOP = 20
QUERY_STEP = 20
#: Quantised components are floor(STEPS * x).
STEPS = 64
BLOCK_ROWS = 65_536
#: Queries of one tile, as bounds; within them there are enough tiles for all cores.
BATCH = (64, 4096)
TILES_PER_CORE = 4
#: Binary digits that a score may have.
MAX_DIGITS = 62

BLOCK = "ids binary, lowest binary, digits binary, slices binary"
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: pa.ListArray) -> np.ndarray:
    """One row of integers per vector; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    table = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * STEPS)
    if len(values) and np.abs(values).max() >= 1 << MAX_DIGITS // 2:
        raise ValueError(f"a component is too large: scores must fit into {MAX_DIGITS} bits")
    table[np.arange(table.shape[1]) < sizes[:, None]] = values.astype(np.int64)
    return table


class SlicedBlock:
    """Up to ``BLOCK_ROWS`` vectors, ordered by id, as bitmaps of their digits.

    Components count from the lowest of the block, so all digits are positive.
    """

    def __init__(self, ids: np.ndarray, lowest: np.ndarray, digits: np.ndarray, slices: np.ndarray):
        self.ids, self.lowest, self.digits = ids, lowest, digits
        #: The bitmaps, and after them their complements, for negative factors.
        self.slices = np.concatenate([slices, ~slices])
        self.component = np.repeat(np.arange(len(digits)), digits)
        self.digit = np.arange(len(slices)) - np.repeat(np.cumsum(digits) - digits, digits)
        filled = np.zeros(slices.shape[1] * 64, np.uint8)
        filled[:len(ids)] = 1
        self.rows = np.packbits(filled, bitorder="little").view(np.uint64)

    @staticmethod
    def encode(ids: np.ndarray, vectors: np.ndarray) -> dict[str, bytes]:
        """The fields of a stored block."""
        order = np.argsort(ids, kind="stable")
        lowest = vectors.min(axis=0)
        above = np.zeros((vectors.shape[1], -(-len(ids) // 64) * 64), np.int64)
        above[:, :len(ids)] = (vectors[order] - lowest).T
        digits = np.array([int(x).bit_length() for x in above.max(axis=1)], np.int64)
        bitmaps = [np.packbits((row >> i & 1).astype(np.uint8), bitorder="little").tobytes()
                   for row, n in zip(above, digits) for i in range(n)]
        return {"ids": ids[order].tobytes(), "lowest": lowest.tobytes(), "digits": digits.tobytes(),
                "slices": b"".join(bitmaps)}

    @classmethod
    def decode(cls, ids: bytes, lowest: bytes, digits: bytes, slices: bytes) -> SlicedBlock:
        ids = np.frombuffer(ids, np.int64)
        return cls(ids, np.frombuffer(lowest, np.int64), np.frombuffer(digits, np.int64),
                   np.frombuffer(slices, np.uint64).reshape(-1, -(-len(ids) // 64)))

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Bitmaps of the digits of all scores, lowest first, and a number that
        all scores have in common."""
        size = min(len(query), len(self.lowest))
        factor = np.zeros(len(self.lowest), np.int64)
        factor[:size] = query[:size]
        # A negative factor times x is its amount times the complement of x, less a constant.
        common = int(factor @ self.lowest) + int(np.minimum(factor, 0) @ ((1 << self.digits) - 1))
        amount = np.abs(factor)[self.component]
        row = np.arange(len(amount)) + np.where(factor[self.component] < 0, len(amount), 0)
        used, weight = [], []
        for shift in range(int(amount.max(initial=0)).bit_length()):
            here = np.flatnonzero(amount >> shift & 1)
            used.append(row[here])
            weight.append(self.digit[here] + shift)
        if not used:
            return np.zeros((0, len(self.rows)), np.uint64), common
        used, weight = np.concatenate(used), np.concatenate(weight)
        used = used[np.argsort(weight, kind="stable")]
        ends = np.cumsum(np.bincount(weight))
        return self._sum([self.slices[used[a:b]] for a, b in zip([0, *ends], ends)]), common

    def _sum(self, terms: list[np.ndarray]) -> np.ndarray:
        """Add bitmaps: ``terms`` holds those of each weight. Three bitmaps of a
        weight become their sum and a carry to the next weight."""
        total, carry = [], self.slices[:0]
        while len(total) < len(terms) or len(carry):
            rows = np.concatenate([terms[len(total)], carry]) if len(total) < len(terms) else carry
            carries = [self.slices[:0]]
            while len(rows) > 2:
                n = len(rows) // 3
                a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
                odd = a ^ b
                carries.append(a & b | odd & c)
                rows = np.concatenate([odd ^ c, rows[3 * n:]])
            if len(rows) == 2:
                carries.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
            total.append(rows[0] if len(rows) else np.zeros_like(self.rows))
            carry = np.concatenate(carries)
        return np.array(total)

    def best(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` vectors for a query, other than its own."""
        digits, common = self.scores(query)
        tied, chosen = self.rows.copy(), np.zeros_like(self.rows)
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            tied[own // 64] &= ~np.uint64(1 << own % 64)
        missing = top
        for bitmap in digits[::-1]:
            higher = tied & bitmap
            n = int(np.bitwise_count(higher).sum())
            if n > missing:
                tied = higher
            else:
                chosen |= higher
                tied &= ~bitmap
                missing -= n
        places = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (chosen, tied)]
        place = np.concatenate([places[0], places[1][:missing]])
        bits = digits[:, place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1)
        scores = (bits.astype(np.int64) << np.arange(len(digits))[:, None]).sum(axis=0) + common
        return self.ids[place], scores


def sliced(vectors: DataFrame) -> DataFrame:
    """(id, vector) rows as blocks of a bit-sliced index."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, values = (table.column(i).combine_chunks() for i in (0, 1))
            return pa.RecordBatch.from_pylist([SlicedBlock.encode(ids.to_numpy(), quantised(values))], schema)

        schema, waiting, size = pa.schema([(name, pa.binary()) for name in ("ids", "lowest", "digits", "slices")]), [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_ROWS - size)
                batch, size = batch.slice(part.num_rows), size + part.num_rows
                waiting.append(part)
                if size == BLOCK_ROWS:
                    yield done()
                    waiting, size = [], 0
        if size:
            yield done()

    return vectors.mapInArrow(build, BLOCK)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest inner product for each
    row of ``queries``: (query_id, rank, vec_id, score).

    Rows without an id or a vector, or with a null or non-finite component, take
    no part. Rows with the query's id are its own and no answer. Of a query id
    with several vectors the smallest vector is asked. Repeated rows of
    ``vectors`` are answers of their own; ties go to the smaller id. Where
    lengths differ, missing components are zero.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.where(F.col(id_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"),
                                                                     F.col(vector_col).cast("array<double>").alias("vector"))

    blocks = store(spark, sliced(usable(vectors)), "bit-slices")
    asked = store(spark, usable(queries).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    groups, size = max(1, blocks.count()), asked.count()
    tiles = TILES_PER_CORE * spark.sparkContext.defaultParallelism
    batches = max(1, -(-size // min(BATCH[1], max(BATCH[0], size * groups // tiles))))

    def answer(index: pa.Table, batch: pa.Table) -> pa.Table:
        ids, vectors = batch["id"].to_pylist(), quantised(batch["vector"].combine_chunks())
        found = [(np.zeros(0, np.int64),) * 3]
        for row in index.select(["ids", "lowest", "digits", "slices"]).to_pylist():
            block = SlicedBlock.decode(**row)
            for query_id, vector in zip(ids, vectors):
                near, scores = block.best(query_id, vector, top)
                found.append((np.full(len(near), query_id), near, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    index = blocks.select("*", F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("group"),
                          F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    sent = asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"),
                        F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("share"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return index.groupBy("group", "batch").cogroup(sent.groupBy("part", "share")).applyInArrow(answer, FOUND) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(spark, rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
