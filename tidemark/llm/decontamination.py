"""Benchmark items inside training documents.

A short test item inside a long document has next to no Jaccard similarity with
it, so plain MinHash misses it. Here items are partitioned by size, and for each
size class a document is seen through half-overlapping windows about as long as
the items: wherever the item lies, one window holds it whole, and the two sets
are similar enough for one of ``HASHES`` minima to agree (a passage that holds
80 % of an item is missed with a chance below one in 100,000). Items too short
for that are looked up by each of their shingles instead. Every candidate
is then verified by exact containment: the share of the item's word shingles
that the whole document holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
HASHES = 64
#: Largest shingle count of the first size class; each next class doubles it.
FIRST_CLASS = 16
#: Items of so few shingles are looked up by their shingles.
SHORT_ITEM = 8
#: Items searched for in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 20_000
#: Shingles whose minima are taken together.
SHINGLES_AT_ONCE = 1 << 19
CACHED_WORDS = 500_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LEAK = "array<struct<item_id: long, containment: double>>"

_MIX = np.random.default_rng(5).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word, kept until the cache is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """Hashes of every run of five words, in order; letter case and
    punctuation don't count. Shorter texts have none."""
    words = WORD.findall(text.lower())
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    runs = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(runs, np.uint64)
    for i in range(SHINGLE_WORDS):
        total = (total ^ hashes[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def minima(values: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Per hash function the minimum of each run of ``values``."""
    for mix in _MIX:
        mixed = values * mix
        mixed ^= mixed >> np.uint64(32)
        yield np.minimum.reduceat(mixed * mix, starts)


class ItemIndex:
    """Signatures of test items by size class, with their shingle sets."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(item, np.unique(found)) for item, text in items if len(found := shingles(text))]
        short = [(shingle, i) for i, (_, found) in enumerate(self.items) if len(found) <= SHORT_ITEM for shingle in found]
        self.short = np.array([shingle for shingle, _ in sorted(short)], np.uint64)
        self.short_members = [i for _, i in sorted(short)]
        classes: dict[int, list[int]] = {}
        for i, (_, found) in enumerate(self.items):
            if len(found) > SHORT_ITEM:
                classes.setdefault(max(0, (len(found) - 1).bit_length() - FIRST_CLASS.bit_length() + 1), []).append(i)
        self.classes = {}
        for size, members in classes.items():
            sets = [self.items[i][1] for i in members]
            starts = np.cumsum([0] + [len(x) for x in sets[:-1]])
            tables = []
            for column in minima(np.concatenate(sets), starts):
                order = np.argsort(column)
                tables.append((column[order], np.array(members)[order]))
            self.classes[size] = tables

    def search(self, texts: list[bytes]) -> list[list[tuple[int, float]]]:
        """(item, containment) of the items that each text leaks."""
        found: list[list[tuple[int, float]]] = []
        left = iter(texts)
        while True:
            group, size = [], 0
            for text in left:
                group.append(shingles(text))
                size += len(group[-1])
                if size >= SHINGLES_AT_ONCE:
                    break
            if not group:
                return found
            found += self._search(group)

    def _short_items(self, values: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) of the short items that share a shingle with a document."""
        first, end = (np.searchsorted(self.short, values, side) for side in ("left", "right"))
        return {(int(owner[at]), self.short_members[i]) for at in np.flatnonzero(first < end) for i in range(first[at], end[at])}

    def _search(self, docs: list[np.ndarray]) -> list[list[tuple[int, float]]]:
        """One group of documents. Blocks of the smallest class's size never
        cross documents; a window of a class is two runs of its blocks."""
        sizes = np.array([len(x) for x in docs])
        blocks = -(-sizes // FIRST_CLASS)
        leaks: list[list[tuple[int, float]]] = [[] for _ in docs]
        if not self.items or not blocks.sum():
            return leaks
        values = np.concatenate(docs)
        candidates = self._short_items(values, np.repeat(np.arange(len(docs)), sizes))
        owner = np.repeat(np.arange(len(docs)), blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + within * FIRST_CLASS
        runs = {size: np.flatnonzero(within % (1 << size) == 0) for size in self.classes}
        for k, lowest in enumerate(minima(values, starts) if self.classes else ()):
            for size, tables in self.classes.items():
                first = runs[size]
                window = np.minimum.reduceat(lowest, first) if size else lowest
                owners = owner[first]
                joined = window.copy()
                same = owners[1:] == owners[:-1]
                joined[:-1][same] = np.minimum(window[:-1], window[1:])[same]
                keys, members = tables[k]
                low = np.searchsorted(keys, joined)
                for at in np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == joined):
                    for i in islice(range(low[at], len(keys)), None):
                        if keys[i] != joined[at]:
                            break
                        candidates.add((int(owners[at]), int(members[i])))
        for doc, member in sorted(candidates):
            item, wanted = self.items[member]
            share = float(np.isin(wanted, docs[doc]).mean())
            if share >= LEAST_CONTAINMENT:
                leaks[doc].append((item, share))
        return leaks


def leaks_of(text: Column, items: list[tuple[int, bytes]]) -> Column:
    """Array of (item_id, containment) of the ``items`` that a text holds."""
    index = None

    @F.pandas_udf(LEAK)
    def search(texts: pd.Series) -> pd.Series:
        nonlocal index
        if index is None:
            index = ItemIndex(items)
        return pd.Series([[{"item_id": item, "containment": share} for item, share in found]
                          for found in index.search([x or b"" for x in texts])])

    return search(text.cast("binary"))


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, bytes]]]:
    """The distinct items in blocks of ``ITEMS_AT_ONCE``; those without an id
    or text are left out."""
    rows = items.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).na.drop().distinct() \
        .toLocalIterator()
    while block := [(item, bytes(text)) for item, text in islice(rows, ITEMS_AT_ONCE)]:
        yield block


def with_leaks(docs: DataFrame, items: DataFrame, column: str = "leaks", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with an array of the items that each text holds to at least 80 %.

    Null and empty texts, and items of fewer than five words, match nothing.
    Documents are never shuffled: each block of items visits them in place.
    """
    found = F.array().cast(LEAK)
    for block in item_blocks(items, item_id_col, item_text_col):
        found = F.concat(found, leaks_of(F.col(text_col), block))
    return docs.withColumn(column, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, containment) of every benchmark item in a document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
