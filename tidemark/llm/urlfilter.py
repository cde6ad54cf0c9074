"""Allow and block rules for URLs, decided by a Bloom filter cascade.

A rule names a host and a path; it fits the host with all subdomains and every
path that begins with the rule's. All keys that some rule could have for the
corpus's URLs are known beforehand, so a cascade of Bloom filters answers
exactly: the first filter holds the listed keys, the second the other keys that
the first lets through, the third the listed keys that the second lets through,
and so on until nothing passes wrongly. Its size follows the rule list, and
pages are judged where they lie, without a join.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROBES = 7
BITS_PER_KEY = 12
#: (host, path, verdict) of the corpus's own rules.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
               ("org", "/fr/", "allow")]


@dataclass
class BloomFilter:
    """Bits in bytes; a key is a pair of 64-bit hashes. Each level of a cascade
    probes other places, so keys that one level confuses part at the next."""

    bits: np.ndarray
    level: int

    @classmethod
    def of(cls, keys: np.ndarray, level: int) -> BloomFilter:
        made = cls(np.zeros(max(256, len(keys) * BITS_PER_KEY), dtype=bool), level)
        made.bits[made._places(keys)] = True
        return made

    def _places(self, keys: np.ndarray) -> np.ndarray:
        steps = np.arange(PROBES, dtype=np.uint64)[:, None]
        first, second = np.ascontiguousarray(keys, dtype=np.int64).view(np.uint64).T
        first = (first ^ second >> np.uint64(self.level % 32 + 1)) * np.uint64(2 * self.level + 0x9E3779B97F4A7C15)
        return ((first >> np.uint64(20)) + steps * (second >> np.uint64(self.level % 24 + 8))) % np.uint64(len(self.bits))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=0)


def in_cascade(levels: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is if the first level that stops it is
    an even one, counted from 1."""
    listed, open_keys = np.zeros(len(keys), dtype=bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        passed = level.passes(keys[open_keys])
        listed[open_keys[~passed]] = depth % 2 == 1
        open_keys = open_keys[passed]
    listed[open_keys] = len(levels) % 2 == 1
    return listed


def build_cascade(listed: np.ndarray, others: DataFrame) -> list[BloomFilter]:
    """Levels that tell ``listed`` from the keys (a, b) of ``others``. The
    universe is scanned once, against the first level; only what passes wrongly,
    a small share of it, goes on."""
    levels = [BloomFilter.of(listed, 0)]
    first = levels[0]

    @F.pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(first.passes(np.column_stack([a, b])))

    wrong = others.where(passes("a", "b")).toPandas().to_numpy(np.int64).reshape(-1, 2)
    inside, outside = listed, wrong
    while len(outside):
        levels.append(BloomFilter.of(outside, len(levels)))
        inside, outside = outside, inside[levels[-1].passes(inside)]
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_keys(host: Column, path: Column, path_sizes: list[int]) -> Column:
    """Every rule that could fit a URL, shortest first: the host's suffixes at
    dots with the path's beginnings of the sizes that rules have."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))

    def with_path(size: int) -> Column:
        start = F.substring(path, 1, size)
        return F.when(F.length(path) >= size, F.transform(suffixes, lambda suffix: F.concat(suffix, start))) \
            .otherwise(F.array().cast("array<string>"))

    keys = F.flatten(F.array(*map(with_path, path_sizes)))
    return F.transform(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))),
                       lambda x: x["key"])


def hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit(7), key).alias("b")]


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages``: the longest
    fitting rule and its verdict. A URL that no rule fits, among them null and
    malformed ones, is allowed, with a null rule. Of rules with the same host
    and path the last counts."""
    verdicts = {(host + path): verdict for host, path, verdict in rules}
    sizes = sorted({len(path) for _, path, _ in rules})
    host, path = url_parts(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    if not rules:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    known = spark.createDataFrame(list(verdicts.items()), "key string, verdict string") \
        .select("verdict", *hashes(F.col("key"))).toPandas()
    listed = known[["a", "b"]].to_numpy(np.int64)
    blocked = (known.verdict == "block").to_numpy()
    keyed = parsed.withColumn("keys", rule_keys(F.col("host"), F.col("path"), sizes))
    universe = keyed.select(F.explode("keys").alias("key")).distinct().where(~F.col("key").isin(list(verdicts))) \
        .select(*hashes(F.col("key")))
    any_rule = build_cascade(listed, universe)
    block_rule = build_cascade(listed[blocked], spark.createDataFrame(
        pd.DataFrame(listed[~blocked], columns=["a", "b"]), "a long, b long"))

    @F.pandas_udf("struct<place: int, block: boolean>")
    def longest(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        counts = a.map(len).to_numpy()
        place, block = np.zeros(len(a), np.int32), np.zeros(len(a), bool)
        if counts.sum():
            keys = np.column_stack([np.concatenate(a.to_numpy()), np.concatenate(b.to_numpy())]).astype(np.int64)
            row = np.repeat(np.arange(len(a)), counts)
            within = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            hits = np.flatnonzero(in_cascade(any_rule, keys))
            place[row[hits]] = within[hits] + 1
            block[row[hits]] = in_cascade(block_rule, keys[hits])
        return pd.DataFrame({"place": place, "block": block})

    found = longest(F.transform("keys", lambda key: hashes(key)[0]), F.transform("keys", lambda key: hashes(key)[1]))
    return keyed.withColumn("found", found).select(
        "page_id", "host", "path", F.when(F.col("found.place") > 0, F.get("keys", F.col("found.place") - 1)).alias("rule"),
        F.when(F.col("found.block"), "block").otherwise("allow").alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page."""
    return judge_urls(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), CRAWL_RULES)
