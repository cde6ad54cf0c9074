"""Fixed phrases (collocations) of a corpus, counted in quotient filters.

Texts become chunks of word numbers. Words that are frequent enough to be part
of a phrase get a corpus-wide number, so a phrase of up to five words packs into
one integer. An invertible permutation spreads these integers evenly; the top
bits of a permuted one name its shard, the next its quotient, and the rest is
kept whole as its remainder. A counting quotient filter therefore loses nothing:
phrase and count come back from it exactly. Every chunk sends one sorted filter
to each shard, which merges them and keeps what occurs often enough. Word pairs
are counted first: a longer phrase is only counted where all its pairs are
frequent, as it could not be frequent otherwise. Phrases are then scored by how much more often their parts stand together than apart.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.storage import store

MAX_WORDS = 5
MIN_COUNT = 100
#: A phrase goes if a longer one holds it in this share of its occurrences.
CONTAINED_PERCENT = 100
TOP = 2000
CHUNK_TOKENS = 2_000_000
#: Entries of one shard, as a bound: what one task merges.
SHARD_ENTRIES = 2_000_000
#: Bits of a word's hash by which its chunk counts it.
PART_BITS = 12
#: Characters that end a piece. Byte 255 is in no UTF-8 text and marks the place.
BREAK = b"\xff"
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)
#: Odd multipliers of the permutation's mixing steps.
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

CHUNK = "chunk string, lang string, size long, length long, tokens binary, words array<string>, counts array<long>, parts binary"
WORDS = "series long, chunk string, lang string, words array<string>, counts array<long>"
NUMBERED = ("chunk string, series long, numbers binary, "
            "words array<struct<lang: string, word: string, n: long, number: long>>")
SEQUENCE = "chunk string, words binary"
FILTER = ("chunk string, words int, shard long, size long, occupied binary, run_ends binary, remainders binary, counts binary, "
          "large binary")
MERGED = "chunk string, shard long, size long, frequent binary, numbers array<long>, n long"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunks(docs: DataFrame) -> DataFrame:
    """(lang, text) rows as chunks of one language: all tokens as places in the
    chunk's word list, where 0 is a break between pieces. The list follows the
    words' hashes; ``parts`` counts its words by the first bits of those."""
    schema = arrow_schema(CHUNK)

    def rows(found: dict[str, tuple[dict, array]]) -> Iterator[pa.RecordBatch]:
        for lang, (places, tokens) in found.items():
            words = list(places)[1:]
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            order = np.argsort(hashes)
            place = np.zeros(len(places), np.uint16 if len(places) <= 1 << 16 else np.uint32)
            place[order + 1] = np.arange(1, len(places))
            numbers = place[np.frombuffer(tokens, np.int32)]
            counts = np.bincount(numbers, minlength=len(places))[1:]
            parts = np.bincount((hashes >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=1 << PART_BITS)
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([lang]), pa.array([int(counts.sum())]), pa.array([len(numbers)]),
                pa.array([numbers.tobytes()], pa.binary()), one_list(pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(order))),
                one_list(pa.array(counts.astype(np.int64))), pa.array([parts.astype(np.int32).tobytes()], pa.binary())], schema=schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                places, tokens = found.setdefault(lang, ({BREAK: 0}, array("i", [0])))
                pieces = text.as_py().lower().translate(BREAKS).replace(BREAK, b" \xff ").split()
                tokens.extend([places.setdefault(word, len(places)) for word in pieces])
                tokens.append(0)
                size += len(pieces)
                if size >= CHUNK_TOKENS:
                    yield from rows(found)
                    found, size = {}, 0
        yield from rows(found)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary")).mapInArrow(build, CHUNK)


def one_list(values: pa.Array) -> pa.ListArray:
    """An array of one row that lists all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def number_words(table: DataFrame, series_bits: int, min_count: int) -> DataFrame:
    """Words that occur ``min_count`` times in their language, numbered from 1,
    and for every chunk the numbers of its own words, 0 for rarer ones.

    The hash of a word names the series that counts and numbers it. Each series
    hands out every 2^series_bits-th number, so together they are nearly dense.
    """
    asked, numbered = arrow_schema(WORDS), arrow_schema(NUMBERED)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, counts = batch["words"][i].values, batch["counts"][i].values
                parts = np.frombuffer(batch["parts"][i].as_buffer(), np.int32).reshape(1 << series_bits, -1).sum(axis=1)
                for series, (end, n) in enumerate(zip(np.cumsum(parts).tolist(), parts.tolist())):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([series]), batch["chunk"].slice(i, 1), batch["lang"].slice(i, 1),
                        one_list(words.slice(end - n, n)), one_list(counts.slice(end - n, n))], schema=asked)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, asked).combine_chunks()
        series = table["series"][0].as_py()
        words, counts = (table[name].combine_chunks() for name in ("words", "counts"))
        lang = table["lang"].combine_chunks().take(pc.list_parent_indices(words))
        keys = pc.binary_join_element_wise(lang, words.flatten(), " ").dictionary_encode()
        place = keys.indices.to_numpy()
        total = np.bincount(place, counts.flatten().to_numpy(), len(keys.dictionary)).astype(np.int64)
        often = np.flatnonzero(total >= min_count)
        numbers = np.zeros(len(total), np.uint32)
        numbers[often] = (np.arange(len(often)) << series_bits) + series + 1
        known = [key.rsplit(" ", 1) for key in keys.dictionary.take(pa.array(often)).to_pylist()]
        yield pa.RecordBatch.from_pylist([{"words": [
            {"lang": lang, "word": word, "n": n, "number": number}
            for (lang, word), n, number in zip(known, total[often].tolist(), numbers[often].tolist())]}], numbered)
        ends = np.cumsum(words.value_lengths().to_numpy())
        for chunk, begin, end in zip(table["chunk"].to_pylist(), [0, *ends], ends):
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "series": series, "numbers": numbers[place[begin:end]].tobytes()}], numbered)

    return table.select("chunk", "lang", "words", "counts", "parts").mapInArrow(split, WORDS) \
        .groupBy("series").applyInArrow(number, NUMBERED)


def number_sequences(table: DataFrame, numbered: DataFrame) -> DataFrame:
    """Every chunk's tokens as word numbers, with one 0 for any breaks and rare
    words between them."""
    schema = arrow_schema(SEQUENCE)

    def spell(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        numbers = b"".join(answers.sort_by("series")["numbers"].to_pylist())
        numbers = np.append(np.uint32(0), np.frombuffer(numbers, np.uint32))
        words = numbers[np.frombuffer(row["tokens"], f"u{len(row['tokens']) // row['length']}")]
        words = words[np.append(True, (words[1:] > 0) | (words[:-1] > 0))]
        return pa.Table.from_pylist([{"chunk": row["chunk"], "words": words.tobytes()}], schema)

    return table.select("chunk", "length", "tokens").groupBy("chunk").cogroup(
        numbered.select(F.col("chunk").alias("owner"), "series", "numbers").where("owner is not null").groupBy("owner")) \
        .applyInArrow(spell, SEQUENCE)


def shifted(high: np.ndarray, low: np.ndarray, by: int) -> np.ndarray:
    """The lower 64 bits of the 128-bit numbers (high, low) shifted right."""
    if by >= 64:
        return high >> np.uint64(by - 64) if by < 128 else np.zeros_like(high)
    return low >> np.uint64(by) | high << np.uint64(64 - by) if by else low


class Packing:
    """Phrases of ``words`` word numbers of ``bits`` bits each as permuted
    128-bit integers, held as a high and a low half."""

    def __init__(self, words: int, bits: int):
        if words * bits > 126:
            raise ValueError(f"phrases of {words} words of {bits} bits don't fit into 126 bits")
        self.words, self.word_bits, self.bits = words, bits, words * bits
        self.right = self.bits // 2
        self.left = self.bits - self.right
        #: Bits of the middle word, if there is one, that go to the right.
        self.split = bits // 2 if words % 2 else 0

    def _mixed(self, left: np.ndarray, right: np.ndarray, mixers: tuple[int, ...], first: int) -> tuple[np.ndarray, np.ndarray]:
        """Change each side in turn by a hash of the other. The same steps in
        reverse order undo it."""
        for i, mixer in enumerate(mixers, first):
            source, width = (right, self.left) if i % 2 == 0 else (left, self.right)
            mixed = (source + np.uint64(1)) * np.uint64(mixer)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(MIXERS[0]) >> np.uint64(64 - width)
            left, right = (left ^ mixed, right) if i % 2 == 0 else (left, right ^ mixed)
        return left, right

    def at(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(high, low) of the phrases that begin at ``starts``."""
        return self.pack([words[starts + i].astype(np.uint64) for i in range(self.words)])

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(high, low) of phrases given as one array per word."""
        half, step = self.words // 2, np.uint64(self.word_bits)
        left, right = np.zeros((2, len(words[0])), np.uint64)
        for word in words[:half]:
            left = left << step | word
        if self.words % 2:
            middle, split = words[half], np.uint64(self.split)
            left = left << np.uint64(self.word_bits - self.split) | middle >> split
            right = middle & np.uint64((1 << self.split) - 1)
        for word in words[self.words - half:]:
            right = right << step | word
        left, right = self._mixed(left, right, MIXERS, 0)
        over = np.uint64(64 - self.right)
        return left >> over, left << np.uint64(self.right) | right

    def unpack(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """The word numbers of packed phrases."""
        left, right = shifted(high, low, self.right), low & np.uint64((1 << self.right) - 1)
        left, right = self._mixed(left, right, MIXERS[::-1], len(MIXERS) - 1)
        half, mask, words = self.words // 2, np.uint64((1 << self.word_bits) - 1), []
        for i in range(half):
            words.append(right >> np.uint64(i * self.word_bits) & mask)
        if self.words % 2:
            upper = np.uint64((1 << self.word_bits - self.split) - 1)
            words.append((left & upper) << np.uint64(self.split) | right >> np.uint64(half * self.word_bits))
            left = left >> np.uint64(self.word_bits - self.split)
        for i in range(half):
            words.append(left >> np.uint64(i * self.word_bits) & mask)
        return words[::-1]


def tallied(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in ascending order, with their counts added up."""
    if not len(low):
        return high, low, np.zeros(0, np.int64)
    if counts is None and not high.any():
        low = np.sort(low)
        high = np.zeros_like(low)
    else:
        order = np.lexsort((low, high)) if high.any() else np.argsort(low, kind="stable")
        high, low = high[order], low[order]
        counts = counts[order] if counts is not None else None
    first = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
    total = np.diff(np.append(first, len(low))) if counts is None else np.add.reduceat(counts, first)
    return high[first], low[first], total


class QuotientFilter:
    """A sorted run of distinct numbers below 2^bits with their counts.

    One bit per quotient says whether it occurs, one bit per entry whether it is
    the last of its quotient; the rest of a number is stored in whole bytes. A
    count takes one byte, where 0 stands for a larger one in a list of its own.
    """

    FIELDS = ("size", "occupied", "run_ends", "remainders", "counts", "large")

    @staticmethod
    def layout(bits: int, size: int) -> tuple[int, int]:
        """Bits of the quotient and bytes of the remainder."""
        remainder = -(-max(0, bits - max(0, size.bit_length() - 1)) // 8)
        return max(0, bits - 8 * remainder), remainder

    @classmethod
    def encode(cls, bits: int, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple:
        """The fields of a filter; bits of the numbers above ``bits`` are ignored."""
        quotient_bits, width = cls.layout(bits, len(low))
        high, low = high & np.uint64((1 << max(0, bits - 64)) - 1), low & np.uint64((1 << min(64, bits)) - 1)
        quotient = shifted(high, low, 8 * width).astype(np.int64)
        occupied = np.zeros(1 << quotient_bits, np.uint8)
        occupied[quotient] = 1
        number = np.stack([high, low], axis=1).astype(">u8").view(np.uint8)
        short = np.where(counts < 256, counts, 0).astype(np.uint8)
        return (len(low), np.packbits(occupied).tobytes(),
                np.packbits(np.append(quotient[1:] != quotient[:-1], True)).tobytes(),
                number[:, 16 - width:].tobytes(), short.tobytes(), counts[short == 0].astype(np.int64).tobytes())

    @classmethod
    def decode(cls, bits: int, size: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes,
               large: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(high, low, counts) in ascending order."""
        quotient_bits, width = cls.layout(bits, size)
        ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=size).astype(np.int64)
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8), count=1 << quotient_bits))
        quotient = quotients[np.cumsum(ends) - ends].astype(np.uint64)
        number = np.zeros((size, 16), np.uint8)
        number[:, 16 - width:] = np.frombuffer(remainders, np.uint8).reshape(size, width)
        high, low = number.view(">u8").astype(np.uint64).T
        if width < 8:
            low = low | quotient << np.uint64(8 * width)
            high = high | (quotient >> np.uint64(64 - 8 * width) if width else np.uint64(0))
        else:
            high = high | quotient << np.uint64(8 * width - 64)
        total = np.frombuffer(counts, np.uint8).astype(np.int64)
        total[total == 0] = np.frombuffer(large, np.int64)
        return high, low, total


def filters(chunk: str, words: np.ndarray, starts: np.ndarray, packing: Packing, shard_bits: int) -> Iterator[dict]:
    """One filter per shard of the phrases that begin at ``starts``."""
    high, low, counts = tallied(*packing.at(words, starts))
    shard_of = shifted(high, low, packing.bits - shard_bits)
    ends = np.searchsorted(shard_of, np.arange(1 << shard_bits, dtype=np.uint64), side="right")
    for shard, (a, b) in enumerate(zip([0, *ends], ends)):
        if a < b:
            fields = QuotientFilter.encode(packing.bits - shard_bits, high[a:b], low[a:b], counts[a:b])
            yield {"chunk": chunk, "words": packing.words, "shard": shard} | dict(zip(QuotientFilter.FIELDS, fields))


def pair_filters(sequences: DataFrame, bits: int, shard_bits: int) -> DataFrame:
    """Filters of every chunk's word pairs."""
    schema = arrow_schema(FILTER)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(batch["chunk"].to_pylist(), batch["words"]):
                words = np.frombuffer(words.as_buffer(), np.uint32)
                starts = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
                yield pa.RecordBatch.from_pylist(list(filters(chunk, words, starts, Packing(2, bits), shard_bits)), schema)

    return sequences.mapInArrow(count, FILTER)


def longer_filters(sequences: DataFrame, pairs: DataFrame, bits: int, shard_bits: int, max_words: int) -> DataFrame:
    """Filters of the longer phrases, of which every pair is frequent."""
    schema = arrow_schema(FILTER)

    def count(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        words, packing, rows = np.frombuffer(row["words"], np.uint32), Packing(2, bits), []
        starts = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        _, own = packing.at(words, starts)
        frequent = [np.unpackbits(np.frombuffer(x["frequent"], np.uint8), count=x["size"])
                    for x in answers.sort_by("shard").to_pylist()]
        if frequent:
            known = np.unique(own)[np.concatenate(frequent) > 0]
            linked = np.zeros(len(words) + max_words, bool)
            linked[starts] = np.isin(own, known)
            starts = np.flatnonzero(linked)
            for length in range(3, max_words + 1):
                starts = starts[linked[starts + length - 2]]
                rows += filters(row["chunk"], words, starts, Packing(length, bits), shard_bits)
        return pa.Table.from_pylist(rows, schema)

    return sequences.groupBy("chunk").cogroup(pairs.where("chunk is not null").select(
        F.col("chunk").alias("owner"), "shard", "size", "frequent").groupBy("owner")).applyInArrow(count, FILTER)


def merged(counted: DataFrame, bits: int, shard_bits: int, min_count: int, reply: bool = False) -> DataFrame:
    """(numbers, n) of the phrases that occur ``min_count`` times in all filters.

    With ``reply``, rows of a chunk and shard say which of its phrases do."""
    schema = arrow_schema(MERGED)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, parts = [], []
        for batch in batches:
            for row in batch.to_pylist():
                packing, shard = Packing(row["words"], bits), row["shard"]
                owners.append(row["chunk"])
                parts.append(QuotientFilter.decode(packing.bits - shard_bits, *(row[name] for name in QuotientFilter.FIELDS)))
        high, low, counts = tallied(*(np.concatenate(x) for x in zip(*parts)))
        often = counts >= min_count
        high, low, counts = high[often], low[often], counts[often]
        above = shard << packing.bits - shard_bits
        numbers = packing.unpack(high | np.uint64(above >> 64), low | np.uint64(above & (1 << 64) - 1))
        numbers = np.stack(numbers, axis=1).astype(np.int64)
        yield pa.RecordBatch.from_pylist([{"numbers": x, "n": n} for x, n in zip(numbers.tolist(), counts.tolist())], schema)
        for owner, (_, own, _) in zip(owners, parts if reply else []):
            yield pa.RecordBatch.from_pylist([{"chunk": owner, "shard": shard, "size": len(own),
                                               "frequent": np.packbits(np.isin(own, low)).tobytes()}], schema)

    return counted.groupBy("words", "shard").applyInArrow(merge, MERGED)


def phrase_counts(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of every phrase of 1 to ``max_words`` words, as an array
    of words, that occurs ``min_count`` times in its language; and (lang, n), the
    number of all words."""
    table = store(spark, chunks(docs), "word-chunks")
    entries, tokens = table.agg(F.sum(F.size("words")), F.sum("size")).first()
    series_bits = min(PART_BITS, ((entries or 0) // SHARD_ENTRIES).bit_length())
    shard_bits = ((tokens or 0) // SHARD_ENTRIES).bit_length()
    numbered = store(spark, number_words(table, series_bits, min_count), "numbered-words")
    known = numbered.where("chunk is null").select(F.inline("words"))
    bits = (known.agg(F.max("number")).first()[0] or 1).bit_length()
    sequences = store(spark, number_sequences(table, numbered), "word-numbers")
    pairs = store(spark, merged(pair_filters(sequences, bits, shard_bits), bits, shard_bits, min_count, True), "word-pairs")
    longer = merged(longer_filters(sequences, pairs, bits, shard_bits, max_words), bits, shard_bits, min_count)
    found = pairs.where("chunk is null").union(longer)
    spelt = found.select("numbers", "n", F.posexplode("numbers").alias("at", "number")) \
        .join(known.select("number", "lang", "word"), "number").groupBy("numbers") \
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"),
             F.first("n").alias("n")).select("lang", F.col("spelt.word").alias("phrase"), "n")
    return known.select("lang", F.array("word").alias("phrase"), "n").union(spelt), table.groupBy("lang").agg(F.sum("size").alias("n"))


def collocations(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 contained_percent: int = CONTAINED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong
    together: (lang, rank, phrase, a, l, r, n, score).

    ``a``, ``l`` and ``r`` count the phrase and the parts of its weakest cut, n
    all words of the language, and the score is floor(1000 * a * n / (l * r)). A
    phrase that nearly always stands inside a longer one is left out. Words are
    told apart after lower-casing A-Z; phrases don't reach over punctuation or
    line ends. A null language is ``und``, a null text has no words, and repeated
    rows count as often as they come.
    """
    counts, sizes = phrase_counts(spark, docs, min_count, max_words)
    counts = store(spark, counts, "phrase-counts")
    phrases = counts.where(F.size("phrase") > 1)

    def part(begin: int | str, length: int | str) -> F.Column:
        return F.slice("phrase", F.lit(begin) if isinstance(begin, int) else F.expr(begin),
                       F.lit(length) if isinstance(length, int) else F.expr(length))

    def counted(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    spans = phrases.select("lang", "phrase", "n", F.expr("explode(sequence(1, size(phrase)))").alias("begin")) \
        .select("lang", "phrase", "n", "begin", F.expr("explode(sequence(1, size(phrase) - begin + 1))").alias("length"))
    inside = spans.where("length > 1 and length < size(phrase)").groupBy("lang", part("begin", "length").alias("phrase")) \
        .agg(F.max("n").alias("longer"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.expr("explode(sequence(1, size(phrase) - 1))").alias("cut")) \
        .withColumns({"l_part": part(1, "cut"), "r_part": part("cut + 1", "size(phrase) - cut")})
    exact = "(1000 * cast(a as decimal(15,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    weakest = cuts.join(counted("l"), ["lang", "l_part"]).join(counted("r"), ["lang", "r_part"]).join(sizes, "lang") \
        .withColumn("score", F.expr(exact)).groupBy("lang", "phrase") \
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return weakest.join(inside, ["lang", "phrase"], "left") \
        .where(F.expr(f"longer is null or 100 * longer < {int(contained_percent)} * a")) \
        .withColumn("text", F.array_join("phrase", " ")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of every language of the corpus."""
    return collocations(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
