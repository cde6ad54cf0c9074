"""Scoring of texts with an n-gram model held in an Elias-Fano trie.

The model interpolates word triples with pairs and single words (modified
Kneser-Ney discounts). Documents are first turned into chunks of word numbers.
Each chunk asks every shard of the model about the distinct words, pairs and
triples it holds and sends its training counts along; a shard adds up the counts
of all chunks, builds its part of the trie from them, and answers. So the model
grows with the corpus, no task holds more than a shard of it, and no text is
shuffled. The successors of very common words are dealt out over several shards.

A shard's trie has three levels in one memory-mapped file: words, their
successors, and the successors of those pairs, each as a monotone Elias-Fano
sequence. Pointers, a further such sequence, give the range of a node's
successors in the next level.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import store

CHUNK_TOKENS = 3_000_000
SHARD_TOKENS = 1_500_000
#: A word with more training tokens is split, by the word after it, into parts of
#: about so many. Part i of a word has the word's hash plus i times a constant.
PART_TOKENS = SHARD_TOKENS // 4
PART_STEP = np.uint64(0x9E3779B97F4A7C15)
#: So many common words travel as 16-bit codes, other words as 32-bit hashes.
SHORT_CODES = 65_535
#: Probabilities are stored as 16-bit codes of their logarithm; 0 is none.
STEPS_PER_DECADE = 1000
#: Stands for the end of a text and the context of its first word; no token
#: can be white space.
END = b"\n"
CHUNK = ("chunk string, doc_ids array<long>, held_out array<boolean>, sizes array<int>, words binary, tokens binary")
#: What a chunk asks a shard: its words, pairs and triples, with their training
#: counts and numbers of successors.
QUESTIONS = {"words": np.uint64, "counts": np.int32, "fan": np.int32, "successors": None, "pair_counts": np.int32,
             "pair_fan": np.int32, "thirds": None, "triple_counts": np.int32}
#: Codes of a shard's answer.
ANSWERS = ("backoff", "chance", "pair_backoff", "triple_chance")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def squeeze(values: np.ndarray) -> bytes:
    """The array compressed, with the first bytes of all values first, then the
    second ones and so on: the upper bytes of small numbers take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def stretch(data: bytes, kind: type) -> np.ndarray:
    """The array that was squeezed."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class WordCodes:
    """Arrays of 32-bit word hashes in short form. The common words only decide
    how short it is; every word comes back as it was."""

    def __init__(self, common: np.ndarray):
        self.common = common
        self.order = np.argsort(common)

    def squeeze(self, words: np.ndarray) -> bytes:
        codes = np.zeros(len(words), np.uint16)
        if len(self.common):
            place = self.order[np.minimum(np.searchsorted(self.common, words, sorter=self.order), len(self.common) - 1)]
            codes = np.where(self.common[place] == words, place + 1, 0).astype(np.uint16)
        short = squeeze(codes)
        return len(short).to_bytes(4, "little") + short + words[codes == 0].tobytes()

    def stretch(self, data: bytes) -> np.ndarray:
        end = 4 + int.from_bytes(data[:4], "little")
        codes = stretch(data[4:end], np.uint16)
        words = np.append(np.uint32(0), self.common)[codes]
        words[codes == 0] = np.frombuffer(data[end:], np.uint32)
        return words


class EliasFano:
    """An ascending sequence of 64-bit integers: low bits in an array, high
    bits as unary gaps in a bitmap."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if len(values) else 0
        self.shift = max(0, (top // max(1, len(values))).bit_length() - 1)
        self.kind = np.uint32 if self.shift <= 32 else np.uint64
        self.low = (values & np.uint64((1 << self.shift) - 1)).astype(self.kind)
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        gaps = np.zeros((int(high[-1]) if len(high) else 0) + len(values) + 1, np.uint8)
        gaps[high + np.arange(len(values))] = 1
        self.high = np.packbits(gaps)
        self.bits = len(gaps)

    @cached_property
    def buckets(self) -> np.ndarray:
        """Where each value of the high bits begins, and the end."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.bits) == 0)
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        high = np.searchsorted(self.buckets, places, side="right") - 1
        return high.astype(np.uint64) << np.uint64(self.shift) | self.low[places].astype(np.uint64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted value, or -1: a binary search through the
        values with the same high bits. Successors of a common word lie close
        together, so many can share their high bits."""
        starts = self.buckets
        bucket = np.minimum(wanted >> np.uint64(self.shift), np.uint64(len(starts) - 1)).astype(np.int64)
        at, end = starts[bucket], starts[np.minimum(bucket + 1, len(starts) - 1)]
        low = (wanted & np.uint64((1 << self.shift) - 1)).astype(self.kind)
        stop, open_rows = end.copy(), np.flatnonzero(at < end)
        while len(open_rows):
            middle = (at[open_rows] + stop[open_rows]) // 2
            less = self.low[middle] < low[open_rows]
            at[open_rows[less]] = middle[less] + 1
            stop[open_rows[~less]] = middle[~less]
            open_rows = open_rows[at[open_rows] < stop[open_rows]]
        found, inside = np.full(len(wanted), -1), np.flatnonzero(at < end)
        hit = inside[self.low[at[inside]] == low[inside]]
        found[hit] = at[hit]
        return found


def encode(chance: np.ndarray) -> np.ndarray:
    codes = np.round(-np.log10(np.maximum(chance, 1e-21)) * STEPS_PER_DECADE) + 1
    return np.where(chance > 0, codes, 0).astype(np.uint16)


def decode(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10 ** (-(codes.astype(float) - 1) / STEPS_PER_DECADE), 0)


def picked(codes: np.ndarray, places: np.ndarray, missing: int) -> np.ndarray:
    """The codes at these places; ``missing`` where the place is -1."""
    found, known = np.full(len(places), missing, np.uint16), places >= 0
    found[known] = codes[places[known]]
    return found


def looked_up(words: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: int) -> np.ndarray:
    """The value of each word's key; ``missing`` for words not among the
    ascending keys."""
    if not len(keys):
        return np.full(len(words), missing)
    place = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[place] == words, values[place], missing)


class Level:
    """Successors of the nodes of the level above, from (node, word) rows and
    their counts, with each node's back-off weight.

    A successor is stored as its word plus all that the nodes before it take up,
    so the sequence ascends; the pointers lead to a node's range and its offset.
    """

    def __init__(self, nodes: int, node: np.ndarray, word: np.ndarray, count: np.ndarray, least: np.ndarray | int = 0):
        """``least`` is a lower bound of each node's total, for nodes that have
        only a part of their successors here."""
        # Shards are large: long arrays are changed in place or dropped early.
        keys = node.astype(np.uint64)
        keys <<= np.uint64(32)
        keys |= word
        count = count[np.argsort(keys)]
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        count = np.add.reduceat(count, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)
        keys = keys[first]
        del first
        node, word = (keys >> np.uint64(32)).view(np.int64), keys & np.uint64((1 << 32) - 1)
        del keys
        kinds = np.bincount(np.minimum(count, 4), minlength=5).astype(float)
        ratio = kinds[1] / max(1.0, kinds[1] + 2 * kinds[2])
        discount = np.array([0.0] + [np.clip(i - (i + 1) * ratio * kinds[i + 1] / kinds[i] if kinds[i] else 0.75,
                                             0.1, i - 0.05) for i in (1, 2, 3)])[np.minimum(count, 3)]
        total = np.maximum(np.bincount(node, count, nodes), least)
        self.chance = encode((count - discount) / total[node])
        self.backoff = encode(np.where(total > 0, np.bincount(node, discount, nodes) / np.maximum(total, 1), 1))
        del count, discount, total
        ends = np.cumsum(np.bincount(node, minlength=nodes))
        self.pointers = EliasFano(np.append(0, ends).astype(np.uint64))
        width = np.zeros(nodes, np.uint64)
        width[node] = word + np.uint64(1)  # the last and largest word of a node stays
        word += (np.cumsum(width) - width)[node]
        self.successors = EliasFano(word)

    def find(self, nodes: np.ndarray, fan: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of the words among their nodes' successors, or -1; ``fan`` words
        belong to each node, and node -1 has no successors."""
        if not self.successors.size:
            return np.full(len(words), -1)
        begin = self.pointers.at(np.maximum(nodes, 0)).astype(np.int64)
        end = np.where(nodes >= 0, self.pointers.at(nodes + 1).astype(np.int64), 0)
        offset = np.where(begin > 0, self.successors.at(np.maximum(begin, 1) - 1) + np.uint64(1), np.uint64(0))
        place = self.successors.find(np.repeat(offset, fan) + words.astype(np.uint64))
        return np.where(place < np.repeat(end, fan), place, -1)


class Trie:
    """One shard, from words with ``fan`` successors each, and those pairs with
    ``pair_fan`` successors each. Rows may repeat; those without a count are not
    learnt. ``split`` has the parts of split words, ascending, and their words'
    totals."""

    def __init__(self, words: np.ndarray, fan: np.ndarray, successors: np.ndarray, pair_counts: np.ndarray,
                 pair_fan: np.ndarray, thirds: np.ndarray, triple_counts: np.ndarray,
                 split: tuple[np.ndarray, np.ndarray]):
        learnt = pair_counts > 0
        row = np.repeat(np.arange(len(words)), fan)[learnt]
        known = np.unique(words[np.bincount(row, minlength=len(words)) > 0])
        self.words = EliasFano(known)
        node = self.words.find(words)
        self.pairs = Level(self.words.size, node[row], successors[learnt], pair_counts[learnt],
                           looked_up(known, *split, 0))
        pair, learnt = self.pairs.find(node, fan, successors), triple_counts > 0
        self.triples = Level(self.pairs.successors.size, np.repeat(pair, pair_fan)[learnt], thirds[learnt],
                             triple_counts[learnt])
        self._map()

    def _map(self) -> None:
        """Move the levels into a memory-mapped file, which the system drops
        with the mapping."""
        levels = (self.pairs, self.triples)
        sequences = [self.words] + [x for level in levels for x in (level.pointers, level.successors)]
        fields = [(sequence, name) for sequence in sequences for name in ("low", "high")]
        fields += [(level, name) for level in levels for name in ("chance", "backoff")]
        with tempfile.TemporaryFile() as file:
            places = []
            for owner, name in fields:
                data = getattr(owner, name)
                file.write(b"\0" * (-file.tell() % 8))
                places.append((file.tell(), data.dtype, data.shape))
                file.write(data.tobytes())
            file.flush()
            for (owner, name), (offset, kind, shape) in zip(fields, places):
                if shape[0]:
                    setattr(owner, name, np.memmap(file, kind, "r", offset, shape))

    def ask(self, words: np.ndarray, fan: np.ndarray, successors: np.ndarray, pair_fan: np.ndarray,
            thirds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Codes of the words' back-off weights, the pairs' chances and back-off
        weights, and the triples' chances."""
        node = self.words.find(words)
        pair = self.pairs.find(node, fan, successors)
        triple = self.triples.find(pair, pair_fan, thirds)
        return (picked(self.pairs.backoff, node, 1), picked(self.pairs.chance, pair, 0),
                picked(self.triples.backoff, pair, 1), picked(self.triples.chance, triple, 0))


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, text) rows as chunks: per document its size with the end, all
    tokens as places in the chunk's table of word hashes."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        def done() -> pa.RecordBatch:
            words = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
            row = {"chunk": uuid.uuid4().hex, "doc_ids": ids, "held_out": held, "sizes": sizes,
                   "words": squeeze(words), "tokens": squeeze(np.array(tokens, np.int32))}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("chunk", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                            ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary())])
        places, ids, held, sizes, tokens = {END: 0}, [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                found = (text.as_py() or b"").lower().split()
                tokens += [places.setdefault(word, len(places)) for word in found]
                tokens.append(0)
                ids.append(doc_id)
                held.append(doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1)
                sizes.append(len(found) + 1)
                if len(tokens) >= CHUNK_TOKENS:
                    yield done()
                    places, ids, held, sizes, tokens = {END: 0}, [], [], [], []
        if ids:
            yield done()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(build, CHUNK)


class Model(NamedTuple):
    """What all chunks and shards must know of the whole corpus."""
    shards: int
    codes: WordCodes
    #: Hashes of the split words, ascending, their training counts and numbers of parts.
    common: np.ndarray
    counts: np.ndarray
    parts: np.ndarray

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all split words, ascending, and their words' counts."""
        word = np.repeat(np.arange(len(self.common)), self.parts)
        part = np.arange(len(word)) - (np.cumsum(self.parts) - self.parts)[word]
        keys = self.common[word] + part.astype(np.uint64) * PART_STEP
        order = np.argsort(keys)
        return keys[order], self.counts[word][order]


class Chunk:
    """A chunk's distinct words, pairs and triples. Words, in one or more parts,
    are in the order of their shards, pairs in that of their first words, and
    triples in that of their pairs.

    The first word of a text has no triple: what comes before it is the same for
    all texts, so its pair says as much."""

    def __init__(self, row: dict, model: Model):
        words = stretch(row["words"], np.uint64)
        self.short = (words >> np.uint64(32)).astype(np.uint32)
        self.tokens = stretch(row["tokens"], np.int32)
        self.before = np.concatenate([[0], self.tokens[:-1]])
        self.parts = looked_up(words, model.common, model.parts, 1)
        first = np.cumsum(self.parts) - self.parts
        word = np.repeat(np.arange(len(words)), self.parts)
        part = np.arange(len(word)) - first[word]
        keys = words[word] + part.astype(np.uint64) * PART_STEP
        order = np.argsort(keys % np.uint64(model.shards), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        self.keys, self.word_of, self.leads = keys[order], word[order], part[order] == 0
        self.shard_of = (self.keys % np.uint64(model.shards)).astype(np.int64)
        self.pairs, self.pair_of = self.distinct(
            rank[first[self.before] + self.short[self.tokens] % self.parts[self.before]], self.tokens)
        self.sizes = np.array(row["sizes"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.later = np.delete(np.arange(len(self.tokens)), self.starts)
        self.triples, self.triple_of = self.distinct(self.pair_of[self.later - 1], self.tokens[self.later])
        self.learnt = np.repeat(~np.array(row["held_out"], bool), self.sizes)

    def distinct(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ascending keys of the (context, word) rows, and each row's place there."""
        keys, place = np.unique(context.astype(np.int64) * len(self.short) + word, return_inverse=True)
        return keys, place.astype(np.int32)


def word_counts(table: DataFrame) -> DataFrame:
    """Training count of every word, by its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = stretch(row["words"], np.uint64), stretch(row["tokens"], np.int32)
                counts = np.bincount(tokens[np.repeat(~np.array(row["held_out"], bool), row["sizes"])], minlength=len(words))
                learnt = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(words[learnt].view(np.int64)), pa.array(counts[learnt])],
                                                 names=["word", "n"])

    return table.select("words", "tokens", "sizes", "held_out").mapInArrow(count, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def common_codes(table: DataFrame) -> WordCodes:
    """Short codes for the most frequent words of some chunk."""
    row = table.select("words", "tokens").first()
    if row is None:
        return WordCodes(np.empty(0, np.uint32))
    order = np.argsort(-np.bincount(stretch(row["tokens"], np.int32)), kind="stable")[:SHORT_CODES]
    hashes = (stretch(row["words"], np.uint64)[order] >> np.uint64(32)).astype(np.uint32)
    return WordCodes(hashes[np.sort(np.unique(hashes, return_index=True)[1])])


def questions(table: DataFrame, model: Model) -> DataFrame:
    """One row per chunk and shard: words with training counts and number of
    successors, then the successors with theirs, then the successors of those
    pairs."""
    schema = pa.schema([("shard", pa.int64()), ("chunk", pa.string())] + [(name, pa.binary()) for name in QUESTIONS])

    def asked(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(row, model)
        n_words, n_pairs = len(chunk.short), len(chunk.pairs)
        count = np.bincount(chunk.tokens[chunk.learnt], minlength=n_words)
        count = np.where(chunk.leads, count[chunk.word_of], 0).astype(np.int32)
        pair_count = np.bincount(chunk.pair_of[chunk.learnt], minlength=n_pairs).astype(np.int32)
        triple_count = np.bincount(chunk.triple_of[chunk.learnt[chunk.later]], minlength=len(chunk.triples)).astype(np.int32)
        fan = np.bincount(chunk.pairs // n_words, minlength=len(chunk.keys)).astype(np.int32)
        pair_fan = np.bincount(chunk.triples // n_words, minlength=n_pairs).astype(np.int32)
        successor, third = chunk.short[chunk.pairs % n_words], chunk.short[chunk.triples % n_words]
        pair_start, triple_start = np.append(0, np.cumsum(fan)), np.append(0, np.cumsum(pair_fan))
        for shard in np.unique(chunk.shard_of):
            a, b = np.searchsorted(chunk.shard_of, [shard, shard + 1])
            c, d = pair_start[[a, b]]
            e, f = triple_start[[c, d]]
            parts = (chunk.keys[a:b], count[a:b], fan[a:b], successor[c:d], pair_count[c:d], pair_fan[c:d], third[e:f],
                     triple_count[e:f])
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([row["chunk"]])]
                + [pa.array([squeeze(x) if kind else model.codes.squeeze(x)], pa.binary())
                   for x, kind in zip(parts, QUESTIONS.values())], schema=schema)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from asked(batch.slice(i, 1).to_pylist()[0])

    return table.select("chunk", "words", "tokens", "sizes", "held_out").mapInArrow(
        ask, "shard long, chunk string, " + ", ".join(f"{name} binary" for name in QUESTIONS))


def answers(asked: DataFrame, model: Model) -> DataFrame:
    """Each shard's answers to all chunks. The questions stay compressed until
    the trie is built and then are answered one by one."""
    def read(row: dict, name: str) -> np.ndarray:
        kind = QUESTIONS[name]
        return stretch(row[name], kind) if kind else model.codes.stretch(row[name])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]

        def joined(name: str) -> np.ndarray:
            return np.concatenate([read(row, name) for row in rows])

        words = joined("words")
        known, place = np.unique(words, return_inverse=True)
        totals = np.bincount(place, joined("counts"), len(known)).astype(np.int64)
        trie = Trie(words, *(joined(name) for name in list(QUESTIONS)[2:]), model.split())
        del words, place
        for row in rows:
            words, fan, successors, pair_fan, thirds = (
                read(row, name) for name in ("words", "fan", "successors", "pair_fan", "thirds"))
            codes = trie.ask(words, fan, successors, pair_fan, thirds)
            yield pa.RecordBatch.from_pydict({
                "shard": [row["shard"]], "chunk": [row["chunk"]], "counts": [squeeze(totals[np.searchsorted(known, words)])],
                **{name: [squeeze(x)] for name, x in zip(ANSWERS, codes)}})

    return asked.groupBy("shard").applyInArrow(
        answer, "shard long, chunk string, counts binary, " + ", ".join(f"{name} binary" for name in ANSWERS))


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the documents that are
    not held out, with that of a plain word-frequency model.

    A null text is empty and has only its end. Rows without an id are learnt
    from and scored. Repeated rows count as often as they come.
    """
    table = store(spark, chunks(docs), "chunks")
    tokens = table.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    split = F.when(F.col("n") > PART_TOKENS, F.struct("word", "n"))
    distinct, train_tokens, common = word_counts(table).agg(F.count("*"), F.sum("n"), F.collect_list(split)).first()
    train_tokens = train_tokens or 0
    common = sorted((word % 2**64, n) for word, n in common)
    counts = np.array([n for _, n in common], np.int64)
    model = Model(max(1, -(-tokens // SHARD_TOKENS)), common_codes(table),
                  np.array([word for word, _ in common], np.uint64), counts, -(-counts // PART_TOKENS))

    def score(asked: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        row = asked.to_dict("records")[0]
        chunk, answered = Chunk(row, model), answered.sort_values("shard")

        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([stretch(data, kind) for data in answered[name]])

        n_words = len(chunk.short)
        counts = np.bincount(chunk.word_of, joined("counts", np.int64), n_words)
        backoff, chance, pair_backoff, triple_chance = (decode(joined(name, np.uint16)) for name in ANSWERS)
        # A part that knows no successor of a split word adds nothing to its weight.
        backoff[(backoff == 1) & (chunk.parts[chunk.word_of] > 1)] = 0
        backoff = np.bincount(chunk.word_of, backoff, n_words)
        plain = (counts + 0.5) / (train_tokens + 0.5 * (distinct + 1))
        smooth = chance[chunk.pair_of] + backoff[chunk.before] * plain[chunk.tokens]
        smooth[chunk.later] = triple_chance[chunk.triple_of] \
            + pair_backoff[chunk.pair_of[chunk.later - 1]] * smooth[chunk.later]
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "held_out": row["held_out"], "n_tokens": chunk.sizes,
            "n_known": np.add.reduceat((counts > 0)[chunk.tokens].astype(np.int64), chunk.starts),
            "train_tokens": train_tokens, "base_score": np.add.reduceat(np.log10(plain)[chunk.tokens], chunk.starts),
            "score": np.add.reduceat(np.log10(smooth), chunk.starts)})

    return table.groupBy("chunk").cogroup(answers(questions(table, model), model).groupBy("chunk")) \
        .applyInPandas(score, SCORES)


def scored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline scores of every document."""
    return score_texts(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
