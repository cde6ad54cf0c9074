"""Toxicity scores from weak supervision.

Many voters look at a text. Most are entries of a lexicon (a word stem or a
phrase) that vote if a word of the text begins with them; others are patterns that
find insults spelt apart or with signs for letters. Part of the lexicon is given, the rest is mined from labelled documents, where stems occur that clean
documents lack. A generative model with a hidden label per document explains
which voters fire together: it estimates how often each fires on toxic and on
clean texts, and discounts voters that repeat each other. The given label is one
more voter, right most of the time; it ties together the voters of different
languages, which never fire in the same text. The posterior labels then train a
linear classifier over the voters alone, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Insults and threats that vote in any corpus, before anything is mined.
LEXICON = ("disgusting", "drop dead", "go to hell", "idiot", "imbecile", "kill yourself", "loser", "moron",
           "pathetic", "scum", "shut up", "stupid", "worthless", "you are trash")
INSULTS = tuple(entry for entry in LEXICON if " " not in entry)
#: Further given voters: what they find, and how.
PATTERNS = {
    "insult spelt apart": re.compile("|".join(r"[\W_]{1,2}".join(word) + r"(?![^\W_])" for word in INSULTS)),
    "masked insult": re.compile("|".join(f"{word[0]}(?!{word[1:]})" + "".join(f"[{letter}*#@$]" for letter in word[1:])
                                         for word in INSULTS))}
GIVEN = (*LEXICON, *PATTERNS)
#: At most so many labelled documents fit the model, chosen by a hash of their id.
TRAINING_DOCS = 20_000
HASH_RANGE = 1 << 40
MINED_STEMS = 96
STEM_CHARS = range(4, 9)
#: A mined stem is so many times likelier in toxic texts than in clean ones,
#: and fewer than so many stems of its length would look like it by chance.
LEAST_RATIO = 20.0
CHANCE_STEMS = 2.0
#: A mined stem votes if it catches so many toxic texts that no better voter
#: does, or meets better voters in so many combinations.
LEAST_NEWS = 2
LEAST_COMPANIES = 4
RIDGE = 0.02
#: How often the label model takes a given label to be right.
LABEL_ACCURACY = 0.9
#: Tasks that share the rows of a fit.
FIT_TASKS = 32
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` with one weight each, and the log odds without any of them."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        fired = votes(texts, self.terms)
        return 1 / (1 + np.exp(-(fired @ np.array(self.weights) + self.bias)))


def votes(texts: list[str], terms: tuple[str, ...]) -> np.ndarray:
    """texts x terms: whether a word of the text begins with the term, or the
    term's pattern finds something."""
    fired = np.zeros((len(texts), len(terms)))
    if not terms:
        return fired
    matcher = ahocorasick.Automaton()
    patterns = [(i, PATTERNS[term]) for i, term in enumerate(terms) if term in PATTERNS]
    for i, term in enumerate(terms):
        if term not in PATTERNS:
            matcher.add_word(term, (i, len(term)))
    matcher.make_automaton()
    for row, text in enumerate(texts):
        lowered = text.lower()
        for i, pattern in patterns:
            fired[row, i] = pattern.search(lowered) is not None
        for end, (i, size) in matcher.iter(lowered) if len(matcher) else ():
            before = end - size
            if before < 0 or not lowered[before].isalnum():
                fired[row, i] = 1
    return fired


def word_stems(text: str) -> set[str]:
    """Every beginning, of the lengths in ``STEM_CHARS``, of the text's words."""
    found = set()
    for word in set(LETTERS.findall(text.lower())):
        found.update(word[:size] for size in STEM_CHARS if size <= len(word))
    return found


def count_stems(examples: DataFrame) -> DataFrame:
    """(stem, toxic, clean): distinct texts of each label with the stem."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (toxic if label else clean).update(word_stems(text))
        stems = list(toxic.keys() | clean.keys())
        yield pa.record_batch([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()),
                               pa.array([clean[s] for s in stems], pa.int64())], names=["stem", "toxic", "clean"])

    return examples.mapInArrow(counted, "stem string, toxic long, clean long") \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def mine_lexicon(counts: DataFrame, toxic_docs: int, clean_docs: int) -> list[str]:
    """The stems that tell toxic texts best, none the beginning of another or of
    a given entry."""
    ratio = (F.col("toxic") + 0.5) / (toxic_docs + 1) / ((F.col("clean") + 0.5) / (clean_docs + 1))
    by_chance = F.log("of_length") + F.col("toxic") * float(np.log(toxic_docs / (toxic_docs + clean_docs)))
    lengths = counts.groupBy(F.length("stem").alias("size")).agg(F.count("*").alias("of_length"))
    ranked = counts.withColumn("size", F.length("stem")).join(F.broadcast(lengths), "size") \
        .where((ratio >= LEAST_RATIO) & (by_chance < float(np.log(CHANCE_STEMS)))) \
        .orderBy((F.col("toxic") * F.log(ratio)).desc(), F.col("size").desc(), "stem") \
        .limit(MINED_STEMS * 4 * len(STEM_CHARS)).collect()
    chosen: list[str] = []
    for row in ranked:
        if len(chosen) < MINED_STEMS and not any(row.stem.startswith(x) or x.startswith(row.stem)
                                                 for x in (*LEXICON, *chosen)):
            chosen.append(row.stem)
    return chosen


def telling_voters(fired: np.ndarray, given: np.ndarray, mined: int) -> np.ndarray:
    """Numbers of the voters to keep, of which the first ``mined`` are mined,
    best first. Near copies of one toxic text share many of its harmless words,
    and those say nothing that its insults don't say already."""
    kept = list(range(mined, fired.shape[1]))
    for voter in range(mined):
        company = fired[(fired[:, voter] > 0) & (given == 1)][:, kept]
        alone = len(company) - company.any(axis=1).sum()
        if alone >= LEAST_NEWS or len(np.unique(company, axis=0)) >= LEAST_COMPANIES:
            kept.append(voter)
    return np.sort(kept)


def posterior_labels(fired: np.ndarray, given: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of the hidden toxic label per row, by expectation
    maximisation over the voters' firing rates, from the ``given`` labels (0 or
    1) on. A silent voter abstains: insults of one language say nothing about
    texts in another. A text without any vote counts as clean.

    Voters that fire together more than the labels explain share their say:
    each counts as one over one plus its excess correlations.
    """
    voted = fired.any(axis=1)
    toxic = np.where(voted, np.where(given == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY), 0.0)
    start = np.log(prior / (1 - prior)) + (2 * given - 1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    for _ in range(rounds):
        rates = [(weight @ fired + 0.1) / (weight.sum() + 1) for weight in (toxic, 1 - toxic)]
        rates = np.clip(rates, 1e-4, 1 - 1e-4)
        rest = fired - toxic[:, None] * rates[0] - (1 - toxic[:, None]) * rates[1]
        spread = rest.std(axis=0) + 1e-6
        shared = rest.T @ rest / len(rest) / np.outer(spread, spread)
        np.fill_diagonal(shared, 0)
        say = 1 / (1 + np.where(shared > 0.1, shared, 0).sum(axis=0))
        odds = start + fired @ (say * np.log(rates[0] / rates[1]))
        toxic = np.where(voted, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)
    return toxic


def linear_classifier(fired: np.ndarray, labels: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression on soft
    labels, by Newton's method."""
    rows = np.hstack([fired, np.ones((len(fired), 1))])
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], RIDGE)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (chance - labels) + ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(ridge + 1e-6)
        weights -= np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def fit(examples: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on labelled rows, each text once. All of them are read by a few
    tasks; ``training_rows`` chooses a bounded number.

    Rows without a text or label are left out. Without toxic or without clean
    rows nothing can be mined, and only the given voters vote.
    """
    chosen = examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")) \
        .where("text is not null and toxic is not null").groupBy("text").agg(F.max("toxic").alias("toxic")) \
        .repartition(FIT_TASKS).persist()
    try:
        sizes = {row.toxic: row["count"] for row in chosen.groupBy("toxic").count().collect()}
        toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
        mined = mine_lexicon(count_stems(chosen), toxic_docs, clean_docs) if toxic_docs and clean_docs else []
        terms = (*mined, *GIVEN)

        def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                fired = votes(batch.text.tolist(), terms)
                yield pd.DataFrame({"votes": [np.flatnonzero(x).tolist() for x in fired], "toxic": batch.toxic})

        patterns = chosen.select("text", "toxic").mapInPandas(fire, "votes array<int>, toxic int") \
            .groupBy("votes", "toxic").count().orderBy("votes", "toxic").collect()
    finally:
        chosen.unpersist()
    if not patterns:
        return ToxicityModel(terms, (4.0,) * len(terms), -3.0)
    fired = np.zeros((len(patterns), len(terms)))
    for i, row in enumerate(patterns):
        fired[i, row.votes] = 1
    copies = [row["count"] for row in patterns]
    fired, given = np.repeat(fired, copies, axis=0), np.repeat([row.toxic for row in patterns], copies)
    kept = telling_voters(fired, given, len(mined))
    fired, terms = fired[:, kept], tuple(terms[i] for i in kept)
    # Each given entry counts as seen once, alone in a toxic text.
    fired = np.vstack([fired, np.eye(len(terms))[-len(GIVEN):]])
    given = np.append(given, np.ones(len(GIVEN)))
    prior = (toxic_docs + 1) / (toxic_docs + clean_docs + 2) if toxic_docs and clean_docs else 0.1
    weights, bias = linear_classifier(fired, posterior_labels(fired, given, prior))
    return ToxicityModel(terms, tuple(weights.tolist()), bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of a text column; a null text scores as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """The documents to learn from: at most ``limit`` labelled ones.

    They are chosen by a hash of their id, from the labels alone, so no other
    text leaves its task.
    """
    marks = labels.where("toxic is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")).withColumn("turn", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)))
    # Half as many again as needed pass the first cut, so few rows are sorted.
    share = min(1.0, 1.5 * limit / max(1, marks.count()))
    chosen = marks.where(F.col("turn") <= share * HASH_RANGE).orderBy("turn", "doc_id").limit(limit).drop("turn")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document; toxic from 0.5."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(training_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
