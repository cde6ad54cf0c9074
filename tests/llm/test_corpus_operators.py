"""Corpus operators on small made-up rows, against brute force, exact round
trips and held-out labels. All texts here are invented for the tests."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import chat, decontamination, fingerprints, licenses, ngram, packing, simhash, toxicity, urlfilter, warc
from tidemark.llm.components import connected_components
from tidemark.llm.license_texts import KNOWN_LICENSES
from tidemark.session import scratch_location

DOCS = "doc_id long, text string, rank string, slice int"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null and long texts, a repeated row, a row
    without an id, and columns whose names the operators use themselves."""
    base = sentence(1, 300)
    rows = [(1, base), (2, base), (3, base + " tail"), (4, None), (5, ""), (6, " \t\n"), (7, sentence(2, 30_000)),
            (8, "one two"), (9, sentence(3, 400)), (9, sentence(3, 400)), (None, sentence(4, 50)), (10, "ÄÖ ÄÖ <|endoftext|>  x")]
    return spark.createDataFrame([(i, text, "extra", 7) for i, text in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    found = dict(connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {60: 50}


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    rng = random.Random(5)
    prints = sorted({value ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6)))
                     for value in (rng.getrandbits(63) for _ in range(60)) for _ in range(8)} - {1 << 63})
    prints = [x for x in prints if x < 1 << 63]
    frame = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {frozenset(pair) for pair in simhash.close_pairs(frame).collect()}
    assert found == {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints[:i])
                     if (a ^ b).bit_count() <= 4}
    rows = simhash.near_duplicates(spark, docs).collect()
    assert len(rows) == 12
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups[2] == 1 and groups[5] == groups[6] == 4 and groups[9] == 9
    assert {row.fingerprint for row in rows if row.doc_id in (4, 5, 6)} == {"0" * 16}
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_fingerprints_at_anchors_are_never_broadcast(spark):
    path = scratch_location(spark, "prints")
    spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    plan = simhash.close_pairs(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_benchmark_items_are_found_in_long_documents(spark, empty):
    items = [(i, sentence(100 + i, size)) for i, size in enumerate((6, 12, 25, 60, 200))] + [(90, "too short"), (91, None)]
    long_text = sentence(7, 5000)
    rows = [(i, f"{long_text[:3001 * (i + 1)]} {text.upper()}, {long_text}") for i, text in items[:5]]
    rows += [(50, long_text), (51, None), (52, items[4][1][: len(items[4][1]) // 2])]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], DOCS)
    table = spark.createDataFrame(items, "item_id long, text string")
    leaks = {row.doc_id: [x.item_id for x in row.leaks] for row in decontamination.with_leaks(frame, table).collect()}
    assert leaks == {0: [0], 1: [1], 2: [2], 3: [3], 4: [4], 50: [], 51: [], 52: []}
    assert decontamination.with_leaks(frame, table.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontamination.with_leaks(empty, table).count() == 0


def test_packed_pieces_hold_every_token_once(spark, docs, empty):
    rows = packing.pack(spark, docs, packing.default_ranks_file()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start:start + 1024]
            expected[(doc.doc_id or -1, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))] += 1
    assert Counter(rows.fillna({"doc_id": -1})[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]]
                   .astype("int64").itertuples(index=False, name=None)) == expected
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 1024
    assert packing.pack(spark, empty, packing.default_ranks_file()).count() == 0


def test_column_generation_beats_largest_first():
    """Sizes that fill a sequence only in threes: two 3s with a 4, not 4 with 4."""
    sizes, demand = np.array([300, 362, 424]), np.array([3000, 3000, 1000])
    _, used = packing.cutting_patterns(sizes, demand, 1024)
    greedy = sum(times for _, times in packing.fullest_first(sizes, demand.astype(float), 1024))
    assert used.sum() <= greedy
    plan = packing.sequence_plan(sizes, demand)
    assert (sum(pattern * n for pattern, n in plan) == demand).all()
    assert all(pattern @ sizes <= 1024 for pattern, _ in plan)


def test_sequence_plans_seat_every_piece():
    """Also where several sizes run out in the same pattern."""
    for seed in range(100):
        rng = np.random.default_rng(seed)
        sizes = np.sort(rng.choice(np.arange(1, 400), size=rng.integers(4, 12), replace=False))
        demand = rng.integers(1, 8, size=len(sizes))
        plan = packing.sequence_plan(sizes, demand)
        assert (sum(pattern * n for pattern, n in plan) == demand).all()
        assert all(pattern @ sizes <= 1024 for pattern, _ in plan)


def test_toxicity_on_held_out_texts(spark, empty):
    rude = ["gribblo", "snarkut", "idiot"]
    rows = [(i, sentence(i, 60) + (f" {rude[i % 3]}{'xyz'[i % 2]} " if i % 5 == 0 else " ") + sentence(-i, 40), i % 5 == 0)
            for i in range(600)] + [(700, None, True), (701, "", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = toxicity.fit(frame.where("doc_id < 400"))
    scored = frame.where("doc_id >= 400").withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    wrong = sum((row.score >= 0.5) != row.toxic for row in scored if row.text)
    assert wrong == 0 and all(0 <= row.score < 0.5 for row in scored if not row.text)
    blank = toxicity.fit(empty.withColumn("toxic", F.lit(1)))
    assert blank.scores(["you idiot", "fine"])[0] > 0.5 > blank.scores(["fine"])[0]


def test_insults_in_disguise(spark, empty):
    """Made-up texts: an insult spelt apart or masked votes, like ones don't."""
    rude = ["you i d i o t", "what a M-O-R-O-N!", "such sc*m", "you l#$er"]
    clean = ["i did it", "more on this", "a scrum", "s@example.org", "5 * 3 # 2 $", "m. o. r."]
    assert toxicity.votes(rude, tuple(toxicity.PATTERNS)).any(axis=1).all()
    assert not toxicity.votes(clean, tuple(toxicity.PATTERNS)).any()
    scores = toxicity.fit(empty.withColumn("toxic", F.lit(1))).scores(rude + clean)
    assert (scores >= 0.5).tolist() == [True] * 4 + [False] * 6


def test_toxicity_learns_from_a_bounded_choice(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)] + [(7, 1), (8, None)], "doc_id long, toxic int")
    texts = spark.range(3000).selectExpr("id as doc_id", "string(id) as text", "1 as toxic")
    chosen = toxicity.training_rows(texts, labels, 100)
    assert chosen.count() == 100 and chosen.where(toxicity.held_out(F.col("doc_id"))).count() == 0
    assert toxicity.training_rows(docs, labels).select("doc_id").distinct().count() > 3


def test_toxicity_in_languages_that_share_no_insult(spark):
    """Made-up insults of two languages, the second in one of ten toxic texts,
    with near copies that repeat harmless words around them."""
    rows = []
    for i in range(1200):
        insult = "" if i % 8 else "snarkut" if i % 80 else "quolmig"
        rest = "harmlo tresvin padrok" if i % 160 == 0 else sentence(-i, 30)
        rows.append((i, f"{sentence(i, 50)} {insult} {rest}", int(bool(insult))))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame)
    scores = model.scores(["so quolmigs", "so snarkuty", "harmlo tresvin padrok", "you moron", ""])
    assert (scores >= 0.5).tolist() == [True, True, False, True, False]


def test_ngram_baseline_and_model(spark, docs, empty):
    rows = ngram.score_texts(spark, docs).collect()
    texts = [(doc.doc_id, (doc.text or "").encode().lower().split() + [b"\n"]) for doc in docs.collect()]
    counts = Counter()
    for doc_id, tokens in texts:
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1:
            counts.update(tokens)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((doc_id or -1, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(sum(
        math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens), 6)) for doc_id, tokens in texts)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert ngram.score_texts(spark, empty).count() == 0


def test_ngram_model_uses_two_words_of_context(spark):
    """After "x" both "left" and "right" are equally common; only the word before
    "x" tells which one follows."""
    texts = ["a x left", "b x right"] * 20 + ["a x left", "a x right"]
    ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 != 1][:len(texts)]
    frame = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngram.score_texts(spark, frame).collect()}
    assert score[ids[-2]] > score[ids[-1]] + 0.5


def discounted(counts: Counter) -> tuple[dict, dict]:
    """Chance of each (context, word) and back-off weight of each context."""
    kinds = Counter(min(n, 4) for n in counts.values())
    ratio = kinds[1] / max(1, kinds[1] + 2 * kinds[2])
    cut = {i: min(max(i - (i + 1) * ratio * kinds[i + 1] / kinds[i] if kinds[i] else 0.75, 0.1), i - 0.05) for i in (1, 2, 3)}
    total, weight = Counter(), Counter()
    for (context, _), n in counts.items():
        total[context] += n
        weight[context] += cut[min(n, 3)]
    return ({key: (n - cut[min(n, 3)]) / total[key[0]] for key, n in counts.items()},
            {context: weight[context] / total[context] for context in total})


@pytest.mark.parametrize("part_tokens", [10**6, 60])
def test_ngram_scores_equal_a_plain_triple_model(spark, monkeypatch, part_tokens):
    """Also where common words are split into parts."""
    monkeypatch.setattr(ngram, "PART_TOKENS", part_tokens)
    rng = random.Random(5)
    texts = {i: [f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(30))] + ["\n"] for i in range(150)}
    words, pairs, triples = Counter(), Counter(), Counter()
    for i, tokens in texts.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            words.update(tokens)
            pairs.update(zip(["\n"] + tokens, tokens))
            triples.update(((a, b), c) for a, b, c in zip(["\n"] + tokens, tokens, tokens[1:]))
    (pair, after_word), (triple, after_pair) = discounted(pairs), discounted(triples)
    total = sum(words.values()) + 0.5 * (len(words) + 1)

    def score(tokens: list[str]) -> float:
        result, before = 0.0, [None, "\n"]
        for word in tokens:
            chance = pair.get((before[1], word), 0) + after_word.get(before[1], 1) * (words[word] + 0.5) / total
            if before[0]:
                chance = triple.get((tuple(before), word), 0) + after_pair.get(tuple(before), 1) * chance
            result, before = result + math.log10(chance), [before[1], word]
        return result

    frame = spark.createDataFrame([(i, " ".join(tokens[:-1])) for i, tokens in texts.items()], "doc_id long, text string")
    for row in ngram.score_texts(spark, frame).collect():
        assert row.score == pytest.approx(score(texts[row.doc_id]), abs=0.002 * row.n_tokens), row.doc_id


def test_trie_answers_equal_counts():
    rng = np.random.default_rng(4)
    rows = Counter(map(tuple, rng.integers(9, size=(300, 3)).tolist()))
    pairs = sorted({r[:2] for r in rows})
    words = sorted({a for a, _ in pairs})
    fan = np.array([sum(p[0] == a for p in pairs) for a in words])
    pair_fan = np.array([sum(r[:2] == p for r in rows) for p in pairs])
    pair_counts = np.array([sum(n for r, n in rows.items() if r[:2] == p) for p in pairs])
    triples = sorted(rows)
    trie = ngram.Trie(np.array(words, np.uint64), fan, np.array([b for _, b in pairs], np.uint32), pair_counts, pair_fan,
                      np.array([r[2] for r in triples], np.uint32), np.array([rows[r] for r in triples]),
                      (np.empty(0, np.uint64), np.empty(0, np.int64)))
    every = np.arange(9)
    codes = trie.ask(np.append(every, 50).astype(np.uint64), np.full(10, 9), np.tile(every, 10), np.full(90, 9), np.tile(every, 90))
    _, chance, pair_backoff, triple_chance = codes
    assert (chance[:81] > 0).tolist() == [(a, b) in pairs for a in range(9) for b in range(9)]
    assert (triple_chance[:729] > 0).tolist() == [(a, b, c) in rows for a in range(9) for b in range(9) for c in range(9)]
    assert not chance[81:].any() and not triple_chance[729:].any()
    whole = ngram.decode(triple_chance).reshape(90, 9).sum(axis=1) + ngram.decode(pair_backoff)
    assert np.allclose(whole, 1, atol=0.002)


def test_elias_fano_finds_only_its_values():
    rng = np.random.default_rng(3)
    for top in (50, 1 << 40, 1 << 63):
        values = np.unique(rng.integers(top, size=3000, dtype=np.uint64))
        wanted = np.concatenate([values, rng.integers(top, size=500, dtype=np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert ngram.EliasFano(values).find(wanted).tolist() == [place.get(int(v), -1) for v in wanted]


def test_chat_snapshots_collapse(spark):
    talk = [("user", "hi"), ("assistant", None), ("user", "more"), ("assistant", "done")]
    logs = {1: talk[:2], 2: talk, 3: talk, 4: talk[1:], 5: [("user", "hi")]}
    rows = [(k, turn, *said) for k, turns in logs.items() for turn, said in enumerate(turns)] + [(2, 0, *talk[0]), (None, 0, "user", "x")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {row.conv_id for row in found} == {2, 4}
    assert next(row.text for row in found if row.conv_id == 2) == "".join(f"<|{r}|>\n{t or ''}<|end|>\n" for r, t in talk)


def test_licences_in_other_spelling(spark):
    text = "(c) 2020 Someone\n" + KNOWN_LICENSES["MIT"].upper().replace("SUBLICENSE", "sub-licence").replace("\n", "  \n")
    frame = spark.createDataFrame([(1, text), (2, text + " more"), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.find_licenses(spark, frame).collect()} == {1: "MIT", 2: None, 3: None, 4: None}


def test_other_text_before_a_licence_counts(spark):
    """Made-up Chinese lines and a copyright line before the licence."""
    rows = [(1, "\u8fd9\u662f\n\u6587\u672c\n(c) 2020 Someone\n"), (2, " * \n\n-- (c) 2020 Someone\n")]
    frame = spark.createDataFrame([(i, text + KNOWN_LICENSES["MIT"]) for i, text in rows], "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.find_licenses(spark, frame).collect()} == {1: None, 2: "MIT"}


def test_full_texts_of_long_licences(spark):
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
    frame = spark.createDataFrame([(i, "Copyright 2020 Someone\n" + KNOWN_LICENSES[name].replace("sublicens", "sub-licens").upper()) for i, name in enumerate(names)],
                                  "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.find_licenses(spark, frame).collect()} == dict(enumerate(names))


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/x?q", "https://example.net/fr/", "http://x.net", "http://badexample.com/de/", None,
            "x.net/", "ftp://example.com/de/#a", "http://a.org/fr/1", "http://net/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urlfilter.judge_urls(spark, frame, urlfilter.CRAWL_RULES).collect()}
    free = (None, "allow")
    assert found == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: free, 3: free, 4: free, 5: free,
                     6: ("example.com/de/", "block"), 7: ("org/fr/", "allow"), 8: ("net/", "block")}


def test_cascade_is_exact_over_its_universe(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(1 << 62), 1 << 62, size=(6000, 2))
    others = spark.createDataFrame(keys[500:].tolist(), "a long, b long")
    levels = urlfilter.build_cascade(keys[:500], others)
    assert urlfilter.in_cascade(levels, keys).tolist() == [True] * 500 + [False] * 5500


def test_archives_round_trip(spark, tmp_path):
    page = "<p>ü</p>" * 300
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "http://c", "small"), (4, "u", "small"), (5, "u", None)]
    folder = scratch_location(spark, "warc")
    archives = warc.write_archives(spark, spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.intact) for r in warc.read_archives(archives).collect()}
    size = len(page.encode())
    assert found == {1: ("revisit", 2, size, True), 2: ("response", None, size, True), 3: ("response", None, 5, True),
                     4: ("response", None, 5, True), 5: ("response", None, 0, True)}
    cut = tmp_path / "cut.warc.gz"
    cut.write_bytes(warc.record_bytes(1, "u", b"x" * 5000, None, "d") + warc.record_bytes(2, "u", b"y", None, "d")[:-20])
    kinds = [r.record_type for r in warc.read_archives(spark.createDataFrame([(cut.as_uri(),)], "archive string")).collect()]
    assert kinds == ["response", "damaged"]


def test_fingerprint_likeness_equals_set_difference(spark):
    lines = [f"line {i}" for i in range(400)]
    pairs = [(lines[:10], lines[:10]), (lines[:10], lines[2:10]), (lines[:200], lines[100:400]), ([], []), (lines[:3], []),
             (lines, lines[:399])]
    frame = spark.createDataFrame([(i, "\n".join(a), "\n".join(b) or None) for i, (a, b) in enumerate(pairs)],
                                  "i int, a string, b string")
    digests = frame.select("i", *(fingerprints.paragraph_digests(F.col(x)).alias(x) for x in "ab"))
    found = [r[0] for r in digests.orderBy("i").select(fingerprints.likeness("a", "b")).collect()]
    assert found == pytest.approx([1 - len({*a} ^ {*b}) / max(1, len(a) + len(b)) for a, b in pairs])
    same = digests.where("i = 0").select(fingerprints.fingerprint("a") == fingerprints.fingerprint("b")).first()[0]
    assert same


def test_digests_of_both_texts_are_mixed_into_one_table(spark):
    """Shared digests cancel out; a table that is too small tells nothing."""
    ours, theirs = [[i * 0x9E3779B97F4A7C15 % 2**63 for i in numbers] for numbers in (range(1, 301), range(4, 303))]
    frame = spark.createDataFrame([(ours + theirs,), (ours[:200],), ([],)], "both array<long>")
    assert [row[0] for row in frame.select(F.expr(fingerprints.difference_sql("both", 24))).collect()] == [5, None, 0]


def test_fingerprint_of_one_long_line_shares_what_an_edit_keeps(spark):
    prose = ". ".join(sentence(seed, 9).capitalize() for seed in range(60))
    unbroken = sentence(61, 600)
    without_spaces = "".join(chr(0x4E00 + random.Random(i).randrange(3000)) for i in range(1500))
    rows = [(i, text, text[:len(text) * 2 // 3] + sentence(62, 5)) for i, text in enumerate((prose, unbroken, without_spaces))]
    digests = spark.createDataFrame(rows, "i int, a string, b string") \
        .select("i", *(fingerprints.paragraph_digests(F.col(x)).alias(x) for x in "ab"))
    assert all(0.6 < r[0] < 0.95 for r in digests.select(fingerprints.likeness("a", "b")).collect())


def test_every_short_benchmark_item_is_found(spark):
    """Items of five to eight words, each inside a long document of its own."""
    items = [(i, " ".join(f"item{i}x{j}" for j in range(5 + i % 4))) for i in range(300)]
    docs = [(i, f"{sentence(i, i % 70)} {text} {sentence(i + 1000, 100)}") for i, text in items] + [(900, sentence(9, 400))]
    found = decontamination.with_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    leaks = {row.doc_id: [(leak.item_id, leak.containment) for leak in row.leaks] for row in found.collect()}
    assert leaks == {i: [(i, 1.0)] for i, _ in items} | {900: []}
