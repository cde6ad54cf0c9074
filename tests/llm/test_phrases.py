"""Collocations on small made-up texts against a count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import phrases

DOCS = "doc_id long, text string, lang string, words string, n int"


def brute_force(rows, min_count, top=2000, percent=100):
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    inside = Counter()
    for (lang, words), n in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(n, inside[lang, words[i:i + k]])
    found = []
    for lang in sizes:
        rows = []
        for (own, words), a in often.items():
            if own == lang and 100 * inside[own, words] < percent * a:
                cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
                score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                rows.append((-score, -a, " ".join(words).encode(), l, r))
        found += [(lang, rank, text.decode(), -a, l, r, sizes[lang], -score)
                  for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Random words with set phrases, null and empty cells, repeated rows,
    characters beyond ASCII and odd white space."""
    rng = random.Random(3)
    fixed = ["new york", "as far as I know", "bella ciao ciao", "ÄRGER äRGER", "x\x1fy 漢字", "a b c", "New\tYORK city"]
    made = []
    for i in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 50}" for _ in range(rng.randrange(60))]
        text = "".join(word + rng.choice([" ", " ", " ", "  ", ", ", "\n", "\r\n", "! "]) for word in words)
        made.append((i, text, rng.choice(["en", "en", "de", None, "und"]), "x", 1))
    return made + [(1, None, "en", None, None), (None, "", None, "x", 1)] + [(9, "very same text here " * 40, "fr", "x", 1)] * 3


@pytest.mark.parametrize("settings", [{}, {"CHUNK_TOKENS": 500, "SHARD_ENTRIES": 300}])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(phrases, name, value)
    frame = spark.createDataFrame(rows, DOCS)
    for options in ({"min_count": 12}, {"min_count": 5, "contained_percent": 60, "top": 7}):
        found = sorted(map(tuple, phrases.collocations(spark, frame, **options).collect()))
        expected = brute_force(rows, options["min_count"], options.get("top", 2000), options.get("contained_percent", 100))
        assert found == expected and found


def test_no_texts(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_packing_and_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for length in range(2, 6):
        for bits in (1, 2, 7, 13, 16, 21, 25):
            packing = phrases.Packing(length, bits)
            words = [rng.integers(0, 1 << bits, 3000).astype(np.uint64) for _ in range(length)]
            high, low = packing.pack(words)
            assert all((a == b).all() for a, b in zip(packing.unpack(high, low), words))
            high, low, counts = phrases.tallied(high, low, rng.integers(1, 300, 3000))
            fields = phrases.QuotientFilter.encode(packing.bits, high, low, counts)
            assert all((a == b).all() for a, b in zip(phrases.QuotientFilter.decode(packing.bits, *fields), (high, low, counts)))
            assert len(low) == len(set(zip(*(x.tolist() for x in words))))


def test_permutation_spreads_neighbours():
    """Phrases that share their first words land in all shards alike."""
    packing = phrases.Packing(2, 16)
    high, low = packing.pack([np.full(32000, 7, np.uint64), np.arange(32000, dtype=np.uint64)])
    share = np.bincount(phrases.shifted(high, low, packing.bits - 5).astype(int), minlength=32)
    assert share.min() > 700 and share.max() < 1300
