"""Exact vector search on small made-up vectors against brute force."""

import math
import random

import pytest

from tidemark.llm import bitsliced

ROWS = "vec_id long, embedding array<float>, ids string, score int"


def brute_force(rows, queries, top):
    def usable(vector):
        return vector is not None and all(x is not None and math.isfinite(x) for x in vector)

    whole = [(i, [math.floor(64 * x) for x in vector]) for i, vector, *_ in rows if i is not None and usable(vector)]
    found = []
    for own, query in whole:
        if own in queries:
            scores = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, vector in whole if i != own)
            found += [(own, rank, i, -score) for rank, (score, i) in enumerate(scores[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Random vectors with ties, copies, nulls, odd numbers, short and empty ones."""
    rng = random.Random(8)
    made = [(i, [rng.randrange(-200, 200) / 128 for _ in range(6)]) for i in range(-30, 400)]
    made += [(i, [0.5, -0.25, 0.0, 0.0, 1.0, 1.0]) for i in range(400, 440)]
    made += [(500, None), (None, [1.0] * 6), (520, [None] * 6), (540, [math.nan] * 6), (541, [math.inf] * 6),
             (560, []), (561, [2.5]), (580, [0.0] * 6), (600, [-7.0, 900.0, 3.0, 0.1, -0.1, 0.01, 5.0])]
    return [(*row, "x", 1) for row in made]


@pytest.mark.parametrize("block_rows", [65_536, 50])
def test_nearest_vectors_equal_brute_force(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(bitsliced, "BLOCK_ROWS", block_rows)
    frame = spark.createDataFrame(rows, ROWS).repartition(3)
    for top in (1, 20, 1000):
        found = bitsliced.nearest_vectors(spark, frame, frame.where("vec_id % 20 = 0"), top)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, range(-40, 700, 20), top)


def test_repeated_ids_and_no_rows(spark, rows):
    frame = spark.createDataFrame([(1, [1.0], "x", 1), (2, [2.0], "x", 1), (2, [2.0], "x", 1), (2, [3.0], "x", 1)], ROWS)
    found = bitsliced.nearest_vectors(spark, frame, frame, 2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 64 * 192), (1, 2, 2, 64 * 128), (2, 1, 1, 64 * 128)]
    assert bitsliced.nearest_vectors(spark, frame, frame.limit(0)).count() == 0
    assert bitsliced.nearest_vectors(spark, frame.limit(0), frame).count() == 0
