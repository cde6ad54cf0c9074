"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(200))


def test_one_document_of_each_near_duplicate_group_stays(spark):
    """Also documents without an id, and different ones with the same id."""
    rows = [(5, text(1), "a"), (3, text(1), "b"), (None, text(1), "c"), (None, text(2), "d"), (7, text(3), "e"),
            (7, text(4), "f"), (8, text(5), "g"), (8, text(5), "g"), (9, None, "h"), (10, "", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.component_id for row in kept.collect()) == ["b", "d", "e", "f", "g", "h"]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
