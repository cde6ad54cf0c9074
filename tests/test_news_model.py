"""Sentiment learned from scored news, held against later scores."""

import os
import tempfile

from pyspark.sql import functions as F

from feed_checks import data_dir
from tidemark.operators import news_model
from tidemark.plans import datasets, training


def test_later_scores_are_predicted(spark):
    folder, location = data_dir("sf0.01"), os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    news = datasets.news_frame(spark, folder)
    scored = training.score_news_sentiment(spark, folder, location).persist()
    keys = ["date", "ticker", "title"]
    assert scored.count() == news.count() == scored.select(*keys).distinct().count()
    assert scored.where("model_score is null or abs(model_score) > 1 or score != coalesce(given_score, model_score)").count() == 0
    texts = news.join(scored, keys).groupBy("title", "article").agg(F.count_distinct("model_score").alias("n"))
    assert texts.where("n > 1").count() == 0
    earlier, later = news_model.split_scored(news)
    mean = earlier.agg(F.avg("sentiment_score")).first()[0]
    errors = later.join(scored, keys).agg(F.avg(F.abs(F.col("model_score") - F.col("given_score"))),
                                          F.avg(F.abs(F.col("given_score") - mean))).first()
    print(errors)
    assert errors[0] <= 0.8 * errors[1]


def test_news_without_words(spark):
    rows = [(f"good day {i}", "up", 0.9) for i in range(9)] + [(f"bad day {i}", None, -0.9) for i in range(9)]
    schema = "date date, ticker string, title string, article string, sentiment_score double"
    model = news_model.fit_sentiment(spark.createDataFrame([(None, "A", *row) for row in rows], schema))
    new = spark.createDataFrame([(None, "A", text, None, None) for text in ("good", "bad", "", "?!", None)], schema)
    good, bad, *others = [row.score for row in news_model.score_sentiment(model, new).collect()]
    assert good > 0.2 and bad < -0.2 and len(set(others)) == 1 and abs(others[0]) <= 1
