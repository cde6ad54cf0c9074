"""Returns around events, measured in rows of a ticker's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_OFFSET, LAST_OFFSET = -5, 21


def excess_returns(returns: DataFrame) -> DataFrame:
    """``return_1d`` less the mean of all tickers on the date."""
    # One row per trading day.
    market = returns.groupBy("date").agg(F.avg("return_1d").alias("market"))
    return returns.select("date", "ticker", "return_1d").join(market, "date") \
        .select("date", "ticker", (F.col("return_1d") - F.col("market")).alias("excess"))


def event_study(returns: DataFrame, sentiment: DataFrame, first: int = FIRST_OFFSET, last: int = LAST_OFFSET) -> DataFrame:
    """Mean excess return from ``first`` to ``last`` rows around news, by the
    news' mood: (mood, offset, events, mean_excess, cumulative_excess).

    Every bar looks its neighbours up by offset in one pass over the ticker's
    history, so overlapping events all count and no bar is joined to others.
    """
    offsets = range(first, last + 1)
    history = Window.partitionBy("ticker").orderBy("date")
    around = excess_returns(returns).select("date", "ticker", *(
        F.lead("excess", i).over(history).alias(f"at_{i - first}") for i in offsets))
    score = F.round("sentiment_mean", 6)
    moods = sentiment.where("sentiment_mean is not null").select(
        "date", "ticker", F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral").alias("mood"))
    sums = around.join(moods, ["date", "ticker"]).groupBy("mood").agg(*(
        F.struct(F.lit(i).alias("offset"), F.count(f"at_{i - first}").alias("events"),
                 F.avg(f"at_{i - first}").alias("mean_excess")).alias(f"at_{i - first}") for i in offsets))
    so_far = Window.partitionBy("mood").orderBy("offset")
    return sums.select("mood", F.inline(F.array(*(f"at_{i - first}" for i in offsets)))).where("events > 0") \
        .withColumn("cumulative_excess", F.sum("mean_excess").over(so_far))


def word_returns(returns: DataFrame, news: DataFrame) -> DataFrame:
    """Per word of the news: on how many ticker days it appeared, the mean
    excess return of the next row, and how far that lies from the mean of all
    news days in standard errors.

    Words are distinct within an article before anything is shuffled, and each
    counts once per ticker and day.
    """
    following = Window.partitionBy("ticker").orderBy("date")
    moves = excess_returns(returns).select("date", "ticker", F.lead("excess").over(following).alias("move"),
                                           F.lead("date").over(following).alias("next")).where("next is not null")
    text = F.concat_ws(" ", "title", "article")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower))
    overall = moves.join(news.select("date", "ticker").distinct(), ["date", "ticker"], "left_semi").agg(F.avg("move")).scalar()
    found = news.select("date", "ticker", F.explode(words).alias("word")).distinct().join(moves, ["date", "ticker"])
    error = F.stddev_samp("move") / F.sqrt(F.count("*"))
    return found.groupBy("word").agg(F.count("*").alias("events"), F.avg("move").alias("mean_move"), error.alias("error")) \
        .select("word", "events", "mean_move",
                F.when(F.col("error") > 0, (F.col("mean_move") - overall) / F.col("error")).alias("t_score"))
