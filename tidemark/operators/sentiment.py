"""Daily news sentiment and its attachment to the bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.windows import rolling, series_window

SENTIMENT_COLUMNS = ["sentiment_mean", "sentiment_std", "news_count"]


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Per (date, ticker) with news: mean, sample std (0 under two scores)
    and count of the non-null sentiment scores. Partial aggregation runs
    before the shuffle, so a ticker with a flood of articles costs one
    row per task and day."""
    score = F.col("sentiment_score")
    return news.groupBy("date", "ticker").agg(
        F.avg(score).alias("sentiment_mean"),
        F.coalesce(F.stddev_samp(score), F.lit(0.0)).alias("sentiment_std"),
        F.count(score).alias("news_count"))


def attach_daily_sentiment(stocks: DataFrame, news: DataFrame | None) -> DataFrame:
    """Zero-filled same-day sentiment mean, std and count per bar. News on
    days without a bar is ignored; without a ``sentiment_score`` column
    all three are 0. News is aggregated to one row per (date, ticker)
    before the join."""
    if news is None or "sentiment_score" not in news.columns:
        return stocks.withColumns({c: F.lit(0.0) for c in SENTIMENT_COLUMNS})
    daily = daily_sentiment(news.select("date", "ticker", "sentiment_score"))
    return (stocks.join(daily, ["date", "ticker"], "left")
            .withColumns({
                "sentiment_mean": F.coalesce("sentiment_mean", F.lit(0.0)),
                "sentiment_std": F.coalesce("sentiment_std", F.lit(0.0)),
                "news_count": F.coalesce(F.col("news_count").cast("double"), F.lit(0.0))}))


def add_sentiment_features(stocks: DataFrame, news: DataFrame | None,
                           key: str = "ticker", order: str = "date") -> DataFrame:
    """Zero-filled same-day sentiment per bar and sentiment momentum
    (mean minus its 5-row mean, 0 on the first four rows). News on days
    without a bar is ignored. Without a ``sentiment_score`` column all
    four features are 0."""
    if news is None or "sentiment_score" not in news.columns:
        out = stocks.withColumns({c: F.lit(0.0) for c in SENTIMENT_COLUMNS})
    else:
        daily = daily_sentiment(news.select("date", "ticker", "sentiment_score"))
        out = (stocks.join(daily, ["date", "ticker"], "left")
               .withColumns({
                   "sentiment_mean": F.coalesce("sentiment_mean", F.lit(0.0)),
                   "sentiment_std": F.coalesce("sentiment_std", F.lit(0.0)),
                   "news_count": F.coalesce(F.col("news_count").cast("double"), F.lit(0.0))}))
    w = series_window(key, order)
    momentum = F.col("sentiment_mean") - rolling(F.avg, "sentiment_mean", 5, w, first_valid_row=1)
    return out.withColumn("sentiment_momentum", F.coalesce(momentum, F.lit(0.0)))
