"""A text regression that gives news without a sentiment score one."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.training import time_split

HASHED_WORDS = 1 << 16
#: Words in fewer training articles say nothing about later ones.
MIN_ARTICLES = 3
RIDGE = 0.001


def split_scored(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """News with a score, before and from the date that ends four fifths of
    their dates."""
    return time_split(news.where("sentiment_score is not null"))


def fit_sentiment(scored: DataFrame, ridge: float = RIDGE) -> PipelineModel:
    """A ridge regression of the score on the words of title and article."""
    text = SQLTransformer(statement="SELECT *, concat_ws(' ', title, article) AS news_text FROM __THIS__")
    words = RegexTokenizer(inputCol="news_text", outputCol="news_words", pattern=r"[^\p{L}\p{N}]+")
    counts = HashingTF(inputCol="news_words", outputCol="news_counts", numFeatures=HASHED_WORDS, binary=True)
    rarity = IDF(inputCol="news_counts", outputCol="news_weights", minDocFreq=MIN_ARTICLES)
    scaled = Normalizer(inputCol="news_weights", outputCol="news_vector")
    line = LinearRegression(featuresCol="news_vector", labelCol="sentiment_score", predictionCol="news_prediction",
                            regParam=ridge, solver="l-bfgs", standardization=False)
    return Pipeline(stages=[text, words, counts, rarity, scaled, line]).fit(scored)


def score_sentiment(model: PipelineModel, news: DataFrame) -> DataFrame:
    """Per news row its given score, the model's within [-1, 1], and the given
    one where there is one, else the model's."""
    predicted = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("news_prediction")))
    return model.transform(news).select(
        "date", "ticker", "title", F.col("sentiment_score").alias("given_score"), predicted.alias("model_score"),
        F.coalesce("sentiment_score", predicted).alias("score"))
