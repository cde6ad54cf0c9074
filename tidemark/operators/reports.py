"""Summaries, previews, search and the ticker universe."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import clean_ticker, index_symbol_to_ticker

SEARCH_COLUMNS = ["date", "ticker", "title", "article", "publisher", "url"]


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: rows, columns, distinct tickers, first and
    last date (null when empty)."""
    parts = [df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"),
                    F.lit(len(df.columns)).alias("columns"),
                    F.count_distinct("ticker").alias("tickers"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def preview_stocks(stocks: DataFrame, n: int) -> DataFrame:
    """The last ``n`` bars in (ticker, date) order with the daily return
    over the whole table and the date as text. A top-k, not a full sort."""
    if n <= 0:
        raise ValueError("n must be positive")
    w = Window.partitionBy("ticker").orderBy("date")
    with_return = stocks.withColumn(
        "_return", F.try_divide(F.col("close"), F.lag("close", 1).over(w)) - 1)
    last = with_return.orderBy(F.col("ticker").desc(), F.col("date").desc()).limit(n)
    return last.orderBy("ticker", "date").select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "ticker", "open", "high", "low",
        "close", "volume", "_return")


def news_preview(news: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` news rows in (ticker, date, title) order, dates as
    text; 0 or None keeps all rows."""
    ordered = news.orderBy("ticker", "date", "title")
    if n:
        ordered = ordered.limit(n)
    return ordered.withColumn("date", F.date_format("date", "yyyy-MM-dd"))


def search_rows(df: DataFrame, pattern: str = "", column: str = "any",
                ticker: str | None = None, columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """Rows whose ticker equals ``ticker`` (when given) and whose chosen
    column, lower-cased, contains a match of the lower-cased, trimmed
    regular expression ``pattern``; ``any`` searches all ``columns``.
    Dates are searched as yyyy-MM-dd text; nulls never match."""
    out = df
    if ticker is not None:
        out = out.where(F.col("ticker") == ticker.strip().upper())
    pattern = (pattern or "").strip().lower()
    if not pattern:
        return out

    def text(c: str):
        value = F.date_format(c, "yyyy-MM-dd") if c == "date" else F.col(c).cast("string")
        return F.coalesce(F.lower(value).rlike(pattern), F.lit(False))

    chosen = list(columns) if column == "any" else [column]
    if any(c not in columns for c in chosen):
        raise ValueError(f"unknown column {column!r}")
    return out.where(reduce(lambda a, b: a | b, [text(c) for c in chosen]))


def ticker_universe(spark: SparkSession, explicit: Sequence[str] | None,
                    news: DataFrame, index_members: DataFrame) -> DataFrame:
    """The explicit list, else the distinct news tickers when news has rows,
    else the index members (``.`` becomes ``-``); one row per ticker."""
    if explicit is not None:
        listed = spark.createDataFrame([(t,) for t in explicit], "ticker string")
        return (listed.select(clean_ticker("ticker").alias("ticker")).where("ticker IS NOT NULL")
                .distinct().withColumn("source", F.lit("explicit")))
    if not news.isEmpty():
        return (news.select("ticker").where("ticker IS NOT NULL").distinct()
                .withColumn("source", F.lit("news")))
    return (index_members.select(index_symbol_to_ticker("Symbol").alias("ticker"))
            .where("ticker IS NOT NULL").distinct().withColumn("source", F.lit("index")))


def universe_coverage(index_members: DataFrame, stocks: DataFrame, news: DataFrame) -> DataFrame:
    """Per index member: its bars, their first and last date, and its news
    rows; members without data get 0 and nulls."""
    members = index_members.select(index_symbol_to_ticker("Symbol").alias("ticker"),
                                   F.col("Security").alias("security"),
                                   F.col("Sector").alias("sector"))
    bars = stocks.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"),
                                        F.min("date").alias("first_date"),
                                        F.max("date").alias("last_date"))
    articles = news.groupBy("ticker").agg(F.count(F.lit(1)).alias("news_rows"))
    zero = F.lit(0).cast("bigint")
    return (members.join(bars, "ticker", "left").join(articles, "ticker", "left")
            .select("ticker", "security", "sector", F.coalesce("bars", zero).alias("bars"),
                    "first_date", "last_date", F.coalesce("news_rows", zero).alias("news_rows")))


def select_tickers(spark: SparkSession, features: DataFrame, requested: Sequence[str]) -> DataFrame:
    """Each distinct request (upper-cased, trimmed): whether the feature
    table has it and its latest feature date."""
    wanted = (spark.createDataFrame([(t,) for t in requested], "ticker string")
              .select(clean_ticker("ticker").alias("ticker")).where("ticker IS NOT NULL").distinct())
    latest = features.groupBy("ticker").agg(F.max("date").alias("latest_date"))
    return wanted.join(latest, "ticker", "left").select(
        "ticker", F.col("latest_date").isNotNull().alias("found"), "latest_date")


def stale_tickers(features: DataFrame) -> DataFrame:
    """Tickers whose latest row is older than the table's latest date, by
    how many calendar days, with their row counts."""
    newest = features.agg(F.max("date")).scalar()
    per = features.groupBy("ticker").agg(F.max("date").alias("latest_date"),
                                         F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("latest_date") < newest).select(
        "ticker", "latest_date", F.datediff(newest, F.col("latest_date")).alias("days_behind"),
        "rows")


def feature_label_correlation(features: DataFrame, feature_columns: Sequence[str],
                              label_columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every feature with every direction label over
    the feature table, with the rows that hold the feature.

    Each row is first turned into one row per feature, so that one small
    aggregate per feature does; a single one of all pairs is too wide for Spark
    to compile. A feature without rows is listed with 0 rows.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                 for f in feature_columns])).alias("x")
    found = features.select(values, *label_columns).groupBy("x.feature").agg(
        F.count("x.value").alias("rows"), *[F.corr("x.value", F.col(h).cast("double")).alias(h) for h in label_columns])
    everything = features.sparkSession.createDataFrame([(f,) for f in feature_columns], "feature string")
    pairs = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.coalesce("rows", F.lit(0)).alias("rows"),
                                         F.col(h).alias("correlation")) for h in label_columns])).alias("x")
    return everything.join(found, "feature", "left").select("feature", pairs).select("feature", "x.*")
