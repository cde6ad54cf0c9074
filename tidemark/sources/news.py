"""News feeds normalised to article rows.

Two feeds carry news: the historical export with vendor headers, and raw
responses of a news API (JSON bodies, one per request). Both map to the
canonical news columns plus the order columns that decide which copy of
a repeated article is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (blank_to_null, clean_ticker,
                                        nan_to_null, utc_day_of_text)
from tidemark.schemas import NEWS_ARTICLES, NEWS_BODY

# Vendor header of the historical export and its canonical column name.
VENDOR_HEADERS = {
    "Date": "date", "Article_title": "title", "Stock_symbol": "ticker",
    "Url": "url", "Publisher": "publisher", "Author": "author",
    "Article": "article", "Lsa_summary": "lsa_summary",
    "Luhn_summary": "luhn_summary", "Textrank_summary": "textrank_summary",
    "Lexrank_summary": "lexrank_summary",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename whichever vendor headers exist, then lower-case and strip
    every column name."""
    return df.toDF(*[VENDOR_HEADERS.get(c, c).strip().lower() for c in df.columns])


def normalize_news_export(news_articles: DataFrame) -> DataFrame:
    """Every export line with canonical names, UTC day, clean ticker and
    NaN scores as null; nothing is dropped yet."""
    df = normalize_columns(news_articles)
    out = (df.withColumn("date", utc_day_of_text("date"))
             .withColumn("ticker", clean_ticker("ticker")))
    if "sentiment_score" in df.columns:
        out = out.withColumn("sentiment_score", nan_to_null("sentiment_score"))
    else:
        out = out.withColumn("sentiment_score", F.lit(None).cast("double"))
    return out


def read_news_csv(news_articles: DataFrame) -> DataFrame:
    """Export lines with a date and ticker; titles are not checked here."""
    cols = ["ingest_seq", "date", "ticker", "title", "url", "publisher",
            "author", "article", "lsa_summary", "luhn_summary",
            "textrank_summary", "lexrank_summary", "sentiment_score"]
    return (normalize_news_export(news_articles)
            .where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
            .select(*cols))


def read_news_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan news export CSV files (vendor headers, quoted multi-line
    articles) into the ``news_articles`` layout.

    CSV has no arrival sequence, so ``ingest_seq`` is the line's position
    in file order.
    """
    text_schema = ", ".join(f"`{f.name}` string" for f in NEWS_ARTICLES.fields
                            if f.name not in ("ingest_seq", "sentiment_score"))
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').schema(text_schema + ", `sentiment_score` string")
           .csv(path))
    return (raw.withColumn("ingest_seq", F.monotonically_increasing_id())
               .withColumn("sentiment_score", F.col("sentiment_score").try_cast("double"))
               .select(*[f.name for f in NEWS_ARTICLES.fields]))


def parse_payloads(news_payloads: DataFrame) -> DataFrame:
    """Each response with its parsed body and whether it is usable (parses
    and has status ok)."""
    parsed = news_payloads.withColumn(
        "parsed", F.from_json("body", NEWS_BODY, {"mode": "PERMISSIVE"}))
    return parsed.withColumn(
        "usable", F.coalesce(F.col("parsed.status") == "ok", F.lit(False)))


def normalize_payload_articles(news_payloads: DataFrame) -> DataFrame:
    """One row per article of every usable response, before any row is
    dropped. ``position`` is the article's index in its body."""
    exploded = (parse_payloads(news_payloads).where("usable")
                .select("request_id", "ticker",
                        F.posexplode("parsed.articles").alias("position", "a")))
    return exploded.select(
        "request_id", F.col("position").cast("int").alias("position"),
        utc_day_of_text("a.publishedAt").alias("date"),
        clean_ticker("ticker").alias("ticker"),
        F.col("a.title").alias("title"),
        F.coalesce(blank_to_null("a.description"), blank_to_null("a.content"),
                   F.lit("")).alias("article"),
        F.coalesce(F.col("a.source.name"), F.lit("")).alias("publisher"),
        F.col("a.url").alias("url"))


def flatten_news_payloads(news_payloads: DataFrame) -> DataFrame:
    """Articles of usable responses with a date and title; an article
    returned by several requests appears once per request."""
    return (normalize_payload_articles(news_payloads)
            .where(F.col("date").isNotNull() & F.col("title").isNotNull()))
