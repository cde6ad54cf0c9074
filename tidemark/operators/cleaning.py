"""Union, priority deduplication and validation of the price and news feeds.

Which copy of a repeated key survives is decided by explicit order columns
(``rank`` of the source, then the feed's own sequence), never by row order,
so reruns and repartitioning give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import NEWS_COLUMNS, STOCK_COLUMNS
from tidemark.sources.news import normalize_news_export, normalize_payload_articles, parse_payloads
from tidemark.sources.prices import (normalize_archive_lines,
                                     normalize_broker_bars,
                                     normalize_vendor_bars)

PRICE_SOURCES = ("archive", "vendor", "broker")
NEWS_SOURCES = ("history", "api")


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``. The filter on
    ``row_number() == 1`` lets Spark cut each group to one row before the
    shuffle (a partial window group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))


# Prices ----------------------------------------------------------------------

def price_candidates(price_files: DataFrame | None, vendor_batches: DataFrame | None,
                     broker_bars: DataFrame | None,
                     priority: Sequence[str] = PRICE_SOURCES) -> DataFrame:
    """Normalised bars of all feeds with a date and ticker, tagged with
    ``source``, ``rank`` (position in ``priority``, later wins) and the
    sequence columns ``seq`` and ``pos`` (larger wins within a source).
    Vendor elements count only with a close. A feed given as None is
    skipped."""
    parts = []
    if price_files is not None:
        parts.append(normalize_archive_lines(price_files)
                     .select(F.lit("archive").alias("source"), F.col("row_id").alias("seq"),
                             F.lit(0).alias("pos"), *STOCK_COLUMNS))
    if vendor_batches is not None:
        parts.append(normalize_vendor_bars(vendor_batches).where(F.col("close").isNotNull())
                     .select(F.lit("vendor").alias("source"), F.col("batch_id").alias("seq"),
                             F.col("position").alias("pos"), *STOCK_COLUMNS))
    if broker_bars is not None:
        parts.append(normalize_broker_bars(broker_bars, keep_null_close=True)
                     .select(F.lit("broker").alias("source"), F.col("bar_id").alias("seq"),
                             F.lit(0).alias("pos"), *STOCK_COLUMNS))
    if not parts:
        raise ValueError("no price feed given")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), F.col("source"))
    return (union.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
                 .withColumn("rank", rank.cast("int")))


def price_winners(candidates: DataFrame) -> DataFrame:
    """One candidate per (date, ticker): the highest-ranked source, then
    the larger sequence."""
    return keep_one(candidates, ["date", "ticker"],
                    [F.col("rank").desc(), F.col("seq").desc(), F.col("pos").desc()])


def valid_close(c: str = "close") -> Column:
    return F.col(c).isNotNull() & (F.col(c) > 0)


def stocks_from_candidates(candidates: DataFrame) -> DataFrame:
    """The canonical stocks rows: winners whose close is positive. The
    winner is chosen before validation, so a bad winner removes its key."""
    return price_winners(candidates).where(valid_close()).select(*STOCK_COLUMNS)


def build_stocks_frame(price_files: DataFrame | None, vendor_batches: DataFrame | None,
                       broker_bars: DataFrame | None,
                       priority: Sequence[str] = PRICE_SOURCES) -> DataFrame:
    """Canonical daily bars from the three price feeds."""
    return stocks_from_candidates(
        price_candidates(price_files, vendor_batches, broker_bars, priority))


def price_cleaning_report(candidates: DataFrame) -> DataFrame:
    """One row of counts: rows read, merged away, rejected and kept, and
    the kept rows by winning source."""
    winners = price_winners(candidates)
    rows_in = candidates.agg(F.count(F.lit(1))).scalar()
    kept = winners.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~valid_close()).alias("invalid"),
        *[F.count_if(valid_close() & (F.col("source") == s)).alias(f"from_{s}")
          for s in PRICE_SOURCES])
    return kept.withColumn("rows_in", rows_in).select(
        "rows_in", (F.col("rows_in") - F.col("keys")).alias("duplicates"),
        "invalid", (F.col("keys") - F.col("invalid")).alias("rows_out"),
        *[f"from_{s}" for s in PRICE_SOURCES])


def chain_linked_prices(candidates: DataFrame, priority: Sequence[str] = PRICE_SOURCES) -> DataFrame:
    """Canonical closes with daily changes that are taken within one feed.

    Feeds adjust prices differently, so a change from one feed's close to
    another's is no price move. ``change`` comes from the highest-ranked feed
    that has both days, named in ``link_feed``; without one it is the plain
    change. ``adjusted_close`` carries the last close back by these changes.
    """
    latest = F.struct("seq", "pos")
    closes = candidates.groupBy("date", "ticker").agg(
        F.max_by("close", F.struct("rank", "seq", "pos")).alias("close"),
        *[F.max_by("close", F.when(F.col("source") == s, latest)).alias(s) for s in priority]) \
        .where(valid_close()).select("date", "ticker", "close", *[F.when(valid_close(s), F.col(s)).alias(s) for s in priority])
    history = Window.partitionBy("ticker").orderBy("date")
    factor = {s: F.col(s) / F.lag(s).over(history) for s in priority}
    linked = closes.select("date", "ticker", "close", (F.col("close") / F.lag("close").over(history)).alias("raw"),
                           F.coalesce(*[F.when(factor[s].isNotNull(), F.struct(F.lit(s).alias("feed"), factor[s].alias("factor")))
                                        for s in reversed(priority)]).alias("link"))
    growth = F.coalesce(F.ln(F.coalesce("link.factor", "raw")), F.lit(0.0))
    whole = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    to_end = F.sum(growth).over(whole) - F.sum(growth).over(history)
    return linked.select("date", "ticker", "close", F.col("link.feed").alias("link_feed"), (F.col("raw") - 1).alias("raw_change"),
                         (F.coalesce("link.factor", "raw") - 1).alias("change"),
                         (F.last("close").over(whole) * F.exp(-to_end)).alias("adjusted_close"))


def rows_per_source() -> list[Column]:
    """One count per price feed, for an aggregation or an observation."""
    return [F.count_if(F.col("source") == s).alias(s) for s in PRICE_SOURCES]


def price_source_report(candidates: DataFrame) -> DataFrame:
    """Per feed: rows read, rows merged away by a winner of the same key,
    keys it won but lost to validation, and rows kept."""
    return kept_per_source(price_winners(candidates), candidates.groupBy("source").agg(F.count(F.lit(1)).alias("rows_read")))


def kept_per_source(winners: DataFrame, read: DataFrame) -> DataFrame:
    """The report of :func:`price_source_report` from the winners and the
    number of rows read per ``source``."""
    won = winners.groupBy("source").agg(F.count(F.lit(1)).alias("__won"),
                                        F.count_if(~valid_close()).alias("invalid"))
    zero = F.lit(0).cast("bigint")
    return read.join(won, "source", "left").select(
        "source", "rows_read",
        (F.col("rows_read") - F.coalesce("__won", zero)).alias("duplicates"),
        F.coalesce("invalid", zero).alias("invalid"),
        (F.coalesce("__won", zero) - F.coalesce("invalid", zero)).alias("rows_out"))


def price_source_disagreements(candidates: DataFrame) -> DataFrame:
    """Keys whose close is reported by two or more feeds: each feed's
    close (its own latest copy) and the relative spread between them."""
    per_source = keep_one(candidates.where(F.col("close").isNotNull()),
                          ["date", "ticker", "source"],
                          [F.col("seq").desc(), F.col("pos").desc()])
    wide = per_source.groupBy("date", "ticker").agg(
        *[F.max(F.when(F.col("source") == s, F.col("close"))).alias(f"{s}_close")
          for s in PRICE_SOURCES],
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.max("close").alias("__hi"), F.min("close").alias("__lo"))
    return (wide.where(F.col("n_sources") >= 2)
                .withColumn("close_spread",
                            F.try_divide(F.col("__hi") - F.col("__lo"), F.col("__lo")))
                .drop("__hi", "__lo"))


# News ------------------------------------------------------------------------

def news_candidates(news_articles: DataFrame | None, news_payloads: DataFrame | None) -> DataFrame:
    """Normalised article rows of both feeds with ``source``, ``valid``
    (date, ticker and title present) and the order columns ``rank``,
    ``seq`` and ``pos`` (smaller wins)."""
    parts = []
    if news_articles is not None:
        parts.append(normalize_news_export(news_articles).select(
            F.lit("history").alias("source"), F.lit(0).alias("rank"),
            F.col("ingest_seq").alias("seq"), F.lit(0).alias("pos"), *NEWS_COLUMNS))
    if news_payloads is not None:
        parts.append(normalize_payload_articles(news_payloads).select(
            F.lit("api").alias("source"), F.lit(1).alias("rank"),
            F.col("request_id").alias("seq"), F.col("position").alias("pos"),
            *NEWS_COLUMNS[:-1], F.lit(None).cast("double").alias("sentiment_score")))
    if not parts:
        raise ValueError("no news feed given")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    valid = (F.col("date").isNotNull() & F.col("ticker").isNotNull()
             & F.col("title").isNotNull())
    return union.withColumn("valid", valid)


def news_winners(candidates: DataFrame) -> DataFrame:
    """One valid row per (date, ticker, title), titles compared exactly:
    history before the API, then the smaller sequence and position."""
    return keep_one(candidates.where("valid"), ["date", "ticker", "title"],
                    [F.col("rank"), F.col("seq"), F.col("pos")])


def build_news_frame(news_articles: DataFrame | None, news_payloads: DataFrame | None) -> DataFrame:
    """Canonical news rows from the chosen feeds."""
    return news_winners(news_candidates(news_articles, news_payloads)).select(*NEWS_COLUMNS)


def news_cleaning_report(news_articles: DataFrame, news_payloads: DataFrame) -> DataFrame:
    """Per source: responses and bad responses (API only), rows read,
    rejected, merged away and kept."""
    candidates = news_candidates(news_articles, news_payloads)
    read = candidates.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("valid")).alias("invalid"))
    kept = news_winners(candidates).groupBy("source").agg(F.count(F.lit(1)).alias("rows_out"))
    parsed = parse_payloads(news_payloads)
    sources = candidates.sparkSession.createDataFrame(
        [(s,) for s in NEWS_SOURCES], "source string")
    report = (sources.join(read, "source", "left").join(kept, "source", "left")
              .withColumns({"__r": parsed.agg(F.count(F.lit(1))).scalar(),
                            "__b": parsed.agg(F.count_if(~F.col("usable"))).scalar()}))
    zero = F.lit(0).cast("bigint")
    api = F.col("source") == "api"
    return report.select(
        "source",
        F.when(api, F.col("__r")).alias("responses"),
        F.when(api, F.col("__b")).alias("bad_responses"),
        F.coalesce("rows_read", zero).alias("rows_read"),
        F.coalesce("invalid", zero).alias("invalid"),
        (F.coalesce("rows_read", zero) - F.coalesce("invalid", zero)
         - F.coalesce("rows_out", zero)).alias("duplicates"),
        F.coalesce("rows_out", zero).alias("rows_out"))
