"""Jobs that build the canonical stocks and news tables from the raw feeds.

Each job takes a data folder of feed tables. The ``*_frame`` functions
return lazy plans; the ``build_*`` jobs write the sorted table, replacing
the old one, and return the stored rows.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning
from tidemark.plans.io import write_and_reload
from tidemark.schemas import STOCK_COLUMNS
from tidemark.session import scratch_location
from tidemark.sources import news as news_src
from tidemark.sources import archives, prices
from tidemark.sources.tables import read_table

LOG = logging.getLogger("tidemark")

NEWS_MODES = {"both": ("history", "api"), "history_only": ("history",),
              "api_only": ("api",)}


def stocks_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy canonical daily bars from the archive, vendor and broker feeds."""
    return cleaning.build_stocks_frame(
        read_table(spark, data_dir, "price_files"),
        read_table(spark, data_dir, "vendor_batches"),
        read_table(spark, data_dir, "broker_bars"))


def news_frame(spark: SparkSession, data_dir: str, mode: str = "both") -> DataFrame:
    """Lazy canonical news from the chosen feeds (see ``NEWS_MODES``)."""
    chosen = NEWS_MODES[mode]
    history = read_table(spark, data_dir, "news_articles") if "history" in chosen else None
    api = read_table(spark, data_dir, "news_payloads") if "api" in chosen else None
    return cleaning.build_news_frame(history, api)


def build_stocks(spark: SparkSession, data_dir: str, output: str | None = None,
                 report: bool = True) -> DataFrame:
    """Build and write the stocks table sorted by ticker and date, and log
    the rows read, merged away, invalid and kept per feed. The rows read are
    counted while the winners are chosen, so each feed is scanned once; the
    winners are persisted for both the table and the counts."""
    read = Observation("rows read")
    candidates = cleaning.price_candidates(
        read_table(spark, data_dir, "price_files"),
        read_table(spark, data_dir, "vendor_batches"),
        read_table(spark, data_dir, "broker_bars")).observe(read, *cleaning.rows_per_source())
    winners = cleaning.price_winners(candidates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        winners.count()
        stocks = winners.where(cleaning.valid_close()).select(*STOCK_COLUMNS)
        stored = write_and_reload(spark, stocks, "stocks", output)
        if report:
            counts = spark.createDataFrame(list(read.get.items()), "source string, rows_read long")
            for row in cleaning.kept_per_source(winners, counts).collect():
                LOG.info("stocks build, %s: %d read, %d duplicate, %d invalid, %d kept",
                         row["source"], row["rows_read"], row["duplicates"], row["invalid"],
                         row["rows_out"])
    finally:
        winners.unpersist()
    return stored


def scanned_archives(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The scan of all zipped price archives, unpacked once and stored."""
    output = output or scratch_location(spark, "archive-scan")
    archives.scan_archives(read_table(spark, data_dir, "price_archives")).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def price_archive_zip_scan(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lines of all zipped price archives as text fields. What can't be read
    is logged; its full list is ``price_archive_problems``."""
    scanned = scanned_archives(spark, data_dir, output)
    for row in archives.archive_problems(scanned).groupBy("problem").agg(
            F.count("*").alias("n"), F.min("archive_id").alias("first")).collect():
        LOG.warning("price archives: %d times %s, first in archive %d", row["n"], row["problem"], row["first"])
    return archives.archive_lines(scanned)


def price_archive_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives and members that can't be read: (archive_id, path, member,
    problem)."""
    problems = archives.archive_problems(scanned_archives(spark, data_dir))
    return problems.join(read_table(spark, data_dir, "price_archives").select("archive_id", "path"), "archive_id") \
        .select("archive_id", "path", "member", "problem")


def price_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed (one row each): the counts of the stocks build."""
    return cleaning.price_source_report(cleaning.price_candidates(
        read_table(spark, data_dir, "price_files"),
        read_table(spark, data_dir, "vendor_batches"),
        read_table(spark, data_dir, "broker_bars")))


def build_news(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the news table sorted by ticker and date."""
    return write_and_reload(spark, news_frame(spark, data_dir), "news", output)


def select_news_source(spark: SparkSession, data_dir: str, mode: str = "both",
                       output: str | None = None) -> DataFrame:
    """Build the news table from history and API (``both``), history only
    or API only. A source without usable rows adds nothing."""
    frame = news_frame(spark, data_dir, mode)
    return write_and_reload(spark, frame, f"news-{mode}", output)


def read_price_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.read_price_archive(read_table(spark, data_dir, "price_files"))


def wide_prices_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.wide_prices_to_long(read_table(spark, data_dir, "vendor_batches"))


def normalize_broker_bars(spark: SparkSession, data_dir: str, tickers=None,
                          start: str | None = None, end: str | None = None) -> DataFrame:
    return prices.normalize_broker_bars(read_table(spark, data_dir, "broker_bars"),
                                        tickers, start, end)


def read_news_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_src.read_news_csv(read_table(spark, data_dir, "news_articles"))


def flatten_news_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_src.flatten_news_payloads(read_table(spark, data_dir, "news_payloads"))


def price_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_cleaning_report(cleaning.price_candidates(
        read_table(spark, data_dir, "price_files"),
        read_table(spark, data_dir, "vendor_batches"),
        read_table(spark, data_dir, "broker_bars")))


def chain_linked_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes of the stocks table without the jumps between differently
    adjusted feeds."""
    return cleaning.chain_linked_prices(cleaning.price_candidates(
        read_table(spark, data_dir, "price_files"),
        read_table(spark, data_dir, "vendor_batches"),
        read_table(spark, data_dir, "broker_bars")))


def price_source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_source_disagreements(cleaning.price_candidates(
        read_table(spark, data_dir, "price_files"),
        read_table(spark, data_dir, "vendor_batches"),
        read_table(spark, data_dir, "broker_bars")))


def news_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.news_cleaning_report(read_table(spark, data_dir, "news_articles"),
                                         read_table(spark, data_dir, "news_payloads"))


def refresh_datasets(spark: SparkSession, data_dir: str, stocks_output: str | None = None,
                     news_output: str | None = None) -> DataFrame:
    """Rebuild stocks and news independently; one failing does not stop the
    other, and its error is logged. One status row per dataset: success,
    skipped (its feeds hold no rows) or error, with rows, tickers and location
    of a written table. Feeds without a valid row give an empty table."""
    results = []
    for name, frame_of, feeds, output in (
            ("stocks", stocks_frame, ("price_files", "vendor_batches", "broker_bars"), stocks_output),
            ("news", news_frame, ("news_articles", "news_payloads"), news_output)):
        try:
            frame = frame_of(spark, data_dir)
            if all(read_table(spark, data_dir, feed).isEmpty() for feed in feeds):
                results.append((name, "skipped", None, None, None))
                continue
            location = output or scratch_location(spark, name)
            stored = write_and_reload(spark, frame, name, location)
            counts = stored.agg(F.count(F.lit(1)), F.count_distinct("ticker")).first()
            results.append((name, "success", counts[0], counts[1], location))
        except Exception:  # a failed build is reported, the other still runs
            LOG.exception("building %s failed", name)
            results.append((name, "error", None, None, None))
    return spark.createDataFrame(
        results, "dataset string, status string, rows bigint, tickers bigint, location string")


def parquet_roundtrip(spark: SparkSession, data_dir: str, table: str = "stocks",
                      location: str | None = None) -> DataFrame:
    """Write a canonical table (stocks, news or features) sorted by ticker
    and date to ``location``, replacing it, and read it back."""
    if table == "stocks":
        frame = stocks_frame(spark, data_dir)
    elif table == "news":
        frame = news_frame(spark, data_dir)
    elif table == "features":
        from tidemark.plans.features import features_frame
        frame = features_frame(spark, data_dir)
    else:
        raise ValueError(f"unknown table {table!r}")
    return write_and_reload(spark, frame, f"roundtrip-{table}", location)


# DuckDB statements stating what the jobs above return. They read the feeds
# as views under their own names.

TICKER_SQL = "nullif(upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"
DECIMAL_SQL = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
               "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(trim({c}) AS DOUBLE) END")
# DuckDB's isnan misses NaN values with other bit patterns; their text
# form is always "nan" or "-nan".
NAN_SQL = "CASE WHEN lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan') THEN {c} END"
UTC_DAY_TEXT_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DATE) "
    "ELSE CAST(timezone('UTC', TRY_CAST(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ' UTC', '+00:00') "
    "AS TIMESTAMPTZ)) AS DATE) END")


def _t(c: str) -> str:
    return TICKER_SQL.format(c=c)


def _num(c: str) -> str:
    return DECIMAL_SQL.format(c=c)


def _nan(c: str) -> str:
    return NAN_SQL.format(c=c)


PRICE_CANDIDATES_CTE = f"""
archive AS (
  SELECT 'archive' AS source, 1 AS rank, row_id AS seq, 0 AS pos,
         TRY_CAST(regexp_extract(date, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS date,
         coalesce({_t('symbol')}, upper(regexp_extract(member, '([^/]+?)(\\.[^./]*)?$', 1))) AS ticker,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('volume')} AS volume
  FROM price_files),
vendor_raw AS (
  SELECT batch_id, Date, unnest(bars) AS b, generate_subscripts(bars, 1) - 1 AS pos
  FROM vendor_batches),
vendor AS (
  SELECT 'vendor' AS source, 2 AS rank, batch_id AS seq, pos, Date AS date,
         {_t('b.ticker')} AS ticker, {_nan('b.Open')} AS open, {_nan('b.High')} AS high,
         {_nan('b.Low')} AS low, {_nan('b."Close"')} AS close, {_nan('b.Volume')} AS volume
  FROM vendor_raw),
broker AS (
  SELECT 'broker' AS source, 3 AS rank, bar_id AS seq, 0 AS pos,
         CAST(timezone('UTC', timestamp) AS DATE) AS date, {_t('symbol')} AS ticker,
         {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low,
         {_nan('close')} AS close, {_nan('volume')} AS volume
  FROM broker_bars),
candidates AS (
  SELECT * FROM (
    SELECT * FROM archive UNION ALL
    SELECT * FROM vendor WHERE close IS NOT NULL UNION ALL
    SELECT * FROM broker)
  WHERE date IS NOT NULL AND ticker IS NOT NULL),
winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY rank DESC, seq DESC, pos DESC) = 1)"""

STOCKS_CTE = PRICE_CANDIDATES_CTE + """,
stocks AS (
  SELECT date, ticker, open, high, low, close, volume FROM winners
  WHERE close IS NOT NULL AND close > 0)"""

NEWS_CANDIDATES_CTE = f"""
history AS (
  SELECT 'history' AS source, 0 AS rank, ingest_seq AS seq, 0 AS pos,
         {UTC_DAY_TEXT_SQL.format(c='"Date"')} AS date,
         {_t('Stock_symbol')} AS ticker, Article_title AS title, Article AS article,
         Publisher AS publisher, Url AS url, {_nan('sentiment_score')} AS sentiment_score
  FROM news_articles),
payload AS (
  SELECT request_id, ticker AS req_ticker,
         TRY_CAST(body AS JSON) AS j
  FROM news_payloads),
usable AS (
  SELECT * FROM payload WHERE json_extract_string(j, '$.status') = 'ok'),
api_raw AS (
  SELECT request_id, req_ticker, unnest(from_json(json_extract(j, '$.articles'),
         '[{{"source": {{"name": "VARCHAR"}}, "title": "VARCHAR", "description": "VARCHAR",
            "url": "VARCHAR", "publishedAt": "VARCHAR", "content": "VARCHAR"}}]')) AS a,
         generate_subscripts(from_json(json_extract(j, '$.articles'), '["JSON"]'), 1) - 1 AS pos
  FROM usable),
api AS (
  SELECT 'api' AS source, 1 AS rank, request_id AS seq, pos,
         {UTC_DAY_TEXT_SQL.format(c='a.publishedAt')} AS date,
         {_t('req_ticker')} AS ticker, a.title AS title,
         coalesce(nullif(a.description, ''), nullif(a.content, ''), '') AS article,
         coalesce(a.source.name, '') AS publisher, a.url AS url,
         CAST(NULL AS DOUBLE) AS sentiment_score
  FROM api_raw),
news_candidates AS (
  SELECT *, (date IS NOT NULL AND ticker IS NOT NULL AND title IS NOT NULL) AS valid
  FROM (SELECT * FROM history UNION ALL SELECT * FROM api)),
news_winners AS (
  SELECT * FROM news_candidates WHERE valid
  QUALIFY row_number() OVER (PARTITION BY date, ticker, title ORDER BY rank, seq, pos) = 1)"""

NEWS_CTE = NEWS_CANDIDATES_CTE + """,
news AS (
  SELECT date, ticker, title, article, publisher, url, sentiment_score FROM news_winners)"""

BUILD_STOCKS_SQL = f"WITH {STOCKS_CTE}\nSELECT * FROM stocks"

BUILD_NEWS_SQL = f"WITH {NEWS_CTE}\nSELECT * FROM news"

CHAIN_LINKED_PRICES_SQL = f"""WITH RECURSIVE {STOCKS_CTE},
own AS (
  SELECT date, ticker, source, rank, close FROM candidates
  QUALIFY row_number() OVER (PARTITION BY date, ticker, source ORDER BY seq DESC, pos DESC) = 1),
placed AS (
  SELECT date, ticker, close, lag(date) OVER w AS before, close / lag(close) OVER w - 1 AS raw_change,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS place
  FROM stocks WINDOW w AS (PARTITION BY ticker ORDER BY date)),
links AS (
  SELECT p.date, p.ticker, arg_max(a.source, a.rank) AS link_feed, arg_max(a.close / b.close - 1, a.rank) AS change
  FROM placed p JOIN own a ON a.ticker = p.ticker AND a.date = p.date AND a.close > 0
  JOIN own b ON b.ticker = p.ticker AND b.date = p.before AND b.source = a.source AND b.close > 0
  GROUP BY ALL),
changes AS (
  SELECT p.*, l.link_feed, coalesce(l.change, p.raw_change) AS change FROM placed p LEFT JOIN links l USING (date, ticker)),
walk AS (
  SELECT ticker, place, close AS adjusted_close, change FROM changes WHERE place = 1
  UNION ALL
  SELECT c.ticker, c.place, w.adjusted_close / (1 + w.change), c.change
  FROM walk w JOIN changes c ON c.ticker = w.ticker AND c.place = w.place + 1)
SELECT c.date, c.ticker, c.close, c.link_feed, c.raw_change, c.change, w.adjusted_close
FROM changes c JOIN walk w USING (ticker, place)"""

READ_PRICE_ARCHIVE_SQL = f"""WITH {PRICE_CANDIDATES_CTE}
SELECT seq AS row_id, date, ticker, open, high, low, close, volume FROM archive
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL"""

WIDE_PRICES_TO_LONG_SQL = f"""WITH {PRICE_CANDIDATES_CTE}
SELECT seq AS batch_id, date, ticker, open, high, low, close, volume FROM vendor
WHERE close IS NOT NULL"""

NORMALIZE_BROKER_BARS_SQL = f"""WITH {PRICE_CANDIDATES_CTE}
SELECT seq AS bar_id, date, ticker, open, high, low, close, volume FROM broker
WHERE close IS NOT NULL"""

PRICE_CLEANING_REPORT_SQL = f"""WITH {PRICE_CANDIDATES_CTE}
SELECT r.rows_in, r.rows_in - w.keys AS duplicates, w.invalid, w.keys - w.invalid AS rows_out,
       w.from_archive, w.from_vendor, w.from_broker
FROM (SELECT count(*) AS rows_in FROM candidates) r,
     (SELECT count(*) AS keys,
             count(*) FILTER (WHERE NOT (close IS NOT NULL AND close > 0)) AS invalid,
             count(*) FILTER (WHERE close > 0 AND source = 'archive') AS from_archive,
             count(*) FILTER (WHERE close > 0 AND source = 'vendor') AS from_vendor,
             count(*) FILTER (WHERE close > 0 AND source = 'broker') AS from_broker
      FROM winners) w"""

PRICE_SOURCE_DISAGREEMENTS_SQL = f"""WITH {PRICE_CANDIDATES_CTE},
per_source AS (
  SELECT * FROM candidates WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, ticker, source ORDER BY seq DESC, pos DESC) = 1)
SELECT date, ticker,
       max(close) FILTER (WHERE source = 'archive') AS archive_close,
       max(close) FILTER (WHERE source = 'vendor') AS vendor_close,
       max(close) FILTER (WHERE source = 'broker') AS broker_close,
       CAST(count(*) AS INTEGER) AS n_sources,
       (max(close) - min(close)) / nullif(min(close), 0) AS close_spread
FROM per_source GROUP BY date, ticker HAVING count(*) >= 2"""

READ_NEWS_CSV_SQL = f"""WITH {NEWS_CANDIDATES_CTE}
SELECT ingest_seq, {UTC_DAY_TEXT_SQL.format(c='"Date"')} AS date, {_t('Stock_symbol')} AS ticker,
       Article_title AS title, Url AS url, Publisher AS publisher, Author AS author,
       Article AS article, Lsa_summary AS lsa_summary, Luhn_summary AS luhn_summary,
       Textrank_summary AS textrank_summary, Lexrank_summary AS lexrank_summary,
       {_nan('sentiment_score')} AS sentiment_score
FROM news_articles
WHERE {UTC_DAY_TEXT_SQL.format(c='"Date"')} IS NOT NULL AND {_t('Stock_symbol')} IS NOT NULL"""

FLATTEN_NEWS_PAYLOADS_SQL = f"""WITH {NEWS_CANDIDATES_CTE}
SELECT seq AS request_id, CAST(pos AS INTEGER) AS position, date, ticker, title, article,
       publisher, url
FROM api WHERE date IS NOT NULL AND title IS NOT NULL"""

NEWS_CLEANING_REPORT_SQL = f"""WITH {NEWS_CANDIDATES_CTE},
src AS (SELECT * FROM (VALUES ('history'), ('api')) t(source)),
rd AS (SELECT source, count(*) AS rows_read, count(*) FILTER (WHERE NOT valid) AS invalid
       FROM news_candidates GROUP BY source),
kept AS (SELECT source, count(*) AS rows_out FROM news_winners GROUP BY source),
resp AS (SELECT count(*) AS responses,
                count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.status') = 'ok', false) = false)
                  AS bad_responses
         FROM payload)
SELECT src.source,
       CASE WHEN src.source = 'api' THEN resp.responses END AS responses,
       CASE WHEN src.source = 'api' THEN resp.bad_responses END AS bad_responses,
       coalesce(rows_read, 0) AS rows_read, coalesce(invalid, 0) AS invalid,
       coalesce(rows_read, 0) - coalesce(invalid, 0) - coalesce(rows_out, 0) AS duplicates,
       coalesce(rows_out, 0) AS rows_out
FROM src LEFT JOIN rd USING (source) LEFT JOIN kept USING (source), resp"""
