"""Jobs that join news to bars, report their alignment and coverage, and
summarise, preview and search the canonical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import joins, reports
from tidemark.plans.datasets import NEWS_CTE, STOCKS_CTE, news_frame, stocks_frame
from tidemark.plans.features import FEATURES_CTE, features_frame, stored_features
from tidemark.schemas import FEATURE_COLUMNS, LABEL_COLUMNS
from tidemark.sources.tables import read_table

DEFAULT_REQUEST = ["aapl", " QZX ", "qzx", "NOPE"]


def merge_news_stocks(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    return joins.merge_news_stocks(news_frame(spark, data_dir), stocks_frame(spark, data_dir), how)


def merge_news_stocks_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_news_stocks(spark, data_dir, "inner")


def merge_news_stocks_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_news_stocks(spark, data_dir, "left")


def merge_news_stocks_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_news_stocks(spark, data_dir, "right")


def merge_news_stocks_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_news_stocks(spark, data_dir, "outer")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.alignment_report(news_frame(spark, data_dir), stocks_frame(spark, data_dir))


def approx_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.approx_alignment_report(news_frame(spark, data_dir), stocks_frame(spark, data_dir))


def key_overlap_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.key_overlap_tickers(news_frame(spark, data_dir), stocks_frame(spark, data_dir))


def news_coverage_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.news_coverage_by_ticker(news_frame(spark, data_dir), stocks_frame(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_summary({"stocks": stocks_frame(spark, data_dir),
                                    "news": news_frame(spark, data_dir),
                                    "features": features_frame(spark, data_dir)})


def preview_stocks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return reports.preview_stocks(stocks_frame(spark, data_dir), n)


def news_preview(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    return reports.news_preview(news_frame(spark, data_dir), n)


def search_news_rows(spark: SparkSession, data_dir: str, pattern: str = "beats",
                     column: str = "any", ticker: str | None = None) -> DataFrame:
    return reports.search_rows(news_frame(spark, data_dir), pattern, column, ticker)


def ticker_universe(spark: SparkSession, data_dir: str, explicit: list[str] | None = None) -> DataFrame:
    return reports.ticker_universe(spark, explicit, news_frame(spark, data_dir),
                                   read_table(spark, data_dir, "index_members"))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.universe_coverage(read_table(spark, data_dir, "index_members"),
                                     stocks_frame(spark, data_dir), news_frame(spark, data_dir))


def select_tickers(spark: SparkSession, data_dir: str,
                   requested: list[str] | None = None) -> DataFrame:
    return reports.select_tickers(spark, features_frame(spark, data_dir),
                                  DEFAULT_REQUEST if requested is None else requested)


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_tickers(stored_features(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each feature moves with each direction label."""
    return reports.feature_label_correlation(features_frame(spark, data_dir), FEATURE_COLUMNS,
                                             LABEL_COLUMNS)


# DuckDB statements stating what the jobs above return.

BASE_CTE = STOCKS_CTE + "," + NEWS_CTE

_MERGE_COLUMNS = ("date, ticker, title, article, publisher, url, sentiment_score, "
                  "open, high, low, close, volume")


def _merge_sql(how: str) -> str:
    return f"""WITH {BASE_CTE}
SELECT {_MERGE_COLUMNS} FROM news {how} JOIN stocks USING (date, ticker) ORDER BY ticker, date"""


MERGE_NEWS_STOCKS_INNER_SQL = _merge_sql("INNER")
MERGE_NEWS_STOCKS_LEFT_SQL = _merge_sql("LEFT")
MERGE_NEWS_STOCKS_RIGHT_SQL = _merge_sql("RIGHT")
MERGE_NEWS_STOCKS_OUTER_SQL = _merge_sql("FULL OUTER")

KEYS_CTE = BASE_CTE + """,
tagged AS (
  SELECT date, upper(ticker) AS ticker, 1 AS n, 0 AS s FROM news
  UNION ALL SELECT date, upper(ticker), 0, 1 FROM stocks),
keyed AS (SELECT date, ticker, sum(n) AS news_rows, sum(s) AS stock_rows FROM tagged GROUP BY date, ticker),
tick AS (SELECT ticker, max(news_rows) > 0 AS tn, max(stock_rows) > 0 AS ts FROM keyed GROUP BY ticker)"""

ALIGNMENT_REPORT_SQL = f"""WITH {KEYS_CTE},
k AS (
  SELECT CAST(sum(news_rows) AS BIGINT) AS news_rows, CAST(sum(stock_rows) AS BIGINT) AS stock_rows,
         count(*) FILTER (WHERE news_rows > 0) AS news_unique_keys,
         count(*) FILTER (WHERE stock_rows > 0) AS stock_unique_keys,
         count(*) FILTER (WHERE news_rows > 0 AND stock_rows > 0) AS matched_keys
  FROM keyed)
SELECT news_rows, stock_rows, news_unique_keys, stock_unique_keys, matched_keys,
       CASE WHEN news_unique_keys > 0
            THEN printf('%.1f%%', matched_keys * 100.0 / news_unique_keys) ELSE 'N/A' END AS match_rate,
       (SELECT count(*) FILTER (WHERE tn AND ts) FROM tick) AS tickers_in_both,
       (SELECT count(*) FILTER (WHERE tn AND NOT ts) FROM tick) AS tickers_news_only,
       (SELECT count(*) FILTER (WHERE ts AND NOT tn) FROM tick) AS tickers_stocks_only
FROM k"""

KEY_OVERLAP_TICKERS_SQL = f"""WITH {KEYS_CTE}
SELECT ticker,
       CASE WHEN count(*) FILTER (WHERE news_rows > 0) > 0 AND count(*) FILTER (WHERE stock_rows > 0) > 0
            THEN 'both' WHEN count(*) FILTER (WHERE news_rows > 0) > 0 THEN 'news_only'
            ELSE 'stocks_only' END AS category,
       count(*) FILTER (WHERE news_rows > 0) AS news_keys,
       count(*) FILTER (WHERE stock_rows > 0) AS stock_keys,
       count(*) FILTER (WHERE news_rows > 0 AND stock_rows > 0) AS matched_keys
FROM keyed GROUP BY ticker"""

NEWS_COVERAGE_BY_TICKER_SQL = f"""WITH {KEYS_CTE}
SELECT ticker, CAST(sum(stock_rows) AS BIGINT) AS bars,
       count(*) FILTER (WHERE stock_rows > 0 AND news_rows > 0) AS bars_with_news,
       count(*) FILTER (WHERE stock_rows > 0 AND news_rows > 0) / sum(stock_rows) AS coverage,
       CAST(sum(news_rows) AS BIGINT) AS news_rows,
       CAST(coalesce(sum(news_rows) FILTER (WHERE stock_rows = 0), 0) AS BIGINT) AS news_rows_off_days
FROM keyed GROUP BY ticker HAVING sum(stock_rows) > 0"""

DATASET_SUMMARY_SQL = f"""WITH {FEATURES_CTE}
SELECT 'stocks' AS dataset, count(*) AS rows, 7 AS columns, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date FROM stocks
UNION ALL SELECT 'news', count(*), 7, count(DISTINCT ticker), min(date), max(date) FROM news
UNION ALL SELECT 'features', count(*), 46, count(DISTINCT ticker), min(date), max(date) FROM features"""

PREVIEW_STOCKS_SQL = f"""WITH {STOCKS_CTE},
r AS (SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS _return FROM stocks),
last AS (SELECT * FROM r ORDER BY ticker DESC, date DESC LIMIT 100)
SELECT strftime(date, '%Y-%m-%d') AS date, ticker, open, high, low, close, volume, _return
FROM last ORDER BY ticker, date"""

NEWS_PREVIEW_SQL = f"""WITH {NEWS_CTE}
SELECT strftime(date, '%Y-%m-%d') AS date, ticker, title, article, publisher, url, sentiment_score
FROM news ORDER BY ticker, date, title LIMIT 100"""

SEARCH_NEWS_ROWS_SQL = f"""WITH {NEWS_CTE}
SELECT * FROM news
WHERE coalesce(regexp_matches(lower(strftime(date, '%Y-%m-%d')), 'beats'), false)
   OR coalesce(regexp_matches(lower(ticker), 'beats'), false)
   OR coalesce(regexp_matches(lower(title), 'beats'), false)
   OR coalesce(regexp_matches(lower(article), 'beats'), false)
   OR coalesce(regexp_matches(lower(publisher), 'beats'), false)
   OR coalesce(regexp_matches(lower(url), 'beats'), false)"""

TICKER_UNIVERSE_SQL = f"""WITH {NEWS_CTE}
SELECT DISTINCT ticker, 'news' AS source FROM news WHERE ticker IS NOT NULL"""

UNIVERSE_COVERAGE_SQL = f"""WITH {BASE_CTE},
members AS (
  SELECT replace(nullif(upper(regexp_replace(Symbol, '^\\s+|\\s+$', '', 'g')), ''), '.', '-') AS ticker,
         Security AS security, Sector AS sector FROM index_members),
bars AS (SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
         FROM stocks GROUP BY ticker),
arts AS (SELECT ticker, count(*) AS news_rows FROM news GROUP BY ticker)
SELECT m.ticker, m.security, m.sector, coalesce(b.bars, 0) AS bars, b.first_date, b.last_date,
       coalesce(a.news_rows, 0) AS news_rows
FROM members m LEFT JOIN bars b USING (ticker) LEFT JOIN arts a USING (ticker)"""

SELECT_TICKERS_SQL = f"""WITH {FEATURES_CTE},
wanted AS (SELECT DISTINCT upper(trim(t)) AS ticker FROM unnest(['aapl', ' QZX ', 'qzx', 'NOPE']) u(t)),
latest AS (SELECT ticker, max(date) AS latest_date FROM features GROUP BY ticker)
SELECT w.ticker, l.latest_date IS NOT NULL AS found, l.latest_date
FROM wanted w LEFT JOIN latest l USING (ticker)"""

STALE_TICKERS_SQL = f"""WITH {FEATURES_CTE},
per AS (SELECT ticker, max(date) AS latest_date, count(*) AS rows FROM features GROUP BY ticker)
SELECT ticker, latest_date, CAST(date_diff('day', latest_date, (SELECT max(date) FROM features)) AS INTEGER)
       AS days_behind, rows
FROM per WHERE latest_date < (SELECT max(date) FROM features)"""

FEATURE_LABEL_CORRELATION_SQL = f"""WITH {FEATURES_CTE}
{" UNION ALL ".join(f"SELECT '{f}' AS feature, '{h}' AS horizon, count({f}) AS rows, corr({f}, CAST({h} AS DOUBLE)) AS correlation FROM features" for f in FEATURE_COLUMNS for h in LABEL_COLUMNS)}"""
