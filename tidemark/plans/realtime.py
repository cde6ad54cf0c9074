"""Jobs that report the latest quote and market snapshot per ticker,
in batch over the stored ticks and as restartable streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import execution, realtime
from tidemark.plans.datasets import BUILD_NEWS_SQL, BUILD_STOCKS_SQL, STOCKS_CTE, stocks_frame
from tidemark.sources.tables import read_table
from tidemark.streaming import ticks, upserts


def latest_quotes(spark: SparkSession, data_dir: str, tickers: list[str] | None = None) -> DataFrame:
    return realtime.latest_quotes(read_table(spark, data_dir, "quotes"), tickers)


def market_snapshots(spark: SparkSession, data_dir: str,
                     tickers: list[str] | None = None) -> DataFrame:
    return realtime.market_snapshots(read_table(spark, data_dir, "trades"),
                                     stocks_frame(spark, data_dir), tickers)


def trade_execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective and quoted spreads of each ticker's trades, day by day."""
    return execution.trade_costs(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "quotes"))


def latest_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.latest_quotes_stream(spark, data_dir)


def market_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.market_snapshots_stream(spark, data_dir)


def stocks_upsert_broker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserts.stocks_upsert_broker_bars(spark, data_dir)


def news_payload_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserts.news_payload_stream_ingest(spark, data_dir)


# DuckDB statements stating what the jobs above return.

_NAN = "CASE WHEN lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan') THEN {c} END"
_TICKER = "nullif(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '')"

LATEST_QUOTES_SQL = f"""
SELECT {_TICKER} AS ticker,
       {", ".join(f"arg_max_null({_NAN.format(c=c)}, (timestamp, quote_id)) AS {c}" for c in ("bid_price", "bid_size", "ask_price", "ask_size"))},
       max(timestamp) AS timestamp
FROM quotes GROUP BY 1"""

MARKET_SNAPSHOTS_SQL = f"""WITH {STOCKS_CTE},
t AS (
  SELECT {_TICKER} AS ticker, arg_max_null(price, (timestamp, trade_id)) AS latest_trade_price,
         arg_max_null(size, (timestamp, trade_id)) AS latest_trade_size, max(timestamp) AS latest_trade_time
  FROM trades GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM stocks),
b AS (
  SELECT ticker, max(date) FILTER (WHERE rn = 1) AS bar_date,
         max(open) FILTER (WHERE rn = 1) AS today_open, max(high) FILTER (WHERE rn = 1) AS today_high,
         max(low) FILTER (WHERE rn = 1) AS today_low, max(close) FILTER (WHERE rn = 1) AS today_close,
         max(volume) FILTER (WHERE rn = 1) AS today_volume, max(close) FILTER (WHERE rn = 2) AS prev_close
  FROM r WHERE rn <= 2 GROUP BY ticker)
SELECT ticker, latest_trade_price, latest_trade_size, latest_trade_time, bar_date, today_open,
       today_high, today_low, today_close, today_volume, prev_close
FROM t FULL OUTER JOIN b USING (ticker)"""

TRADE_EXECUTION_COSTS_SQL = """
WITH t AS (
  SELECT DISTINCT trade_id, ticker, timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date, price, size FROM trades
  WHERE price > 0 AND size > 0 AND NOT isnan(price) AND NOT isnan(size)),
q AS (
  SELECT ticker, CAST(timezone('UTC', timestamp) AS DATE) AS date, timestamp, (bid_price + ask_price) / 2 AS mid,
         ask_price - bid_price AS spread FROM quotes
  WHERE bid_price > 0 AND ask_price >= bid_price AND NOT isnan(bid_price) AND NOT isnan(ask_price)
  QUALIFY row_number() OVER (PARTITION BY ticker, timestamp ORDER BY quote_id DESC) = 1),
matched AS (
  SELECT t.*, q.mid, q.spread, CASE WHEN q.mid IS NOT NULL THEN price * size END AS worth
  FROM t ASOF LEFT JOIN q ON t.ticker = q.ticker AND t.date = q.date AND t.timestamp >= q.timestamp)
SELECT ticker, date, count(*) AS trades, count(mid) AS matched,
       sum(worth * 2 * abs(price - mid) / mid) / sum(worth) AS effective_spread,
       sum(worth * spread / mid) / sum(worth) AS quoted_spread
FROM matched GROUP BY ticker, date"""

LATEST_QUOTES_STREAM_SQL = LATEST_QUOTES_SQL
MARKET_SNAPSHOTS_STREAM_SQL = MARKET_SNAPSHOTS_SQL

# After the whole stream the upserted tables equal the batch builds.
STOCKS_UPSERT_BROKER_BARS_SQL = BUILD_STOCKS_SQL
NEWS_PAYLOAD_STREAM_INGEST_SQL = BUILD_NEWS_SQL
