"""Latest values per ticker from quote and trade ticks and daily bars.

Ticks arrive late and twice, so "latest" is decided by (timestamp,
sequence), never by arrival order. Each reduction is a per-ticker
aggregate with map-side partial aggregation, so a ticker carrying a large
share of all ticks costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import clean_ticker, nan_to_null

QUOTE_FIELDS = ["bid_price", "bid_size", "ask_price", "ask_size"]
SNAPSHOT_COLUMNS = ["ticker", "latest_trade_price", "latest_trade_size", "latest_trade_time",
                    "bar_date", "today_open", "today_high", "today_low", "today_close",
                    "today_volume", "prev_close"]


def _wanted(tickers: Iterable[str] | None) -> list[str] | None:
    return None if tickers is None else sorted({t.strip().upper() for t in tickers})


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.select("quote_id", clean_ticker("ticker").alias("ticker"),
                         *[nan_to_null(c).alias(c) for c in QUOTE_FIELDS], "timestamp")


def latest_quote_per_ticker(quotes: DataFrame) -> DataFrame:
    """Per ticker: the quote with the latest timestamp, ties to the larger
    quote_id. Works on a batch or a stream of normalised quotes."""
    best = F.max_by(F.struct(*QUOTE_FIELDS, "timestamp"), F.struct("timestamp", "quote_id"))
    return quotes.groupBy("ticker").agg(best.alias("q")).select("ticker", "q.*")


def latest_quotes(quotes: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Newest bid and ask per requested ticker (all by default); NaN prices
    and sizes are null; tickers without quotes are absent."""
    q = normalize_quotes(quotes)
    wanted = _wanted(tickers)
    if wanted is not None:
        q = q.where(F.col("ticker").isin(wanted))
    return latest_quote_per_ticker(q)


def latest_trade_per_ticker(trades: DataFrame) -> DataFrame:
    """Per ticker: price, size and time of the trade with the latest
    timestamp, ties to the larger trade_id."""
    t = trades.select("trade_id", clean_ticker("ticker").alias("ticker"), "price", "size",
                      "timestamp")
    best = F.max_by(F.struct(F.col("price").alias("latest_trade_price"),
                             F.col("size").alias("latest_trade_size"),
                             F.col("timestamp").alias("latest_trade_time")),
                    F.struct("timestamp", "trade_id"))
    return t.groupBy("ticker").agg(best.alias("t")).select("ticker", "t.*")


def latest_bar_per_ticker(stocks: DataFrame) -> DataFrame:
    """Per ticker: its latest bar and the close of the bar before it. The
    top-2 filter lets Spark keep two rows per ticker before the shuffle."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    top2 = stocks.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    return top2.groupBy("ticker").agg(
        F.max(F.when(F.col("__rn") == 1, F.col("date"))).alias("bar_date"),
        *[F.max(F.when(F.col("__rn") == 1, F.col(c))).alias(f"today_{c}")
          for c in ("open", "high", "low", "close", "volume")],
        F.max(F.when(F.col("__rn") == 2, F.col("close"))).alias("prev_close"))


def combine_snapshot(latest_trades: DataFrame, latest_bars: DataFrame) -> DataFrame:
    """Full outer join of the two per-ticker parts; a missing part is null."""
    return latest_trades.join(latest_bars, "ticker", "full").select(*SNAPSHOT_COLUMNS)


def market_snapshots(trades: DataFrame, stocks: DataFrame,
                     tickers: Iterable[str] | None = None) -> DataFrame:
    """Per ticker found in trades or bars: newest trade, newest bar and the
    previous bar's close."""
    wanted = _wanted(tickers)
    trades_part = latest_trade_per_ticker(trades)
    bars_part = latest_bar_per_ticker(stocks)
    if wanted is not None:
        trades_part = trades_part.where(F.col("ticker").isin(wanted))
        bars_part = bars_part.where(F.col("ticker").isin(wanted))
    return combine_snapshot(trades_part, bars_part)
