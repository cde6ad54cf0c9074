"""Joining news to bars and measuring how well their keys line up.

All joins are equi-joins on (date, ticker) with SQL null semantics: a
null key never matches. The alignment reports tag the rows of both tables
and aggregate them by key, so one shuffle of partially aggregated keys
replaces a join of the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["date", "ticker"]


def merge_news_stocks(news: DataFrame, stocks: DataFrame, how: str = "inner",
                      suffix: str = "_stock") -> DataFrame:
    """News rows joined to the bar of their (date, ticker), ordered by
    ticker, then date. Stock columns that clash with news columns get
    ``suffix``. ``how`` is inner, left, right or outer; the keys of an
    outer row come from whichever side exists."""
    if how not in ("inner", "left", "right", "outer", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    clashes = [c for c in stocks.columns if c in news.columns and c not in KEYS]
    stocks = stocks.withColumnsRenamed({c: c + suffix for c in clashes})
    joined = news.join(stocks, KEYS, how)
    return joined.orderBy("ticker", "date")


def _tagged_keys(news: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per (date, ticker): its news rows and stock rows. Tickers are
    upper-cased, not stripped."""
    tagged = (news.select("date", F.upper("ticker").alias("ticker"),
                          F.lit(1).alias("n"), F.lit(0).alias("s"))
              .unionByName(stocks.select("date", F.upper("ticker").alias("ticker"),
                                         F.lit(0).alias("n"), F.lit(1).alias("s"))))
    return tagged.groupBy(*KEYS).agg(F.sum("n").alias("news_rows"),
                                     F.sum("s").alias("stock_rows"))


def alignment_report(news: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row: row and distinct key counts of both tables, keys in both,
    the match rate (``12.3%``, ``N/A`` without news keys) and the ticker
    overlap."""
    keys = _tagged_keys(news, stocks)
    in_n, in_s = F.col("news_rows") > 0, F.col("stock_rows") > 0
    matched = in_n & in_s & F.col("date").isNotNull() & F.col("ticker").isNotNull()
    tickers = keys.groupBy("ticker").agg(
        F.sum("news_rows").alias("news_rows"), F.sum("stock_rows").alias("stock_rows"),
        F.count_if(in_n).alias("news_keys"), F.count_if(in_s).alias("stock_keys"), F.count_if(matched).alias("matched"))
    report = tickers.agg(
        F.sum("news_rows").cast("bigint").alias("news_rows"),
        F.sum("stock_rows").cast("bigint").alias("stock_rows"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for c, name in (
            ("news_keys", "news_unique_keys"), ("stock_keys", "stock_unique_keys"), ("matched", "matched_keys"))),
        F.count_if(in_n & in_s).alias("tickers_in_both"), F.count_if(in_n & ~in_s).alias("tickers_news_only"),
        F.count_if(~in_n & in_s).alias("tickers_stocks_only"))
    rate = F.when(F.col("news_unique_keys") > 0, F.format_string(
        "%.1f%%", F.col("matched_keys") / F.col("news_unique_keys") * 100)).otherwise("N/A")
    return report.select(
        F.coalesce("news_rows", F.lit(0).cast("bigint")).alias("news_rows"),
        F.coalesce("stock_rows", F.lit(0).cast("bigint")).alias("stock_rows"),
        "news_unique_keys", "stock_unique_keys", "matched_keys", rate.alias("match_rate"),
        "tickers_in_both", "tickers_news_only", "tickers_stocks_only")


SKETCH_LG_K = 21


def approx_alignment_report(news: DataFrame, stocks: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The alignment counts from HyperLogLog sketches: one pass over each
    table, no shuffle of keys. Keys in both tables come from the union
    sketch by inclusion-exclusion. Row counts are exact."""
    key = F.concat_ws("|", F.col("date").cast("string"), F.upper("ticker"))
    tagged = (news.select(key.alias("k"), F.upper("ticker").alias("t"), F.lit(True).alias("is_news"))
              .unionByName(stocks.select(key.alias("k"), F.upper("ticker").alias("t"),
                                         F.lit(False).alias("is_news"))))
    isn = F.col("is_news")
    sk = tagged.agg(
        F.count_if(isn).alias("news_rows"), F.count_if(~isn).alias("stock_rows"),
        F.hll_sketch_agg(F.when(isn, F.col("k")), lg_k).alias("nk"),
        F.hll_sketch_agg(F.when(~isn, F.col("k")), lg_k).alias("sk"),
        F.hll_sketch_agg("k", lg_k).alias("uk"),
        F.hll_sketch_agg(F.when(isn, F.col("t")), lg_k).alias("nt"),
        F.hll_sketch_agg(F.when(~isn, F.col("t")), lg_k).alias("st"),
        F.hll_sketch_agg("t", lg_k).alias("ut"))
    est = sk.select("news_rows", "stock_rows", *[
        F.hll_sketch_estimate(c).alias(c) for c in ("nk", "sk", "uk", "nt", "st", "ut")])
    both_t = F.greatest(F.col("nt") + F.col("st") - F.col("ut"), F.lit(0))
    return est.select(
        "news_rows", "stock_rows",
        F.col("nk").alias("news_unique_keys"), F.col("sk").alias("stock_unique_keys"),
        F.greatest(F.col("nk") + F.col("sk") - F.col("uk"), F.lit(0)).alias("matched_keys"),
        both_t.alias("tickers_in_both"),
        F.greatest(F.col("nt") - both_t, F.lit(0)).alias("tickers_news_only"),
        F.greatest(F.col("st") - both_t, F.lit(0)).alias("tickers_stocks_only"))


def key_overlap_tickers(news: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per ticker in either table: both, news_only or stocks_only, with its
    distinct keys in each table and in both."""
    keys = _tagged_keys(news, stocks)
    in_n, in_s = F.col("news_rows") > 0, F.col("stock_rows") > 0
    per = keys.groupBy("ticker").agg(F.count_if(in_n).alias("news_keys"),
                                     F.count_if(in_s).alias("stock_keys"),
                                     F.count_if(in_n & in_s).alias("matched_keys"))
    category = (F.when((F.col("news_keys") > 0) & (F.col("stock_keys") > 0), "both")
                .when(F.col("news_keys") > 0, "news_only").otherwise("stocks_only"))
    return per.select("ticker", category.alias("category"), "news_keys", "stock_keys",
                      "matched_keys")


def news_coverage_by_ticker(news: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per ticker with bars: bars, bars with same-day news, their share,
    news rows and news rows dated on days without a bar."""
    keys = _tagged_keys(news, stocks)
    has_bar = F.col("stock_rows") > 0
    per = keys.groupBy("ticker").agg(
        F.sum("stock_rows").alias("bars"),
        F.count_if(has_bar & (F.col("news_rows") > 0)).alias("bars_with_news"),
        F.sum("news_rows").alias("news_rows"),
        F.sum(F.when(~has_bar, F.col("news_rows")).otherwise(0)).alias("news_rows_off_days"))
    return per.where(F.col("bars") > 0).select(
        "ticker", F.col("bars").cast("bigint"), "bars_with_news",
        (F.col("bars_with_news") / F.col("bars")).alias("coverage"),
        F.col("news_rows").cast("bigint"), F.col("news_rows_off_days").cast("bigint"))
