"""Jobs that derive the feature table and its per-group views.

The feature plan reads the canonical stocks and news, aggregates news to
one row per (date, ticker) before joining, and evaluates every indicator
over one window order, so the bars shuffle once by ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events, indicators, sentiment
from tidemark.plans.datasets import NEWS_CTE, STOCKS_CTE, news_frame, stocks_frame
from tidemark.plans.io import write_and_reload
from tidemark.schemas import (FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS,
                              LABEL_COLUMNS)


def feature_rows(stocks: DataFrame, news: DataFrame | None, ordered: bool = False) -> DataFrame:
    """Every stocks row with the helpers, the 27 features and the 5 labels,
    before incomplete rows are dropped.

    After the sentiment join the bars are shuffled once by ticker, and every
    window below reuses that partitioning. For a table that is written in order
    the partitions are ticker ranges, cut from a sample, so that writing needs
    only a sort within each; otherwise a hash saves the sampling pass.
    """
    df = sentiment.attach_daily_sentiment(stocks, news)
    parts = int(stocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartitionByRange(parts, "ticker") if ordered else df.repartition(parts, "ticker")
    return indicators.add_price_features_fused(df, with_labels=True).select(*FEATURE_TABLE_COLUMNS)


def complete_features(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any feature or label: at least the first
    251 rows of each ticker."""
    return rows.dropna(subset=FEATURE_COLUMNS + LABEL_COLUMNS)


def features_from_tables(stocks: DataFrame, news: DataFrame | None, ordered: bool = False) -> DataFrame:
    return complete_features(feature_rows(stocks, news, ordered))


def features_frame(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Lazy feature table built from the raw feeds."""
    return features_from_tables(stocks_frame(spark, data_dir), news_frame(spark, data_dir), ordered)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written under the checkpoint folder and read back.
    Jobs that scan the features more than once start from these files, so
    the feature plan runs once and the lineage stops at the files."""
    return write_and_reload(spark, features_frame(spark, data_dir), "features",
                            global_order=False)


def build_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the feature table sorted by ticker and date."""
    return write_and_reload(spark, features_frame(spark, data_dir, ordered=True), "features", output)


def _stock_view(spark: SparkSession, data_dir: str, add, columns: list[str]) -> DataFrame:
    return add(stocks_frame(spark, data_dir)).select("date", "ticker", *columns)


def returns_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_view(spark, data_dir,
                       lambda s: indicators.add_candle_shape(indicators.add_returns(s)),
                       [f"return_{n}d" for n in indicators.RETURN_LAGS]
                       + ["high_low_range", "close_open_diff"])


def moving_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_view(spark, data_dir, indicators.add_moving_averages,
                       ["sma_5", "sma_20", "sma_50", "sma_ratio_5_20", "sma_ratio_5_50",
                        "sma_ratio_20_50", "52w_high", "52w_low", "price_vs_52w_high",
                        "price_vs_52w_low", "volume_sma_5", "volume_sma_21",
                        "volume_ratio_5d", "volume_ratio_21d"])


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_view(spark, data_dir,
                       lambda s: indicators.add_volatility(indicators.add_returns(s)),
                       ["volatility_5d", "volatility_21d", "volatility_ratio",
                        "bb_position", "bb_width"])


def rsi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_view(spark, data_dir, indicators.add_rsi, ["rsi_14", "rsi_28"])


def macd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_view(spark, data_dir, indicators.add_macd, ["macd", "macd_signal"])


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_view(spark, data_dir, indicators.add_direction_labels, LABEL_COLUMNS)


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sentiment.add_sentiment_features(stocks_frame(spark, data_dir),
                                             news_frame(spark, data_dir))
            .select("date", "ticker", *sentiment.SENTIMENT_COLUMNS, "sentiment_momentum"))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.daily_sentiment(news_frame(spark, data_dir))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess returns from a week before to a month after news."""
    stocks = write_and_reload(spark, returns_features(spark, data_dir), "returns", global_order=False)
    return events.event_study(stocks, daily_sentiment(spark, data_dir))


def label_balance_of(features: DataFrame) -> DataFrame:
    """Share of UP labels per horizon."""
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(h).alias("label")) for h in LABEL_COLUMNS
    ])).alias("x")).select("x.*")
    return long.groupBy("horizon").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg("label").alias("up_share"))


def news_word_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in the news and how stocks moved against the market afterwards."""
    return events.word_returns(returns_features(spark, data_dir), news_frame(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_balance_of(features_frame(spark, data_dir))


def latest_features_of(features: DataFrame) -> DataFrame:
    """Per ticker, each feature's value on the latest date where it is
    non-null; ``date`` is the ticker's latest date. One partial aggregate,
    no sort of the history."""
    return features.groupBy("ticker").agg(
        F.max("date").alias("date"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c)
          for c in FEATURE_COLUMNS])


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_features_of(features_frame(spark, data_dir))


# DuckDB statements stating what the feature jobs return.

def _roll(agg: str, x: str, n: int) -> str:
    frame = f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) {frame} = {n} THEN {agg}({x}) {frame} END"


def _div(a: str, b: str) -> str:
    return f"({a}) / nullif({b}, 0)"


def _ema_sql(x: str, span: int) -> str:
    beta = 1.0 - 2.0 / (span + 1.0)
    frame = "OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1023 PRECEDING AND CURRENT ROW)"
    n = "row_number() OVER (PARTITION BY ticker ORDER BY date)"
    return (f"list_reduce(list({x}) {frame}, lambda acc, v: acc * {beta!r} + v) "
            f"* {1 - beta!r} / (1 - pow({beta!r}, {n}))")


_W = "OVER (PARTITION BY ticker ORDER BY date)"

FEATURE_ROWS_CTE = STOCKS_CTE + "," + NEWS_CTE + f""",
daily AS (
  SELECT date, ticker, avg(sentiment_score) AS sentiment_mean,
         coalesce(stddev_samp(sentiment_score), 0) AS sentiment_std,
         count(sentiment_score) AS news_count
  FROM news GROUP BY date, ticker),
f1 AS (
  SELECT s.*,
         coalesce(d.sentiment_mean, 0) AS sentiment_mean,
         coalesce(d.sentiment_std, 0) AS sentiment_std,
         coalesce(CAST(d.news_count AS DOUBLE), 0) AS news_count,
         {" ,".join(f"{_div('close', f'lag(close, {n}) {_W}')} - 1 AS return_{n}d" for n in (1, 3, 5, 10, 21))},
         {_div('high - low', 'close')} AS high_low_range,
         {_div('close - open', 'open')} AS close_open_diff,
         {_roll('avg', 'close', 5)} AS sma_5, {_roll('avg', 'close', 20)} AS sma_20,
         {_roll('avg', 'close', 50)} AS sma_50,
         {_roll('max', 'close', 252)} AS "52w_high", {_roll('min', 'close', 252)} AS "52w_low",
         {_roll('avg', 'volume', 5)} AS volume_sma_5, {_roll('avg', 'volume', 21)} AS volume_sma_21,
         {_roll('stddev_samp', 'close', 20)} AS bb_sd,
         close - lag(close, 1) {_W} AS delta,
         {_ema_sql('close', 12)} - {_ema_sql('close', 26)} AS macd
  FROM stocks s LEFT JOIN daily d USING (date, ticker)),
f2 AS (
  SELECT *,
         CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
         CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss,
         {_roll('stddev_samp', 'return_1d', 5)} AS volatility_5d,
         {_roll('stddev_samp', 'return_1d', 21)} AS volatility_21d,
         {_ema_sql('macd', 9)} AS macd_signal,
         coalesce(sentiment_mean - {_roll('avg', 'sentiment_mean', 5)}, 0) AS sentiment_momentum
  FROM f1),
f3 AS (
  SELECT *,
         {_div('sma_5', 'sma_20')} AS sma_ratio_5_20, {_div('sma_5', 'sma_50')} AS sma_ratio_5_50,
         {_div('sma_20', 'sma_50')} AS sma_ratio_20_50,
         {_div('close', '"52w_high"')} AS price_vs_52w_high,
         {_div('close', '"52w_low"')} AS price_vs_52w_low,
         {_div('volume', 'volume_sma_5')} AS volume_ratio_5d,
         {_div('volume', 'volume_sma_21')} AS volume_ratio_21d,
         {_div('volatility_5d', 'volatility_21d')} AS volatility_ratio,
         {_div('close - (sma_20 - 2 * bb_sd)', '4 * bb_sd + 0.000000001')} AS bb_position,
         {_div('4 * bb_sd', 'sma_20')} AS bb_width,
         {_roll('avg', 'gain', 14)} AS g14, {_roll('avg', 'loss', 14)} AS l14,
         {_roll('avg', 'gain', 28)} AS g28, {_roll('avg', 'loss', 28)} AS l28,
         {", ".join(f"CAST(coalesce(lead(close, {n}) {_W} > close, false) AS INTEGER) AS target_{n}d" for n in (1, 5, 21, 63, 252))}
  FROM f2),
feature_rows AS (
  SELECT *,
         CASE WHEN l14 <> 0 THEN 100 - 100 / (1 + g14 / l14) END AS rsi_14,
         CASE WHEN l28 <> 0 THEN 100 - 100 / (1 + g28 / l28) END AS rsi_28
  FROM f3)"""

_FEATURES = ", ".join(f'"{c}"' if c[0].isdigit() else c for c in FEATURE_TABLE_COLUMNS)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS + LABEL_COLUMNS)

FEATURES_CTE = FEATURE_ROWS_CTE + f""",
features AS (SELECT {_FEATURES} FROM feature_rows WHERE {_NOT_NULL})"""

BUILD_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM features"

RETURNS_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, return_1d, return_3d, return_5d, return_10d, return_21d,
       high_low_range, close_open_diff FROM feature_rows"""

MOVING_AVERAGE_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, sma_5, sma_20, sma_50, sma_ratio_5_20, sma_ratio_5_50, sma_ratio_20_50,
       "52w_high", "52w_low", price_vs_52w_high, price_vs_52w_low, volume_sma_5, volume_sma_21,
       volume_ratio_5d, volume_ratio_21d FROM feature_rows"""

VOLATILITY_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, volatility_5d, volatility_21d, volatility_ratio, bb_position, bb_width
FROM feature_rows"""

RSI_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, rsi_14, rsi_28 FROM feature_rows"""

MACD_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, macd, macd_signal FROM feature_rows"""

DIRECTION_LABELS_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, target_1d, target_5d, target_21d, target_63d, target_252d FROM feature_rows"""

SENTIMENT_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT date, ticker, sentiment_mean, sentiment_std, news_count, sentiment_momentum
FROM feature_rows"""

DAILY_SENTIMENT_SQL = f"""WITH {NEWS_CTE}
SELECT date, ticker, avg(sentiment_score) AS sentiment_mean,
       coalesce(stddev_samp(sentiment_score), 0) AS sentiment_std,
       count(sentiment_score) AS news_count
FROM news GROUP BY date, ticker"""

LABEL_BALANCE_SQL = f"""WITH {FEATURES_CTE}
{" UNION ALL ".join(f"SELECT '{h}' AS horizon, count(*) AS rows, avg({h}) AS up_share FROM features" for h in LABEL_COLUMNS)}"""

LATEST_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT ticker, max(date) AS date,
       {", ".join(f'arg_max({c}, CASE WHEN {c} IS NOT NULL THEN date END) AS {c}' for c in FEATURE_COLUMNS)}
FROM features GROUP BY ticker"""

NEWS_WORD_RETURNS_SQL = f"""WITH {FEATURE_ROWS_CTE},
excess AS (
  SELECT date, ticker, return_1d - avg(return_1d) OVER (PARTITION BY date) AS excess FROM feature_rows),
moves AS (
  SELECT date, ticker, lead(excess) OVER w AS move FROM excess
  WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY lead(date) OVER w IS NOT NULL),
words AS (
  SELECT DISTINCT date, ticker, lower(unnest(
    regexp_extract_all(concat_ws(' ', title, article), '\\p{{L}}+'))) AS word FROM news),
overall AS (SELECT avg(move) AS mean FROM moves SEMI JOIN news USING (date, ticker))
SELECT word, count(*) AS events, avg(move) AS mean_move,
       (avg(move) - any_value(mean)) / nullif(stddev_samp(move) / sqrt(count(*)), 0) AS t_score
FROM words JOIN moves USING (date, ticker), overall GROUP BY word"""

NEWS_EVENT_STUDY_SQL = f"""WITH {FEATURE_ROWS_CTE},
excess AS (
  SELECT date, ticker, return_1d - avg(return_1d) OVER (PARTITION BY date) AS excess,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM feature_rows),
events AS (
  SELECT e.ticker, e.place, CASE WHEN round(d.sentiment_mean, 6) > 0 THEN 'positive'
                                 WHEN round(d.sentiment_mean, 6) < 0 THEN 'negative' ELSE 'neutral' END AS mood
  FROM excess e JOIN daily d USING (date, ticker) WHERE d.sentiment_mean IS NOT NULL),
means AS (
  SELECT v.mood, CAST(x.place - v.place AS INTEGER) AS "offset", count(x.excess) AS events, avg(x.excess) AS mean_excess
  FROM events v JOIN excess x ON x.ticker = v.ticker AND x.place - v.place BETWEEN -5 AND 21
  GROUP BY ALL HAVING count(x.excess) > 0)
SELECT *, sum(mean_excess) OVER (PARTITION BY mood ORDER BY "offset") AS cumulative_excess FROM means"""
