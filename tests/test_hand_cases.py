"""Hand-sized cases for the indicator, metric, signal and cleaning rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.functions.windows import rolling, series_window, with_ema
from tidemark.operators import cleaning, indicators, metrics, reports, scores, sentiment

CLOSES = [10.0, 11.0, 12.0, 11.0, 13.0]


def bars(spark, closes, ticker="AAA", start=dt.date(2020, 1, 1)):
    rows = [(start + dt.timedelta(days=i), ticker, c, c, c, c, 100.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "date date, ticker string, open double, high double, "
                                       "low double, close double, volume double")


def column(df, name):
    return [r[name] for r in df.orderBy("date").select(name).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        assert (v is None and e is None) or (v is not None and e is not None and abs(v - e) < tol), \
            (values, expected)


def test_one_row_return(spark):
    approx(column(indicators.add_returns(bars(spark, CLOSES)), "return_1d"),
           [None, 0.1, 0.090909, -0.083333, 0.181818])


def test_rolling_mean_and_std(spark):
    w = series_window()
    df = bars(spark, CLOSES).select("date", rolling(F.avg, "close", 3, w).alias("m"),
                                    rolling(F.stddev_samp, "close", 3, w).alias("s"))
    approx(column(df, "m"), [None, None, 11.0, 11.333333, 12.0])
    approx(column(df, "s"), [None, None, 1.0, 0.577350, 1.0])


def test_rolling_mean_needs_every_value(spark):
    rows = [(dt.date(2020, 1, i + 1), "AAA", v) for i, v in enumerate([1.0, None, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "date date, ticker string, x double")
    out = df.select("date", rolling(F.avg, "x", 2, series_window()).alias("m"))
    approx(column(out, "m"), [None, None, None, 2.5])


def test_rsi_period_three(spark):
    df = bars(spark, CLOSES)
    w = series_window()
    delta = F.col("close") - F.lag("close").over(w)
    df = df.withColumn("d", delta).withColumns({
        "g": F.when(F.col("d") > 0, F.col("d")).when(F.col("d").isNotNull(), 0.0),
        "l": F.when(F.col("d") < 0, -F.col("d")).when(F.col("d").isNotNull(), 0.0)})
    g, loss = rolling(F.avg, "g", 3, w, 2), rolling(F.avg, "l", 3, w, 2)
    out = df.withColumn("rsi", F.when(loss != 0, 100 - 100 / (1 + g / loss)))
    approx(column(out, "rsi"), [None, None, None, 66.666667, 75.0])


def test_rsi_of_rising_close_is_null(spark):
    out = indicators.add_rsi(bars(spark, [float(x) for x in range(1, 60)]))
    assert all(v is None for v in column(out, "rsi_14"))


def test_ema_span_three(spark):
    out = with_ema(bars(spark, CLOSES), "close", 3, "ema")
    approx(column(out, "ema"), [10.0, 10.666667, 11.428571, 11.2, 12.129032])


def test_labels_of_last_rows_are_zero(spark):
    out = indicators.add_direction_labels(bars(spark, [1.0, 2.0, 3.0]))
    assert column(out, "target_1d") == [1, 1, 0]


def test_auc_counts_ties_half(spark):
    rows = [("h", 0.1, 0), ("h", 0.4, 0), ("h", 0.4, 1), ("h", 0.8, 1)]
    df = spark.createDataFrame(rows, "horizon string, confidence double, label int")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    assert metrics.approx_roc_auc(df).first()["auc"] == pytest.approx(0.875)


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([("h", 0.3, 1), ("h", 0.6, 1)], "horizon string, confidence double, label int")
    assert metrics.roc_auc(df).first()["auc"] is None


def test_signal_rule(spark):
    reg = spark.createDataFrame([("target_1d", "v1", 0.75)],
                                "horizon string, version string, confidence_threshold double")
    rows = [(dt.date(2020, 1, 1), t, "target_1d", "v1", p)
            for t, p in (("A", 0.25), ("B", 0.5), ("C", 0.75))] + \
           [(dt.date(2020, 1, 1), "D", "target_1d", None, 0.9)]
    s = spark.createDataFrame(rows, "date date, ticker string, horizon string, model_version string, "
                                    "confidence double")
    held = {r["ticker"]: r["signal"] for r in scores.classify(s, reg, True).collect()}
    assert held == {"A": "DOWN", "B": "HOLD", "C": "UP", "D": "NO_MODEL"}
    loose = {r["ticker"]: r["signal"] for r in scores.classify(s, reg, False).collect()}
    assert loose == {"A": "DOWN", "B": "UP", "C": "UP", "D": "NO_MODEL"}


@pytest.mark.parametrize("n,expected", [(99, 0.52), (100, 0.70)])
def test_threshold_needs_hundred_rows(spark, n, expected):
    df = spark.createDataFrame([("h", 0.9, 1)] * n, "horizon string, confidence double, label int")
    assert metrics.confidence_threshold(df).first()["threshold"] == expected


def test_date_parsing(spark):
    df = spark.createDataFrame([("2020-06-05 06:30:54 UTC",), ("2020-06-05T23:30:00-04:00",),
                                ("junk",), ("2020-06-05",)], "s string")
    got = [r[0] for r in df.select(C.utc_day_of_text("s")).collect()]
    assert got == [dt.date(2020, 6, 5), dt.date(2020, 6, 6), None, dt.date(2020, 6, 5)]


def test_ticker_cleaning(spark):
    df = spark.createDataFrame([(" aapl\t",), ("NA",), (None,), ("  ",)], "s string")
    assert [r[0] for r in df.select(C.clean_ticker("s")).collect()] == ["AAPL", "NA", None, None]


def test_numbers_that_are_not_plain_decimals(spark):
    df = spark.createDataFrame([("1.5",), ("1,200,300",), ("NaN",), ("-",), ("",), ("-1.00",)], "s string")
    assert [r[0] for r in df.select(C.parse_decimal("s")).collect()] == [1.5, None, None, None, None, -1.0]


def test_bad_winner_removes_key(spark):
    pf = spark.createDataFrame([(1, "daily/aaa.csv", "2022-01-03", "AAA", "1", "1", "1", "10", "5")],
                               "row_id long, member string, date string, symbol string, open string, "
                               "high string, low string, close string, volume string")
    bb = spark.createDataFrame([(7, "AAA", dt.datetime(2022, 1, 3, 5, 0), 1.0, 1.0, 1.0, 0.0, 5.0, 1, 1.0)],
                               "bar_id long, symbol string, timestamp timestamp, open double, high double, "
                               "low double, close double, volume double, trade_count long, vwap double")
    assert cleaning.build_stocks_frame(pf, None, bb).count() == 0
    assert cleaning.build_stocks_frame(pf, None, None).count() == 1


def test_sentiment_of_one_score(spark):
    news = spark.createDataFrame([(dt.date(2020, 1, 1), "AAA", 0.5), (dt.date(2020, 1, 1), "AAA", None)],
                                 "date date, ticker string, sentiment_score double")
    row = sentiment.daily_sentiment(news).first()
    assert (row["sentiment_mean"], row["sentiment_std"], row["news_count"]) == (0.5, 0.0, 1)


def test_weekend_news_is_ignored(spark):
    stocks = spark.createDataFrame([(dt.date(2021, 1, 8), "AAA", 1.0, 1.0, 1.0, 1.0, 1.0),
                                    (dt.date(2021, 1, 11), "AAA", 1.0, 1.0, 1.0, 1.0, 1.0)],
                                   "date date, ticker string, open double, high double, low double, "
                                   "close double, volume double")
    news = spark.createDataFrame([(dt.date(2021, 1, 9), "AAA", 0.7)],
                                 "date date, ticker string, sentiment_score double")
    out = sentiment.add_sentiment_features(stocks, news).collect()
    assert all(r["sentiment_mean"] == 0.0 and r["news_count"] == 0.0 for r in out)


def test_empty_description_falls_through(spark):
    from tidemark.sources.news import flatten_news_payloads
    # Made-up API response for the test.
    body = ('{"status": "ok", "articles": [{"source": {"name": "Wire"}, "title": "T", '
            '"description": "", "content": "x", "url": "u", "publishedAt": "2024-12-26T17:07:11Z"}]}')
    df = spark.createDataFrame([(1, "aaa", dt.datetime(2024, 12, 27), body),
                                (2, "bbb", dt.datetime(2024, 12, 27), '{"status": "ok", "articles": [')],
                               "request_id long, ticker string, requested_at timestamp, body string")
    rows = flatten_news_payloads(df).collect()
    assert [(r["ticker"], r["article"], r["publisher"]) for r in rows] == [("AAA", "x", "Wire")]


def test_correlations_need_one_aggregate_per_label(spark, capsys):
    features = spark.createDataFrame([(1.0, 2.0, 0, 1), (2.0, 1.0, 1, 0), (3.0, None, 1, 1)],
                                     "a double, b double, up int, down int")
    found = reports.feature_label_correlation(features, ["a", "b"], ["up", "down"])
    found.explain()
    assert capsys.readouterr().out.count("partial_corr(") == 2
    rows = sorted(map(tuple, found.collect()))
    assert [row[:3] for row in rows] == [("a", "down", 3), ("a", "up", 3), ("b", "down", 2), ("b", "up", 2)]
    approx([row[3] for row in rows], [0.0, 0.866025, 1.0, -1.0])
