"""Window helpers against pandas on generated series, and properties of
the feature plan: independent of partitioning, no look-ahead, no
leakage between tickers."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.windows import with_emas, with_rolling_extreme
from tidemark.plans.features import feature_rows
from tidemark.schemas import FEATURE_COLUMNS


def series(spark, values, ticker="AAA"):
    start = dt.date(1990, 1, 1)
    pdf = pd.DataFrame({"date": [start + dt.timedelta(days=i) for i in range(len(values))],
                        "ticker": ticker, "x": values})
    return spark.createDataFrame(pdf, "date date, ticker string, x double")


def test_ema_matches_pandas_on_long_series(spark):
    rng = np.random.default_rng(7)
    values = list(100 + np.cumsum(rng.normal(0, 1, 10_000)))
    out = with_emas(series(spark, values), [("x", 9, "e9"), ("x", 12, "e12"), ("x", 26, "e26")])
    got = out.orderBy("date").toPandas()
    s = pd.Series(values)
    for span, col in ((9, "e9"), (12, "e12"), (26, "e26")):
        want = s.ewm(span=span, adjust=True).mean()
        assert np.all(np.isfinite(got[col]))
        assert np.max(np.abs(got[col].to_numpy() - want.to_numpy()) / np.abs(want.to_numpy())) < 1e-10


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=1, max_value=1000), min_size=1, max_size=60),
       st.integers(min_value=2, max_value=9))
def test_rolling_extreme_matches_pandas(spark, values, n):
    out = with_rolling_extreme(series(spark, values), "x", n, "hi", "max")
    out = with_rolling_extreme(out, "x", n, "lo", "min").orderBy("date").toPandas()
    s = pd.Series(values)
    for col, want in (("hi", s.rolling(n).max()), ("lo", s.rolling(n).min())):
        got = out[col].astype(float)
        assert ((got.isna() & want.isna()) | (np.abs(got - want) < 1e-12)).all()


def bars(spark, n=400, tickers=("AAA", "BBB"), seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2010, 1, 1)
    for t in tickers:
        close = 50 + np.cumsum(rng.normal(0, 1, n))
        close = np.abs(close) + 1
        for i in range(n):
            rows.append((start + dt.timedelta(days=i), t, float(close[i] * 0.99), float(close[i] * 1.02),
                         float(close[i] * 0.97), float(close[i]), float(rng.integers(1000, 5000))))
    return spark.createDataFrame(rows, "date date, ticker string, open double, high double, "
                                       "low double, close double, volume double")


def _collect(df):
    return {(r["date"], r["ticker"]): tuple(r[c] for c in FEATURE_COLUMNS) for r in df.collect()}


def test_features_do_not_depend_on_partitioning(spark):
    b = bars(spark)
    one = _collect(feature_rows(b.coalesce(1), None))
    many = _collect(feature_rows(b.repartition(7, "date"), None))
    assert one.keys() == many.keys()
    for k in one:
        for a, b in zip(one[k], many[k]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_future_rows_do_not_change_past_features(spark):
    b = bars(spark)
    cut = dt.date(2010, 1, 1) + dt.timedelta(days=300)
    changed = b.withColumn("close", F.when(F.col("date") > cut, F.col("close") * 3).otherwise(F.col("close")))
    past = F.col("date") <= cut
    a = _collect(feature_rows(b, None).where(past))
    c = _collect(feature_rows(changed, None).where(past))
    assert a == c


def test_tickers_do_not_leak(spark):
    both = _collect(feature_rows(bars(spark), None).where(F.col("ticker") == "AAA"))
    alone = _collect(feature_rows(bars(spark).where(F.col("ticker") == "AAA"), None))
    assert both == alone


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 2),
                          st.sampled_from([None, -1.0, 0.0, 5.0, 7.5])),
                min_size=1, max_size=40))
def test_price_priority_matches_brute_force(spark, rows):
    """Random bars from the archive and broker feeds on a few keys: the
    build keeps, per key, the bar of the later feed with the larger id,
    and only when its close is positive."""
    from tidemark.operators.cleaning import build_stocks_frame
    archive, broker, expected = [], [], {}
    for n, (feed, day, tick, close) in enumerate(rows):
        date = dt.date(2022, 1, 3) + dt.timedelta(days=day)
        ticker = f"T{tick}"
        if feed == 0:
            archive.append((n, f"daily/{ticker.lower()}.csv", date.isoformat(), ticker, "1", "1", "1",
                            "" if close is None else repr(close), "1"))
        else:
            broker.append((n, ticker, dt.datetime(date.year, date.month, date.day, 5), 1.0, 1.0, 1.0,
                           close, 1.0, 1, 1.0))
        best = expected.get((date, ticker))
        rank = (1 if feed == 0 else 3, n)
        if best is None or rank > best[0]:
            expected[(date, ticker)] = (rank, close)
    want = sorted((k, v[1]) for k, v in expected.items() if v[1] is not None and v[1] > 0)
    pf = spark.createDataFrame(archive, "row_id long, member string, date string, symbol string, "
                                        "open string, high string, low string, close string, "
                                        "volume string")
    bb = spark.createDataFrame(broker, "bar_id long, symbol string, timestamp timestamp, open double, "
                                       "high double, low double, close double, volume double, "
                                       "trade_count long, vwap double")
    got = sorted(((r["date"], r["ticker"]), r["close"])
                 for r in build_stocks_frame(pf.repartition(3), None, bb.repartition(2)).collect())
    assert got == want
