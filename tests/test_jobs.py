"""Readers of raw files, source selection, exports, the ticker universe
and the refresh report."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feed_checks import data_dir
from tidemark.operators import reports, scores
from tidemark.plans import datasets
from tidemark.sources.news import read_news_export_files


def test_news_export_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up export rows for the test, one article spanning two lines.
    with open(os.path.join(folder, "news.csv"), "w") as f:
        f.write("Date,Article_title,Stock_symbol,Url,Publisher,Author,Article,Lsa_summary,"
                "Luhn_summary,Textrank_summary,Lexrank_summary,sentiment_score\n")
        f.write('2020-06-05 06:30:54 UTC,Up we go,aapl,u,P,A,"line one\nline two",,,,,0.5\n')
        f.write("junk,No date,aapl,u,P,A,x,,,,,\n")
    rows = datasets.news_src.read_news_csv(read_news_export_files(spark, folder)).collect()
    assert len(rows) == 1 and rows[0]["ticker"] == "AAPL" and "line two" in rows[0]["article"]


def test_news_source_modes(spark):
    d = data_dir("sf0.01")
    both = datasets.news_frame(spark, d, "both").count()
    history = datasets.news_frame(spark, d, "history_only")
    api = datasets.news_frame(spark, d, "api_only")
    assert history.where(F.col("sentiment_score").isNotNull()).count() > 0
    assert api.where(F.col("sentiment_score").isNotNull()).count() == 0
    assert history.count() + api.count() >= both >= history.count()


def test_export_file_is_named_by_time(spark):
    signals = spark.createDataFrame(
        [(dt.date(2024, 12, 31), "AAA", "target_1d", "UP", 0.71, 0.6, True)],
        "date date, ticker string, horizon string, signal string, confidence double, "
        "threshold double, starred boolean")
    now = dt.datetime(2025, 1, 2, 6, 5)
    rows = scores.export_rows(signals, now)
    folder = tempfile.mkdtemp(prefix="export-")
    for fmt in ("csv", "json"):
        location = scores.write_export(rows, os.path.join(folder, fmt), now, fmt)
        assert location.endswith("signals_20250102_0605")
    back = spark.read.option("header", True).csv(os.path.join(folder, "csv", "signals_20250102_0605"))
    row = back.first()
    assert (row["signal_Next_day"], row["signal_1_week"], row["date"]) == ("UP", None, "2024-12-31")


def test_ticker_universe_order_of_sources(spark):
    d = data_dir("sf0.01")
    news = datasets.news_frame(spark, d)
    index = datasets.read_table(spark, d, "index_members")
    explicit = reports.ticker_universe(spark, [" aapl", "AAPL", "msft "], news, index)
    assert sorted(r["ticker"] for r in explicit.collect()) == ["AAPL", "MSFT"]
    from_news = reports.ticker_universe(spark, None, news, index)
    assert {r["source"] for r in from_news.collect()} == {"news"}
    from_index = reports.ticker_universe(spark, None, news.limit(0), index).collect()
    assert {r["source"] for r in from_index} == {"index"}
    assert all("." not in r["ticker"] for r in from_index)


def test_refresh_reports_each_table(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    out = datasets.refresh_datasets(spark, data_dir("sf0.01"), os.path.join(root, "stocks"),
                                    os.path.join(root, "news"))
    report = {r["dataset"]: r for r in out.collect()}
    assert report["stocks"]["status"] == "success" and report["news"]["status"] == "success"
    assert report["stocks"]["rows"] == spark.read.parquet(os.path.join(root, "stocks")).count()
    missing = datasets.refresh_datasets(spark, os.path.join(root, "no-such-folder"))
    assert {r["status"] for r in missing.collect()} == {"error"}


def test_per_feed_report_adds_up_to_the_totals(spark):
    d = data_dir("odd")
    rows = datasets.price_source_report(spark, d).collect()
    total = datasets.price_cleaning_report(spark, d).first()
    assert {r["source"] for r in rows} == {"archive", "vendor", "broker"}
    for per, whole in (("rows_read", "rows_in"), ("duplicates", "duplicates"),
                       ("invalid", "invalid"), ("rows_out", "rows_out")):
        assert sum(r[per] for r in rows) == total[whole]
    assert {r["source"]: r["rows_out"] for r in rows} == {
        "archive": total["from_archive"], "vendor": total["from_vendor"], "broker": total["from_broker"]}


def test_approximate_reports_stay_within_their_bounds(spark):
    from tidemark.plans import reports as report_jobs
    from tidemark.plans import scoring
    for scale in ("sf0.01", "odd"):
        d = data_dir(scale)
        exact = report_jobs.alignment_report(spark, d).first()
        approx = report_jobs.approx_alignment_report(spark, d).first()
        assert (approx["news_rows"], approx["stock_rows"]) == (exact["news_rows"], exact["stock_rows"])
        for c in ("news_unique_keys", "stock_unique_keys", "matched_keys", "tickers_in_both",
                  "tickers_news_only", "tickers_stocks_only"):
            e, a = exact[c], approx[c]
            assert abs(a - e) <= (2 if e < 40 else 0.05 * e), (c, e, a)
        auc = {r["horizon"]: r for r in scoring.roc_auc_by_horizon(spark, d).collect()}
        for r in scoring.approx_roc_auc_by_horizon(spark, d).collect():
            e = auc[r["horizon"]]
            assert (r["rows"], r["positives"]) == (e["rows"], e["positives"])
            assert (r["auc"] is None) == (e["auc"] is None)
            assert r["auc"] is None or abs(r["auc"] - e["auc"]) <= 0.01


def test_stocks_build_logs_what_each_feed_gave(spark, caplog):
    folder = data_dir("sf0.01")
    with caplog.at_level("INFO", "tidemark"):
        datasets.build_stocks(spark, folder)
    expected = {(row.source, row.rows_read, row.duplicates, row.invalid, row.rows_out)
                for row in datasets.price_source_report(spark, folder).collect()}
    assert {record.args for record in caplog.records if record.msg.startswith("stocks build")} == expected
