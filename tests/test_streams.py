"""Streams stopped and restarted from their checkpoints end equal to the
batch results: nothing lost, nothing counted twice."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feed_checks import assert_same_rows, data_dir
from tidemark.plans import datasets, realtime
from tidemark.streaming import partitioned, ticks, upserts

STATIC = ["price_files", "vendor_batches", "news_articles", "model_registry", "index_members",
          "quotes", "trades", "broker_bars", "news_payloads", "predictions"]


def split_feed(source_dir, target_dir, name, order, parts):
    """Copy the other feeds, and write feed ``name`` as ``parts`` files in
    arrival order; returns their paths (not yet in the folder)."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    staged = []
    stage = tempfile.mkdtemp(prefix="stage-", dir=target_dir)
    for i in range(parts):
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    for other in STATIC:
        if other != name:
            os.symlink(os.path.join(source_dir, f"{other}.parquet"),
                       os.path.join(target_dir, f"{other}.parquet"))
    os.makedirs(os.path.join(target_dir, f"{name}.parquet"))
    return staged


def publish(staged, target_dir, name, upto):
    for path in staged[:upto]:
        link = os.path.join(target_dir, f"{name}.parquet", os.path.basename(path))
        if not os.path.exists(link):
            os.symlink(path, link)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tidemark-stream-")


def test_broker_upsert_survives_restart(spark, work):
    src = data_dir("sf0.01")
    feeds = os.path.join(work, "feeds")
    os.makedirs(feeds)
    staged = split_feed(src, feeds, "broker_bars", "bar_id", 3)
    root = os.path.join(work, "stocks")
    publish(staged, feeds, "broker_bars", 2)
    upserts.stocks_upsert_broker_bars(spark, feeds, root, max_files_per_trigger=1)
    publish(staged, feeds, "broker_bars", 3)
    out = upserts.stocks_upsert_broker_bars(spark, feeds, root, max_files_per_trigger=1)
    assert_same_rows(out, datasets.BUILD_STOCKS_SQL, src, tol=1e-12)


def test_upserts_leave_other_months_alone(spark, work):
    """Made-up bars: the second batch corrects one day in February."""
    schema = "date date, ticker string, close double"

    def rows(*days):
        return spark.createDataFrame([(dt.date(2024, *day), ticker, close) for day, ticker, close in days], schema)

    def merge(frame):
        return frame.groupBy("date", "ticker").agg(F.max("close").alias("close"))

    partitioned.upsert(spark, work, 0, rows(((1, 5), "A", 1.0), ((2, 5), "A", 1.0), ((2, 6), "B", 1.0)), merge)
    before = partitioned.month_folders(spark, work)
    files = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{work}/rows/**/*.parquet", recursive=True)}
    change = rows(((2, 5), "A", 2.0), ((3, 1), "A", 3.0))
    for _ in range(2):  # the second time as after a restart
        partitioned.upsert(spark, work, 1, change, merge)
        after = partitioned.month_folders(spark, work)
        assert after.keys() == {"2024-01", "2024-02", "2024-03"}
        assert after["2024-01"] == before["2024-01"] and after["2024-02"] != before["2024-02"]
        found = {(row.date.month, row.ticker, row.close) for row in partitioned.read_table(spark, work, change.schema).collect()}
        assert found == {(1, "A", 1.0), (2, "A", 2.0), (2, "B", 1.0), (3, "A", 3.0)}
    assert all(os.stat(path).st_mtime_ns == time for path, time in files.items())
    partitioned.upsert(spark, work, 2, change.limit(0), merge)
    assert partitioned.month_folders(spark, work) == after


def test_news_ingest_survives_restart(spark, work):
    src = data_dir("sf0.01")
    feeds = os.path.join(work, "feeds")
    os.makedirs(feeds)
    staged = split_feed(src, feeds, "news_payloads", "request_id", 3)
    root = os.path.join(work, "news")
    publish(staged, feeds, "news_payloads", 1)
    upserts.news_payload_stream_ingest(spark, feeds, root, max_files_per_trigger=1)
    publish(staged, feeds, "news_payloads", 3)
    out = upserts.news_payload_stream_ingest(spark, feeds, root, max_files_per_trigger=1)
    assert_same_rows(out, datasets.BUILD_NEWS_SQL, src)


def test_quote_stream_survives_restart_and_late_quotes(spark, work):
    src = data_dir("sf0.01")
    feeds = os.path.join(work, "feeds")
    os.makedirs(feeds)
    staged = split_feed(src, feeds, "quotes", "quote_id", 4)
    out_dir = os.path.join(work, "quotes")
    publish(staged, feeds, "quotes", 2)
    ticks.latest_quotes_stream(spark, feeds, out_dir, max_files_per_trigger=1)
    publish(staged, feeds, "quotes", 4)
    out = ticks.latest_quotes_stream(spark, feeds, out_dir, max_files_per_trigger=1)
    assert_same_rows(out, realtime.LATEST_QUOTES_SQL, src)


def test_snapshot_stream_equals_batch(spark, work):
    src = data_dir("sf0.01")
    feeds = os.path.join(work, "feeds")
    os.makedirs(feeds)
    staged = split_feed(src, feeds, "trades", "trade_id", 2)
    publish(staged, feeds, "trades", 2)
    out = ticks.market_snapshots_stream(spark, feeds, os.path.join(work, "snap"),
                                        max_files_per_trigger=1)
    assert_same_rows(out, realtime.MARKET_SNAPSHOTS_SQL, src)


def test_snapshots_follow_new_bars_without_new_trades(spark, work):
    src = data_dir("sf0.01")
    feeds, output = os.path.join(work, "feeds"), os.path.join(work, "snap")
    os.makedirs(feeds)
    staged = split_feed(src, feeds, "broker_bars", "bar_id", 2)
    publish(staged, feeds, "broker_bars", 1)
    ticks.market_snapshots_stream(spark, feeds, output)
    publish(staged, feeds, "broker_bars", 2)
    assert_same_rows(ticks.market_snapshots_stream(spark, feeds, output), realtime.MARKET_SNAPSHOTS_SQL, src)
