"""Continuously maintained latest quote and market snapshot per ticker.

Both streams keep one state row per ticker in Spark's state store: a
streaming aggregation whose value is the tick with the greatest
(timestamp, sequence), so late and repeated ticks never replace a newer
one. The checkpoint holds the source offsets and the state, so a restart
neither loses nor repeats ticks. Each trigger publishes the per-ticker
table (one row per ticker, a bounded size) as a new snapshot version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import realtime
from tidemark.operators.cleaning import build_stocks_frame
from tidemark.session import scratch_location
from tidemark.sources.tables import read_stream, read_table
from tidemark.streaming.snapshots import read_latest, write_version


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def latest_quotes_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the quote stream over all available files, then return the held
    newest quote per ticker."""
    output = output or scratch_location(spark, "latest-quotes")
    checkpoint = checkpoint or f"{output}/_checkpoint"
    quotes = realtime.normalize_quotes(read_stream(spark, data_dir, "quotes", max_files_per_trigger))
    latest = realtime.latest_quote_per_ticker(quotes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output, batch_id + 1, sort=["ticker"])

    _run(latest.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return read_latest(spark, output, latest.schema)


def market_snapshots_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the trade stream over all available files and join the held newest
    trades to the newest stored bars. Bars are read anew each time, so they are
    current also when no trade has come in."""
    output = output or scratch_location(spark, "market-snapshots")
    trades = read_stream(spark, data_dir, "trades", max_files_per_trigger)
    latest = realtime.latest_trade_per_ticker(trades)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output, batch_id + 1, sort=["ticker"])

    _run(latest.writeStream.outputMode("complete").foreachBatch(publish), checkpoint or f"{output}/_checkpoint")
    stocks = build_stocks_frame(read_table(spark, data_dir, "price_files"),
                                read_table(spark, data_dir, "vendor_batches"),
                                read_table(spark, data_dir, "broker_bars"))
    return realtime.combine_snapshot(read_latest(spark, output, latest.schema), realtime.latest_bar_per_ticker(stocks))
