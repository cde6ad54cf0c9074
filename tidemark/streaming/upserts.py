"""Stream upserts of broker bars into stocks and of news API responses
into news.

The stored table keeps, per key, the current winner with its order
columns (source rank and sequence), including winners that fail
validation: a later bar must still lose to a stored winner with a larger
bar_id, and a winning bar without a valid close must keep its key out of
the table even when a lower-ranked feed has a valid row. Each micro-batch
merges its rows into the months it touches by the same rule as the batch
build, so after the whole stream the table equals the batch build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cleaning
from tidemark.schemas import B, I, L, NEWS, NEWS_COLUMNS, S, STOCK_COLUMNS, STOCKS, table_schema
from tidemark.session import scratch_location
from tidemark.sources.tables import read_stream, read_table
from tidemark.streaming import partitioned
from tidemark.streaming.snapshots import committed_versions

PRICE_WINNERS = table_schema(("source", S), ("rank", I), ("seq", L), ("pos", I), *[(x.name, x.dataType) for x in STOCKS])
NEWS_WINNERS = table_schema(("source", S), ("rank", I), ("seq", L), ("pos", I), *[(x.name, x.dataType) for x in NEWS],
                       ("valid", B))


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stocks_upsert_broker_bars(spark: SparkSession, data_dir: str, root: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Seed the table with the archive and vendor winners, stream the
    broker bars into it and return the stocks rows of the latest version."""
    root = root or scratch_location(spark, "stocks-upsert")

    def merge(rows: DataFrame) -> DataFrame:
        return cleaning.price_winners(rows).select(*PRICE_WINNERS.names)

    if not committed_versions(spark, f"{root}/months"):
        partitioned.upsert(spark, root, 0, cleaning.price_candidates(
            read_table(spark, data_dir, "price_files"), read_table(spark, data_dir, "vendor_batches"), None)
            .select(*PRICE_WINNERS.names), merge)

    def add(batch: DataFrame, batch_id: int) -> None:
        arrived = cleaning.price_candidates(None, None, batch).select(*PRICE_WINNERS.names)
        partitioned.upsert(spark, root, batch_id + 1, arrived, merge)

    bars = read_stream(spark, data_dir, "broker_bars", max_files_per_trigger)
    _run_available(bars.writeStream.foreachBatch(add), checkpoint or f"{root}/_checkpoint")
    return stored_stocks(spark, root)


def news_payload_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Seed the table with the history winners, stream the API responses
    into it and return the news rows of the latest version."""
    root = root or scratch_location(spark, "news-ingest")

    def merge(rows: DataFrame) -> DataFrame:
        return cleaning.news_winners(rows).select(*NEWS_WINNERS.names)

    if not committed_versions(spark, f"{root}/months"):
        partitioned.upsert(spark, root, 0, cleaning.news_candidates(read_table(spark, data_dir, "news_articles"), None)
                           .where("valid").select(*NEWS_WINNERS.names), merge)

    def add(batch: DataFrame, batch_id: int) -> None:
        arrived = cleaning.news_candidates(None, batch).where("valid").select(*NEWS_WINNERS.names)
        partitioned.upsert(spark, root, batch_id + 1, arrived, merge)

    payloads = read_stream(spark, data_dir, "news_payloads", max_files_per_trigger)
    _run_available(payloads.writeStream.foreachBatch(add), checkpoint or f"{root}/_checkpoint")
    return stored_news(spark, root)


def stored_stocks(spark: SparkSession, root: str) -> DataFrame:
    """The stocks rows of the latest complete version under ``root``."""
    return partitioned.read_table(spark, root, PRICE_WINNERS).where(cleaning.valid_close()).select(*STOCK_COLUMNS)


def stored_news(spark: SparkSession, root: str) -> DataFrame:
    """The news rows of the latest complete version under ``root``."""
    return partitioned.read_table(spark, root, NEWS_WINNERS).select(*NEWS_COLUMNS)
