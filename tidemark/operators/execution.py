"""What trades cost against the quotes that stood when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def _by_hour(ticks: DataFrame) -> DataFrame:
    seconds = F.unix_timestamp("timestamp")
    return ticks.withColumn("date", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))) \
        .withColumn("hour", F.pmod(F.floor(seconds / HOUR), F.lit(24)).cast("int"))


def opening_quotes(quotes: DataFrame) -> DataFrame:
    """For every hour of a ticker's day after its first quoted one, the last
    quote of the hours before: at most 23 rows per ticker and day."""
    last = quotes.groupBy("ticker", "date", "hour").agg(
        F.max_by(F.struct("timestamp", "id", "bid_price", "ask_price"), F.struct("timestamp", "id")).alias("q"))
    until = F.lead("hour", 1, 23).over(Window.partitionBy("ticker", "date").orderBy("hour"))
    return last.withColumn("until", until).where("hour < until") \
        .select("ticker", "date", F.explode(F.sequence(F.col("hour") + 1, "until")).alias("hour"), "q.*")


def trade_costs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per ticker and UTC day: trades, those with a standing quote, and their
    mean effective and quoted spread, weighted by traded value.

    A trade's standing quote is the latest valid one of its day, found in one
    ordered pass over each hour's ticks. Every hour opens with the quote that
    stood before it, so a busy ticker's day is spread over 24 groups. Repeated
    trades count once; repeated quotes change nothing.
    """
    valid = _by_hour(quotes.where("bid_price > 0 and ask_price >= bid_price and not isnan(ask_price)").select(
        "ticker", "timestamp", F.col("quote_id").alias("id"), "bid_price", "ask_price"))
    made = _by_hour(trades.where("price > 0 and size > 0 and not isnan(price) and not isnan(size)").select(
        "ticker", "timestamp", F.col("trade_id").alias("id"), F.col("price").cast("double"), F.col("size").cast("double")))
    ticks = valid.unionByName(opening_quotes(valid)).withColumn("is_trade", F.lit(False)) \
        .unionByName(made.withColumn("is_trade", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("ticker", "date", "hour").orderBy("timestamp", "is_trade", "id")
    quote = F.when(~F.col("is_trade"), F.struct("bid_price", "ask_price"))
    matched = ticks.withColumn("quote", F.last(quote, ignorenulls=True).over(order)) \
        .withColumn("before", F.lag(F.struct("is_trade", "id")).over(order)) \
        .where(F.col("is_trade") & ~F.col("before").eqNullSafe(F.struct("is_trade", "id")))
    middle = (F.col("quote.bid_price") + F.col("quote.ask_price")) / 2
    value = F.when(F.col("quote").isNotNull(), F.col("price") * F.col("size"))
    return matched.groupBy("ticker", "date").agg(
        F.count("*").alias("trades"), F.count("quote").alias("matched"),
        (F.sum(value * 2 * F.abs(F.col("price") - middle) / middle) / F.sum(value)).alias("effective_spread"),
        (F.sum(value * (F.col("quote.ask_price") - F.col("quote.bid_price")) / middle) / F.sum(value)).alias("quoted_spread"))
