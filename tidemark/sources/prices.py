"""Price feeds normalised to daily bars.

Three feeds carry daily bars: the archive of per-ticker CSV files (all
text), the vendor download (one row per batch and date with a list of
ticker bars) and the broker's bar stream. Each reader maps its feed to
``(seq..., date, ticker, open, high, low, close, volume)`` with nulls for
anything unusable.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (clean_ticker, member_ticker,
                                        nan_to_null, parse_decimal, utc_day,
                                        written_day)
from tidemark.schemas import BAR_COLUMNS

ARCHIVE_COLUMNS = ["row_id", "date", "ticker", *BAR_COLUMNS]


def normalize_archive_lines(price_files: DataFrame) -> DataFrame:
    """Typed bars of every archive line, before any row is dropped.

    The ticker is the symbol, or the member's file name when the symbol is
    null or blank; the day is the one written at the start of the date
    text; numbers that are not plain decimals are null.
    """
    return price_files.select(
        "row_id",
        written_day("date").alias("date"),
        F.coalesce(clean_ticker("symbol"), member_ticker("member")).alias("ticker"),
        *[parse_decimal(c).alias(c) for c in BAR_COLUMNS])


def read_price_archive(price_files: DataFrame) -> DataFrame:
    """Archive lines with a date, ticker and close; repeated lines and
    non-positive closes stay."""
    return (normalize_archive_lines(price_files)
            .where(F.col("date").isNotNull() & F.col("ticker").isNotNull()
                   & F.col("close").isNotNull()))


def normalize_vendor_bars(vendor_batches: DataFrame) -> DataFrame:
    """One row per vendor bar element, with NaN as null and ``position``
    the element's index in its batch list."""
    exploded = vendor_batches.select(
        "batch_id", F.col("Date").alias("date"),
        F.posexplode("bars").alias("position", "bar"))
    return exploded.select(
        "batch_id", "position", "date",
        clean_ticker("bar.ticker").alias("ticker"),
        *[nan_to_null(F.col(f"bar.{c.capitalize()}")).alias(c) for c in BAR_COLUMNS])


def wide_prices_to_long(vendor_batches: DataFrame) -> DataFrame:
    """Long bars from the vendor's per-batch lists; elements without a
    Close (absent tickers) vanish."""
    return (normalize_vendor_bars(vendor_batches)
            .where(F.col("close").isNotNull())
            .select("batch_id", "date", "ticker", *BAR_COLUMNS))


def normalize_broker_bars(broker_bars: DataFrame,
                          tickers: Iterable[str] | None = None,
                          start: str | None = None,
                          end: str | None = None,
                          keep_null_close: bool = False) -> DataFrame:
    """Broker bars as daily bars: the UTC day of the bar start, the clean
    symbol and the five numbers with NaN as null.

    ``tickers`` (compared upper-cased) and the inclusive ``start`` and
    ``end`` days bound the output; rows without a close are dropped unless
    ``keep_null_close``.
    """
    bars = broker_bars.select(
        "bar_id", F.col("timestamp").alias("__ts"), utc_day("timestamp").alias("date"),
        clean_ticker("symbol").alias("ticker"),
        *[nan_to_null(c).alias(c) for c in BAR_COLUMNS])
    if tickers is not None:
        wanted = sorted({t.strip().upper() for t in tickers})
        bars = bars.where(F.col("ticker").isin(wanted))
    # The UTC-day bounds also become bounds on the raw timestamp, which the
    # Parquet scan can use to skip row groups.
    if start is not None:
        first = _utc_midnight(start)
        bars = bars.where((F.col("date") >= F.to_date(F.lit(start)))
                          & (F.col("__ts") >= F.timestamp_seconds(F.lit(first))))
    if end is not None:
        after = _utc_midnight(end) + 86_400
        bars = bars.where((F.col("date") <= F.to_date(F.lit(end)))
                          & (F.col("__ts") < F.timestamp_seconds(F.lit(after))))
    if not keep_null_close:
        bars = bars.where(F.col("close").isNotNull())
    return bars.drop("__ts")


def _utc_midnight(day: str) -> int:
    """Epoch seconds of 00:00 UTC of a yyyy-MM-dd day."""
    d = datetime.date.fromisoformat(day)
    return int(datetime.datetime(d.year, d.month, d.day, tzinfo=datetime.timezone.utc).timestamp())
