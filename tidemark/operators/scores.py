"""The prediction log: current scores, their labels and the trading calls.

The log holds one row per scoring of a (date, ticker, horizon); a key may
be scored again later. Scores are joined to the bars they predict on
(date, ticker) and to the registry on (horizon, version).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import keep_one
from tidemark.operators.indicators import add_direction_labels
from tidemark.schemas import HORIZON_EXPORT_NAMES, LABEL_COLUMNS


def latest_scores(predictions: DataFrame) -> DataFrame:
    """One row per (date, ticker, horizon): the latest ``scored_at``, ties
    to the larger ``prediction_id``. Exact repeats collapse."""
    return keep_one(predictions, ["date", "ticker", "horizon"],
                    [F.col("scored_at").desc(), F.col("prediction_id").desc()]).select(
        "date", "ticker", "horizon", "prediction_id", "model_version", "confidence", "scored_at")


def label_frame(stocks: DataFrame) -> DataFrame:
    """Per bar: the five direction labels and ``next_return``, the return
    of the ticker's next bar (null on its last bar)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return add_direction_labels(stocks).select(
        "date", "ticker", *LABEL_COLUMNS,
        (F.try_divide(F.lead("close", 1).over(w), F.col("close")) - 1).alias("next_return"))


def _label_of_horizon() -> Column:
    expr = F.lit(None).cast("int")
    for h in LABEL_COLUMNS:
        expr = F.when(F.col("horizon") == h, F.col(h)).otherwise(expr)
    return expr


def labelled_scores(scores: DataFrame, stocks: DataFrame) -> DataFrame:
    """Current scores with a confidence and a bar on their (date, ticker),
    with the horizon's label and the next bar's return. The join is on
    (date, ticker) against the wide labels, so bars are not multiplied by
    the horizon count."""
    labels = label_frame(stocks)
    return (scores.where(F.col("confidence").isNotNull())
            .join(labels, ["date", "ticker"])
            .select("date", "ticker", "horizon", "confidence",
                    _label_of_horizon().alias("label"), "next_return"))


def version_number(version: str | Column = "version") -> Column:
    """The integer after the ``v`` of a registry version."""
    c = F.col(version) if isinstance(version, str) else version
    return F.regexp_extract(c, r"^v(\d+)$", 1).try_cast("int")


def classify(scores: DataFrame, registry: DataFrame, only_confident: bool = True) -> DataFrame:
    """UP, DOWN or HOLD per score with the scoring model's threshold t.

    HOLD when ``only_confident`` and 1 - t < p < t; otherwise UP when
    p >= 0.5, else DOWN. A score without a registered model is NO_MODEL
    with null confidence, threshold and star. The registry is one row per
    trained model, so Spark broadcasts it when it is small.
    """
    models = registry.select(F.col("horizon").alias("__h"), F.col("version").alias("__v"),
                             F.col("confidence_threshold").alias("threshold"))
    joined = scores.where(F.col("confidence").isNotNull()).join(
        models, (F.col("horizon") == F.col("__h")) & (F.col("model_version") == F.col("__v")),
        "left")
    p, t = F.col("confidence"), F.col("threshold")
    has_model = F.col("__h").isNotNull()
    call = F.when(p >= 0.5, "UP").otherwise("DOWN")
    if only_confident:
        call = F.when((p > 1 - t) & (p < t), "HOLD").otherwise(call)
    return joined.select(
        "date", "ticker", "horizon",
        F.when(has_model, call).otherwise("NO_MODEL").alias("signal"),
        F.when(has_model, F.round(p, 4)).alias("confidence"),
        F.when(has_model, t).alias("threshold"),
        F.when(has_model, p >= t).alias("starred"))


def top_signals(signals: DataFrame, n: int, horizon: str = "target_1d") -> DataFrame:
    """The ``n`` tickers with the most confident calls of ``horizon`` on
    their latest date with such a call; confidence descending, nulls last,
    then ticker. Spark plans this as a top-k, not a full sort."""
    if n <= 0:
        raise ValueError("n must be positive")
    latest = keep_one(signals.where(F.col("horizon") == horizon), ["ticker"],
                      [F.col("date").desc()])
    top = latest.orderBy(F.col("confidence").desc_nulls_last(), F.col("ticker")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("confidence").desc_nulls_last(), F.col("ticker"))).cast("int"))
    return ranked.select("rank", "ticker", "date", "signal", "confidence", "threshold")


def export_rows(signals: DataFrame, now: datetime) -> DataFrame:
    """One wide row per ticker: its latest scored date as text, the export
    time, and the signal and confidence of each horizon on that date."""
    # Per horizon the latest call, found without sorting or keeping the log.
    call = F.struct("date", "signal", "confidence")
    latest = signals.groupBy("ticker").agg(F.max("date").alias("date"), *(
        F.max(F.when(F.col("horizon") == h, call)).alias(name) for h, name in HORIZON_EXPORT_NAMES.items()))
    return latest.select("ticker", F.date_format("date", "yyyy-MM-dd").alias("date"),
                         F.lit(now.isoformat()).alias("exported_at"),
                         *(F.when(F.col(f"{name}.date") == F.col("date"), F.col(f"{name}.{field}")).alias(f"{field}_{name}")
                           for name in HORIZON_EXPORT_NAMES.values() for field in ("signal", "confidence")))


def export_file_name(now: datetime) -> str:
    return now.strftime("signals_%Y%m%d_%H%M")


def write_export(rows: DataFrame, folder: str, now: datetime, fmt: str = "csv") -> str:
    """Write the export rows as CSV (with header) or JSON Lines into the
    folder ``folder/signals_YYYYMMDD_HHMM``, ordered by ticker across its
    part files; returns that location."""
    location = f"{folder.rstrip('/')}/{export_file_name(now)}"
    writer = rows.orderBy("ticker").write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(location)
    elif fmt == "json":
        writer.json(location)
    else:
        raise ValueError("fmt must be csv or json")
    return location
