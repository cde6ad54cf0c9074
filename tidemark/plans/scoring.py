"""Jobs over the prediction log and the model registry: current scores,
their realised labels, classification metrics and the trading calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import metrics, registry, scores
from tidemark.plans.datasets import STOCKS_CTE, stocks_frame
from tidemark.session import scratch_location
from tidemark.sources.tables import read_table

EXPORT_TIME = datetime(2025, 1, 2, 6, 0, 0)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.latest_scores(read_table(spark, data_dir, "predictions"))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.labelled_scores(latest_scores(spark, data_dir), stocks_frame(spark, data_dir))


def roc_auc_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(labelled_scores(spark, data_dir))


def approx_roc_auc_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(labelled_scores(spark, data_dir))


def classification_metrics_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(labelled_scores(spark, data_dir))


def confidence_threshold_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confidence_threshold(labelled_scores(spark, data_dir))


def classify_signals(spark: SparkSession, data_dir: str, only_confident: bool = True) -> DataFrame:
    return scores.classify(latest_scores(spark, data_dir),
                           read_table(spark, data_dir, "model_registry"), only_confident)


def top_signals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return scores.top_signals(classify_signals(spark, data_dir, True), n)


def export_latest_signals(spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME,
                          folder: str | None = None, fmt: str = "csv") -> DataFrame:
    """The wide export rows, written as ``signals_YYYYMMDD_HHMM`` (CSV or
    JSON Lines) under ``folder``, by default a new folder under the
    checkpoint folder; returns the rows read back from the export."""
    rows = scores.export_rows(classify_signals(spark, data_dir, True), now)
    location = scores.write_export(rows, folder or scratch_location(spark, "exports"), now, fmt)
    reader = spark.read.schema(rows.schema)
    return reader.option("header", True).csv(location) if fmt == "csv" else reader.json(location)


def current_model_per_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.current_model_per_horizon(read_table(spark, data_dir, "model_registry"))


def next_model_versions(spark: SparkSession, data_dir: str,
                        horizons: list[str] | None = None) -> DataFrame:
    from tidemark.schemas import LABEL_COLUMNS
    return registry.next_versions(read_table(spark, data_dir, "model_registry"),
                                  horizons if horizons is not None else LABEL_COLUMNS)


# DuckDB statements stating what the jobs above return.

_W = "OVER (PARTITION BY ticker ORDER BY date)"
_HORIZON_ROWS = {"target_1d": 1, "target_5d": 5, "target_21d": 21, "target_63d": 63, "target_252d": 252}

LATEST_SCORES_CTE = """
latest_scores AS (
  SELECT date, ticker, horizon, prediction_id, model_version, confidence, scored_at
  FROM predictions
  QUALIFY row_number() OVER (PARTITION BY date, ticker, horizon
                             ORDER BY scored_at DESC, prediction_id DESC) = 1)"""

LABELLED_BODY = LATEST_SCORES_CTE + f""",
labels AS (
  SELECT date, ticker,
         {", ".join(f"CAST(coalesce(lead(close, {n}) {_W} > close, false) AS INTEGER) AS {h}" for h, n in _HORIZON_ROWS.items())},
         lead(close, 1) {_W} / close - 1 AS next_return
  FROM stocks),
labelled AS (
  SELECT s.date, s.ticker, s.horizon, s.confidence,
         CASE s.horizon {" ".join(f"WHEN '{h}' THEN l.{h}" for h in _HORIZON_ROWS)} END AS label,
         l.next_return
  FROM latest_scores s JOIN labels l USING (date, ticker)
  WHERE s.confidence IS NOT NULL)"""

LABELLED_CTE = STOCKS_CTE + "," + LABELLED_BODY

AUC_SQL_TEMPLATE = """
{name}_counts AS (
  SELECT horizon, confidence, sum(label) AS pos, sum(1 - label) AS neg
  FROM {source} GROUP BY horizon, confidence),
{name}_below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY horizon ORDER BY confidence
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM {name}_counts),
{name} AS (
  SELECT horizon, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM {name}_below GROUP BY horizon)"""

LATEST_SCORES_SQL = f"WITH {LATEST_SCORES_CTE}\nSELECT * FROM latest_scores"

LABELLED_SCORES_SQL = f"WITH {LABELLED_CTE}\nSELECT * FROM labelled"

ROC_AUC_BY_HORIZON_SQL = (f"WITH {LABELLED_CTE}," + AUC_SQL_TEMPLATE.format(name="auc", source="labelled")
                          + "\nSELECT * FROM auc")

CLASSIFICATION_METRICS_BY_HORIZON_SQL = f"""WITH {LABELLED_CTE},
c AS (
  SELECT horizon, count(*) AS rows,
         coalesce(count(*) FILTER (WHERE (confidence > 0.5) = (label = 1)) / nullif(count(*), 0), 0) AS accuracy,
         coalesce(count(*) FILTER (WHERE confidence > 0.5 AND label = 1)
                  / nullif(count(*) FILTER (WHERE confidence > 0.5), 0), 0) AS precision,
         coalesce(count(*) FILTER (WHERE confidence > 0.5 AND label = 1)
                  / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall
  FROM labelled GROUP BY horizon)
SELECT horizon, rows, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision,
       round(recall, 4) AS recall,
       round(coalesce(2 * precision * recall / nullif(precision + recall, 0), 0), 4) AS f1
FROM c"""

CONFIDENCE_THRESHOLD_BY_HORIZON_SQL = f"""WITH {LABELLED_CTE},
cands AS (SELECT unnest([0.70, 0.68, 0.66, 0.64, 0.62, 0.60, 0.58, 0.56, 0.54, 0.52]::DOUBLE[]) AS t),
per_t AS (
  SELECT horizon, t, count(*) FILTER (WHERE confidence >= t) AS n,
         avg(label) FILTER (WHERE confidence >= t) AS prec
  FROM labelled, cands GROUP BY horizon, t),
chosen AS (
  SELECT horizon, coalesce(max(t) FILTER (WHERE n >= 100 AND prec >= 0.54), 0.52) AS threshold
  FROM per_t GROUP BY horizon)
SELECT c.horizon, c.threshold, p.n AS rows_at_threshold, p.prec AS precision_at_threshold
FROM chosen c JOIN per_t p ON p.horizon = c.horizon AND p.t = c.threshold"""

CLASSIFIED_CTE = LATEST_SCORES_CTE + """,
classified AS (
  SELECT s.date, s.ticker, s.horizon,
         CASE WHEN r.horizon IS NULL THEN 'NO_MODEL'
              WHEN s.confidence > 1 - r.confidence_threshold AND s.confidence < r.confidence_threshold THEN 'HOLD'
              WHEN s.confidence >= 0.5 THEN 'UP' ELSE 'DOWN' END AS signal,
         CASE WHEN r.horizon IS NOT NULL THEN round(s.confidence, 4) END AS confidence,
         r.confidence_threshold AS threshold,
         CASE WHEN r.horizon IS NOT NULL THEN s.confidence >= r.confidence_threshold END AS starred
  FROM latest_scores s
  LEFT JOIN model_registry r ON r.horizon = s.horizon AND r.version = s.model_version
  WHERE s.confidence IS NOT NULL)"""

CLASSIFY_SIGNALS_SQL = f"WITH {CLASSIFIED_CTE}\nSELECT * FROM classified"

TOP_SIGNALS_SQL = f"""WITH {CLASSIFIED_CTE},
latest AS (
  SELECT * FROM classified WHERE horizon = 'target_1d'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY confidence DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       ticker, date, signal, confidence, threshold
FROM latest ORDER BY confidence DESC NULLS LAST, ticker LIMIT 10"""

_EXPORT = {"target_1d": "Next_day", "target_5d": "1_week", "target_21d": "1_month",
           "target_63d": "3_months", "target_252d": "1_year"}

EXPORT_LATEST_SIGNALS_SQL = f"""WITH {CLASSIFIED_CTE},
last AS (SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date FROM classified)
SELECT ticker, strftime(date, '%Y-%m-%d') AS date, '{EXPORT_TIME.isoformat()}' AS exported_at,
       {", ".join(f"max(signal) FILTER (WHERE horizon = '{h}') AS signal_{n}, max(confidence) FILTER (WHERE horizon = '{h}') AS confidence_{n}" for h, n in _EXPORT.items())}
FROM last WHERE date = last_date GROUP BY ticker, date"""

CURRENT_MODELS_CTE = """
current_models AS (
  SELECT * FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY horizon
                             ORDER BY CAST(regexp_extract(version, '^v([0-9]+)$', 1) AS INTEGER) DESC) = 1)"""

CURRENT_MODEL_PER_HORIZON_SQL = f"""WITH {CURRENT_MODELS_CTE}
SELECT horizon, version, model_type, model_file, confidence_threshold, accuracy, roc_auc, trained_at
FROM current_models"""

NEXT_MODEL_VERSIONS_SQL = f"""WITH {CURRENT_MODELS_CTE},
wanted AS (SELECT unnest(['target_1d', 'target_5d', 'target_21d', 'target_63d', 'target_252d']) AS horizon),
counts AS (SELECT horizon, count(*) AS n FROM model_registry GROUP BY horizon)
SELECT w.horizon, 'v' || CAST(coalesce(c.n, 0) + 1 AS VARCHAR) AS version, m.version AS previous_version
FROM wanted w LEFT JOIN counts c USING (horizon) LEFT JOIN current_models m USING (horizon)"""
