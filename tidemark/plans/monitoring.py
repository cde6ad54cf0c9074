"""Jobs that watch deployed models: health on recent logged scores,
high-confidence hit rate, feature drift and the report history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import monitoring
from tidemark.plans.features import FEATURES_CTE, stored_features
from tidemark.plans.scoring import CURRENT_MODELS_CTE, LABELLED_BODY, LABELLED_CTE, labelled_scores
from tidemark.schemas import FEATURE_COLUMNS
from tidemark.session import scratch_location
from tidemark.sources.tables import read_table

CHECK_TIME = datetime(2025, 1, 2, 7, 0, 0)


def feature_drift(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    return monitoring.feature_drift(stored_features(spark, data_dir), lookback_days)


def high_confidence_accuracy(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    return monitoring.high_confidence_accuracy(
        labelled_scores(spark, data_dir), read_table(spark, data_dir, "model_registry"), lookback_days)


def model_health(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    return monitoring.model_health(
        labelled_scores(spark, data_dir), read_table(spark, data_dir, "model_registry"), lookback_days)


def save_report(spark: SparkSession, report: DataFrame, history: str, checked_at: datetime) -> DataFrame:
    """Store a report in the history, in place of an earlier one of the same
    time, and return the latest report read back."""
    report.write.mode("overwrite").parquet(f"{history}/report={checked_at:%Y%m%dT%H%M%S%f}")
    return monitoring.latest_report(spark.read.parquet(history).drop("report"))


def monitor_report(spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME,
                   history: str | None = None) -> DataFrame:
    """Build one report, append it to the report history (a Parquet folder)
    and return the latest report read back from it."""
    labelled = labelled_scores(spark, data_dir)
    registry = read_table(spark, data_dir, "model_registry")
    report = monitoring.monitor_report(
        monitoring.model_health(labelled, registry),
        monitoring.high_confidence_accuracy(labelled, registry),
        monitoring.feature_drift(stored_features(spark, data_dir)),
        checked_at)
    history = history or scratch_location(spark, "monitor-history")
    return save_report(spark, report, history, checked_at)


def monitor_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored report and how each horizon's status changed."""
    return monitoring.report_changes(read_table(spark, data_dir, "monitor_history"))


# DuckDB statements stating what the jobs above return.

RECENT_CTE = """
recent AS (
  SELECT * FROM labelled WHERE date >= (SELECT max(date) FROM labelled) - INTERVAL 30 DAY)"""

HIGH_CONFIDENCE_BODY = CURRENT_MODELS_CTE + "," + RECENT_CTE + """,
hc AS (
  SELECT r.horizon, coalesce(m.confidence_threshold, 0.52) AS threshold,
         count(*) FILTER (WHERE r.confidence >= coalesce(m.confidence_threshold, 0.52)) AS rows_high,
         avg(CAST(r.label AS DOUBLE)) FILTER (WHERE r.confidence >= coalesce(m.confidence_threshold, 0.52)) AS acc
  FROM recent r LEFT JOIN current_models m USING (horizon)
  GROUP BY r.horizon, coalesce(m.confidence_threshold, 0.52)),
high_conf AS (
  SELECT horizon, threshold, rows_high, CASE WHEN rows_high > 10 THEN round(acc, 4) END AS accuracy
  FROM hc)"""

HIGH_CONFIDENCE_ACCURACY_SQL = f"WITH {LABELLED_CTE}, {HIGH_CONFIDENCE_BODY}\nSELECT * FROM high_conf"

HEALTH_BODY = CURRENT_MODELS_CTE + "," + RECENT_CTE + """,
recent_counts AS (
  SELECT horizon, confidence, sum(label) AS pos, sum(1 - label) AS neg FROM recent GROUP BY horizon, confidence),
recent_below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY horizon ORDER BY confidence
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM recent_counts),
recent_auc AS (
  SELECT horizon, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                       THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM recent_below GROUP BY horizon),
recent_acc AS (
  SELECT horizon, count(*) AS n, avg(CAST((confidence > 0.5) = (label = 1) AS DOUBLE)) AS acc
  FROM recent GROUP BY horizon),
hz AS (SELECT unnest(['target_1d', 'target_5d', 'target_21d', 'target_63d', 'target_252d']) AS horizon),
h0 AS (
  SELECT hz.horizon, CAST(coalesce(a.n, 0) AS BIGINT) AS rows_evaluated,
         coalesce(a.n, 0) >= 100 AS enough, m.horizon IS NOT NULL AS has_model,
         a.acc, u.auc, m.accuracy AS sacc, m.roc_auc AS sauc
  FROM hz LEFT JOIN recent_acc a USING (horizon) LEFT JOIN recent_auc u USING (horizon)
  LEFT JOIN current_models m USING (horizon)),
h1 AS (
  SELECT horizon, rows_evaluated, enough, has_model,
         CASE WHEN enough AND has_model THEN acc END AS cacc,
         CASE WHEN enough AND has_model THEN auc END AS cauc,
         CASE WHEN enough AND has_model THEN sacc END AS sacc,
         CASE WHEN enough AND has_model THEN sauc END AS sauc
  FROM h0),
health AS (
  SELECT horizon,
         CASE WHEN NOT enough THEN 'INSUFFICIENT_DATA' WHEN NOT has_model THEN 'NO_MODEL'
              WHEN coalesce(cacc < 0.5, false) OR coalesce(cauc < 0.5, false)
                   OR coalesce(sacc - cacc > 0.03, false) OR coalesce(sauc - cauc > 0.03, false)
              THEN 'DEGRADED' ELSE 'OK' END AS status,
         rows_evaluated, round(cacc, 4) AS current_accuracy, round(cauc, 4) AS current_auc,
         round(sacc, 4) AS stored_accuracy, round(sauc, 4) AS stored_auc,
         round(sacc - cacc, 4) AS accuracy_drop, round(sauc - cauc, 4) AS auc_drop
  FROM h1)"""

MODEL_HEALTH_SQL = f"WITH {LABELLED_CTE}, {HEALTH_BODY}\nSELECT * FROM health"

_STATS = ", ".join(
    f"avg({c}) FILTER (WHERE recent) AS rm_{i}, avg({c}) FILTER (WHERE NOT recent) AS bm_{i}, "
    f"stddev_samp({c}) FILTER (WHERE NOT recent) AS bs_{i}" for i, c in enumerate(FEATURE_COLUMNS))
_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, rm_{i} AS recent_mean, bm_{i} AS baseline_mean, bs_{i} AS baseline_std, n_recent FROM stats"
    for i, c in enumerate(FEATURE_COLUMNS))

DRIFT_BODY = f"""
tagged AS (SELECT *, date >= (SELECT max(date) FROM features) - INTERVAL 30 DAY AS recent FROM features),
stats AS (SELECT count(*) FILTER (WHERE recent) AS n_recent, {_STATS} FROM tagged),
per_feature AS ({_UNPIVOT}),
kept AS (
  SELECT *, abs(recent_mean - baseline_mean) / baseline_std AS zz FROM per_feature
  WHERE n_recent >= 50 AND baseline_std > 0),
drift AS (
  SELECT feature, recent_mean, baseline_mean, baseline_std, round(zz, 2) AS z, zz > 3 AS drifted,
         CASE WHEN max(CAST(zz > 3 AS INTEGER)) OVER () = 1 THEN 'DRIFT_DETECTED' ELSE 'OK' END AS status
  FROM kept
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, 'INSUFFICIENT_DATA' FROM stats WHERE n_recent < 50)"""

FEATURE_DRIFT_SQL = f"WITH {FEATURES_CTE}, {DRIFT_BODY}\nSELECT * FROM drift"

MONITOR_REPORT_SQL = f"""WITH {FEATURES_CTE}, {LABELLED_BODY}, {HEALTH_BODY},
{HIGH_CONFIDENCE_BODY.split(RECENT_CTE + ",", 1)[1]}, {DRIFT_BODY}
SELECT TIMESTAMP '{CHECK_TIME.isoformat(sep=" ")}' AS checked_at, h.horizon, h.status, h.rows_evaluated,
       h.current_accuracy, h.current_auc, h.stored_accuracy, h.stored_auc, h.accuracy_drop, h.auc_drop,
       c.accuracy AS calibration_accuracy,
       (SELECT max(status) FROM drift) AS drift_status,
       (SELECT coalesce(list_sort(list(feature) FILTER (WHERE drifted)), []) FROM drift) AS drifted_features
FROM health h LEFT JOIN high_conf c USING (horizon)"""

MONITOR_REPORT_HISTORY_SQL = """WITH kept AS (
  SELECT * FROM monitor_history QUALIFY row_number() OVER (PARTITION BY checked_at, horizon ORDER BY entry_id DESC) = 1),
latest AS (SELECT * FROM kept WHERE checked_at = (SELECT max(checked_at) FROM kept)),
previous AS (
  SELECT l.horizon, max(k.checked_at) AS previous_checked_at, arg_max(k.status, k.checked_at) AS previous_status
  FROM latest l JOIN kept k ON k.horizon = l.horizon AND k.checked_at < l.checked_at GROUP BY l.horizon)
SELECT l.* EXCLUDE (entry_id), previous_checked_at, previous_status, status <> previous_status AS status_changed
FROM latest l LEFT JOIN previous USING (horizon)"""
