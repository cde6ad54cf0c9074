"""Model health on recent scores and feature drift of the feature table.

"Recent" is calendar based: rows dated on or after the table-wide latest
date minus the lookback. For score rows the latest date is a scalar
subquery, which Spark evaluates once and applies as a filter value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.operators.cleaning import keep_one
from tidemark.operators.registry import current_models
from tidemark.schemas import FEATURE_COLUMNS, LABEL_COLUMNS

LOOKBACK_DAYS = 30
MIN_HEALTH_ROWS = 100
MIN_DRIFT_ROWS = 50
MIN_HIGH_CONFIDENCE_ROWS = 10
MIN_ACCURACY = 0.50
MIN_ROC_AUC = 0.50
MAX_DROP = 0.03
DRIFT_Z = 3.0


def recent_rows(df: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows dated on or after max(date) - lookback_days."""
    cutoff = df.agg(F.date_sub(F.max("date"), lookback_days)).scalar()
    return df.where(F.col("date") >= cutoff)


def _horizons(spark) -> DataFrame:
    return spark.createDataFrame([(h,) for h in LABEL_COLUMNS], "horizon string")


def high_confidence_accuracy(labelled: DataFrame, registry: DataFrame,
                             lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per horizon with recent scores: the current model's threshold (0.52
    without one), the recent scores at or above it, and the share labelled
    1, null unless more than 10 such rows."""
    recent = recent_rows(labelled, lookback_days)
    thresholds = current_models(registry).select("horizon", "confidence_threshold")
    joined = recent.join(thresholds, "horizon", "left").withColumn(
        "threshold", F.coalesce("confidence_threshold", F.lit(metrics.DEFAULT_THRESHOLD)))
    high = F.col("confidence") >= F.col("threshold")
    agg = joined.groupBy("horizon", "threshold").agg(
        F.count_if(high).alias("rows_high"),
        F.avg(F.when(high, F.col("label").cast("double"))).alias("__acc"))
    return agg.select("horizon", "threshold", "rows_high",
                      F.when(F.col("rows_high") > MIN_HIGH_CONFIDENCE_ROWS,
                             F.round("__acc", 4)).alias("accuracy"))


def model_health(labelled: DataFrame, registry: DataFrame,
                 lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per horizon: INSUFFICIENT_DATA under 100 recent rows, NO_MODEL
    without a registry entry, DEGRADED when recent accuracy or AUC is below
    0.50 or more than 0.03 below the stored holdout value (a null never
    triggers), else OK."""
    recent = recent_rows(labelled, lookback_days)
    # One count per (horizon, score) gives both the accuracy of the UP
    # calls and the exact AUC, so the recent rows are aggregated once.
    counts = metrics.score_counts(recent, ["horizon"])
    correct = F.when(metrics.predicted_up(), F.col("pos")).otherwise(F.col("neg"))
    acc = counts.groupBy("horizon").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows_evaluated"),
        (F.sum(correct) / F.sum(F.col("pos") + F.col("neg"))).alias("__acc"))
    auc = metrics.roc_auc_from_counts(counts, ["horizon"]).select(
        "horizon", F.col("auc").alias("__auc"))
    stored = current_models(registry).select(
        "horizon", F.col("accuracy").alias("__sacc"), F.col("roc_auc").alias("__sauc"),
        F.lit(True).alias("__model"))
    base = (_horizons(labelled.sparkSession).join(acc, "horizon", "left")
            .join(auc, "horizon", "left").join(stored, "horizon", "left"))
    rows = F.coalesce(F.col("rows_evaluated"), F.lit(0)).cast("bigint")
    enough = rows >= MIN_HEALTH_ROWS
    has_model = F.col("__model").isNotNull()
    evaluated = enough & has_model
    cur_acc = F.when(evaluated, F.col("__acc"))
    cur_auc = F.when(evaluated, F.col("__auc"))
    s_acc = F.when(evaluated, F.col("__sacc"))
    s_auc = F.when(evaluated, F.col("__sauc"))
    acc_drop, auc_drop = s_acc - cur_acc, s_auc - cur_auc
    degraded = (F.coalesce(cur_acc < MIN_ACCURACY, F.lit(False))
                | F.coalesce(cur_auc < MIN_ROC_AUC, F.lit(False))
                | F.coalesce(acc_drop > MAX_DROP, F.lit(False))
                | F.coalesce(auc_drop > MAX_DROP, F.lit(False)))
    status = (F.when(~enough, "INSUFFICIENT_DATA").when(~has_model, "NO_MODEL")
              .when(degraded, "DEGRADED").otherwise("OK"))
    return base.select(
        "horizon", status.alias("status"), rows.alias("rows_evaluated"),
        F.round(cur_acc, 4).alias("current_accuracy"), F.round(cur_auc, 4).alias("current_auc"),
        F.round(s_acc, 4).alias("stored_accuracy"), F.round(s_auc, 4).alias("stored_auc"),
        F.round(acc_drop, 4).alias("accuracy_drop"), F.round(auc_drop, 4).alias("auc_drop"))


def feature_drift(features: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                  columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature with a positive baseline std: recent and baseline mean,
    baseline std, z = |recent - baseline| / std (2 decimals) and whether
    the unrounded z exceeds 3. Under 50 recent rows, one row with status
    INSUFFICIENT_DATA.

    The latest date fixes the cutoff first; one aggregation then gives the
    moments of both sides. ``features`` is read twice, so pass a stored table.
    """
    cutoff = features.agg(F.date_sub(F.max("date"), lookback_days)).first()[0]
    recent = F.col("date") >= F.lit(cutoff).cast("date")
    stats = features.agg(F.count_if(recent).alias("__n_recent"), *(
        x for i, c in enumerate(columns) for x in (
            F.avg(F.when(recent, F.col(c))).alias(f"__rm{i}"),
            F.avg(F.when(~recent, F.col(c))).alias(f"__bm{i}"),
            F.stddev_samp(F.when(~recent, F.col(c))).alias(f"__bs{i}"))))
    per_feature = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"__rm{i}").alias("recent_mean"),
                                     F.col(f"__bm{i}").alias("baseline_mean"),
                                     F.col(f"__bs{i}").alias("baseline_std"))
                            for i, c in enumerate(columns)])
    null_row = F.array(F.struct(F.lit(None).cast("string").alias("feature"),
                                F.lit(None).cast("double").alias("recent_mean"),
                                F.lit(None).cast("double").alias("baseline_mean"),
                                F.lit(None).cast("double").alias("baseline_std")))
    enough = F.col("__n_recent") >= MIN_DRIFT_ROWS
    rows = stats.select(enough.alias("__enough"),
                        F.explode(F.when(enough, per_feature).otherwise(null_row)).alias("x"))
    rows = rows.select("__enough", "x.*").where(
        ~F.col("__enough") | (F.col("baseline_std") > 0))
    z = F.abs(F.col("recent_mean") - F.col("baseline_mean")) / F.col("baseline_std")
    rows = rows.withColumn("__z", F.when(F.col("__enough"), z))
    # At most one row per feature.
    any_drift = F.max(F.coalesce(F.col("__z") > DRIFT_Z, F.lit(False))).over(Window.partitionBy())
    return rows.withColumn("__any", any_drift).select(
        "feature", "recent_mean", "baseline_mean", "baseline_std",
        F.round("__z", 2).alias("z"),
        F.when(F.col("__enough"), F.col("__z") > DRIFT_Z).alias("drifted"),
        F.when(~F.col("__enough"), "INSUFFICIENT_DATA")
        .when(F.col("__any"), "DRIFT_DETECTED").otherwise("OK").alias("status"))


def monitor_report(health: DataFrame, calibration: DataFrame, drift: DataFrame,
                   checked_at: datetime) -> DataFrame:
    """One report: per horizon health, high-confidence accuracy and the
    run-wide drift status with the sorted drifted features."""
    status = drift.agg(F.max("status")).scalar()
    # At most one name per feature: a bounded list.
    drifted = drift.agg(F.array_sort(F.coalesce(
        F.collect_list(F.when(F.col("drifted"), F.col("feature"))),
        F.array().cast("array<string>")))).scalar()
    return (health.join(calibration.select("horizon", F.col("accuracy").alias("calibration_accuracy")),
                        "horizon", "left")
            .withColumns({"drift_status": status, "drifted_features": drifted})
            .select(F.lit(checked_at).cast("timestamp").alias("checked_at"), "horizon", "status",
                    "rows_evaluated", "current_accuracy", "current_auc", "stored_accuracy",
                    "stored_auc", "accuracy_drop", "auc_drop", "calibration_accuracy",
                    "drift_status", "drifted_features"))


def latest_report(history: DataFrame) -> DataFrame:
    """The rows of the latest report in a report history."""
    return history.where(F.col("checked_at") == history.agg(F.max("checked_at")).scalar())


def report_changes(history: DataFrame) -> DataFrame:
    """The latest report of a stored history and, per horizon, the status in
    the last earlier report that has the horizon.

    Of rows stored twice for a time and horizon, the one written last counts.
    """
    earlier = Window.partitionBy("horizon").orderBy("checked_at")
    rows = keep_one(history, ["checked_at", "horizon"], [F.col("entry_id").desc()]).withColumns({
        "previous_checked_at": F.lag("checked_at").over(earlier), "previous_status": F.lag("status").over(earlier)})
    return rows.where(F.col("checked_at") == history.agg(F.max("checked_at")).scalar()).drop("entry_id") \
        .withColumn("status_changed", F.col("status") != F.col("previous_status"))
