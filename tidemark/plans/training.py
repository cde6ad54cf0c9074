"""Jobs that split the feature table, fit, tune, select, register and
apply the direction classifiers, and refit them walk-forward.

Training jobs first store the feature table under the checkpoint folder
and read it back, so the many fitting jobs share one materialised input
instead of recomputing the feature plan, and a lost executor recomputes
from files rather than from the raw feeds. Jobs of several fits arrange the
rows once for all of them, and judge all models in one query.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import backtest, metrics, monitoring, news_model, registry, scores, training
from tidemark.plans.datasets import news_frame
from tidemark.plans.features import FEATURES_CTE, latest_features_of, stored_features
from tidemark.plans.io import write_and_reload
from tidemark.plans.monitoring import save_report
from tidemark.plans.scoring import labelled_scores
from tidemark.schemas import FEATURE_COLUMNS, LABEL_COLUMNS, MODEL_REGISTRY
from tidemark.session import scratch_location
from tidemark.sources.tables import path_exists, read_table

log = logging.getLogger(__name__)

# Fits that run at the same time; each is a series of small Spark jobs. Large
# ones fill the cluster by themselves and would crowd each other out of memory.
PARALLEL_FITS = 8
ROWS_AT_ONCE = 40_000_000


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = training.time_split(stored_features(spark, data_dir))
    return train


def time_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.time_split_report(stored_features(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.time_series_folds(_train_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.class_weights(_train_rows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.feature_scaling(_train_rows(spark, data_dir))


def fit_and_score_holdout(features: DataFrame, horizon: str, spec: training.ModelSpec):
    """Fit ``spec`` on the training rows and score the holdout rows."""
    train, test = training.time_split(features)
    model = training.fit(train, horizon, spec)
    return model, training.score(model, test, horizon)


def _family_holdout(spark: SparkSession, data_dir: str, horizon: str, family: str) -> DataFrame:
    features = stored_features(spark, data_dir)
    _, scored = fit_and_score_holdout(features, horizon, training.default_spec(family))
    return scored


def train_random_forest(spark: SparkSession, data_dir: str, horizon: str = "target_1d") -> DataFrame:
    return _family_holdout(spark, data_dir, horizon, "rf")


def train_boosted(spark: SparkSession, data_dir: str, horizon: str = "target_1d") -> DataFrame:
    return _family_holdout(spark, data_dir, horizon, "xgboost")


def train_boosted_balanced(spark: SparkSession, data_dir: str, horizon: str = "target_1d") -> DataFrame:
    return _family_holdout(spark, data_dir, horizon, "lgbm")


def _auc_of(scored: DataFrame) -> float | None:
    row = metrics.roc_auc(scored.withColumn("__g", F.lit(1)), "__g").first()
    return None if row is None else row["auc"]


def side_by_side(rows: int, most: int = PARALLEL_FITS) -> int:
    """How many fits of so many rows run at the same time."""
    return min(most, max(2, ROWS_AT_ONCE // max(1, rows)))


@contextmanager
def shared_rows(rows: DataFrame, n: int | None = None) -> Iterator[DataFrame]:
    """``rows`` arranged for fitting, with their features as vectors, and kept
    while fits share them."""
    kept = training.with_vectors(training.arranged(rows, n)).persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def tune(features_train: DataFrame, horizon: str, family: str, n_iter: int = 15,
         folds: int = training.N_FOLDS, parallelism: int = 4, effort: float = 1.0,
         ) -> tuple[training.ModelSpec, list[tuple[int, dict, float | None]]]:
    """Random search over ``n_iter`` settings of the family's grid, scored by
    mean AUC over the expanding folds; returns the best setting and every
    setting's score."""
    n = features_train.count()
    with shared_rows(training.with_positions(features_train), n) as positioned:
        return search(positioned, n, horizon, family, n_iter, folds, parallelism, effort)


def search(positioned: DataFrame, n: int, horizon: str, family: str, n_iter: int = 15,
           folds: int = training.N_FOLDS, parallelism: int = 4, effort: float = 1.0,
           ) -> tuple[training.ModelSpec, list[tuple[int, dict, float | None]]]:
    """:func:`tune` over shared rows with positions, of which the first ``n``
    are the training rows.

    Up to ``parallelism`` fits run as concurrent Spark jobs, so small fold fits
    do not leave the cluster idle between their stages. Their scores are stored,
    and one query gives the AUC of every setting and fold.
    """
    spark, position, t = positioned.sparkSession, F.col("position"), n // (folds + 1)
    settings = [training.reduced(spec, effort) for spec in training.sample_settings(family, n_iter)]
    location = scratch_location(spark, "fold-scores")

    def score_fold(task: tuple[int, int]) -> str:
        i, k = task
        start, path = n - (folds - k) * t, f"{location}/{i}-{k}"
        model = training.fit(positioned.where(position < start), horizon, settings[i], FEATURE_COLUMNS, True)
        tested = positioned.where((position >= start) & (position < start + t))
        training.score(model, tested, horizon).select(
            F.lit(i).alias("setting"), F.lit(k).alias("fold"), "label", "confidence").write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, side_by_side(n, parallelism))) as pool:
        paths = list(pool.map(score_fold, [(i, k) for i in range(len(settings)) for k in range(folds)]))
    scored = spark.read.schema("setting int, fold int, label int, confidence double").parquet(*paths)
    found = sorted((row["setting"], row["fold"], row["auc"]) for row in
                   metrics.roc_auc(scored, ["setting", "fold"]).where("auc is not null").collect())
    results = []
    for i, spec in enumerate(settings):
        aucs = [auc for setting, _, auc in found if setting == i]
        results.append((i, spec.params, sum(aucs) / len(aucs) if aucs else None))
    valid = [r for r in results if r[2] is not None]
    best = max(valid, key=lambda r: r[2]) if valid else results[0]
    return settings[best[0]], results


def split_of(features: DataFrame) -> tuple[dict, Column, Column]:
    """The chronological split: its sizes and date ranges, and the conditions
    for its training and its holdout rows. With the cutoff at hand, fits don't
    look for it again."""
    split = training.time_split_report(features).first().asDict()
    cutoff = F.lit(split.pop("cutoff")).cast("date")
    return split, F.col("date") < cutoff, F.col("date") >= cutoff


def tune_model(spark: SparkSession, data_dir: str, horizon: str = "target_1d",
               families=training.FAMILIES, n_iter: int = 15, effort: float = 1.0) -> DataFrame:
    """Per family and sampled setting: its parameters, mean fold AUC and
    whether it was chosen; the chosen one is refit on all training rows and
    its holdout AUC reported."""
    features = stored_features(spark, data_dir)
    split, is_train, is_test = split_of(features)
    rows = []
    with shared_rows(training.with_positions(features)) as shared:
        for family in families:
            best, results = search(shared, split["train_rows"], horizon, family, n_iter, effort=effort)
            model = training.fit(shared.where(is_train), horizon, best, FEATURE_COLUMNS, True)
            holdout = _auc_of(training.score(model, shared.where(is_test), horizon))
            rows += [(family, horizon, i, str(sorted(p.items())), auc, p == best.params,
                      holdout if p == best.params else None) for i, p, auc in results]
    return spark.createDataFrame(rows, "family string, horizon string, setting int, params string, "
                                       "mean_fold_auc double, chosen boolean, holdout_auc double")


def metrics_per_model(scored: DataFrame) -> dict[str, dict]:
    """Accuracy, precision, recall, F1 (4 decimals), exact AUC and the
    confidence threshold of the holdout scores of each ``model``."""
    found = metrics.classification_metrics(scored, "model").join(metrics.roc_auc(scored, "model").drop("rows"), "model") \
        .join(metrics.confidence_threshold(scored, "model"), "model")
    return {row["model"]: {"accuracy": row["accuracy"], "precision": row["precision"], "recall": row["recall"],
                           "f1": row["f1"], "roc_auc": None if row["auc"] is None else round(row["auc"], 4),
                           "confidence_threshold": row["threshold"]} for row in found.collect()}


def holdout_metrics(scored: DataFrame) -> dict:
    """:func:`metrics_per_model` of one model's scores."""
    return metrics_per_model(scored.withColumn("model", F.lit("m")))["m"]


FAMILY_ORDER = {f: i for i, f in enumerate(training.FAMILIES)}


def select_best(candidates: list[dict]) -> dict | None:
    """The highest rounded holdout AUC above 0; ties to rf, then xgboost,
    then lgbm."""
    valid = [c for c in candidates if c["roc_auc"] is not None and c["roc_auc"] > 0]
    if not valid:
        return None
    return sorted(valid, key=lambda c: (-c["roc_auc"], FAMILY_ORDER[c["model_type"]]))[0]


def train_candidates(features: DataFrame, horizons=LABEL_COLUMNS, families=training.FAMILIES, tuned: bool = False,
                     n_iter: int = 15, effort: float = 1.0, parallelism: int = PARALLEL_FITS) -> list[tuple[dict, object]]:
    """(holdout metrics, model) of each family for each horizon, tuned or with
    default settings. Fits share the stored ``features`` and run side by side.

    A family that fails is logged and listed with its error instead of metrics
    and a model; the others go on. ``effort`` is the share of trees and boosting
    rounds to fit.
    """
    spark = features.sparkSession
    split, is_train, is_test = split_of(features)
    location = scratch_location(spark, "holdout-scores")

    def candidate(task: tuple[str, str]) -> tuple[dict, object]:
        horizon, family = task
        entry = dict.fromkeys(METRICS) | split | {"horizon": horizon, "model_type": family, "error": None}
        try:
            spec = search(shared, split["train_rows"], horizon, family, n_iter, effort=effort)[0] if tuned \
                else training.reduced(training.default_spec(family), effort)
            model = training.fit(shared.where(is_train), horizon, spec, FEATURE_COLUMNS, True)
            training.score(model, shared.where(is_test), horizon).select(
                F.lit(f"{horizon} {family}").alias("model"), "label", "confidence").write.parquet(f"{location}/{horizon}-{family}")
            return entry, model
        except Exception as error:
            log.exception("%s could not be trained for %s", family, horizon)
            return entry | {"error": f"{type(error).__name__}: {error}"[:1000]}, None

    with shared_rows(training.with_positions(features) if tuned else features) as shared, \
            ThreadPoolExecutor(side_by_side(split["train_rows"], parallelism)) as pool:
        candidates = list(pool.map(candidate, [(h, f) for h in horizons for f in families]))
    paths = [f"{location}/{entry['horizon']}-{entry['model_type']}" for entry, model in candidates if model]
    found = metrics_per_model(spark.read.schema("model string, label int, confidence double").parquet(*paths)) if paths else {}
    return [(entry | found.get(f"{entry['horizon']} {entry['model_type']}", {}), model) for entry, model in candidates]


def winners_of(candidates: list[tuple[dict, object]]) -> list[tuple[dict, object]]:
    """The best candidate of each horizon that has one."""
    found = []
    for horizon in dict.fromkeys(entry["horizon"] for entry, _ in candidates):
        best = select_best([entry for entry, _ in candidates if entry["horizon"] == horizon])
        found += [(entry, model) for entry, model in candidates if entry is best]
    return found


def best_model_per_horizon(spark: SparkSession, data_dir: str, horizons=LABEL_COLUMNS,
                           tuned: bool = False, families=training.FAMILIES, effort: float = 1.0) -> DataFrame:
    """Every family's holdout metrics per horizon and which one wins."""
    candidates = train_candidates(stored_features(spark, data_dir), horizons, families, tuned, effort=effort)
    best = [entry for entry, _ in winners_of(candidates)]
    return spark.createDataFrame([{**entry, "selected": any(entry is x for x in best)} for entry, _ in candidates],
                                 _CANDIDATE_SCHEMA)


METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "confidence_threshold")
_CANDIDATE_SCHEMA = ("horizon string, model_type string, accuracy double, precision double, "
                     "recall double, f1 double, roc_auc double, confidence_threshold double, "
                     "train_rows bigint, test_rows bigint, train_from date, train_to date, "
                     "test_from date, test_to date, selected boolean, error string")


def registry_table(spark: SparkSession, data_dir: str, location: str | None) -> str:
    """A writable registry: ``location``, or a new folder without one. A
    folder that doesn't exist yet starts as a copy of the data folder's
    registry."""
    location = location or scratch_location(spark, "model-registry")
    if not path_exists(spark, location):
        read_table(spark, data_dir, "model_registry").write.parquet(location)
    return location


def register_winners(spark: SparkSession, registry_location: str, model_root: str,
                     winners: list[tuple[dict, object]], trained_at: datetime | None = None) -> DataFrame:
    """Append one registry entry per winner, saving each model at its own
    version folder; returns the new entries. ``trained_at`` defaults to now."""
    trained_at = trained_at or datetime.now(UTC)
    current = spark.read.schema(MODEL_REGISTRY).parquet(registry_location)
    versions = {r["horizon"]: r["version"] for r in
                registry.next_versions(current, [w["horizon"] for w, _ in winners]).collect()}
    next_id = (current.agg(F.max("entry_id")).first()[0] or 0) + 1
    rows = []
    for i, (w, model) in enumerate(winners):
        version = versions[w["horizon"]]
        location = registry.model_location(model_root, w["horizon"], version)
        model.write().overwrite().save(location)
        rows.append({"entry_id": next_id + i, "horizon": w["horizon"], "version": version,
                     "model_type": w["model_type"], "accuracy": w["accuracy"],
                     "roc_auc": w["roc_auc"], "precision": w["precision"], "recall": w["recall"],
                     "f1": w["f1"], "confidence_threshold": w["confidence_threshold"],
                     "train_rows": w["train_rows"], "test_rows": w["test_rows"],
                     "train_from": w["train_from"], "train_to": w["train_to"],
                     "test_from": w["test_from"], "test_to": w["test_to"],
                     "trained_at": trained_at, "model_file": location})
    entries = spark.createDataFrame(rows, MODEL_REGISTRY)
    entries.write.mode("append").parquet(registry_location)
    return entries


def train_models(spark: SparkSession, data_dir: str, registry_location: str | None = None,
                 model_root: str | None = None, horizons=LABEL_COLUMNS, tuned: bool = True,
                 families=training.FAMILIES, n_iter: int = 15, effort: float = 1.0) -> DataFrame:
    """Train, tune (unless ``tuned`` is false), select and register one
    classifier per horizon; returns the new registry entries."""
    return train_and_register(spark, data_dir, stored_features(spark, data_dir), registry_location, model_root, horizons,
                              tuned=tuned, families=families, n_iter=n_iter, effort=effort)


def train_and_register(spark: SparkSession, data_dir: str, features: DataFrame, registry_location: str | None = None,
                       model_root: str | None = None, horizons=LABEL_COLUMNS, **settings) -> DataFrame:
    """New registry entries of the models trained on ``features``."""
    winners = winners_of(train_candidates(features, horizons, **settings))
    return register_winners(spark, registry_table(spark, data_dir, registry_location),
                            model_root or scratch_location(spark, "models"), winners)


def current_scores(spark: SparkSession, rows: DataFrame, entries: DataFrame, with_label: bool = False) -> DataFrame:
    """(date, ticker, horizon, model_version, confidence) of ``rows`` by every
    horizon's current model among the registry ``entries``, with the label of
    the horizon if asked for. A model that can't be loaded fails the job."""
    labels = "label int, " if with_label else ""
    scored = spark.createDataFrame([], f"date date, ticker string, {labels}confidence double, horizon string, model_version string")
    for entry in registry.current_models(entries).collect():  # one per horizon
        model = PipelineModel.load(entry["model_file"])
        scored = scored.unionByName(training.score(model, rows, entry["horizon"] if with_label else None).withColumns(
            {"horizon": F.lit(entry["horizon"]), "model_version": F.lit(entry["version"])}))
    return scored


def with_saved_models(spark: SparkSession, entries: DataFrame) -> DataFrame:
    """The current registry entries whose model files exist."""
    current = registry.current_models(entries)
    saved = [row["entry_id"] for row in current.select("entry_id", "model_file").collect() if path_exists(spark, row["model_file"])]
    return current.where(F.col("entry_id").isin(saved))


def predict_latest(spark: SparkSession, features: DataFrame, entries: DataFrame, only_confident: bool = True) -> DataFrame:
    """Score each ticker's latest features with every horizon's current model:
    one row per ticker and horizon. A horizon without an entry gives NO_MODEL
    with null model_version, confidence and threshold."""
    latest = write_and_reload(spark, latest_features_of(features), "latest-features", global_order=False)
    everyone = latest.select("ticker", "date", F.explode(F.array(*map(F.lit, LABEL_COLUMNS))).alias("horizon"))
    scored = current_scores(spark, latest, entries)
    signals = scores.classify(scored, entries, only_confident).drop("date", "starred") \
        .join(scored.select("horizon", "model_version").distinct(), "horizon")
    return everyone.join(signals, ["ticker", "horizon"], "left").select(
        "ticker", "horizon", "date", "model_version", F.coalesce("signal", F.lit("NO_MODEL")).alias("signal"),
        "confidence", "threshold")


def predict_signals(spark: SparkSession, data_dir: str, registry_location: str | None = None, model_root: str | None = None,
                    only_confident: bool = True, families=training.FAMILIES, effort: float = 1.0) -> DataFrame:
    """Train, choose and register a model per horizon, then score the latest
    features of every ticker with the models of the registry."""
    registry_location = registry_table(spark, data_dir, registry_location)
    features = stored_features(spark, data_dir)
    new = train_and_register(spark, data_dir, features, registry_location, model_root, families=families, effort=effort)
    stored = spark.read.schema(MODEL_REGISTRY).parquet(registry_location)
    return predict_latest(spark, features, stored.join(new.select("entry_id"), "entry_id", "left_semi"), only_confident)


WALK_FORWARD = ("horizon string, window int, date date, ticker string, label int, confidence double, signal int, "
                "next_return double")


def walk_forward_scores_of(features: DataFrame, horizons=LABEL_COLUMNS, n: int = 10, threshold: float = 0.52,
                           spec: training.ModelSpec | None = None, parallelism: int = PARALLEL_FITS) -> DataFrame:
    """Per horizon, refit ``spec`` (the balanced boosted default) on each
    non-skipped window's training rows and score its test rows, with the next
    row's return within the window's test rows.

    The fits share one arranged table, which also holds the next returns, run
    side by side and store their scores, so that neither models nor a long plan
    pile up.
    """
    spark, spec = features.sparkSession, spec or training.default_spec("lgbm")
    windows = backtest.walk_forward_windows(features, n).where(~F.col("skipped")).collect()
    if not windows:
        return spark.createDataFrame([], WALK_FORWARD)
    location, day = scratch_location(spark, "walk-forward"), F.col("date")
    window_of_day = F.coalesce(*[F.when(day.between(w["test_from"], w["test_to"]), w["window"]) for w in windows])
    following = Window.partitionBy("ticker", "window").orderBy("date")
    rows = features.withColumn("window", window_of_day).withColumn("next_return", F.lead("return_1d").over(following))

    def refit(task: tuple) -> str:
        window, horizon = task
        path = f"{location}/{horizon}-{window['window']}"
        model = training.fit(shared.where(day < window["test_from"]), horizon, spec, FEATURE_COLUMNS, True)
        test = shared.where((F.col("window") == window["window"]) & F.col("next_return").isNotNull())
        training.score(model, test, horizon, keep=["window", "date", "ticker", "next_return"]) \
            .select(F.lit(horizon).alias("horizon"), "window", "date", "ticker", "label", "confidence",
                    (F.col("confidence") >= threshold).cast("int").alias("signal"), "next_return").write.parquet(path)
        return path

    most = max(window["train_rows"] for window in windows)
    with shared_rows(rows) as shared, ThreadPoolExecutor(side_by_side(most, parallelism)) as pool:
        paths = list(pool.map(refit, [(window, horizon) for window in reversed(windows) for horizon in horizons]))
    return spark.read.schema(WALK_FORWARD).parquet(*paths)


def walk_forward_scores(spark: SparkSession, data_dir: str, horizon: str = "target_1d",
                        n: int = 10, threshold: float = 0.52, effort: float = 1.0) -> DataFrame:
    """Walk-forward scores of one horizon."""
    return walk_forward_scores_small(spark, data_dir, [horizon], n, threshold, effort).drop("horizon")


def walk_forward_scores_small(spark: SparkSession, data_dir: str, horizons=LABEL_COLUMNS, n: int = 10,
                              threshold: float = 0.52, effort: float = 1.0) -> DataFrame:
    """Walk-forward scores of several horizons."""
    spec = training.reduced(training.default_spec("lgbm"), effort)
    return walk_forward_scores_of(stored_features(spark, data_dir), horizons, n, threshold, spec)


def walk_forward_backtest(spark: SparkSession, data_dir: str, horizons=LABEL_COLUMNS, n: int = 10,
                          threshold: float = 0.52, effort: float = 1.0) -> DataFrame:
    """Walk-forward refits per horizon, daily strategy and benchmark
    returns, and the side-by-side summary."""
    portfolio = backtest.daily_portfolio(walk_forward_scores_small(spark, data_dir, horizons, n, threshold, effort))
    return backtest.backtest_summary(backtest.performance_metrics(backtest.long_returns(portfolio)))


def monitor_models(spark: SparkSession, data_dir: str, registry_location: str | None = None, history: str | None = None,
                   fix: bool = False, checked_at: datetime | None = None, lookback_days: int = monitoring.LOOKBACK_DAYS,
                   effort: float = 1.0) -> DataFrame:
    """Score the recent rows with each horizon's current model, compare health
    and hit rate with the stored holdout metrics, detect feature drift and
    append the report to its history. With ``fix``, degraded horizons are
    retrained, untuned, into the registry. Returns the report.

    Without a registry of saved models, one is trained first. Without
    ``checked_at`` the report carries the current time.
    """
    features = stored_features(spark, data_dir)
    if registry_location is None:
        registry_location = registry_table(spark, data_dir, None)
        train_and_register(spark, data_dir, features, registry_location, effort=effort)
    entries = with_saved_models(spark, spark.read.schema(MODEL_REGISTRY).parquet(registry_location))
    recent = monitoring.recent_rows(features, lookback_days)
    scored = write_and_reload(spark, current_scores(spark, recent, entries, with_label=True), "recent-scores", global_order=False)
    checked_at = checked_at or datetime.now(UTC)
    report = monitoring.monitor_report(
        monitoring.model_health(scored, entries, lookback_days), monitoring.high_confidence_accuracy(scored, entries, lookback_days),
        monitoring.feature_drift(features, lookback_days), checked_at)
    latest = save_report(spark, report, history or scratch_location(spark, "monitor-history"), checked_at)
    degraded = [row["horizon"] for row in latest.where("status = 'DEGRADED'").collect()] if fix else []
    if degraded:
        train_and_register(spark, data_dir, features, registry_location, horizons=degraded, effort=effort)
    return latest


def retrain_degraded(spark: SparkSession, data_dir: str, registry_location: str | None = None,
                     model_root: str | None = None, effort: float = 1.0) -> DataFrame:
    """Retrain, untuned, only the horizons whose current model is DEGRADED
    on recent logged scores, and register the new winners."""
    registry_location = registry_table(spark, data_dir, registry_location)
    reg = spark.read.schema(MODEL_REGISTRY).parquet(registry_location)
    health = monitoring.model_health(labelled_scores(spark, data_dir), reg)
    degraded = [r["horizon"] for r in health.where(F.col("status") == "DEGRADED").collect()]
    if not degraded:
        return spark.createDataFrame([], MODEL_REGISTRY)
    return train_models(spark, data_dir, registry_location, model_root, degraded, tuned=False, effort=effort)


def score_news_sentiment(spark: SparkSession, data_dir: str, model_location: str | None = None) -> DataFrame:
    """Learn sentiment from scored news, save the model at ``model_location``
    and score all news with the saved model."""
    news = write_and_reload(spark, news_frame(spark, data_dir), "news", global_order=False)
    model_location = model_location or f"{scratch_location(spark, 'models')}/news_sentiment"
    earlier, _ = news_model.split_scored(news)
    news_model.fit_sentiment(earlier).write().overwrite().save(model_location)
    return news_model.score_sentiment(PipelineModel.load(model_location), news)


# DuckDB statements stating what the jobs above return.

_CAL = """
dates AS (SELECT DISTINCT date FROM features),
ranked AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS d FROM dates),
cut AS (SELECT date AS cutoff FROM ranked WHERE pos = floor(d * 0.8)),
train AS (SELECT f.* FROM features f, cut WHERE f.date < cut.cutoff)"""

TIME_SPLIT_CUTOFF_SQL = f"""WITH {FEATURES_CTE}, {_CAL}
SELECT c.cutoff, count(*) FILTER (WHERE f.date < c.cutoff) AS train_rows,
       count(*) FILTER (WHERE f.date >= c.cutoff) AS test_rows,
       min(f.date) FILTER (WHERE f.date < c.cutoff) AS train_from,
       max(f.date) FILTER (WHERE f.date < c.cutoff) AS train_to,
       min(f.date) FILTER (WHERE f.date >= c.cutoff) AS test_from,
       max(f.date) FILTER (WHERE f.date >= c.cutoff) AS test_to
FROM features f, cut c GROUP BY c.cutoff"""

TIME_SERIES_FOLDS_SQL = f"""WITH {FEATURES_CTE}, {_CAL},
pos AS (SELECT date, ticker, row_number() OVER (ORDER BY date, ticker) - 1 AS position,
               count(*) OVER () AS n FROM train)
SELECT date, ticker, CAST(position AS BIGINT) AS position,
       CASE WHEN n // 6 > 0 AND position >= n - 5 * (n // 6)
            THEN CAST(floor((position - (n - 5 * (n // 6))) / (n // 6)) AS INTEGER) END AS test_fold
FROM pos"""

CLASS_WEIGHTS_SQL = f"""WITH {FEATURES_CTE}, {_CAL}
{" UNION ALL ".join(f"SELECT '{h}' AS horizon, count(*) AS n, count(*) FILTER (WHERE {h} = 1) AS n_up, count(*) FILTER (WHERE {h} = 0) AS n_down, count(*) / nullif(2 * count(*) FILTER (WHERE {h} = 1), 0) AS weight_up, count(*) / nullif(2 * count(*) FILTER (WHERE {h} = 0), 0) AS weight_down FROM train" for h in LABEL_COLUMNS)}"""

STANDARDIZE_FEATURES_SQL = f"""WITH {FEATURES_CTE}, {_CAL}
{" UNION ALL ".join(f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_samp({c}) AS std FROM train" for c in FEATURE_COLUMNS)}"""

_HOLDOUT = f"""WITH {FEATURES_CTE}, {_CAL}
SELECT f.date, f.ticker, f.target_1d AS label FROM features f, cut WHERE f.date >= cut.cutoff"""

# The holdout rows and labels are fixed; confidences depend on the solver.
HOLDOUT_ROWS_SQL = _HOLDOUT
