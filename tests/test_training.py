"""Model fitting on planted signals, save and load, selection and the
registry, with small settings so that each fit takes seconds."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pytest import approx

from feed_checks import data_dir
from tidemark.operators import metrics, registry, training
from tidemark.plans import training as jobs
from tidemark.schemas import FEATURE_COLUMNS, LABEL_COLUMNS, MODEL_REGISTRY
from tidemark.sources.tables import read_table

SMALL_RF = training.ModelSpec("rf", {"numTrees": 20, "maxDepth": 4, "minInstancesPerNode": 5,
                                     "featureSubsetStrategy": "sqrt"}, balanced=True)
SMALL_GBT = training.ModelSpec("lgbm", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.3,
                                        "featureSubsetStrategy": "0.8"}, balanced=True)


def planted(spark, n=1200, signal=True, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURE_COLUMNS)))
    y = (x[:, 0] > 0).astype(int) if signal else rng.integers(0, 2, n)
    start = dt.date(2015, 1, 1)
    rows = [(start + dt.timedelta(days=i // 3), f"T{i % 3}", *map(float, x[i]), *([int(y[i])] * 5))
            for i in range(n)]
    schema = ("date date, ticker string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
              + ", " + ", ".join(f"{c} int" for c in LABEL_COLUMNS))
    return spark.createDataFrame(rows, schema)


def auc(scored):
    return metrics.roc_auc(scored.withColumn("h", F.lit(1)), "h").first()["auc"]


def test_planted_signal_is_learned_and_noise_is_not(spark):
    for spec in (SMALL_RF, SMALL_GBT):
        train, test = training.time_split(planted(spark))
        model = training.fit(train, "target_1d", spec)
        assert auc(training.score(model, test, "target_1d")) > 0.9
    train, test = training.time_split(planted(spark, signal=False))
    noise = auc(training.score(training.fit(train, "target_1d", SMALL_RF), test, "target_1d"))
    assert 0.35 < noise < 0.65


def test_save_and_load_keep_scores(spark):
    train, test = training.time_split(planted(spark))
    model = training.fit(train, "target_1d", SMALL_RF)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.write().overwrite().save(path)
    a = {(r["date"], r["ticker"]): r["confidence"] for r in training.score(model, test).collect()}
    b = {(r["date"], r["ticker"]): r["confidence"]
         for r in training.score(PipelineModel.load(path), test).collect()}
    assert a == b


def observe(spark):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()


def test_tuning_works_after_an_observed_query(spark):
    observe(spark)
    _, results = jobs.tune(training.time_split(planted(spark, n=600))[0], "target_1d", "rf", n_iter=1, folds=2, effort=0.01)
    assert [score is not None for *_, score in results] == [True]


def test_forest_scores_after_an_observed_query(spark):
    observe(spark)
    train, test = training.time_split(planted(spark, n=600))
    model = training.fit(train, "target_1d", SMALL_RF)
    assert len(training.score(model, test).collect()) == test.count()


def test_no_fold_trains_after_its_test_rows(spark):
    train, _ = training.time_split(planted(spark))
    folds = training.time_series_folds(train).collect()
    n = len(folds)
    t = n // 6
    by_fold = {}
    for r in folds:
        by_fold.setdefault(r["test_fold"], []).append(r["position"])
    assert sorted(k for k in by_fold if k is not None) == [0, 1, 2, 3, 4]
    for k in range(5):
        assert min(by_fold[k]) == n - (5 - k) * t and len(by_fold[k]) == t
    assert sorted(r["position"] for r in folds) == list(range(n))


def test_tuning_scores_each_setting(spark):
    train, _ = training.time_split(planted(spark, n=900))
    best, results = jobs.tune(train, "target_1d", "rf", n_iter=2)
    assert len(results) == 2 and all(r[2] is not None and r[2] > 0.8 for r in results)
    assert best.params in [r[1] for r in results]


def test_selection_ties_go_to_the_simplest_family():
    cands = [{"model_type": "lgbm", "roc_auc": 0.61}, {"model_type": "rf", "roc_auc": 0.61},
             {"model_type": "xgboost", "roc_auc": 0.6}]
    assert jobs.select_best(cands)["model_type"] == "rf"
    assert jobs.select_best([{"model_type": "rf", "roc_auc": None}]) is None


def test_register_and_predict(spark):
    features = planted(spark)
    root = tempfile.mkdtemp(prefix="registry-")
    reg_path = os.path.join(root, "registry")
    read_table(spark, data_dir("sf0.01"), "model_registry").write.parquet(reg_path)
    train, test = training.time_split(features)
    model = training.fit(train, "target_1d", SMALL_RF)
    m = jobs.holdout_metrics(training.score(model, test, "target_1d"))
    split = training.time_split_report(features).first()
    winner = {"horizon": "target_1d", "model_type": "rf", **m, **{k: split[k] for k in (
        "train_rows", "test_rows", "train_from", "train_to", "test_from", "test_to")}}
    entries = jobs.register_winners(spark, reg_path, os.path.join(root, "models"), [(winner, model)])
    entry = entries.first()
    assert entry["version"] == "v5" and entry["model_file"].endswith("target_1d/v5")
    reg = spark.read.schema(MODEL_REGISTRY).parquet(reg_path)
    assert registry.current_models(reg).where("horizon = 'target_1d'").first()["version"] == "v5"
    signals = jobs.predict_latest(spark, features, jobs.with_saved_models(spark, reg))
    one_day = signals.where("horizon = 'target_1d'").collect()
    assert len(one_day) == 3 and all(r["signal"] in ("UP", "DOWN", "HOLD") and r["model_version"] == "v5" for r in one_day)
    # Entries whose model files do not exist give NO_MODEL.
    others = signals.where("horizon != 'target_1d'").collect()
    assert len(others) == 12 and all(r["signal"] == "NO_MODEL" and r["confidence"] is r["threshold"] is r["model_version"] is None
                                     for r in others)


def test_rows_of_one_label_give_that_label(spark):
    features = planted(spark, n=60).withColumn("target_1d", F.lit(1)).withColumn("target_5d", F.lit(0))
    for horizon, expected in (("target_1d", 1.0), ("target_5d", 0.0)):
        model = training.fit(features, horizon, SMALL_RF)
        path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
        model.save(path)
        scored = training.score(PipelineModel.load(path), features, horizon).collect()
        assert len(scored) == 60 and {(row.label, row.confidence) for row in scored} == {(int(expected), expected)}


def test_a_failing_family_does_not_stop_the_others(spark, monkeypatch):
    fit = training.fit

    def failing(train, label, spec, *args):
        if spec.family == "xgboost":
            raise ArithmeticError("made up")
        return fit(train, label, training.reduced(spec, 0.01), *args)

    monkeypatch.setattr(training, "fit", failing)
    candidates = jobs.train_candidates(planted(spark), ["target_1d"], effort=0.01)
    assert [(entry["model_type"], entry["error"], model is None) for entry, model in candidates] == [
        ("rf", None, False), ("xgboost", "ArithmeticError: made up", True), ("lgbm", None, False)]
    assert [entry["model_type"] for entry, _ in jobs.winners_of(candidates)] in (["rf"], ["lgbm"])


def test_walk_forward_rows_labels_and_returns_are_exact(spark):
    """Also for a horizon whose training rows have one label only."""
    features = planted(spark, n=3600).withColumn("target_5d", F.lit(0))
    found = jobs.walk_forward_scores_of(features, ["target_1d", "target_5d"], n=4, spec=SMALL_RF).collect()
    rows = sorted((r.date, r.ticker, r.target_1d, r.return_1d) for r in features.collect())
    dates, expected = sorted({row[0] for row in rows}), set()
    size = len(dates) // 5
    for k in range(1, 5):
        window = dates[len(dates) - (5 - k) * size:][:size]
        if sum(row[0] < window[0] for row in rows) >= 1000:
            for ticker in ("T0", "T1", "T2"):
                mine = [row for row in rows if row[1] == ticker and row[0] in set(window)]
                for (date, _, label, _), (*_, following) in zip(mine, mine[1:]):
                    expected |= {("target_1d", k, date, ticker, label, following), ("target_5d", k, date, ticker, 0, following)}
    assert {(r.horizon, r.window, r.date, r.ticker, r.label, r.next_return) for r in found} == expected and len(found) == len(expected)
    assert all(r.signal == (r.confidence >= 0.52) for r in found)
    assert {r.confidence for r in found if r.horizon == "target_5d"} == {0.0}


def test_equal_features_stored_apart_give_equal_confidences(spark):
    features, found = planted(spark), []
    for order in ("ticker", "return_1d"):
        path = os.path.join(tempfile.mkdtemp(prefix="features-"), "f")
        features.repartition(3, order).write.parquet(path)
        _, scored = jobs.fit_and_score_holdout(spark.read.parquet(path), "target_1d", SMALL_RF)
        found.append(sorted(map(tuple, scored.collect())))
    assert found[0] == found[1]
    _, test = training.time_split(features)
    assert [row[:3] for row in found[0]] == sorted((r.date, r.ticker, r.target_1d) for r in test.collect())


def test_fits_share_one_shuffle_of_the_rows(spark, monkeypatch):
    features, calls = planted(spark), []
    repartition = type(features).repartition
    monkeypatch.setattr(type(features), "repartition", lambda rows, *args: calls.append(args) or repartition(rows, *args))
    for run in (lambda: jobs.train_candidates(features, ["target_1d"], ["rf", "lgbm"], effort=0.01),
                lambda: jobs.tune(features, "target_1d", "rf", n_iter=1, folds=2, effort=0.01)):
        calls.clear()
        run()
        assert len(calls) == 1


def test_shared_rows_hold_vectors_that_score_like_features(spark):
    train, test = training.time_split(planted(spark))
    for spec in (SMALL_RF, SMALL_GBT):
        with jobs.shared_rows(train) as shared:
            assert not {*FEATURE_COLUMNS} & {*shared.columns}
            model = training.fit(shared, "target_1d", spec, FEATURE_COLUMNS, True)
        scores = [sorted(map(tuple, training.score(model, rows, "target_1d").collect()))
                  for rows in (test, training.with_vectors(test))]
        assert scores[0] == scores[1] and len(scores[0]) == test.count()


def test_a_large_forest_grows_in_parts_whose_trees_count_alike(spark, monkeypatch):
    monkeypatch.setattr(training, "TREES_AT_ONCE", 8)
    train, test = training.time_split(planted(spark))
    model = training.fit(train, "target_1d", SMALL_RF)
    forests = model.stages[2:]
    assert [forest.getNumTrees for forest in forests] == [7, 7, 6]
    assert len({tree.toDebugString for forest in forests for tree in forest.trees}) == 20
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.save(path)
    found = {(r.date, r.ticker): r.confidence for r in training.score(PipelineModel.load(path), test).collect()}
    expected = {(r.date, r.ticker): sum(n * r[f"probability_{i}"][1] for i, n in enumerate([7, 7, 6])) / 20
                for r in model.transform(test).collect()}
    assert found == approx(expected) and len(found) == test.count()
    assert auc(training.score(model, test, "target_1d")) > 0.9


def test_latest_features_are_found_once_for_all_models(spark, monkeypatch):
    features = planted(spark, n=60)
    root = tempfile.mkdtemp(prefix="models-")
    entries = []
    for i, horizon in enumerate(LABEL_COLUMNS):
        training.constant_model(0.75).save(f"{root}/{horizon}")
        entries.append({"entry_id": i, "horizon": horizon, "version": "v1", "confidence_threshold": 0.6,
                        "model_file": f"{root}/{horizon}"})
    names = MODEL_REGISTRY.fieldNames()
    registered = spark.createDataFrame([tuple(entry.get(name) for name in names) for entry in entries], MODEL_REGISTRY)
    latest = jobs.latest_features_of
    counted = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(jobs, "latest_features_of", lambda rows: latest(rows.mapInArrow(count_rows, rows.schema)))
    signals = jobs.predict_latest(spark, features, registered).collect()
    assert len(signals) == 15 and {row.signal for row in signals} == {"UP"}
    assert counted.value == 60
