"""Chronological splits, class weights, scaling and the three classifier
families, fitted and scored with Spark MLlib.

Every split is by date order. Global positions are built from a calendar
of distinct dates (one row per trading day) plus a row number within each
date, so no step sorts the whole feature table in one task. Only
per-model scalars (split sizes, class weights, chosen settings) reach the
driver.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import FEATURE_COLUMNS, LABEL_COLUMNS

TRAIN_SHARE = 0.8
N_FOLDS = 5
SEED = 42
# Layout of the rows of one fit: at least so many partitions, and more for
# large tables.
FIT_PARTITIONS = 8
ROWS_PER_FIT_PARTITION = 500_000
FAMILIES = ("rf", "xgboost", "lgbm")
# Most trees of a forest that are grown at once. A pass over the rows keeps
# counts for every tree, in memory that many trees would exhaust.
TREES_AT_ONCE = 50
# Column of the confidence that a constant model gives.
CONSTANT = "constant_confidence"
# Columns of the votes of the parts of a large forest.
VOTES = "forest_votes"
# Column of a row's features as one vector.
VECTOR = "assembled"
# MLlib caps tree depth at 30; an unlimited depth maps to it.
MAX_DEPTH = 30


# Splits ---------------------------------------------------------------------

def cutoff_date(features: DataFrame, train_share: float = TRAIN_SHARE) -> Column:
    """The date at zero-based position floor(share * D) of the D sorted
    distinct dates, as a scalar subquery."""
    dates = features.select("date").distinct()
    d = dates.agg(F.count(F.lit(1))).scalar()
    ranked = dates.withColumn("__pos", F.row_number().over(Window.orderBy("date")) - 1)
    return ranked.where(F.col("__pos") == F.floor(d * train_share)).agg(F.max("date")).scalar()


def time_split(features: DataFrame, train_share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows dated before the cutoff, and on or after it.
    No gap separates them."""
    cutoff = cutoff_date(features, train_share)
    return features.where(F.col("date") < cutoff), features.where(F.col("date") >= cutoff)


def time_split_report(features: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """One row: cutoff, rows and date range of each side."""
    cutoff = cutoff_date(features, train_share)
    train = F.col("date") < cutoff
    return features.agg(
        F.count_if(train).alias("train_rows"), F.count_if(~train).alias("test_rows"),
        F.min(F.when(train, F.col("date"))).alias("train_from"),
        F.max(F.when(train, F.col("date"))).alias("train_to"),
        F.min(F.when(~train, F.col("date"))).alias("test_from"),
        F.max(F.when(~train, F.col("date"))).alias("test_to"),
    ).select(cutoff.alias("cutoff"), "train_rows", "test_rows", "train_from", "train_to",
             "test_from", "test_to")


def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``position``: the zero-based index in (date, ticker) order, from
    per-date offsets (a small calendar) and a row number within the date."""
    per_day = rows.groupBy("date").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_day.select("date", F.coalesce(F.sum("__n").over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    within = F.row_number().over(Window.partitionBy("date").orderBy("ticker")) - 1
    # The calendar holds one row per trading day: a bounded broadcast.
    return (rows.join(F.broadcast(offsets), "date")
            .withColumn("position", (F.col("__off") + within).cast("bigint")).drop("__off"))


def fold_of_position(position: Column, n: int, folds: int = N_FOLDS) -> Column:
    """Expanding folds: with t = n // (folds + 1), fold i tests positions
    [n - (folds-i)*t, n - (folds-1-i)*t); earlier positions are never
    tested."""
    t = n // (folds + 1)
    if t == 0:
        return F.lit(None).cast("int")
    start = n - folds * t
    return F.when(position >= start, F.floor((position - start) / t).cast("int"))


def time_series_folds(train: DataFrame, folds: int = N_FOLDS) -> DataFrame:
    """Per training row: date, ticker, position and the fold testing it."""
    n = train.count()
    positioned = with_positions(train.select("date", "ticker"))
    return positioned.select("date", "ticker", "position",
                             fold_of_position(F.col("position"), n, folds).alias("test_fold"))


# Class weights and scaling -----------------------------------------------------

def class_weights(train: DataFrame, horizons: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Per horizon: rows, rows per class and balanced weights n / (2 n_c),
    null for an absent class."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(h).alias("label")) for h in horizons
    ])).alias("x")).select("x.*")
    agg = long.groupBy("horizon").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col("label") == 1).alias("n_up"),
                                      F.count_if(F.col("label") == 0).alias("n_down"))
    return agg.select("horizon", "n", "n_up", "n_down",
                      F.try_divide(F.col("n"), 2 * F.col("n_up")).cast("double").alias("weight_up"),
                      F.try_divide(F.col("n"), 2 * F.col("n_down")).cast("double").alias("weight_down"))


def feature_scaling(train: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Training mean and sample std of every feature: one aggregation."""
    stats = train.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std")).alias(f"s{i}")
                        for i, c in enumerate(columns)])
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"s{i}.mean").alias("mean"),
                 F.col(f"s{i}.std").alias("std")) for i, c in enumerate(columns)])).alias("x")
    ).select("x.*")


# Model families -------------------------------------------------------------

@dataclass
class ModelSpec:
    """One classifier family with its settings. ``balanced`` adds class
    weights; ``params`` are MLlib parameters."""
    family: str
    params: dict = field(default_factory=dict)
    balanced: bool = False

    def estimators(self, label: str, weight_col: str | None) -> list:
        """What to fit: one estimator, or one for each part of a large forest."""
        common = {"featuresCol": "scaled", "labelCol": label, "seed": SEED}
        if weight_col:
            common["weightCol"] = weight_col
        if self.family == "rf":
            trees = self.params["numTrees"]
            if trees <= TREES_AT_ONCE:
                return [RandomForestClassifier(**common, **self.params)]
            parts = -(-trees // TREES_AT_ONCE)
            return [RandomForestClassifier(**{
                **common, **self.params, "numTrees": trees // parts + (i < trees % parts), "seed": SEED + i,
                "rawPredictionCol": f"{VOTES}_{i}", "probabilityCol": f"probability_{i}", "predictionCol": f"prediction_{i}"})
                for i in range(parts)]
        return [GBTClassifier(**common, **self.params)]


def reduced(spec: ModelSpec, effort: float) -> ModelSpec:
    """``spec`` with that share of its trees or boosting rounds, at least two."""
    size = "numTrees" if spec.family == "rf" else "maxIter"
    return replace(spec, params={**spec.params, size: max(2, round(spec.params[size] * effort))})


def default_spec(family: str) -> ModelSpec:
    """The untuned settings of each family: a balanced random forest, an
    unweighted boosted ensemble, and a balanced boosted ensemble whose
    63-leaf limit is mapped to depth 6."""
    if family == "rf":
        return ModelSpec("rf", {"numTrees": 300, "maxDepth": 8, "minInstancesPerNode": 20,
                                "featureSubsetStrategy": "sqrt"}, balanced=True)
    if family == "xgboost":
        return ModelSpec("xgboost", {"maxIter": 300, "maxDepth": 5, "stepSize": 0.05,
                                     "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8",
                                     "lossType": "logistic"})
    if family == "lgbm":
        return ModelSpec("lgbm", {"maxIter": 500, "maxDepth": 6, "stepSize": 0.05,
                                  "subsamplingRate": 1.0, "featureSubsetStrategy": "0.8",
                                  "lossType": "logistic"}, balanced=True)
    raise ValueError(f"unknown family {family!r}")


def leaves_to_depth(leaves: int, depth: int) -> int:
    """A leaf limit as a depth limit: min(depth, ceil(log2(leaves)))."""
    return min(depth, (leaves - 1).bit_length())


def search_space(family: str) -> list[ModelSpec]:
    """The distinct settings of the family's search grid. Leaf limits that
    give the same depth limit would otherwise repeat settings."""
    return list({str(spec): spec for spec in _search_grid(family)}.values())


def _search_grid(family: str) -> list[ModelSpec]:
    if family == "rf":
        grid = itertools.product([200, 300, 500], [6, 8, 10, None], [10, 20, 40])
        return [ModelSpec("rf", {"numTrees": t, "maxDepth": d or MAX_DEPTH, "minInstancesPerNode": m,
                                 "featureSubsetStrategy": "sqrt"}, balanced=True) for t, d, m in grid]
    if family == "xgboost":
        grid = itertools.product([200, 300, 500], [3, 5, 7], [0.01, 0.05, 0.1], [0.7, 0.8, 1.0])
        return [ModelSpec("xgboost", {"maxIter": r, "maxDepth": d, "stepSize": s, "subsamplingRate": u,
                                      "featureSubsetStrategy": "0.8", "lossType": "logistic"})
                for r, d, s, u in grid]
    if family == "lgbm":
        grid = itertools.product([300, 500, 700], [31, 63, 127], [0.01, 0.05, 0.1], [4, 6, 8])
        return [ModelSpec("lgbm", {"maxIter": r, "maxDepth": leaves_to_depth(lv, d), "stepSize": s,
                                   "subsamplingRate": 1.0, "featureSubsetStrategy": "0.8",
                                   "lossType": "logistic"}, balanced=True)
                for r, lv, s, d in grid]
    raise ValueError(f"unknown family {family!r}")


def sample_settings(family: str, n_iter: int = 15, seed: int = SEED) -> list[ModelSpec]:
    """``n_iter`` distinct settings drawn from the family's grid."""
    space = search_space(family)
    return random.Random(seed).sample(space, min(n_iter, len(space)))


def constant_model(confidence: float) -> PipelineModel:
    """A model that gives every row the same confidence."""
    return PipelineModel([SQLTransformer(statement=f"SELECT *, CAST({confidence} AS DOUBLE) AS {CONSTANT} FROM __THIS__")])


def arranged(rows: DataFrame, n: int | None = None) -> DataFrame:
    """``rows``, ``n`` in number, as fits need them: dealt by a hash of their
    key and sorted.

    Bagging and split search depend on which rows share a partition. In this
    layout equal data and seeds give equal models however the table was stored.
    """
    partitions = max(FIT_PARTITIONS, -(-(rows.count() if n is None else n) // ROWS_PER_FIT_PARTITION))
    return rows.repartition(partitions, "date", "ticker").sortWithinPartitions("date", "ticker")


def assembler(columns: list[str] = FEATURE_COLUMNS) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol=VECTOR)


def with_vectors(rows: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``rows`` with their features as one vector in place of ``columns``. A fit
    reads its rows several times, so a kept table should hold the vectors."""
    return assembler(columns).transform(rows).drop(*columns)


def fit(train: DataFrame, label: str, spec: ModelSpec,
        columns: list[str] = FEATURE_COLUMNS, is_arranged: bool = False) -> PipelineModel:
    """Assemble, z-score with training mean and sample std, and fit. Rows of
    one label only give a constant model of that label.

    The rows are arranged and kept for this fit. Fits that share rows should
    pass a kept table of :func:`arranged` rows :func:`with_vectors`, or a part
    of it, instead.
    """
    n, up = train.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1)).first()
    if not n:
        raise ValueError(f"no rows to learn {label} from")
    if up in (0, n):
        return constant_model(float(up > 0))
    rows = train if is_arranged else with_vectors(
        arranged(train.select("date", "ticker", label, *columns), n), columns).persist()
    prepared = rows.withColumn(label, F.col(label).cast("double"))
    if spec.balanced:
        prepared = prepared.withColumn("weight", F.when(F.col(label) == 1, n / (2 * up)).otherwise(n / (2 * (n - up))))
    try:
        scaler = StandardScaler(inputCol=VECTOR, outputCol="scaled", withMean=True, withStd=True).fit(prepared)
        scaled = scaler.transform(prepared)
        models = [estimator.fit(scaled) for estimator in spec.estimators(label, "weight" if spec.balanced else None)]
        # A forest holds its training summary and so the session, which can't be
        # sent to tasks once a query was observed. The copy has no summary.
        return PipelineModel([assembler(columns), scaler, *(model.copy() for model in models)])
    finally:
        if not is_arranged:
            rows.unpersist()


def score(model: PipelineModel, rows: DataFrame, label: str | None = None,
          keep: list[str] | None = None) -> DataFrame:
    """Rows, with or without vectors, with ``confidence``, the modelled
    probability of label 1."""
    keep = keep or ["date", "ticker"]
    if VECTOR in rows.columns:
        model = PipelineModel([stage for stage in model.stages if not isinstance(stage, VectorAssembler)])
    out = model.transform(rows)
    votes = [vector_to_array(name) for name in out.columns if name.startswith(VOTES)]
    if CONSTANT in out.columns:
        confidence = F.col(CONSTANT)
    elif votes:  # every tree has one vote, shared out between the labels
        confidence = sum(vote[1] for vote in votes) / sum(vote[0] + vote[1] for vote in votes)
    else:
        confidence = vector_to_array("probability").getItem(1)
    labels = [F.col(label).cast("int").alias("label")] if label else []
    return out.select(*keep, *labels, confidence.alias("confidence"))
