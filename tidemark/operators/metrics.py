"""Classification metrics of scores against labels, per group.

All metrics are aggregates, so they run as partial plus final
aggregation. The exact ROC AUC needs the score order; it is assembled
from per-score counts, prefix sums inside score buckets and bucket
offsets, so no single task ever sorts all scores of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 4096
APPROX_AUC_BINS = 10000
# Candidate confidence cut-offs, highest first, in exact hundredths.
THRESHOLD_CANDIDATES = [0.70, 0.68, 0.66, 0.64, 0.62, 0.60, 0.58, 0.56, 0.54, 0.52]
DEFAULT_THRESHOLD = 0.52
MIN_ROWS_AT_THRESHOLD = 100
MIN_PRECISION = 0.54


def _bucket(score: Column, buckets: int) -> Column:
    """A monotone map of scores in [0, 1] to ``buckets`` ordered buckets;
    scores outside fall into the end buckets, which keeps the order."""
    return F.least(F.greatest(F.floor(score * buckets), F.lit(0)),
                   F.lit(buckets - 1)).cast("int")


def _auc_from_counts(counts: DataFrame, group: list[str], order: str,
                     buckets: int, exact: bool) -> DataFrame:
    """AUC per group from rows (group..., order, pos, neg) with one row per
    distinct ``order`` value (exact) or per bin (approximate)."""
    counts = counts.withColumn("__b", _bucket(F.col(order), buckets))
    if exact:
        within = Window.partitionBy(*group, "__b").orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1)
        counts = counts.withColumn("__neg_in_bucket",
                                   F.coalesce(F.sum("neg").over(within), F.lit(0)))
    else:
        counts = counts.withColumn("__neg_in_bucket", F.lit(0))
    totals = counts.groupBy(*group, "__b").agg(F.sum("neg").alias("__bneg"))
    before = Window.partitionBy(*group).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bneg").over(before), F.lit(0)))
    # One row per group and bucket: at most groups x buckets rows.
    joined = counts.join(F.broadcast(offsets.select(*group, "__b", "__offset")),
                         [*group, "__b"])
    below = F.col("__offset") + F.col("__neg_in_bucket")
    return joined.groupBy(*group).agg(
        F.sum("pos").alias("__p"), F.sum("neg").alias("__n"),
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("__num")
    ).select(*group, F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                            F.try_divide(F.col("__num"), F.col("__p") * F.col("__n"))).alias("auc"),
             F.col("__p").alias("positives"), (F.col("__p") + F.col("__n")).alias("rows"))


def score_counts(scored: DataFrame, group: list[str], score: str = "confidence",
                 label: str = "label") -> DataFrame:
    """Label counts per group and distinct score: (group..., score, pos,
    neg). Exact AUC and accuracy both follow from this table."""
    return scored.groupBy(*group, score).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label)).cast("bigint").alias("neg"))


def roc_auc_from_counts(counts: DataFrame, group: list[str], score: str = "confidence") -> DataFrame:
    """Exact AUC per group from :func:`score_counts` rows."""
    auc = _auc_from_counts(counts, group, score, AUC_BUCKETS, exact=True)
    return auc.select(*group, F.col("rows").cast("bigint"),
                      F.col("positives").cast("bigint"), "auc")


def roc_auc(scored: DataFrame, group: str | list[str] = "horizon",
            score: str = "confidence", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: the share of (1, 0) label pairs whose
    label-1 score is higher, ties counting half; null with one class.
    Columns: group..., rows, positives, auc."""
    group = [group] if isinstance(group, str) else list(group)
    counts = score_counts(scored, group, score, label)
    auc = _auc_from_counts(counts, group, score, AUC_BUCKETS, exact=True)
    return auc.select(*group, F.col("rows").cast("bigint"),
                      F.col("positives").cast("bigint"), "auc")


def approx_roc_auc(scored: DataFrame, group: str | list[str] = "horizon",
                   score: str = "confidence", label: str = "label",
                   bins: int = APPROX_AUC_BINS) -> DataFrame:
    """ROC AUC from a histogram of ``bins`` equal-width score bins over
    [0, 1]: pairs within one bin count half, so the error is at most the
    share of (1, 0) pairs sharing a bin. One aggregation of fixed size."""
    group = [group] if isinstance(group, str) else list(group)
    binned = scored.withColumn("__bin", _bucket(F.col(score), bins))
    counts = binned.groupBy(*group, "__bin").agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label)).cast("bigint").alias("neg"))
    counts = counts.withColumn("__bin_score", (F.col("__bin") + 0.5) / bins)
    auc = _auc_from_counts(counts.drop("__bin"), group, "__bin_score", bins, exact=False)
    return auc.select(*group, F.col("rows").cast("bigint"),
                      F.col("positives").cast("bigint"), "auc")


def predicted_up(score: str = "confidence") -> Column:
    """A score calls UP when it is above 0.5; 0.5 itself calls DOWN."""
    return F.col(score) > 0.5


def classification_metrics(scored: DataFrame, group: str = "horizon",
                           score: str = "confidence", label: str = "label") -> DataFrame:
    """Accuracy, precision, recall and F1 of the UP calls per group; a zero
    denominator gives 0; rounded to 4 decimals."""
    up, pos = predicted_up(score), F.col(label) == 1
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(up == pos).alias("__correct"),
        F.count_if(up & pos).alias("__tp"),
        F.count_if(up).alias("__called"),
        F.count_if(pos).alias("__actual"))

    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))

    out = agg.select(group, "rows",
                     share("__correct", "rows").alias("accuracy"),
                     share("__tp", "__called").alias("precision"),
                     share("__tp", "__actual").alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1).select(
        group, "rows", *[F.round(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1")])


def confidence_threshold(scored: DataFrame, group: str = "horizon",
                         score: str = "confidence", label: str = "label",
                         candidates: list[float] = THRESHOLD_CANDIDATES,
                         min_rows: int = MIN_ROWS_AT_THRESHOLD,
                         min_precision: float = MIN_PRECISION) -> DataFrame:
    """Per group, the highest candidate cut-off with at least ``min_rows``
    scores at or above it whose mean label is at least ``min_precision``;
    else the default 0.52, itself the last candidate. One pass of
    conditional counts gives both the choice and its row count and
    precision."""
    if DEFAULT_THRESHOLD not in candidates:
        raise ValueError("the default cut-off must be a candidate")
    s, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(candidates):
        aggs += [F.count_if(s >= t).alias(f"__n{i}"), F.sum(F.when(s >= t, y)).alias(f"__u{i}")]
    agg = scored.groupBy(group).agg(*aggs)
    default = candidates.index(DEFAULT_THRESHOLD)
    chosen = [F.lit(candidates[default]), F.col(f"__n{default}"),
              F.try_divide(F.col(f"__u{default}"), F.col(f"__n{default}"))]
    for i in reversed(range(len(candidates))):
        ok = ((F.col(f"__n{i}") >= min_rows)
              & (F.try_divide(F.col(f"__u{i}"), F.col(f"__n{i}")) >= min_precision))
        chosen = [F.when(ok, v).otherwise(c) for v, c in zip(
            [F.lit(candidates[i]), F.col(f"__n{i}"),
             F.try_divide(F.col(f"__u{i}"), F.col(f"__n{i}"))], chosen)]
    return agg.select(group, chosen[0].alias("threshold"),
                      chosen[1].alias("rows_at_threshold"),
                      chosen[2].cast("double").alias("precision_at_threshold"))
