"""The model registry: an append-only table of trained models.

There is no current flag: the highest version of a horizon is current.
A new winner gets ``v{entries + 1}`` and its own model location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import keep_one
from tidemark.operators.scores import version_number


def current_models(registry: DataFrame) -> DataFrame:
    """One row per horizon: its entry with the highest version number."""
    return keep_one(registry, ["horizon"], [version_number("version").desc()])


def current_model_per_horizon(registry: DataFrame) -> DataFrame:
    return current_models(registry).select(
        "horizon", "version", "model_type", "model_file", "confidence_threshold",
        "accuracy", "roc_auc", "trained_at")


def next_versions(registry: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """The version each listed horizon's new winner receives and the
    version it replaces as current (null when the horizon has none)."""
    spark = registry.sparkSession
    wanted = spark.createDataFrame([(h,) for h in dict.fromkeys(horizons)], "horizon string")
    counts = registry.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("__entries"),
        F.max_by("version", version_number("version")).alias("previous_version"))
    return wanted.join(counts, "horizon", "left").select(
        "horizon",
        F.concat(F.lit("v"), (F.coalesce("__entries", F.lit(0)) + 1).cast("string")).alias("version"),
        "previous_version")


def model_location(root: str, horizon: str, version: str) -> str:
    """Each version gets its own folder; a location is never reused."""
    return f"{root.rstrip('/')}/{horizon}/{version}"
