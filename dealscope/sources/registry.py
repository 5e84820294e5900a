"""The run registry: one row per past training run, with its feature lists and
ranked per-model results.

Runs are few, but their ``results`` arrays are read with ``posexplode`` so that
the order of entries is kept (the first entry for a model name wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5


def latest_run(registry: DataFrame) -> DataFrame:
    """The run with the latest ``trained_at`` (ties: greatest ``run_id``), as one row."""
    return registry.orderBy(F.col("trained_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()).limit(1)


def result_entries(runs: DataFrame) -> DataFrame:
    """One row per run and results entry: run_id, trained_at, position and the entry's fields."""
    exploded = runs.select("run_id", "trained_at", F.posexplode("results").alias("position", "r"))
    return exploded.select("run_id", "trained_at", F.col("position").cast("int"), "r.*")


def first_thresholds(runs: DataFrame) -> DataFrame:
    """Per run and model name: the threshold of the first results entry with that exact name
    (null when that entry's threshold is null)."""
    entries = result_entries(runs)
    return entries.groupBy("run_id", "model_name").agg(
        F.min_by("decision_threshold", "position").alias("threshold")
    )


def model_thresholds(registry: DataFrame) -> DataFrame:
    """Per model name of the latest run: its first saved threshold, null when missing."""
    return first_thresholds(latest_run(registry)).select("model_name", "threshold")


def with_thresholds(scores: DataFrame, registry: DataFrame, name: str = "threshold") -> DataFrame:
    """Attach the latest run's threshold of each score row's model, 0.5 when it has none.

    The threshold table comes from one registry row's results array, so its size is
    bounded by that row and it is broadcast: the scores never shuffle on model name.
    """
    th = model_thresholds(registry).withColumnRenamed("threshold", "_saved_threshold")
    joined = scores.join(F.broadcast(th), "model_name", "left")
    return joined.withColumn(
        name, F.coalesce(F.col("_saved_threshold"), F.lit(DEFAULT_THRESHOLD))
    ).drop("_saved_threshold")


def latest_feature_lists(registry: DataFrame) -> dict[str, list[str]]:
    """Feature lists of the latest run as Python lists (a single small row), or empty lists."""
    row = latest_run(registry).select("features", "categorical_features", "numeric_features").first()
    if row is None:
        return {"features": [], "categorical_features": [], "numeric_features": []}
    return {k: list(row[k] or []) for k in ("features", "categorical_features", "numeric_features")}


def saved_terms(registry: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms of the models that the latest run saved, with their ``position`` in its results."""
    ranked = result_entries(latest_run(registry)).groupBy("run_id", "model_name").agg(F.min("position").alias("position"))
    return terms.join(F.broadcast(ranked), ["run_id", "model_name"])


def best_terms(saved: DataFrame) -> list:
    """Of the terms with a ``position``, those of the best model (a few hundred rows at most)."""
    terms = saved.orderBy("position", "term_id").collect()
    if not terms:
        raise ValueError("the latest run saved no such model")
    return [t for t in terms if t["position"] == terms[0]["position"]]


def saved_winner(registry: DataFrame, terms: DataFrame) -> list:
    """The terms of the best model that the latest run saved."""
    return best_terms(saved_terms(registry, terms))
