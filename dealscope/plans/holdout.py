"""Evaluation jobs over a labelled hold-out upload and saved model scores.

Inputs: ``deal_holdout`` (one labelled row per hold-out deal, with the model
inputs), ``holdout_score`` (each saved model's probability of a win per deal)
and ``model_registry`` (past training runs with their saved thresholds).

A model's decision threshold is the one saved in the latest run for exactly
that model name, or 0.5; a deal is predicted won when its probability reaches
the threshold.  Repeated score rows count once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.operators import metrics as M
from dealscope.session import work_path
from dealscope.sources import registry as R
from dealscope.sources.csv_io import write_csv
from dealscope.sources.tables import read_registry, read_table

log = logging.getLogger(__name__)

BY = ["model_name"]
# Columns that a scoring run adds to an upload; they never count as model inputs.
PREDICTION_COLUMNS = ("Predicted_Class", "Predicted_Label", "Won_Probability")
# Columns shown first in a scored upload, when present.
FRONT_COLUMNS = ("id", "account_id", "owner_id", "amount", "target")
DEFAULT_MODEL = "Gradient Boosting"


def holdout_scores(spark: SparkSession, base: str) -> DataFrame:
    """Distinct saved scores joined to the labelled upload: model_name, deal_id, p, y."""
    scores = read_table(spark, base, "holdout_score").select("model_name", "deal_id", "won_probability").distinct()
    labels = read_table(spark, base, "deal_holdout").select(F.col("id").alias("deal_id"), F.col("target").alias("y"))
    return scores.join(labels, "deal_id").select(
        "model_name", "deal_id", F.col("won_probability").alias("p"), F.col("y").cast("int").alias("y")
    )


def thresholded_scores(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out scores with the latest run's threshold and the predicted class."""
    scored = R.with_thresholds(holdout_scores(spark, base), read_table(spark, base, "model_registry"))
    return scored.withColumn("pred", C.predicted_class("p", "threshold"))


def holdout_metrics(spark: SparkSession, base: str, with_auc: bool = True) -> DataFrame:
    """Per model: counts, threshold metrics, the threshold used and (optionally) exact AUC."""
    scored = thresholded_scores(spark, base)
    counts = M.confusion_counts(scored, BY, extra=[F.max("threshold").alias("decision_threshold")])
    out = M.with_rates(counts)
    if with_auc:
        auc = M.roc_auc(scored, BY).select(*BY, "auc")
        out = out.join(auc, BY, "left")
    return out


LEADERBOARD_COLUMNS = ("model_name", "rank", "accuracy", "auc", "precision", "recall", "f1", "mcc", "decision_threshold")


def _leaderboard(spark: SparkSession, base: str, keys) -> DataFrame:
    ranked = M.rank_models(holdout_metrics(spark, base), keys)
    return ranked.select(*LEADERBOARD_COLUMNS)


def holdout_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Saved models ranked on the hold-out by accuracy, then F1, then AUC."""
    return _leaderboard(spark, base, ["accuracy", "f1", "auc"])


def training_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Saved models ranked on the hold-out by accuracy, then MCC, then AUC."""
    return _leaderboard(spark, base, ["accuracy", "mcc", "auc"])


def winner(spark: SparkSession, base: str) -> DataFrame:
    """The top model of the accuracy / F1 / AUC leaderboard."""
    return holdout_leaderboard(spark, base).where(F.col("rank") == 1).select("model_name", "accuracy", "f1", "auc")


def majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Share of the larger class and the winning model's accuracy gain over it."""
    holdout = read_table(spark, base, "deal_holdout")
    share = holdout.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("target").cast("double")).alias("_mean")
    ).select("rows", F.greatest(F.col("_mean"), F.lit(1.0) - F.col("_mean")).alias("majority_share"))
    # The leaderboard has one row per model; only its top row comes back.
    top = winner(spark, base).first()
    name = top["model_name"] if top else None
    acc = float(top["accuracy"]) if top else None
    return share.select(
        "rows", "majority_share",
        F.lit(name).cast("string").alias("winner"),
        F.lit(acc).cast("double").alias("winner_accuracy"),
        (F.lit(acc).cast("double") - F.col("majority_share")).alias("gain"),
    )


def rounded_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Display form of the hold-out leaderboard: four decimals, threshold left out."""
    board = holdout_leaderboard(spark, base)
    metrics = ("accuracy", "auc", "precision", "recall", "f1", "mcc")
    return board.select("model_name", "rank", *[C.round_half_even(m, 4).alias(m) for m in metrics])


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and threshold metrics of each model's saved scores."""
    out = holdout_metrics(spark, base, with_auc=False)
    return out.select(
        "model_name", "n", "tp", "fp", "fn", "tn", "decision_threshold",
        "accuracy", "precision", "recall", "f1", "mcc",
    )


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of each model's saved scores."""
    return M.roc_auc(holdout_scores(spark, base), BY).select(
        "model_name", F.col("positives").cast("long"), F.col("negatives").cast("long"), "auc"
    )


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of each model's scores within 0.005, from a score histogram."""
    return M.approx_roc_auc(holdout_scores(spark, base), BY).select(
        "model_name", F.col("positives").cast("long"), F.col("negatives").cast("long"), "auc"
    )


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Two-by-two confusion counts of each model at its saved threshold."""
    counts = M.confusion_counts(thresholded_scores(spark, base), BY)
    return M.confusion_rows(counts, BY)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and averages, per model."""
    counts = M.confusion_counts(thresholded_scores(spark, base), BY)
    return M.classification_report(counts, BY)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of each model's scores at each of the 62 grid thresholds."""
    return M.threshold_sweep(holdout_scores(spark, base), BY)


def best_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Most accurate grid threshold of each model's scores, lowest on ties."""
    return M.best_threshold(threshold_sweep(spark, base), BY)


def apply_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class and label of every distinct saved score at its model's threshold."""
    scores = read_table(spark, base, "holdout_score").select("model_name", "deal_id", "won_probability").distinct()
    out = R.with_thresholds(scores, read_table(spark, base, "model_registry"))
    cls = C.predicted_class("won_probability", "threshold")
    return out.select(
        "model_name", "deal_id", "won_probability", "threshold",
        cls.alias("predicted_class"), C.predicted_label(cls).alias("predicted_label"),
    )


def threshold_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Saved threshold of each model name in each run; names from results and scores."""
    registry = read_table(spark, base, "model_registry")
    saved = R.first_thresholds(registry)
    # Scored model names are a short list (one entry per saved model); every run lists them.
    score_names = [
        r["model_name"] for r in read_table(spark, base, "holdout_score").select("model_name").distinct().collect()
        if r["model_name"] is not None
    ]
    pairs = registry.select("run_id", F.explode(F.array(*[F.lit(n) for n in score_names], F.lit(None).cast("string"))).alias("model_name"))
    names = pairs.where(F.col("model_name").isNotNull()).unionByName(saved.select("run_id", "model_name")).distinct()
    out = names.join(saved, ["run_id", "model_name"], "left")
    return out.select(
        "run_id", "model_name", "threshold",
        F.coalesce("threshold", F.lit(R.DEFAULT_THRESHOLD)).alias("effective_threshold"),
    )


def model_slug(spark: SparkSession, base: str) -> DataFrame:
    """File-safe slug of every model name found in scores, run model lists or run results."""
    registry = read_table(spark, base, "model_registry")
    names = (
        read_table(spark, base, "holdout_score").select("model_name")
        .unionByName(registry.select(F.explode("models").alias("model_name")))
        .unionByName(R.result_entries(registry).select("model_name"))
        .where(F.col("model_name").isNotNull())
        .distinct()
    )
    return names.select("model_name", C.model_slug("model_name").alias("slug"))


def run_registry_results(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """One row per run and saved results entry, fields copied as they are."""
    from dealscope.sources.run_record import read_runs

    registry = read_runs(spark, path) if path else read_registry(spark, base)
    entries = R.result_entries(registry)
    return entries.select(
        "run_id", "trained_at", "position", "model_name", "decision_threshold",
        "accuracy", "auc", "precision", "recall", "f1", "mcc",
    )


def validate_target(spark: SparkSession, base: str) -> DataFrame:
    """Check that the upload has a ``target`` holding only 0 and 1; fail naming the problem."""
    holdout = read_table(spark, base, "deal_holdout")
    return check_target(holdout)


def check_target(df: DataFrame, label: str = "target") -> DataFrame:
    """One-row check of the label column; raises ValueError when it is missing or invalid."""
    if label not in df.columns:
        raise ValueError(f"the upload has no '{label}' column")
    t = F.col(label)
    summary = df.agg(
        F.lit(True).alias("has_target"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull() | ~t.isin(0, 1)).alias("invalid_rows"),
    ).withColumn("valid", F.col("invalid_rows") == 0)
    row = summary.first()
    if row["invalid_rows"]:
        raise ValueError(f"'{label}' must hold only 0 and 1; {row['invalid_rows']} rows are null or other values")
    return df.sparkSession.createDataFrame([row], summary.schema)


def resolve_features(spark: SparkSession, base: str) -> DataFrame:
    """Each run's feature list matched against the upload's columns.

    Logs the features the latest run lists but the upload lacks, and fails when
    none of its features remain.
    """
    registry = read_table(spark, base, "model_registry")
    holdout = read_table(spark, base, "deal_holdout")
    columns = set(holdout.columns)
    lists = R.latest_feature_lists(registry)
    if lists["features"]:
        used = [f for f in lists["features"] if f in columns]
        missing = [f for f in lists["features"] if f not in columns]
    else:
        used = [c for c in holdout.columns if c != "target" and c not in PREDICTION_COLUMNS]
        missing = []
    if missing:
        log.warning("upload lacks feature columns: %s", ", ".join(missing))
    if not used:
        raise ValueError("no model features were found in the upload")
    present = F.array(*[F.lit(c) for c in holdout.columns])
    out = registry.select("run_id", F.posexplode("features").alias("position", "feature"))
    return out.select(
        "run_id", F.col("position").cast("int"), "feature",
        F.coalesce(F.array_contains(present, F.col("feature")), F.lit(False)).alias("present"),
    )


def upload_columns(df: DataFrame) -> DataFrame:
    """The upload's schema as rows: column name and Spark SQL type name."""
    return df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), _numeric(f.dataType)) for f in df.schema.fields],
        "feature string, data_type string, is_numeric boolean",
    )


def _numeric(dt) -> bool:
    from pyspark.sql.types import BooleanType, NumericType

    return isinstance(dt, (NumericType, BooleanType))


def feature_roles(spark: SparkSession, base: str) -> DataFrame:
    """Role and type of each latest-run feature present in the upload; fails naming
    every numeric-role feature whose type is not numeric."""
    registry = read_table(spark, base, "model_registry")
    holdout = read_table(spark, base, "deal_holdout")
    lists = R.latest_feature_lists(registry)
    schema = {f.name: f.dataType for f in holdout.schema.fields}
    bad = [f for f in dict.fromkeys(lists["features"]) if f in schema and f in lists["numeric_features"]
           and f not in lists["categorical_features"] and not _numeric(schema[f])]
    if bad:
        raise TypeError("columns assigned as numeric hold non-numeric data: " + ", ".join(bad))
    run = R.latest_run(registry)
    feats = run.select(
        F.explode(F.array_distinct("features")).alias("feature"), "categorical_features", "numeric_features"
    )
    role = (
        F.when(F.array_contains("categorical_features", F.col("feature")), F.lit("categorical"))
        .when(F.array_contains("numeric_features", F.col("feature")), F.lit("numeric"))
        .otherwise(F.lit("unassigned"))
    )
    cols = upload_columns(holdout)
    out = feats.select("feature", role.alias("role")).join(F.broadcast(cols), "feature")
    return out.select(
        "feature", "role", "data_type",
        ((F.col("role") != "numeric") | F.col("is_numeric")).alias("numeric_ok"),
    )


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, usable features, wins and losses of the upload."""
    registry = read_table(spark, base, "model_registry")
    holdout = read_table(spark, base, "deal_holdout")
    lists = R.latest_feature_lists(registry)
    n_features = len({f for f in lists["features"] if f in set(holdout.columns)})
    return holdout.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(n_features).cast("int").alias("features"),
        F.count_if(F.col("target") == 1).alias("wins"),
        F.count_if(F.col("target") == 0).alias("losses"),
    )


def order_scored_columns(df: DataFrame, front=FRONT_COLUMNS) -> DataFrame:
    """Put the given leading columns, then the three prediction columns, then the rest."""
    first = [c for c in front if c in df.columns] + [c for c in PREDICTION_COLUMNS if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def attach_saved_scores(holdout: DataFrame, scores: DataFrame, threshold) -> DataFrame:
    """Replace the upload's prediction columns with one model's saved score, class and label.

    ``scores`` has ``deal_id`` and ``won_probability`` for one model; rows without a
    score get nulls.  ``threshold`` is a number.
    """
    kept = holdout.drop(*PREDICTION_COLUMNS)
    joined = kept.join(
        scores.select(F.col("deal_id").alias("id"), F.col("won_probability").alias("Won_Probability")),
        "id", "left",
    )
    cls = C.predicted_class("Won_Probability", F.lit(float(threshold)))
    return joined.withColumns({"Predicted_Class": cls, "Predicted_Label": C.predicted_label(cls)})


def _model_scores(spark: SparkSession, base: str, model: str) -> DataFrame:
    return (
        read_table(spark, base, "holdout_score").where(F.col("model_name") == model)
        .select("deal_id", "won_probability").distinct()
    )


def saved_threshold(registry: DataFrame, model: str) -> float:
    """The latest run's first saved threshold for ``model``, or 0.5."""
    row = R.model_thresholds(registry).where(F.col("model_name") == model).first()
    return float(row["threshold"]) if row is not None and row["threshold"] is not None else R.DEFAULT_THRESHOLD


def scored_holdout(spark: SparkSession, base: str, model: str = DEFAULT_MODEL, output: str | None = None) -> DataFrame:
    """Every upload row with one model's saved score, class and label; also written as
    ``<slug>_predictions.csv`` under ``output`` (a new folder by default)."""
    holdout = read_table(spark, base, "deal_holdout")
    t = saved_threshold(read_table(spark, base, "model_registry"), model)
    out = order_scored_columns(attach_saved_scores(holdout, _model_scores(spark, base, model), t))
    target = (output or work_path(spark, "scored")).rstrip("/") + f"/{C.slug(model)}_predictions.csv"
    write_csv(out, target)
    return out


def prediction_preview(spark: SparkSession, base: str, model: str = DEFAULT_MODEL, rows: int = 100) -> DataFrame:
    """The first ``rows`` upload rows by id with one model's saved score, class and label."""
    holdout = read_table(spark, base, "deal_holdout").select("id", "target")
    head = holdout.orderBy("id").limit(rows)
    t = saved_threshold(read_table(spark, base, "model_registry"), model)
    scores = _model_scores(spark, base, model).withColumnRenamed("deal_id", "id")
    # The head has at most ``rows`` rows, so only their scores are left to join.
    wanted = scores.join(F.broadcast(head.select("id")), "id", "left_semi")
    joined = head.join(wanted, "id", "left")
    cls = C.predicted_class("won_probability", F.lit(t))
    return joined.select(
        "id", F.col("target").cast("int"), cls.alias("Predicted_Class"),
        C.predicted_label(cls).alias("Predicted_Label"), F.col("won_probability").alias("Won_Probability"),
    )


def confusion_export(spark: SparkSession, base: str, model: str = DEFAULT_MODEL, output: str | None = None) -> DataFrame:
    """One model's confusion counts as two rows (tn fp / fn tp), also written as a
    headerless two-line CSV of integers."""
    scored = thresholded_scores(spark, base).where(F.col("model_name") == model)
    counts = M.confusion_counts(scored, [])
    zero = F.lit(0).cast("long")
    rows = counts.select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("row"), F.coalesce("tn", zero).alias("predicted_lost"), F.coalesce("fp", zero).alias("predicted_won")),
            F.struct(F.lit(1).alias("row"), F.coalesce("fn", zero).alias("predicted_lost"), F.coalesce("tp", zero).alias("predicted_won")),
        )).alias("r")
    ).select("r.*")
    target = (output or work_path(spark, "confusion")).rstrip("/") + f"/{C.slug(model)}_confusion_matrix.csv"
    write_csv(rows.orderBy("row").select("predicted_lost", "predicted_won"), target, header=False, single_file=True)
    return rows


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) for the evaluation jobs.  AUC here is
# computed from explicit (positive, negative) pairs, a different method from
# the rank-based Spark job.
# ---------------------------------------------------------------------------

HOLDOUT_SQL = """
WITH run AS (SELECT * FROM model_registry ORDER BY trained_at DESC, run_id DESC LIMIT 1),
entries AS (SELECT unnest(results) AS e, generate_subscripts(results, 1) AS pos FROM run),
th AS (SELECT model_name, t FROM (
         SELECT e.model_name AS model_name, e.decision_threshold AS t,
                row_number() OVER (PARTITION BY e.model_name ORDER BY pos) AS rn FROM entries) WHERE rn = 1),
s AS (SELECT DISTINCT model_name, deal_id, won_probability AS p FROM holdout_score),
sc AS (SELECT s.model_name, s.deal_id, s.p, h.target AS y, coalesce(th.t, 0.5) AS thr
       FROM s JOIN deal_holdout h ON h.id = s.deal_id LEFT JOIN th ON th.model_name = s.model_name),
pr AS (SELECT *, CASE WHEN p >= thr THEN 1 ELSE 0 END AS pred FROM sc),
cnt AS (SELECT model_name, count(*) AS n,
               count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
               count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn,
               max(thr) AS decision_threshold
        FROM pr GROUP BY model_name),
met AS (SELECT *,
          CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
          CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
          CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
          CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
          CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
               ELSE (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
                    / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
        FROM cnt),
auc AS (SELECT a.model_name, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
        FROM sc a JOIN sc b ON a.model_name = b.model_name AND a.y = 1 AND b.y = 0 GROUP BY a.model_name),
full_met AS (SELECT met.*, auc.auc FROM met LEFT JOIN auc USING (model_name))
"""

HOLDOUT_LEADERBOARD_SQL = HOLDOUT_SQL + """
SELECT model_name, CAST(row_number() OVER (ORDER BY accuracy DESC, f1 DESC, auc DESC NULLS LAST, model_name) AS INTEGER) AS rank,
       accuracy, auc, precision, recall, f1, mcc, decision_threshold
FROM full_met
"""

TRAINING_LEADERBOARD_SQL = HOLDOUT_SQL + """
SELECT model_name, CAST(row_number() OVER (ORDER BY accuracy DESC, mcc DESC, auc DESC NULLS LAST, model_name) AS INTEGER) AS rank,
       accuracy, auc, precision, recall, f1, mcc, decision_threshold
FROM full_met
"""

WINNER_SQL = HOLDOUT_SQL + """
SELECT model_name, accuracy, f1, auc FROM full_met
ORDER BY accuracy DESC, f1 DESC, auc DESC NULLS LAST, model_name LIMIT 1
"""

MAJORITY_BASELINE_SQL = f"""
WITH top AS ({WINNER_SQL}),
     share AS (SELECT count(*) AS n, avg(target) AS mean FROM deal_holdout)
SELECT n AS rows, greatest(mean, 1 - mean) AS majority_share, (SELECT model_name FROM top) AS winner,
       (SELECT accuracy FROM top) AS winner_accuracy,
       (SELECT accuracy FROM top) - greatest(mean, 1 - mean) AS gain
FROM share
"""


ROUNDED_LEADERBOARD_SQL = HOLDOUT_SQL + """
SELECT model_name, CAST(row_number() OVER (ORDER BY accuracy DESC, f1 DESC, auc DESC NULLS LAST, model_name) AS INTEGER) AS rank,
       round_even(accuracy * 10000, 0) / 10000 AS accuracy, round_even(auc * 10000, 0) / 10000 AS auc,
       round_even(precision * 10000, 0) / 10000 AS precision, round_even(recall * 10000, 0) / 10000 AS recall,
       round_even(f1 * 10000, 0) / 10000 AS f1, round_even(mcc * 10000, 0) / 10000 AS mcc
FROM full_met
"""

BINARY_METRICS_SQL = HOLDOUT_SQL + """
SELECT model_name, CAST(n AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, decision_threshold,
       accuracy, precision, recall, f1, mcc
FROM met
"""

ROC_AUC_SQL = HOLDOUT_SQL + """
, pn AS (SELECT model_name, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives
         FROM sc GROUP BY model_name)
SELECT model_name, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, auc.auc
FROM pn LEFT JOIN auc USING (model_name)
"""

CONFUSION_MATRIX_SQL = HOLDOUT_SQL + """
SELECT model_name, 'Actual Lost' AS actual, CAST(tn AS BIGINT) AS predicted_lost, CAST(fp AS BIGINT) AS predicted_won FROM cnt
UNION ALL
SELECT model_name, 'Actual Won', CAST(fn AS BIGINT), CAST(tp AS BIGINT) FROM cnt
"""

CLASSIFICATION_REPORT_SQL = HOLDOUT_SQL + """
, k AS (SELECT model_name, CAST(tp AS DOUBLE) tp, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tn AS DOUBLE) tn,
               CAST(n AS DOUBLE) n FROM cnt),
c AS (SELECT model_name, n, tn + fp AS s0, tp + fn AS s1,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS acc FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM c)
SELECT model_name, 'Closed Lost' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, 'Closed Won', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_name, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, 'weighted avg',
       CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, CAST(n AS BIGINT) FROM f
"""

# The 62 grid thresholds, 0.2 + i * ((0.2 + 0.01) - 0.2), in double precision.
_GRID_SQL = "(SELECT i, 0.2::DOUBLE + i * ((0.2::DOUBLE + 0.01::DOUBLE) - 0.2::DOUBLE) AS threshold FROM range(62) r(i))"

THRESHOLD_SWEEP_SQL = HOLDOUT_SQL + f"""
SELECT sc.model_name, CAST(g.i AS INTEGER) AS i, g.threshold, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE (sc.p >= g.threshold) = (sc.y = 1)) AS BIGINT) AS correct,
       count(*) FILTER (WHERE (sc.p >= g.threshold) = (sc.y = 1)) / count(*) AS accuracy
FROM sc, {_GRID_SQL} g
GROUP BY sc.model_name, g.i, g.threshold
"""

BEST_THRESHOLD_SQL = HOLDOUT_SQL + f"""
, sw AS (SELECT sc.model_name, g.threshold,
                count(*) FILTER (WHERE (sc.p >= g.threshold) = (sc.y = 1)) / count(*) AS accuracy
         FROM sc, {_GRID_SQL} g GROUP BY sc.model_name, g.threshold)
SELECT model_name, threshold AS best_threshold, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, threshold) AS rn FROM sw) WHERE rn = 1
"""

APPLY_THRESHOLD_SQL = HOLDOUT_SQL + """
SELECT s.model_name, s.deal_id, s.p AS won_probability, coalesce(th.t, 0.5) AS threshold,
       CAST(CASE WHEN s.p >= coalesce(th.t, 0.5) THEN 1 ELSE 0 END AS INTEGER) AS predicted_class,
       CASE WHEN s.p >= coalesce(th.t, 0.5) THEN 'Closed Won' ELSE 'Closed Lost' END AS predicted_label
FROM s LEFT JOIN th USING (model_name)
"""

THRESHOLD_LOOKUP_SQL = """
WITH e AS (SELECT run_id, unnest(results) AS r, generate_subscripts(results, 1) AS pos FROM model_registry),
first_t AS (SELECT run_id, model_name, t FROM (
  SELECT run_id, r.model_name AS model_name, r.decision_threshold AS t,
         row_number() OVER (PARTITION BY run_id, r.model_name ORDER BY pos) AS rn FROM e WHERE r.model_name IS NOT NULL)
  WHERE rn = 1),
names AS (SELECT run_id, model_name FROM first_t
          UNION SELECT m.run_id, s.model_name FROM model_registry m, (SELECT DISTINCT model_name FROM holdout_score) s)
SELECT names.run_id, names.model_name, first_t.t AS threshold, coalesce(first_t.t, 0.5) AS effective_threshold
FROM names LEFT JOIN first_t USING (run_id, model_name)
"""

MODEL_SLUG_SQL = """
WITH n AS (
  SELECT model_name FROM holdout_score
  UNION SELECT unnest(models) FROM model_registry
  UNION SELECT r.model_name FROM (SELECT unnest(results) AS r FROM model_registry))
SELECT DISTINCT model_name, replace(lower(model_name), ' ', '_') AS slug FROM n WHERE model_name IS NOT NULL
"""

RUN_REGISTRY_RESULTS_SQL = """
WITH e AS (SELECT run_id, trained_at, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position FROM model_registry)
SELECT run_id, trained_at, CAST(position AS INTEGER) AS position, r.model_name, r.decision_threshold,
       r.accuracy, r.auc, r.precision, r.recall, r.f1, r.mcc
FROM e
"""

VALIDATE_TARGET_SQL = """
SELECT TRUE AS has_target, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1)) AS BIGINT) AS invalid_rows,
       count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1)) = 0 AS valid
FROM deal_holdout
"""

DATASET_SUMMARY_SQL = """
WITH run AS (SELECT * FROM model_registry ORDER BY trained_at DESC, run_id DESC LIMIT 1),
f AS (SELECT DISTINCT unnest(features) AS feature FROM run),
cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM deal_holdout))
SELECT CAST((SELECT count(*) FROM deal_holdout) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM f WHERE feature IN (SELECT column_name FROM cols)) AS INTEGER) AS features,
       CAST((SELECT count(*) FROM deal_holdout WHERE target = 1) AS BIGINT) AS wins,
       CAST((SELECT count(*) FROM deal_holdout WHERE target = 0) AS BIGINT) AS losses
"""

RESOLVE_FEATURES_SQL = """
WITH cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM deal_holdout)),
f AS (SELECT run_id, unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS position FROM model_registry)
SELECT run_id, CAST(position AS INTEGER) AS position, feature,
       coalesce(feature IN (SELECT column_name FROM cols), FALSE) AS present
FROM f
"""

CONFUSION_EXPORT_SQL = HOLDOUT_SQL + """
, g AS (SELECT coalesce(sum(tn), 0) tn, coalesce(sum(fp), 0) fp, coalesce(sum(fn), 0) fn, coalesce(sum(tp), 0) tp
        FROM cnt WHERE model_name = 'Gradient Boosting')
SELECT 0 AS row, CAST(tn AS BIGINT) AS predicted_lost, CAST(fp AS BIGINT) AS predicted_won FROM g
UNION ALL SELECT 1, CAST(fn AS BIGINT), CAST(tp AS BIGINT) FROM g
"""

PREDICTION_PREVIEW_SQL = HOLDOUT_SQL + """
, gt AS (SELECT coalesce((SELECT t FROM th WHERE model_name = 'Gradient Boosting'), 0.5) AS t),
head AS (SELECT id, target FROM deal_holdout ORDER BY id LIMIT 100),
gs AS (SELECT DISTINCT deal_id, won_probability FROM holdout_score WHERE model_name = 'Gradient Boosting')
SELECT head.id, CAST(head.target AS INTEGER) AS target,
       CAST(CASE WHEN gs.won_probability IS NULL THEN NULL WHEN gs.won_probability >= gt.t THEN 1 ELSE 0 END AS INTEGER) AS Predicted_Class,
       CASE WHEN gs.won_probability IS NULL THEN NULL WHEN gs.won_probability >= gt.t THEN 'Closed Won' ELSE 'Closed Lost' END AS Predicted_Label,
       gs.won_probability AS Won_Probability
FROM head CROSS JOIN gt LEFT JOIN gs ON gs.deal_id = head.id
"""

SCORED_HOLDOUT_SQL = HOLDOUT_SQL + """
, gt AS (SELECT coalesce((SELECT t FROM th WHERE model_name = 'Gradient Boosting'), 0.5) AS t),
gs AS (SELECT DISTINCT deal_id, won_probability FROM holdout_score WHERE model_name = 'Gradient Boosting')
SELECT h.id, h.amount, h.target,
       CAST(CASE WHEN gs.won_probability IS NULL THEN NULL WHEN gs.won_probability >= gt.t THEN 1 ELSE 0 END AS INTEGER) AS Predicted_Class,
       CASE WHEN gs.won_probability IS NULL THEN NULL WHEN gs.won_probability >= gt.t THEN 'Closed Won' ELSE 'Closed Lost' END AS Predicted_Label,
       gs.won_probability AS Won_Probability,
       h.* EXCLUDE (id, amount, target, Predicted_Class, Predicted_Label, Won_Probability)
FROM deal_holdout h CROSS JOIN gt LEFT JOIN gs ON gs.deal_id = h.id
"""

FEATURE_ROLES_SQL = """
WITH run AS (SELECT * FROM model_registry ORDER BY trained_at DESC, run_id DESC LIMIT 1),
f AS (SELECT DISTINCT unnest(features) AS feature FROM run),
cols AS (SELECT column_name,
                CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                                 WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END AS data_type,
                column_type IN ('BIGINT', 'DOUBLE', 'INTEGER', 'BOOLEAN', 'FLOAT', 'SMALLINT', 'TINYINT') AS is_num
         FROM (DESCRIBE SELECT * FROM deal_holdout)),
r AS (SELECT f.feature,
             CASE WHEN list_contains(run.categorical_features, f.feature) THEN 'categorical'
                  WHEN list_contains(run.numeric_features, f.feature) THEN 'numeric' ELSE 'unassigned' END AS role,
             cols.data_type, cols.is_num
      FROM f JOIN cols ON cols.column_name = f.feature CROSS JOIN run)
SELECT feature, role, data_type, (role <> 'numeric' OR is_num) AS numeric_ok FROM r
"""
