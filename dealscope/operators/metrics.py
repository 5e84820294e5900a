"""Evaluation of scored rows: confusion counts, threshold metrics, ROC AUC,
threshold sweeps, leaderboards and classification reports.

Every metric derives from per-group counts taken in one aggregation, so the
score table is scanned once and partially aggregated before any shuffle; a
group (model) holding most rows costs no more than any other.  Counts are cast
to double before products, so no integer overflow is possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.functions.columns import CLASS_LABELS
from dealscope.operators.ordering import totals_below

# Candidate decision thresholds: 0.2 + i*d for i = 0..61 with d = (0.2 + 0.01) - 0.2,
# evaluated in double precision, so the values drift slightly above two decimals.
GRID_START = 0.2
GRID_STEP = (0.2 + 0.01) - 0.2
GRID_SIZE = 62


def threshold_grid() -> list[float]:
    return [GRID_START + i * GRID_STEP for i in range(GRID_SIZE)]


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def confusion_counts(scored: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred",
                     extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: n, tp, fp, fn, tn, plus any ``extra`` aggregates in the same pass."""
    yc, pc = F.col(y), F.col(pred)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
        *extra,
    )


def rate_columns() -> dict[str, Column]:
    """accuracy, precision, recall, f1, mcc from tp, fp, fn, tn columns (0 when undefined)."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return {
        "accuracy": _ratio(tp + tn, n),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(F.lit(2.0) * tp, F.lit(2.0) * tp + fp + fn),
        "mcc": _ratio(tp * tn - fp * fn, mcc_den),
    }


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(rate_columns())


def roc_auc(scored: DataFrame, by: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked correctly,
    ties counting one half; null when a group lacks a class.

    Rows are counted by score first, so only distinct scores are put in order.
    """
    by = list(by)
    counted = scored.groupBy(*by, p).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    below = totals_below(counted, by, p, "_neg", "_below")
    right = F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") / F.lit(2.0))
    sums = below.groupBy(*by).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(right).alias("_right")
    )
    pos, neg = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return sums.select(
        *by, "positives", "negatives", F.when((pos > 0) & (neg > 0), F.col("_right") / (pos * neg)).alias("auc")
    )


def approx_roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    y: str = "y",
    p: str = "p",
    bins: int = 1 << 16,
    max_error: float = 0.005,
) -> DataFrame:
    """ROC AUC per group from a histogram of scores in ``bins`` equal bins of [0, 1].

    Pairs in different bins are ordered exactly; pairs sharing a bin count one
    half, which errs by at most 0.5 * sum(pos_b * neg_b) / (P * N) over bins with more
    than one score; where all scores of a bin are equal, a half is exact.  That bound
    is computed per group and returned as ``error_bound``; groups whose bound
    exceeds ``max_error`` are recomputed exactly, so every result is within it.
    One aggregation and a window over at most ``bins`` rows per group.
    """
    by = list(by)
    b = F.least(F.greatest(F.floor(F.col(p) * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(*by, b.alias("_bin")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg"), (F.min(p) < F.max(p)).alias("_mixed")
    )
    below = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = hist.groupBy(*by).agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))).alias("_u"),
        F.sum(F.when(F.col("_mixed"), F.col("_pos").cast("double") * F.col("_neg")).otherwise(0.0)).alias("_same_bin"),
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
    )
    pos, neg = F.col("positives").cast("double"), F.col("negatives").cast("double")
    has_both = (pos > 0) & (neg > 0)
    est = agg.select(
        *by, "positives", "negatives",
        F.when(has_both, F.col("_u") / (pos * neg)).alias("auc"),
        F.when(has_both, F.col("_same_bin") / (F.lit(2.0) * pos * neg)).otherwise(F.lit(0.0)).alias("error_bound"),
    )
    # The per-group bounds are one row per group; only groups over the bound are redone.
    loose = [r.asDict() for r in est.where(F.col("error_bound") > max_error).select(*by).collect()]
    if not loose:
        return est
    keys = est.sparkSession.createDataFrame(loose, schema=est.select(*by).schema)
    exact = roc_auc(scored.join(F.broadcast(keys), by), by, y, p).withColumn("error_bound", F.lit(0.0))
    return est.join(F.broadcast(keys), by, "left_anti").unionByName(exact)


def threshold_sweep(scored: DataFrame, by: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Per group and grid index i: n, correct and accuracy of (p >= t_i) against y.

    Each row is placed once by how many grid values it reaches, then the counts
    for every threshold come from cumulative sums over at most 63 slots per group.
    """
    by = list(by)
    grid = threshold_grid()
    arr = F.array(*[F.lit(t) for t in grid])
    reached = F.size(F.filter(arr, lambda t: t <= F.col(p)))  # thresholds i < reached predict 1
    slots = scored.groupBy(*by, reached.alias("_slot")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    # One row per group and grid index, made by exploding the fixed grid on the group list.
    per = slots.select(*by).distinct().select(*by, F.posexplode(arr).alias("i", "threshold"))
    # Positives predicted 1 at threshold i have slot > i; negatives predicted 0 have slot <= i.
    counts = per.join(slots, by).groupBy(*by, "i", "threshold").agg(
        F.sum(F.when(F.col("_slot") > F.col("i"), F.col("_pos")).otherwise(0)).alias("_tp"),
        F.sum(F.when(F.col("_slot") <= F.col("i"), F.col("_neg")).otherwise(0)).alias("_tn"),
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"),
    )
    return counts.select(
        *by, F.col("i").cast("int"), "threshold", F.col("n").cast("long"),
        (F.col("_tp") + F.col("_tn")).cast("long").alias("correct"),
        ((F.col("_tp") + F.col("_tn")) / F.col("n")).alias("accuracy"),
    )


def best_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: the grid threshold with the greatest accuracy, lowest on ties."""
    by = list(by)
    return sweep.groupBy(*by).agg(
        F.min_by(F.struct("threshold", "accuracy"), F.struct(-F.col("accuracy"), F.col("threshold"))).alias("_b")
    ).select(*by, F.col("_b.threshold").alias("best_threshold"), F.col("_b.accuracy").alias("accuracy"))


def rank_models(metrics: DataFrame, keys: Sequence[str], name_col: str = "model_name", tiebreak: Column | None = None) -> DataFrame:
    """Add ``rank`` 1, 2, ... ordering by ``keys`` descending (nulls last), then by
    ``tiebreak`` (default: model name ascending).  One row per model, so the
    ordering window is over a table as small as the model list."""
    order = [F.col(k).desc_nulls_last() for k in keys]
    order.append(tiebreak if tiebreak is not None else F.col(name_col).asc())
    return metrics.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def confusion_rows(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Two rows per group: 'Actual Lost' (tn, fp) and 'Actual Won' (fn, tp)."""
    by = list(by)
    return counts.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("Actual Lost").alias("actual"), F.col("tn").alias("predicted_lost"), F.col("fp").alias("predicted_won")),
                F.struct(F.lit("Actual Won").alias("actual"), F.col("fn").alias("predicted_lost"), F.col("tp").alias("predicted_won")),
            )
        ).alias("_row"),
    ).select(*by, "_row.*")


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Five rows per group: each class, accuracy, macro and weighted averages."""
    by = list(by)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(pr, rc):
        return F.when(pr + rc == 0, F.lit(0.0)).otherwise(F.lit(2.0) * pr * rc / (pr + rc))

    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    acc = _ratio(tp + tn, n)
    base = counts.select(
        *by, p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_"),
        s0.alias("s0"), s1.alias("s1"), acc.alias("acc"), n.alias("n"),
    )
    c = F.col

    def row(label, pr, rc, f, sup):
        return F.struct(F.lit(label).alias("label"), pr.alias("precision"), rc.alias("recall"),
                        f.alias("f1_score"), sup.cast("long").alias("support"))

    def wavg(a, b):
        return _ratio(a * c("s0") + b * c("s1"), c("n"))

    rows = F.array(
        row(CLASS_LABELS[0], c("p0"), c("r0"), c("f0"), c("s0")),
        row(CLASS_LABELS[1], c("p1"), c("r1"), c("f1_"), c("s1")),
        row("accuracy", c("acc"), c("acc"), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1_")) / 2, c("n")),
        row("weighted avg", wavg(c("p0"), c("p1")), wavg(c("r0"), c("r1")), wavg(c("f0"), c("f1_")), c("n")),
    )
    return base.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.*")
