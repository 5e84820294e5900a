"""Fitted preprocessing: median fill and standard scaling of numeric inputs, most
frequent fill and one-hot encoding of categorical inputs.

Statistics are learned with Spark aggregates and frozen into a ``PipelineModel``
of built-in, persistable stages:

* a ``SQLTransformer`` holding the fill values, means and spreads as literals,
* a ``StringIndexer`` (categories in ascending order, unseen values kept apart),
* a ``OneHotEncoder`` that drops only the unseen slot, so every known category
  has a slot and an unseen value encodes as all zeros,
* a ``VectorAssembler``: scaled numerics first, then the one-hot blocks.

Medians are exact: a sketch brackets each one, and only the distinct values inside
the brackets are put in order.  MLlib's
``Imputer`` and ``StandardScaler`` are not used: the first does not interpolate
even-sized medians and the second uses the sample, not population, spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.ordering import totals_below

FEATURES_COL = "features"


def _clean_double(col: str) -> Column:
    v = F.col(col).try_cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(i).alias("_fi"), _clean_double(c).alias("value")) for i, c in enumerate(cols)
    ])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric input (``_fi`` = position in ``cols``): non-null count and exact median,
    the mean of the two middle values for an even count.

    A sketch brackets each median; its rank error is a tenth of the bracket's half
    width.  Values below the bracket are only counted, and those inside are counted by
    value before they are put in order.
    """
    long = _long_numeric(df, cols)
    ends = F.percentile_approx("value", F.array(F.lit(0.499), F.lit(0.501)), F.lit(10_000))
    # One row per input column.
    brackets = F.broadcast(long.groupBy("_fi").agg(F.count(F.lit(1)).alias("nonnull"), ends.alias("_ends")))
    near = long.join(brackets, "_fi").where(F.col("value") <= F.col("_ends")[1])
    inside = F.when(F.col("value") >= F.col("_ends")[0], F.col("value"))
    counted = near.groupBy("_fi", "nonnull", inside.alias("value")).agg(F.count(F.lit(1)).alias("_c"))
    placed = totals_below(counted, ["_fi"], "value", "_c", "_below")
    at = lambda place: F.max(
        F.when((F.col("_below") <= place) & (place < F.col("_below") + F.col("_c")), F.col("value"))
    )
    lower, upper = F.floor((F.col("nonnull") - 1) / 2), F.ceil((F.col("nonnull") - 1) / 2)
    return placed.groupBy("_fi", "nonnull").agg(((at(lower) + at(upper)) / 2).alias("median"))


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per numeric input: a median within rank error 1/accuracy, from one
    mergeable sketch per input (``percentile_approx``)."""
    return _long_numeric(df, cols).groupBy("_fi").agg(
        F.count(F.lit(1)).alias("nonnull"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
    )


def filled_inputs(df: DataFrame, cols: Sequence[str]) -> int:
    """How many of the numeric inputs have any value, and so a place in the design vector."""
    return sum(n > 0 for n in df.agg(F.lit(0), *[F.count(_clean_double(c)) for c in cols]).first())


def numeric_fill_stats(df: DataFrame, cols: Sequence[str], exact: bool = True) -> list[dict]:
    """For each numeric input, in order: feature, nulls, median, and the mean and
    population spread after filling nulls with the median (None for all-null inputs)."""
    cols = list(cols)
    if not cols:
        return []
    meds = (exact_medians(df, cols) if exact else approx_medians(df, cols)).collect()
    median = {r["_fi"]: r["median"] for r in meds}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(_clean_double(c).isNull()).alias(f"_null{i}"))
        if median.get(i) is not None:
            filled = F.coalesce(_clean_double(c), F.lit(float(median[i])))
            aggs += [F.avg(filled).alias(f"_mean{i}"), F.stddev_pop(filled).alias(f"_sd{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        m = median.get(i)
        out.append({
            "feature": c,
            "nulls": int(row[f"_null{i}"]),
            "median": None if m is None else float(m),
            "mean": None if m is None else float(row[f"_mean{i}"]),
            "sd": None if m is None else float(row[f"_sd{i}"]),
        })
    return out


def _long_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(i).alias("_fi"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)
    ])
    return df.select(F.inline(cells))


def mode_fill_stats(df: DataFrame, cols: Sequence[str]) -> list[dict]:
    """For each categorical input, in order: its most frequent non-null value (smallest
    on ties), that value's count and the number of nulls."""
    cols = list(cols)
    if not cols:
        return []
    counts = _long_categorical(df, cols).groupBy("_fi", "value").agg(F.count(F.lit(1)).alias("_c"))
    per = counts.groupBy("_fi").agg(
        F.expr(
            "min_by(named_struct('value', value, 'c', _c), named_struct('n', -_c, 'v', value)) "
            "FILTER (WHERE value IS NOT NULL)"
        ).alias("_best"),
        F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).alias("nulls"),
    ).collect()
    by_fi = {r["_fi"]: r for r in per}
    out = []
    for i, c in enumerate(cols):
        r = by_fi.get(i)
        b = None if r is None else r["_best"]
        out.append({
            "feature": c,
            "fill_value": None if b is None else b["value"],
            "frequency": 0 if b is None else int(b["c"]),
            "nulls": 0 if r is None else int(r["nulls"]),
        })
    return out


def category_slots(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per categorical input position ``_fi``: its distinct non-null values with their
    0-based ``slot`` in ascending order, and ``_before``, the number of categories of
    earlier inputs."""
    cats = _long_categorical(df, cols).where(F.col("value").isNotNull()).distinct()
    from pyspark.sql.window import Window

    slots = cats.withColumn("slot", (F.row_number().over(Window.partitionBy("_fi").orderBy("value")) - 1).cast("int"))
    sizes = cats.groupBy("_fi").agg(F.count(F.lit(1)).alias("_k"))
    # One row per input column.
    before = sizes.select(
        "_fi", F.coalesce(F.sum("_k").over(Window.orderBy("_fi").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")
    )
    return slots.join(F.broadcast(before), "_fi")


def _sql_double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class DesignEstimator(Estimator):
    """Fits the preprocessing described in the module docstring.

    ``numeric`` and ``categorical`` list input columns in design order.  Numeric
    inputs without any non-null value and categorical inputs without any value
    are left out, as are their slots.  ``exact_median=False`` takes the
    medians from a sketch instead.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str],
                 exact_median: bool = True, output_col: str = FEATURES_COL):
        super().__init__()
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.exact_median = exact_median
        self.output_col = output_col
        self.numeric_stats: list[dict] = []
        self.categorical_stats: list[dict] = []

    def _fit(self, df: DataFrame) -> PipelineModel:
        self.numeric_stats = numeric_fill_stats(df, self.numeric, self.exact_median)
        self.categorical_stats = mode_fill_stats(df, self.categorical)
        num = [s for s in self.numeric_stats if s["median"] is not None]
        cat = [s for s in self.categorical_stats if s["fill_value"] is not None]
        exprs = []
        for s in num:
            x = f"TRY_CAST({_q(s['feature'])} AS DOUBLE)"
            filled = f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, {_sql_double(s['median'])})"
            if s["sd"] and s["sd"] > 0:
                exprs.append(f"({filled} - {_sql_double(s['mean'])}) / {_sql_double(s['sd'])} AS {_q('__num__' + s['feature'])}")
            else:
                exprs.append(f"CAST(0.0 AS DOUBLE) AS {_q('__num__' + s['feature'])}")
        for s in cat:
            exprs.append(
                # Slots need names, so each value gets a leading sign: the empty text is a value too.
                f"concat('=', coalesce(CAST({_q(s['feature'])} AS STRING), {_sql_string(s['fill_value'])})) "
                f"AS {_q('__cat__' + s['feature'])}"
            )
        stages = []
        select = ", ".join(["*"] + exprs)
        stages.append(SQLTransformer(statement=f"SELECT {select} FROM __THIS__"))
        filled_df = stages[0].transform(df)
        inputs = [f"__num__{s['feature']}" for s in num]
        if cat:
            cat_in = [f"__cat__{s['feature']}" for s in cat]
            idx = [f"__idx__{s['feature']}" for s in cat]
            hot = [f"__hot__{s['feature']}" for s in cat]
            indexer = StringIndexer(inputCols=cat_in, outputCols=idx, stringOrderType="alphabetAsc",
                                    handleInvalid="keep").fit(filled_df)
            indexed = indexer.transform(filled_df)
            encoder = OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True).fit(indexed)
            stages += [indexer, encoder]
            inputs += hot
        stages.append(VectorAssembler(inputCols=inputs, outputCol=self.output_col))
        model = PipelineModel(stages=stages)
        model.numeric_inputs = [s["feature"] for s in num]
        model.categorical_inputs = [s["feature"] for s in cat]
        return model
