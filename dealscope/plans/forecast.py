"""Forecasts of the open pipeline with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.operators.additive import additive_probability
from dealscope.sources.registry import saved_winner
from dealscope.sources.tables import CRM_TABLES, read_registry, read_table
from dealscope.streaming.scoring import batch_features, history_inputs


def forecast_open_deals(spark: SparkSession, base: str) -> DataFrame:
    """Each owner's open deals, expected wins, and open and expected revenue.

    Inputs are as of each deal's creation.  A deal with several leads gets the mean of their probabilities.
    """
    tables = {n: read_table(spark, base, n) for n in CRM_TABLES}
    model = saved_winner(read_registry(spark, base), read_table(spark, base, "saved_model_term"))
    opened = tables["opportunity"].where(~F.coalesce(C.is_closed("stage_name"), F.lit(False)))
    rows = batch_features(opened, tables, *history_inputs(tables))
    deals = rows.select("id", "owner_id", "amount", additive_probability(model).alias("p")).groupBy("id").agg(
        F.first("owner_id").alias("owner_id"), F.first("amount").alias("amount"), F.avg("p").alias("p")
    )
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    return deals.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("open_deals"), total("p").alias("expected_wins"),
        total("amount").alias("open_amount"), total(F.col("p") * F.col("amount")).alias("expected_amount"),
    )
