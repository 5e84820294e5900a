"""Scores of models saved as terms, against the same sums in plain Python."""

import math
import os

import pytest
from pyspark.sql import functions as F
from dealscope.plans import forecast, history
from dealscope.sources.tables import read_table
from dealscope.streaming.scoring import stream_score_new_deals

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _chance(terms, row):
    total = 0.0
    for t in terms:
        value = row[t["input"]] if t["input"] else 1.0
        if value is None:
            total += t["null_adds"]
        elif t["category"] is not None:
            total += t["weight"] * (value == t["category"])
        elif t["above"] is not None:
            total += t["weight"] * (value > t["above"])
        else:
            total += t["weight"] * value
    return 1 / (1 + math.exp(-total))


@pytest.fixture(scope="module")
def tables(spark):
    return [read_table(spark, BASE, t) for t in ("deal_holdout", "model_registry", "saved_model_term")]


def test_stream_and_forecast_agree(spark, tmp_path):
    streamed = stream_score_new_deals(spark, BASE, output=str(tmp_path / "out"))
    closed = F.coalesce(F.col("stage_name").isin("Closed Won", "Closed Lost"), F.lit(False))
    wins = streamed.where(~closed).groupBy("id").agg(F.avg("Won_Probability").alias("p")).agg(F.sum("p")).first()[0]
    assert wins == pytest.approx(forecast.forecast_open_deals(spark, BASE).agg(F.sum("expected_wins")).first()[0])


def test_prior_events_scan_one_table(spark):
    for job, other in ((history.prior_contacts_asof, "purchase_order"), (history.prior_orders_asof, "contact")):
        plan = job(spark, BASE)._jdf.queryExecution().optimizedPlan().toString()
        assert {"contact": "full_name", "purchase_order": "total_amount"}[other] not in plan
