"""Ties, empty categories, folder tables, time zones and missing run records."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.operators.preprocess import DesignEstimator
from dealscope.plans import holdout
from dealscope.streaming.order_totals import stream_order_totals

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_empty_text_is_a_category(spark):
    rows = spark.createDataFrame([(1, 1.0, ""), (2, 2.0, "a"), (3, 3.0, None), (4, 4.0, "a")], "id long, x double, c string")
    vectors = [r["features"].toArray().tolist()[1:] for r in DesignEstimator(["x"], ["c"]).fit(rows).transform(rows).orderBy("id").collect()]
    assert vectors == [[1.0, 0.0], [0.0, 1.0], [0.0, 1.0], [0.0, 1.0]]


def test_stream_reads_a_folder_of_parts(spark, tmp_path):
    orders = spark.read.parquet(f"{BASE}/purchase_order.parquet")
    orders.repartition(3).write.parquet(str(tmp_path / "purchase_order.parquet"))
    rows = lambda base: sorted(stream_order_totals(spark, base).select("account_id", "order_rows").collect())
    assert rows(str(tmp_path)) == rows(BASE) != []


def test_days_do_not_depend_on_the_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = [F.lit(x).cast("timestamp_ntz") for x in ("2024-03-10 02:30:00", "2024-03-12 02:45:00")]
        assert spark.range(1).select(C.elapsed_days(*times)).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_date_text_has_no_trailing_line_break(spark):
    assert spark.range(1).select(C.parse_local_timestamp(F.lit("2024-01-05\n"))).first()[0] is None


def test_missing_registry_has_no_runs(spark, tmp_path):
    assert holdout.run_registry_results(spark, str(tmp_path)).count() == 0
