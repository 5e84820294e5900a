"""Refreshed order history, saved additive models, the backtest and votes for the upload."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.plans import forecast, order_refresh
from oracle import data_dir, duck


def _history(df):
    return {r["id"]: (r["prior_order_count"], round(r["prior_order_value"], 6)) for r in df.collect()}


def test_order_loads_can_be_split_and_repeated(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    orders, start = read("purchase_order"), order_refresh.empty_history(read("opportunity"))
    afresh = order_refresh.apply_orders(start, orders)
    stored = start
    for day in ("2022-05-01", "2023-11-07", "2100-01-01"):
        stored = order_refresh.apply_orders(stored, orders.where(F.col("loaded_at") <= F.lit(day).cast("timestamp_ntz")))
    assert _history(stored) == _history(afresh)
    assert _history(order_refresh.apply_orders(stored, orders)) == _history(afresh)


def test_forecast_counts_every_open_deal_once(spark):
    base = data_dir("sf0.001")
    rows = forecast.forecast_open_deals(spark, base).collect()
    want = duck(base, """SELECT owner_id, count(*) AS n, coalesce(sum(amount), 0) AS amount FROM opportunity
                         WHERE coalesce(stage_name NOT IN ('Closed Won', 'Closed Lost'), true) GROUP BY owner_id""")
    known = {None if pd.isna(o) else int(o): (n, a) for o, n, a in want.itertuples(index=False)}
    assert {r["owner_id"] for r in rows} == set(known)
    for r in rows:
        assert (r["open_deals"], r["open_amount"]) == (known[r["owner_id"]][0], pytest.approx(known[r["owner_id"]][1]))
        assert 0 <= r["expected_wins"] <= r["open_deals"]


def test_times_in_another_format_ignore_the_session_zone(spark):
    # 02:30 on this day doesn't exist in Los Angeles.
    rows = spark.createDataFrame([("10/03/2024 02:30:00.000001",), ("2024-03-10",), (None,)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in rows.select(C.parse_zoneless("t", "dd/MM/yyyy HH:mm:ss.SSSSSS").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-10 02:30:00.000001", None, None]
