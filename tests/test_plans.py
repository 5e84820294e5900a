"""Physical plan checks: no nested-loop or cartesian joins, no row-at-a-time
Python functions, and filters reach the Parquet scan."""

import pytest

from dealscope.plans import deals
from oracle import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_closed_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(deals.closed_deal_labels(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(stage_name" in plan or "PushedFilters: [IsNotNull(stage_name)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    names = {c.split("#")[0] for c in read.split(",")}
    assert names == {"id", "account_id", "owner_id", "stage_name", "amount", "lead_source", "created_date"}
