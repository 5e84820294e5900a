"""Approximate jobs stay within their stated error of the exact answers."""

import math

from dealscope.plans import holdout
from oracle import data_dir


def test_approx_auc_within_bound(spark):
    base = data_dir("sf0.01")
    approx = {r["model_name"]: r for r in holdout.approx_roc_auc(spark, base).collect()}
    exact = {r["model_name"]: r for r in holdout.roc_auc(spark, base).collect()}
    assert set(approx) == set(exact)
    for name, row in exact.items():
        assert (approx[name]["positives"], approx[name]["negatives"]) == (row["positives"], row["negatives"])
        assert abs(approx[name]["auc"] - row["auc"]) <= 0.005
