"""End-to-end training, model store and scoring, with small named ensembles."""

import glob
import os
import threading

import pytest
from dealscope.session import side_by_side


def test_jobs_run_side_by_side_in_order(spark):
    everyone = threading.Barrier(3)

    def count(n):
        everyone.wait(60)  # passes only once all three have begun
        return spark.range(n).count()

    assert side_by_side(spark, count, [3, 1, 2]) == [3, 1, 2]
    assert side_by_side(spark, count, []) == []
