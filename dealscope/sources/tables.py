"""Readers for the CRM tables and the evaluation tables.

Every table is one Parquet dataset named ``<base>/<name>.parquet``.  Readers
return lazy DataFrames, so filters and projections of the jobs reach the scan.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dealscope.session import path_exists
from dealscope.sources.run_record import RUN_SCHEMA

log = logging.getLogger(__name__)

# CRM source tables used to build deal features.
CRM_TABLES = ("opportunity", "account", "sales_user", "sales_lead", "contact", "purchase_order")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_registry(spark: SparkSession, base: str) -> DataFrame:
    """The run registry; one that is missing or unreadable has no runs."""
    empty = spark.createDataFrame([], RUN_SCHEMA)
    path = table_path(base, "model_registry")
    try:
        return read_table(spark, base, "model_registry") if path_exists(spark, path) else empty
    except AnalysisException as err:
        log.warning("run registry at %s is unreadable: %s", path, err)
        return empty
