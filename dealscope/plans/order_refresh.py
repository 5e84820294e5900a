"""Keeping stored order history right when orders arrive late.

A stored table holds each closed deal's order count and value as of its creation, and
the load time up to which orders are counted in it.  A refresh reads only the orders
loaded since, whatever their creation time, and adds what they change.  Applying
a load twice therefore changes nothing, and loads may be split at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.asof import prior_totals
from dealscope.plans.deals import closed_deals
from dealscope.session import work_path
from dealscope.sources.tables import read_table


def empty_history(opportunity: DataFrame) -> DataFrame:
    """Closed deals before any order is counted."""
    return closed_deals(opportunity).select(
        "id", "account_id", "created_date",
        F.lit(0).cast("long").alias("prior_order_count"), F.lit(0.0).alias("prior_order_value"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_through"),
    )


def apply_orders(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """``stored`` with all ``orders`` counted that were loaded after those it already has."""
    through = stored.agg(F.max("loaded_through").cast("string")).first()[0]
    late = orders if through is None else orders.where(F.col("loaded_at") > F.lit(through).cast("timestamp_ntz"))
    latest = late.agg(F.max("loaded_at").cast("string")).first()[0]
    if latest is None:
        return stored
    touched = stored.join(late.select("account_id").distinct(), "account_id", "left_semi")
    sums = {"_count": F.count(F.lit(1)), "_value": F.sum(F.col("total_amount").cast("double"))}
    added = prior_totals(touched, late, "account_id", "created_date", sums)
    return stored.join(added, ["account_id", "created_date"], "left").select(
        "id", "account_id", "created_date",
        (F.col("prior_order_count") + F.coalesce("_count", F.lit(0))).cast("long").alias("prior_order_count"),
        (F.col("prior_order_value") + F.coalesce("_value", F.lit(0.0))).alias("prior_order_value"),
        F.lit(latest).cast("timestamp_ntz").alias("loaded_through"),
    )


def refresh_order_history(
    spark: SparkSession, base: str, as_of: str = "2024-01-01 00:00:00", output: str | None = None
) -> DataFrame:
    """Closed deals whose order history changed with the orders loaded after ``as_of``, before and after.

    The table as of that time is written to ``<output>/stored`` and the refreshed one to ``<output>/refreshed``.
    """
    output = (output or work_path(spark, "order-history")).rstrip("/")
    orders = read_table(spark, base, "purchase_order").select("account_id", "created_date", "total_amount", "loaded_at")
    early = orders.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    apply_orders(empty_history(read_table(spark, base, "opportunity")), early).write.parquet(f"{output}/stored")
    stored = spark.read.parquet(f"{output}/stored")
    apply_orders(stored, orders).write.parquet(f"{output}/refreshed")
    before = stored.select("id", F.col("prior_order_count").alias("old_count"), F.col("prior_order_value").alias("old_value"))
    after = spark.read.parquet(f"{output}/refreshed").select(
        "id", F.col("prior_order_count").alias("new_count"), F.col("prior_order_value").alias("new_value")
    )
    changed = before.join(after, "id").where("new_count <> old_count")
    return changed.select("id", "old_count", "new_count", "old_value", "new_value")


REFRESH_ORDER_HISTORY_SQL = """
WITH d AS (SELECT id, account_id, created_date FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost')),
h AS (
  SELECT d.id, count(*) FILTER (WHERE o.loaded_at <= TIMESTAMP '2024-01-01') AS old_count, count(*) AS new_count,
         sum(o.total_amount) FILTER (WHERE o.loaded_at <= TIMESTAMP '2024-01-01') AS old_value, sum(o.total_amount) AS new_value
  FROM d JOIN purchase_order o ON o.account_id = d.account_id AND o.created_date < d.created_date
  GROUP BY d.id)
SELECT id, old_count, new_count, CAST(coalesce(old_value, 0) AS DOUBLE) AS old_value,
       CAST(coalesce(new_value, 0) AS DOUBLE) AS new_value
FROM h WHERE new_count <> old_count
"""
