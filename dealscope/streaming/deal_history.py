"""Contact and order history of deals arriving as a stream.

Opportunities are read as a file stream; contacts and orders are static
tables.  Each micro-batch keeps its closed deals, looks up their strict as-of
history with the same operator as the batch job, and writes the rows to a new
attempt folder of its batch id; readers take one completed attempt per batch
(see ``streaming.commits``), so after a restart from the checkpoint no deal is
lost or repeated and nothing is deleted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from dealscope.plans.deals import closed_deals
from dealscope.plans.history import HISTORY_COLUMNS, with_event_history
from dealscope.session import work_path
from dealscope.sources.tables import read_table, table_path
from dealscope.streaming.commits import read_committed, write_attempt
from dealscope.streaming.order_totals import feed

OUTPUT_SCHEMA = (
    "id bigint, prior_contact_count bigint, prior_primary_contact_count bigint, "
    "prior_order_count bigint, prior_order_value double"
)


# Deals, contacts and orders for one task, which sorts its rows in memory.
TASK_ROWS = 1 << 20


def _deal_over_tasks(session: SparkSession, rows: int) -> None:
    """Let the session's shuffles have a task for every ``TASK_ROWS`` rows, or more if it already does."""
    wanted = math.ceil(rows / TASK_ROWS)
    if wanted > int(session.conf.get("spark.sql.shuffle.partitions")):
        session.conf.set("spark.sql.shuffle.partitions", wanted)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)


def run_deal_history(spark: SparkSession, folder: str, name: str, contact: DataFrame,
                     purchase_order: DataFrame, output: str, checkpoint: str) -> DataFrame:
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}").schema
    deals = feed(spark, folder, name, schema)
    batches = f"{output.rstrip('/')}/batches"

    events = contact.count() + purchase_order.count()

    def write(batch: DataFrame, epoch: int) -> None:
        # A batch has a session of its own.
        _deal_over_tasks(batch.sparkSession, batch.count() + events)
        rows = with_event_history(closed_deals(batch), contact, purchase_order)
        write_attempt(rows.select("id", *HISTORY_COLUMNS), batches, epoch)

    query = (
        deals.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_committed(spark, batches, OUTPUT_SCHEMA)


def stream_deal_history_features(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """As-of contact and order history of every closed deal in the opportunity stream."""
    output = output or work_path(spark, "deal-history")
    path = table_path(base, "opportunity")
    folder, name = path.rsplit("/", 1)
    return run_deal_history(
        spark, folder, name, read_table(spark, base, "contact"), read_table(spark, base, "purchase_order"),
        output, f"{output}/_checkpoint",
    )


STREAM_DEAL_HISTORY_FEATURES_SQL = """
WITH d AS (SELECT id, account_id, created_date FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost')),
c AS (SELECT d.id, CAST(count(c.account_id) AS BIGINT) AS prior_contact_count,
             CAST(count(*) FILTER (WHERE c.is_primary) AS BIGINT) AS prior_primary_contact_count
      FROM d LEFT JOIN contact c ON c.account_id = d.account_id AND c.created_date < d.created_date GROUP BY d.id),
o AS (SELECT d.id, CAST(count(o.account_id) AS BIGINT) AS prior_order_count,
             CAST(coalesce(sum(o.total_amount), 0) AS DOUBLE) AS prior_order_value
      FROM d LEFT JOIN purchase_order o ON o.account_id = d.account_id AND o.created_date < d.created_date GROUP BY d.id)
SELECT c.id, prior_contact_count, prior_primary_contact_count, prior_order_count, prior_order_value
FROM c JOIN o USING (id)
"""
