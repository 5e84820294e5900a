"""Per-account order totals kept by a Structured Streaming aggregation over the
order feed.

The feed is read as a file stream; rows that arrive late (long after they were
created) still count, so no watermark drops them.  State is one row per
account.  Each micro-batch writes the complete totals with ``foreachBatch`` to
a snapshot folder, replacing the previous one, so replaying a batch after a
restart rewrites the same rows: the checkpoint makes restarts resume without
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.session import is_folder, work_path
from dealscope.streaming.commits import read_committed, write_attempt
from dealscope.sources.tables import table_path


def order_totals(orders: DataFrame) -> DataFrame:
    """Streaming or batch: per non-null account, rows, value of non-null amounts and last order time."""
    return (
        orders.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.coalesce(F.sum(F.col("total_amount").cast("double")), F.lit(0.0)).alias("order_value"),
            F.max("created_date").alias("last_order_at"),
        )
    )


def feed(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of a table: the folder ``name`` in ``folder``, or the Parquet files of that name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{folder.rstrip('/')}/{name}"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_order_totals(spark: SparkSession, folder: str, name: str, output: str, checkpoint: str) -> DataFrame:
    """Process every order file available now, then return the current totals."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}").schema
    totals = order_totals(feed(spark, folder, name, schema))
    changes = f"{output.rstrip('/')}/changes"

    def write(batch: DataFrame, epoch: int) -> None:
        write_attempt(batch.withColumn("_epoch", F.lit(epoch).cast("long")), changes, epoch)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_totals(spark, changes, totals.schema)


def latest_totals(spark: SparkSession, changes: str, schema) -> DataFrame:
    """The newest totals of every account among the committed change batches."""
    from pyspark.sql.types import LongType, StructField, StructType

    rows = read_committed(spark, changes, StructType(schema.fields + [StructField("_epoch", LongType())]))
    cols = [c for c in schema.fieldNames() if c != "account_id"]
    latest = rows.groupBy("account_id").agg(F.max_by(F.struct(*cols), "_epoch").alias("_t"))
    return latest.select("account_id", *[F.col(f"_t.{c}").alias(c) for c in cols])


def stream_order_totals(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Order count, value and latest order time per account, kept over the order feed."""
    output = output or work_path(spark, "order-totals")
    path = table_path(base, "purchase_order")
    folder, name = path.rsplit("/", 1)
    return run_order_totals(spark, folder, name, output, f"{output}/_checkpoint")


STREAM_ORDER_TOTALS_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS order_rows,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS order_value, max(created_date) AS last_order_at
FROM purchase_order WHERE account_id IS NOT NULL GROUP BY account_id
"""
