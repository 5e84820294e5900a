"""Exactly-once output folders for ``foreachBatch`` sinks, without deleting anything.

Every attempt at writing micro-batch ``epoch`` goes to a new folder
``<root>/epoch=<epoch>/attempt=<uuid>``.  A write that completes leaves Spark's
``_SUCCESS`` marker.  Readers take, per epoch, the first completed attempt, so
a batch replayed after a restart (which the checkpoint guarantees to hold the
same input) is never counted twice, and a write cut short is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_attempt(df: DataFrame, root: str, epoch: int) -> str:
    path = f"{root.rstrip('/')}/epoch={epoch:012d}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def committed(spark: SparkSession, root: str, latest_only: bool = False) -> list[str]:
    """One completed attempt folder per epoch (only the newest epoch with ``latest_only``)."""
    chosen = []
    for epoch in _children(spark, root):
        done = [a for a in _children(spark, epoch) if _done(spark, a)]
        if done:
            chosen.append(done[0])
    return chosen[-1:] if latest_only else chosen


def read_committed(spark: SparkSession, root: str, schema, latest_only: bool = False) -> DataFrame:
    paths = committed(spark, root, latest_only)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
