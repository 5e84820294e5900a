"""Connected components of a graph kept as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dealscope.session import freeze


def spread_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give all nodes that ``links`` (``a, b``) connect one common label, the smallest.

    ``labels`` has ``node, label``.  Only labels that a link joins to another take part
    in the rounds.  Each round takes the neighbours' smallest root and then that root's own
    root, so long chains shrink quickly.  All rounds have the same plan, and only
    how many roots changed reaches the driver, counted while they are stored.
    """
    name = lambda column: labels.select(F.col("node").alias(column), F.col("label").alias(f"label_{column}"))
    joined = links.join(name("a"), "a").join(name("b"), "b").filter("label_a <> label_b")
    ends = F.array(*[F.struct(F.col(f"label_{x}").alias("x"), F.col(f"label_{y}").alias("y")) for x in "ab" for y in "ab"])
    edges = freeze(joined.select(F.inline(ends)).distinct())
    roots = edges.filter("x = y").select("x", F.col("y").alias("root"))
    while True:
        near = edges.join(roots.withColumnRenamed("x", "y"), "y").groupBy("x").agg(
            F.min("root").alias("low"), F.max(F.when(F.col("x") == F.col("y"), F.col("root"))).alias("own")
        )
        above = roots.select(F.col("x").alias("low"), "root")
        moved = near.join(above, "low").select("x", F.least("low", "root").alias("root"), "own")
        changes = Observation()
        roots = freeze(moved.observe(changes, F.count_if(F.col("root") != F.col("own")).alias("n"))).select("x", "root")
        if not changes.get.get("n"):
            break
    return freeze(labels.join(roots.withColumnRenamed("x", "label"), "label", "left").select("node", F.coalesce("root", "label").alias("label")))
