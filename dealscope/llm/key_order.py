"""Wide rows in ascending key order over many tasks, with one shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(2**63)


def _range_number(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Which range ``key`` falls into, by a balanced tree of comparisons."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], _range_number(key, bounds[:middle], first)).otherwise(
        _range_number(key, bounds[middle + 1:], first + middle + 1)
    )


def in_key_order(df: DataFrame, key: str, with_next: bool = False, partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of the integer column ``key``, each range one sorted partition.

    Adds ``range_no``: the ranges' order is the key's order, nulls first.  The cut
    points are about equally filled; one number for each partition reaches the
    driver.  With ``with_next``, the first rows of each range also come, marked by
    ``visitor``, at the end of the range before it (those of the first range at
    the end of the last), so that a task sees the row that follows its last one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
    shares = F.array(*[F.lit(i / n) for i in range(n)])
    found = df.select(F.percentile_approx(at, shares, F.lit(max(10_000, 20 * n))).alias("cuts")).first()["cuts"]
    cuts = sorted(set(found or [LOWEST]))
    number = _range_number(at, cuts[1:])
    ranged = df.withColumn("range_no", number)
    if with_next:
        home = F.struct(number.alias("range_no"), F.lit(False).alias("visitor"))
        before = F.struct(F.pmod(number - 1, F.lit(len(cuts))).alias("range_no"), F.lit(True).alias("visitor"))
        places = F.when(at.isin(cuts), F.array(home, before)).otherwise(F.array(home))
        ranged = df.withColumn("_place", F.explode(places)).select(*df.columns, "_place.range_no", "_place.visitor")
    order = (["visitor"] if with_next else []) + [F.col(key).asc_nulls_first()]
    return ranged.repartitionById(len(cuts), "range_no").sortWithinPartitions(*order)
