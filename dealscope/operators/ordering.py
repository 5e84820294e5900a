"""Exact ordering operators that stay distributed under skew.

``global_rank`` numbers rows 0..n-1 in a total order.  It range-partitions the
rows on the full order key (Spark samples the key, so a hot value of a leading
column is split across partitions by the later columns), sorts each partition,
freezes the result to the checkpoint folder, and adds per-partition offsets
taken from a table with one row per partition.  No window ever runs without a
partition key over row-level data.

``prior_key_totals`` counts, for every row, the earlier rows (by a rank column)
that share a key, and sums a value over them.  Rows are cut into blocks of
consecutive ranks so that a key holding a large share of all rows is spread over
many tasks: a window per (key, block) gives the in-block part, and a window over
the small (key, block) totals table gives the part from earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.session import freeze

_PART = "_rank_part"
_POS = "_rank_pos"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Explicit count, else ``spark.sql.shuffle.partitions``.

    The optimizer's size estimate is not used: without cost statistics a join's
    estimate is the product of its inputs, far too large to size partitions by.
    """
    if partitions:
        return int(partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    totals: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ascending, nulls first).

    ``order`` must make rows unique for the rank to be deterministic.  ``totals``
    maps column names to additive aggregates (``count``/``sum``) evaluated over
    all rows; each row receives the grand totals, which saves a separate pass
    (for example the row count ``n`` needed by a split).
    """
    totals = dict(totals or {})
    n_parts = _partitions(df, partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
        # Position inside the sorted partition: the id counts rows in partition order.
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    ordered = freeze(ordered)

    part_aggs = [F.count(F.lit(1)).alias("_part_rows")]
    part_aggs += [agg.alias(f"_part_{k}") for k, agg in totals.items()]
    # One row per partition comes back to the driver (as RDD.zipWithIndex does); the
    # offsets then travel as one literal array, so no join or second pass is needed.
    sizes = {r[_PART]: r for r in ordered.groupBy(_PART).agg(*part_aggs).collect()}
    offsets, running = [], 0
    for part in range(n_parts):
        offsets.append(running)
        running += sizes[part]["_part_rows"] if part in sizes else 0
    grand = {k: sum((r[f"_part_{k}"] or 0) for r in sizes.values()) for k in totals}
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    ranked = ordered.withColumn(name, offset + F.col(_POS))
    for k, v in grand.items():
        ranked = ranked.withColumn(k, F.lit(v).cast("long"))
    return ranked.drop(_PART, _POS)


def prior_key_totals(
    df: DataFrame,
    key,
    rank: str,
    value: str,
    count_name: str,
    sum_name: str,
    block_rows: int = 1 << 20,
) -> DataFrame:
    """For each row, count and sum ``value`` over rows with the same non-null ``key``
    (a column name or a list of them) and a smaller ``rank``.  Rows with a null key
    get nulls.

    ``rank`` must be unique per row within a key (see :func:`global_rank`).  Work
    per task is bounded by ``block_rows`` however the key is skewed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    blk = "_kblk"
    keyed = df.withColumn(blk, F.floor(F.col(rank) / F.lit(block_rows)).cast("long"))
    in_block = (
        Window.partitionBy(*keys, blk).orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = keyed.withColumn("_kcnt", F.count(F.lit(1)).over(in_block)).withColumn(
        "_ksum", F.coalesce(F.sum(value).over(in_block), F.lit(0))
    )
    block_totals = keyed.groupBy(*keys, blk).agg(
        F.count(F.lit(1)).alias("_bcnt"), F.coalesce(F.sum(value), F.lit(0)).alias("_bsum")
    )
    earlier_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_totals.select(
        *keys,
        blk,
        F.coalesce(F.sum("_bcnt").over(earlier_blocks), F.lit(0)).alias("_ocnt"),
        F.coalesce(F.sum("_bsum").over(earlier_blocks), F.lit(0)).alias("_osum"),
    )
    # Null keys join nothing here (null never equals null), which leaves them null.
    joined = keyed.join(block_offsets, on=[*keys, blk], how="left")
    present = F.col(keys[-1]).isNotNull()
    for k in keys[:-1]:
        present = present & F.col(k).isNotNull()
    return joined.select(
        *[c for c in df.columns],
        F.when(present, F.col("_ocnt") + F.col("_kcnt")).cast("long").alias(count_name),
        F.when(present, F.col("_osum") + F.col("_ksum")).alias(sum_name),
    )


def totals_below(counted: DataFrame, by: Sequence[str], value: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group with a smaller ``value``.

    ``counted`` has one row for each group and value, so repeated values cost nothing here.
    """
    ranked = global_rank(counted, [*by, value], name="_r")
    return prior_key_totals(ranked, list(by), "_r", amount, "_n", name).drop("_r", "_n")


def prior_totals_by_keys(df: DataFrame, keys, rank: str, value: str, block_rows: int = 1 << 20) -> DataFrame:
    """:func:`prior_key_totals` for several key columns in one pass.

    Rows are stacked once per key column as (key position, key as text), so one
    window and one offsets table serve all keys; a group-by on ``rank`` then puts
    the results side by side as ``_n<i>`` and ``_s<i>`` for the i-th key.
    """
    keys = list(keys)
    cells = F.array(*[
        F.struct(F.lit(i).alias("_kind"), F.col(k).cast("string").alias("_key")) for i, k in enumerate(keys)
    ])
    stacked = df.select(rank, value, F.explode(cells).alias("_cell")).select(rank, value, "_cell._kind", "_cell._key")
    totals = prior_key_totals(stacked, ["_kind", "_key"], rank, value, "_n", "_s", block_rows)
    aggs = []
    for i in range(len(keys)):
        mine = F.col("_kind") == i
        aggs += [F.max(F.when(mine, F.col("_n"))).alias(f"_n{i}"), F.max(F.when(mine, F.col("_s"))).alias(f"_s{i}")]
    return totals.groupBy(rank).agg(*aggs)
