"""Mixing sources to target weights by fitting each source's word budget exactly.

Every source gets a share of the corpus size by weight, at most ``repeats`` times
its own size.  Whole passes over a source come first.  What is left of its budget
is a subset-sum problem over document lengths, solved on the counts of documents
by exact length: a proportional fill spreads the choice over all lengths, and
bounded-knapsack dynamic programming closes the small gap that rounding leaves.
Documents of one length are then chosen in the order of a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.session import freeze

# The part of a budget left to the exact step, in lengths of the longest document.
GAP = 8
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """``source_no``, ``source``, ``source_size`` and ``target`` of every source.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at ``repeats`` times the source's size; the excess goes to the others by
    weight.  The windows run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    # Sources reach their caps in the order of cap / weight.  At each one, the level is what a
    # unit of weight gets if exactly the sources before it are capped.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    levelled = ranked.withColumn("level", level)
    free = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything)
    return levelled.withColumn("free", free).select(
        "source_no",
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("free") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``.

    ``lengths`` are distinct and positive.  Where no choice gives the exact sum, the
    result is the largest sum below it that the last step can reach.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        taken = counts.copy()
    elif budget <= 0:
        taken = np.zeros_like(counts)
    else:
        # Rounding alone leaves up to one longest document; a wider gap has more ways to be closed.
        share = max(0, budget - GAP * int(lengths[-1])) / total
        taken = np.minimum(counts, np.diff(np.floor(share * np.cumsum(counts)), prepend=0.0).astype(np.int64))
        gap = budget - int((lengths * taken).sum())
        taken += _knapsack(lengths, counts - taken, gap)
    out = np.zeros_like(taken)
    out[order] = taken
    return out


def _knapsack(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """Bounded knapsack: counts per length whose sum is ``gap``, or the nearest sum below.

    ``first[s]`` is the first length with which the sum ``s`` can be made; it needs as
    few documents of that length as possible, so walking back never uses too many.
    """
    taken = np.zeros_like(counts)
    first = np.full(gap + 1, -1, dtype=np.int32)
    reached = np.zeros(gap + 1, dtype=bool)
    reached[0] = True
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        left, piece, before = min(count, gap // length), 1, reached.copy()
        while left > 0:
            step = min(piece, left)
            reached[step * length:] |= reached[: gap + 1 - step * length].copy()
            left, piece = left - step, piece * 2
        first[reached & ~before] = i
        if reached[gap]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at > 0:
        i = first[at]
        taken[i] += 1
        at -= int(lengths[i])
    return taken


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and the number of further documents of each length, for one source."""
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    passes = int(target // size) if size else 0
    more = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(target) - passes * size)
    return pd.DataFrame({"source_no": lengths["source_no"], "size": lengths["size"], "passes": passes, "more": more})


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    One row for each input row.  A null text has size 0 and is never taken; null is a
    source of its own; an empty table gives no rows.  Repeated rows are separate
    documents.  The same input and seed give the same mix.
    """
    sizes = freeze(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = freeze(source_targets(sizes, weights, repeats))
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target"
    )
    # Slices keep the hash's order, so ranks inside a slice plus the counts of earlier slices
    # give the rank in the group, and a length that very many documents share spreads over tasks.
    picked = F.xxhash64(F.lit(seed), F.col("doc_id"))
    numbered = numbered.withColumn("pick", picked).withColumn("slice", F.shiftrightunsigned("pick", 56).cast("int"))
    groups = numbered.groupBy("source_no", "size", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    earlier = Window.partitionBy("source_no", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("source_no", "size", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    by_length = (
        groups.filter("size > 0")
        .groupBy("source_no", "size")
        .agg(F.sum("n").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    )
    plan = by_length.groupBy("source_no").applyInPandas(
        _plan_source, "source_no int, size long, passes int, more long"
    )
    choice = offsets.join(plan, ["source_no", "size"])
    in_slice = F.row_number().over(Window.partitionBy("source_no", "size", "slice").orderBy("pick", "doc_id"))
    ranked = numbered.withColumn("place", in_slice).join(choice, ["source_no", "size", "slice"], "left")
    further = (F.col("place") + F.col("earlier") <= F.col("more")).cast("int")
    return ranked.select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.col("passes") + further, F.lit(0)).alias("copies")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document in the corpus."""
    mix = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
