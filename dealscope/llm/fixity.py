"""Fixity audit of archived records by Merkle trees.

Records of a web archive are addressed by archive file and byte offset.  Their
hashes are combined by ranges of offsets, ranges by larger ranges, and so on up to
one root for each file.  Two replicas are compared from the roots down: only
branches that differ are followed, so the records looked at are those near damage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import freeze

LEAF_BYTES = 1 << 18
FANOUT = 8
# Header of a record: fixed fields around the address.
HEADER_BYTES = 256


def record_hashes(pages: DataFrame, id_col: str = "page_id", content: tuple[str, ...] = ("url", "html")) -> DataFrame:
    """``record_id, length, digest`` of every record; a null field differs from an empty one."""
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-")) for c in content]
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in content), F.lit(HEADER_BYTES))
    return pages.select(
        F.col(id_col).cast("long").alias("record_id"), size.cast("long").alias("length"),
        F.sha2(F.concat_ws("\n", *marked), 256).alias("digest"),
    )


def place_records(records: DataFrame, per_file: int = 4096) -> DataFrame:
    """Give each record its ``file_no`` and ``start``, its byte offset in a file of consecutive ids.

    Records without an id share one file, numbered -1.
    """
    file_no = F.coalesce(F.floor(F.col("record_id") / per_file), F.lit(-1)).cast("long")
    before = Window.partitionBy("file_no").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("file_no", file_no).withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _combined(order: Column, digest: Column) -> Column:
    """One hash for several, in order."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("at"), digest.alias("digest"))))
    return F.sha2(F.to_json(pairs), 256)


def hash_tree(placed: DataFrame) -> list[DataFrame]:
    """Levels of nodes ``file_no, node, digest``, from the offset ranges up to one root for each file.

    Records that repeat at one address count as one with their number.
    """
    counted = placed.groupBy("file_no", "start", "digest").count()
    leaf = F.floor(F.col("start") / LEAF_BYTES).alias("node")
    once = F.concat_ws("*", "digest", F.col("count").cast("string"))
    levels = [freeze(counted.groupBy("file_no", leaf).agg(_combined(F.col("start"), once).alias("digest")))]
    highest = levels[0].agg(F.max("node")).first()[0] or 0
    while highest > 0:
        parent = F.floor(F.col("node") / FANOUT).alias("node")
        levels.append(levels[-1].groupBy("file_no", parent).agg(_combined(F.col("node"), F.col("digest")).alias("digest")))
        highest //= FANOUT
    return levels


def damaged_ranges(master: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """``file_no, node`` of the offset ranges that differ, found from the roots down."""
    # The shorter tree lacks levels that the other needs; its top node stands for itself there.
    while len(master) != len(replica):
        shorter = min(master, replica, key=len)
        parent = F.floor(F.col("node") / FANOUT).alias("node")
        shorter.append(shorter[-1].groupBy("file_no", parent).agg(_combined(F.col("node"), F.col("digest")).alias("digest")))
    suspects = None
    for ours, theirs in zip(reversed(master), reversed(replica)):
        if suspects is not None:
            under = suspects.select("file_no", F.col("node").alias("parent"))
            below = lambda level: level.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(
                under, ["file_no", "parent"], "left_semi").drop("parent")
            ours, theirs = below(ours), below(theirs)
        theirs = theirs.withColumnRenamed("digest", "found")
        suspects = ours.join(theirs, ["file_no", "node"], "full").filter(~F.col("digest").eqNullSafe(F.col("found"))).select("file_no", "node")
    return suspects


def audit(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, both placed: ``file_no, start, record_id, damage``.

    ``damage`` is ``changed``, ``missing`` (from the replica) or ``added`` (in it).
    Empty replicas give no rows, or all records as missing or added.
    """
    master, replica = freeze(master), freeze(replica)
    ranges = freeze(damaged_ranges(hash_tree(master), hash_tree(replica)))
    near = lambda records, name: (
        records.withColumn("node", F.floor(F.col("start") / LEAF_BYTES)).join(ranges, ["file_no", "node"], "left_semi")
        .groupBy("file_no", "start").agg(F.min("record_id").alias(f"{name}_id"), F.sort_array(F.collect_list("digest")).alias(name))
    )
    both = near(master, "ours").join(near(replica, "theirs"), ["file_no", "start"], "full")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return both.filter(~F.col("ours").eqNullSafe(F.col("theirs"))).select(
        "file_no", "start", F.coalesce("ours_id", "theirs_id").alias("record_id"), damage.alias("damage")
    )
