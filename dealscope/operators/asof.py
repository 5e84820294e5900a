"""Running totals of timed events per key, and strict as-of lookups into them.

Both operators first collapse events to one row per (key, instant), so any
number of events sharing an instant costs one row.  Time is then cut into
fixed blocks of whole minutes (an hour by default; pass a smaller
``block_minutes`` when single keys are extremely dense in time): a window over the small (key, block) totals
table gives everything before a block, and a window per (key, block) gives the
part inside it.  A key that owns a large share of all events is therefore spread
over its blocks instead of landing in one task, and no inequality join is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def _block(time_col: str, block_minutes: int) -> Column:
    """Index of the ``block_minutes``-long block holding a zone-less timestamp.

    Built from the calendar day, hour and minute, so it ignores the session time zone.
    """
    t = F.col(time_col)
    minutes = F.unix_date(F.to_date(t)).cast("long") * F.lit(1440) + F.hour(t) * F.lit(60) + F.minute(t)
    return F.floor(minutes / F.lit(block_minutes)).cast("long")


def collapse_events(
    events: DataFrame, key: str, time: str, sums: Mapping[str, Column]
) -> DataFrame:
    """One row per non-null (key, time) with the given additive aggregates."""
    return (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(*[agg.alias(name) for name, agg in sums.items()])
    )


def _block_offsets(collapsed: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Sums of each name over all earlier blocks of the same key."""
    per_block = collapsed.groupBy(key, "_tblk").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy(key).orderBy("_tblk").rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(
        key, "_tblk", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_off_{n}") for n in names]
    )


def running_totals(
    events: DataFrame,
    key: str,
    time: str,
    sums: Mapping[str, Column],
    block_minutes: int = 60,
) -> DataFrame:
    """Per distinct (key, time): each aggregate over the key's events at or before that time.

    ``sums`` maps output names to additive aggregates such as ``F.count(F.lit(1))``
    or ``F.sum('amount')``.  Events with a null key or time are ignored.
    """
    names = list(sums)
    collapsed = collapse_events(events, key, time, sums).withColumn("_tblk", _block(time, block_minutes))
    offsets = _block_offsets(collapsed, key, names)
    upto = Window.partitionBy(key, "_tblk").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    inside = collapsed.select(
        key, time, "_tblk", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(f"_in_{n}") for n in names]
    )
    joined = inside.join(offsets, [key, "_tblk"], "left")
    return joined.select(
        key,
        time,
        *[(F.coalesce(F.col(f"_off_{n}"), F.lit(0)) + F.col(f"_in_{n}")).alias(n) for n in names],
    )


def prior_totals(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    sums: Mapping[str, Column],
    block_minutes: int = 60,
) -> DataFrame:
    """Strict as-of totals: for every distinct (key, time) of ``probes``, each aggregate
    over the events of the same key with an earlier time (same instant excluded).

    Returns one row per distinct non-null (key, time) of ``probes``; probes with no
    earlier event get 0.  Join the result back on (key, time).
    """
    names = list(sums)
    collapsed = collapse_events(events, key, time, sums).withColumn("_tblk", _block(time, block_minutes))

    points = (
        probes.select(key, time)
        .where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .distinct()
        .withColumn("_tblk", _block(time, block_minutes))
    )
    # Probes carry zero amounts and sort before events of the same instant, so a
    # running sum over the preceding rows sees only strictly earlier events.
    tagged = points.select(
        key, time, "_tblk", F.lit(0).alias("_side"), *[F.lit(0).cast("long").alias(n) for n in names]
    ).unionByName(
        collapsed.select(
            key, time, "_tblk", F.lit(1).alias("_side"), *[F.col(n) for n in names]
        ),
        allowMissingColumns=False,
    )
    # Blocks holding only probes must get offsets too, so offsets come from both sides.
    offsets = _block_offsets(tagged, key, names)
    before = (
        Window.partitionBy(key, "_tblk").orderBy(time, "_side").rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = tagged.select(
        key,
        time,
        "_tblk",
        "_side",
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_in_{n}") for n in names],
    ).where(F.col("_side") == 0)
    joined = inside.join(offsets, [key, "_tblk"], "left")
    return joined.select(
        key,
        time,
        *[(F.coalesce(F.col(f"_off_{n}"), F.lit(0)) + F.col(f"_in_{n}")).alias(n) for n in names],
    )
