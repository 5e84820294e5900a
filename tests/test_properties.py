"""Properties on generated rows: as-of totals equal a brute-force count, and
results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealscope.operators.asof import prior_totals, running_totals
from dealscope.operators.ordering import global_rank, prior_key_totals

BASE = dt.datetime(2024, 1, 1)

events_st = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 72), st.one_of(st.none(), st.integers(-5, 50))),
    min_size=0, max_size=40,
)
probes_st = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 72)), min_size=1, max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_st, probes=probes_st, block=st.sampled_from([1, 5, 48]))
def test_prior_totals_equal_brute_force(spark, events, probes, block):
    ev = spark.createDataFrame(
        [(k, BASE + dt.timedelta(hours=h), None if v is None else float(v)) for k, h, v in events],
        "account_id long, created_date timestamp_ntz, v double",
    )
    pr = spark.createDataFrame([(k, BASE + dt.timedelta(hours=h)) for k, h in probes], "account_id long, created_date timestamp_ntz")
    got = {(r["account_id"], r["created_date"]): (r["n"], r["s"]) for r in
           prior_totals(pr, ev, "account_id", "created_date", {"n": F.count(F.lit(1)), "s": F.sum("v")}, block_minutes=block * 60).collect()}
    for k, h in set(probes):
        if k is None:
            continue
        earlier = [(v) for ek, eh, v in events if ek == k and eh < h]
        want = (len(earlier), float(sum(v for v in earlier if v is not None)))
        assert got[(k, BASE + dt.timedelta(hours=h))] == want
    run = {(r["account_id"], r["created_date"]): r["n"] for r in
           running_totals(ev, "account_id", "created_date", {"n": F.count(F.lit(1))}, block_minutes=block * 60).collect()}
    for k, h, _ in events:
        if k is not None:
            assert run[(k, BASE + dt.timedelta(hours=h))] == sum(1 for ek, eh, _ in events if ek == k and eh <= h)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.sampled_from(["a", "b", None]), min_size=1, max_size=60), parts=st.integers(1, 9),
       block=st.integers(1, 10))
def test_rank_and_keyed_totals_ignore_partitioning(spark, keys, parts, block):
    rows = [(i, k, i % 3 == 0) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id long, key string, won boolean").repartition(parts)
    ranked = global_rank(df.withColumn("t", (F.col("id") % 5)), ["t", "id"], partitions=parts)
    out = prior_key_totals(ranked.withColumn("w", F.col("won").cast("int")), "key", "rank", "w", "n", "s", block_rows=block)
    got = {r["id"]: (r["rank"], r["n"], r["s"]) for r in out.collect()}
    order = sorted(range(len(keys)), key=lambda i: (i % 5, i))
    position = {i: p for p, i in enumerate(order)}
    for i, k in enumerate(keys):
        earlier = [j for j in order[: position[i]] if keys[j] == k]
        want = (None, None) if k is None else (len(earlier), sum(1 for j in earlier if j % 3 == 0))
        assert got[i] == (position[i], *want)
