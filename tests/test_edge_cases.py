"""Hand-built rows for the semantics that are easy to get wrong."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.operators import metrics as M
from dealscope.operators.asof import prior_totals, running_totals
from dealscope.operators.ordering import global_rank, prior_key_totals
from dealscope.operators.preprocess import DesignEstimator, mode_fill_stats, numeric_fill_stats
from dealscope.plans.deals import with_leads
from dealscope.plans.history import with_outcome_history


def ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_strict_asof_orders(spark):
    orders = spark.createDataFrame(
        [(1, ts(1), 10.0), (1, ts(2), 20.0), (1, ts(3), 40.0)], "account_id long, created_date timestamp_ntz, v double"
    )
    deals = spark.createDataFrame([(1, ts(1)), (1, ts(3)), (1, ts(4))], "account_id long, created_date timestamp_ntz")
    out = prior_totals(deals, orders, "account_id", "created_date", {"n": F.count(F.lit(1)), "s": F.sum("v")})
    got = {r["created_date"]: (r["n"], r["s"]) for r in out.collect()}
    assert got == {ts(1): (0, 0), ts(3): (2, 30.0), ts(4): (3, 70.0)}


def test_asof_skips_null_amounts_but_counts_rows(spark):
    orders = spark.createDataFrame(
        [(1, ts(1), 10.0), (1, ts(2), None)], "account_id long, created_date timestamp_ntz, v double"
    )
    deals = spark.createDataFrame([(1, ts(5))], "account_id long, created_date timestamp_ntz")
    row = prior_totals(deals, orders, "account_id", "created_date", {"n": F.count(F.lit(1)), "s": F.sum("v")}).first()
    assert (row["n"], row["s"]) == (2, 10.0)


def test_asof_across_blocks_and_same_instant(spark):
    # Events spread over many hour blocks, several at the same instant as a probe.
    events = [(7, ts(1, h), 1.0) for h in range(24)] + [(7, ts(2, 5), 1.0)] * 3
    orders = spark.createDataFrame(events, "account_id long, created_date timestamp_ntz, v double")
    deals = spark.createDataFrame([(7, ts(2, 5)), (7, ts(2, 6)), (None, ts(2, 6))],
                                  "account_id long, created_date timestamp_ntz")
    out = prior_totals(deals, orders, "account_id", "created_date", {"n": F.count(F.lit(1))}, block_minutes=60)
    got = {r["created_date"]: r["n"] for r in out.collect()}
    assert got == {ts(2, 5): 24, ts(2, 6): 27}


def test_running_totals_inclusive(spark):
    events = spark.createDataFrame(
        [(1, ts(1), 1.0), (1, ts(1), 2.0), (1, ts(3), None), (None, ts(1), 5.0)],
        "account_id long, created_date timestamp_ntz, v double",
    )
    out = running_totals(events, "account_id", "created_date", {"n": F.count(F.lit(1)), "s": F.sum("v")})
    got = sorted((r["created_date"], r["n"], r["s"]) for r in out.collect())
    assert got == [(ts(1), 2, 3.0), (ts(3), 3, 3.0)]


def test_smoothed_rate_example(spark):
    rows = spark.createDataFrame(
        [(1, 10, ts(1), 1), (2, 10, ts(2), 0), (3, 10, ts(3), 1)],
        "id long, account_id long, created_date timestamp_ntz, target int",
    )
    ranked = global_rank(rows, ["created_date", "id"], totals={"deal_rows": F.count(F.lit(1)), "wins": F.sum("target")})
    out = with_outcome_history(ranked, prior=0.5, keys=(("account_id", "account", 5),))
    got = [r["prior_account_win_rate"] for r in out.orderBy("rank").collect()]
    assert got == pytest.approx([0.5, 3.5 / 6, 0.5])


def test_tied_times_and_null_keys(spark):
    rows = spark.createDataFrame(
        [(1, 10, "Web", ts(1), 1), (2, 10, None, ts(1), 0), (3, None, None, ts(2), 1)],
        "id long, account_id long, lead_source string, created_date timestamp_ntz, target int",
    )
    ranked = global_rank(rows, ["created_date", "id"])
    acc = prior_key_totals(ranked, "account_id", "rank", "target", "n", "w", block_rows=1)
    got = {r["id"]: (r["n"], r["w"]) for r in acc.collect()}
    assert got == {1: (0, 0), 2: (1, 1), 3: (None, None)}
    src = prior_key_totals(ranked, "lead_source", "rank", "target", "n", "w")
    assert {r["id"]: r["n"] for r in src.collect()} == {1: 0, 2: None, 3: None}


def test_global_rank_is_exact_under_any_partitioning(spark):
    data = [(i % 7, i) for i in range(500)]
    df = spark.createDataFrame(data, "k long, id long").repartition(13)
    for parts in (1, 3, 16):
        out = global_rank(df, ["k", "id"], partitions=parts).collect()
        expected = {key: pos for pos, key in enumerate(sorted(data))}
        assert {(r["k"], r["id"]): r["rank"] for r in out} == expected


def test_prior_key_totals_spans_blocks(spark):
    rows = spark.createDataFrame([(i, "hot", i % 2) for i in range(50)], "rank long, key string, target int")
    out = prior_key_totals(rows, "key", "rank", "target", "n", "w", block_rows=7)
    for r in out.collect():
        assert r["n"] == r["rank"]
        assert r["w"] == sum(i % 2 for i in range(r["rank"]))


def test_lead_fan_out(spark):
    deals = spark.createDataFrame([(1, ts(2))], "id long, created_date timestamp_ntz")
    leads = spark.createDataFrame(
        [(100, "a", 1, ts(1)), (101, "b", 1, ts(1, 12)), (102, "c", None, ts(1))],
        "id long, lead_source string, converted_opportunity_id long, created_date timestamp_ntz",
    )
    assert with_leads(deals, leads).count() == 2


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("junk", -5.0, ts(1, 23), dt.datetime(2024, 1, 2, 1)), ("2024-02-30", 0.0, None, ts(1)),
         ("2024-01-05", None, ts(1), ts(3)), ("2024-01-05 10:00:00", -1.0, ts(1), ts(1))],
        "t string, x double, a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        C.parse_local_timestamp("t").alias("p"), C.clipped_log("x").alias("lg"),
        C.plus_one_ratio(F.lit(2.0), "x").alias("r"), C.elapsed_days("a", "b").alias("d"),
    ).collect()
    assert [r["p"] for r in rows] == [None, None, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10)]
    assert [r["lg"] for r in rows] == [0.0, 0.0, None, 0.0]
    assert rows[0]["r"] == pytest.approx(-0.5) and rows[3]["r"] is None and rows[2]["r"] is None
    assert [r["d"] for r in rows] == [0, None, 2, 0]


def test_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(*[c.alias(n) for n, c in C.calendar_parts("t").items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == (2024, 3, 1, 6)


def test_imputation_and_scaling(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "b"), (2, 2.0, "b"), (3, 3.0, "a"), (4, 4.0, "a"), (5, None, None)], "id long, x double, c string"
    )
    (stats,) = numeric_fill_stats(df, ["x"])
    assert stats["median"] == 2.5 and stats["mean"] == pytest.approx(2.5)
    assert stats["sd"] == pytest.approx(math.sqrt(1.25 * 4 / 5))
    (mode,) = mode_fill_stats(df, ["c"])
    assert mode["fill_value"] == "a" and mode["nulls"] == 1


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml.functions import vector_to_array

    fit = spark.createDataFrame([(1, "a"), (2, "b")], "id long, c string")
    model = DesignEstimator([], ["c"]).fit(fit)
    new = spark.createDataFrame([(3, "z"), (4, "b")], "id long, c string")
    got = {r["id"]: r["v"] for r in model.transform(new).select("id", vector_to_array("features").alias("v")).collect()}
    assert got == {3: [0.0, 0.0], 4: [0.0, 1.0]}


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model_name string, y int, p double")


def test_threshold_grid_ties_and_end(spark):
    grid = M.threshold_grid()
    assert len(grid) == 62 and grid[-1] == 0.8100000000000005
    a = M.best_threshold(M.threshold_sweep(_scored(spark, [("m", 0, 0.1), ("m", 1, 0.9)]), ["model_name"]), ["model_name"])
    assert a.first()["best_threshold"] == 0.2
    b = M.best_threshold(M.threshold_sweep(_scored(spark, [("m", 0, 0.805), ("m", 1, 0.9)]), ["model_name"]), ["model_name"])
    assert b.first()["best_threshold"] == 0.8100000000000005


def test_auc_ties_and_one_class(spark):
    ties = _scored(spark, [("m", 1, 0.5), ("m", 0, 0.5), ("m", 1, 0.5)])
    assert M.roc_auc(ties, ["model_name"]).first()["auc"] == 0.5
    one = _scored(spark, [("m", 1, 0.2), ("m", 1, 0.9)])
    assert M.roc_auc(one, ["model_name"]).first()["auc"] is None
    counts = M.with_rates(M.confusion_counts(one.withColumn("pred", F.lit(1)), ["model_name"])).first()
    assert counts["mcc"] == 0.0 and (counts["tn"], counts["fp"], counts["fn"], counts["tp"]) == (0, 0, 0, 2)


def test_auc_matches_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = [("m", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    df = _scored(spark, rows).withColumn("k", F.monotonically_increasing_id())
    assert M.roc_auc(df, ["model_name"]).first()["auc"] == pytest.approx(pairs, abs=1e-12)
    approx = M.approx_roc_auc(df, ["model_name"], bins=16).first()["auc"]
    assert abs(approx - pairs) <= 0.005


def test_large_counts_no_overflow(spark):
    counts = spark.createDataFrame([(100000, 100000, 100000, 100000)], "tp long, fp long, fn long, tn long")
    assert M.with_rates(counts).first()["mcc"] == 0.0


def test_leaderboard_tie_breaks(spark):
    board = spark.createDataFrame(
        [("A", 0.8, 0.5, 0.7, 0.6), ("B", 0.8, 0.4, 0.7, 0.9)], "model_name string, accuracy double, mcc double, auc double, f1 double"
    )
    assert M.rank_models(board, ["accuracy", "mcc", "auc"]).where("rank = 1").first()["model_name"] == "A"
    assert M.rank_models(board, ["accuracy", "f1", "auc"]).where("rank = 1").first()["model_name"] == "B"


def test_rounding_halves_to_even(spark):
    values = [0.00005, 0.00015, 0.80465, 0.25 / 10000, 2.5 / 10000]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    # Scale by 10^4, round halves to even, scale back (Python's round is half-even).
    assert [r[0] for r in df.select(C.round_half_even("x")).collect()] == [round(v * 10000) / 10000 for v in values]


def test_classification_report_known_matrix(spark):
    counts = spark.createDataFrame([("m", 174, 217, 41, 889)], "model_name string, tn long, fp long, fn long, tp long")
    rep = {r["label"]: r for r in M.classification_report(counts, ["model_name"]).collect()}
    assert round(rep["Closed Lost"]["precision"], 4) == 0.8093 and round(rep["Closed Lost"]["recall"], 4) == 0.4450
    assert round(rep["macro avg"]["f1_score"], 4) == 0.7238 and round(rep["weighted avg"]["f1_score"], 4) == 0.7848
    assert rep["accuracy"]["support"] == 1321
    rates = M.with_rates(counts).first()
    assert round(rates["accuracy"], 4) == 0.8047 and round(rates["mcc"], 4) == 0.4958


def test_csv_roundtrip_by_name(spark, tmp_path):
    from dealscope.plans.exports import csv_roundtrip

    # Text made up for the test: quotes, commas, padding, Unicode and nulls.
    df = spark.createDataFrame(
        [(1, 'x "q", y', " pad ", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)), (2, None, "", None), (3, "NA", "é—ü", ts(2))],
        "id long, a string, b string, t timestamp_ntz",
    )
    back = csv_roundtrip(df.select("t", "b", "a", "id"), str(tmp_path / "x.csv")).select("id", "a", "b", "t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_exact_medians_match_a_sort(spark):
    import random
    import statistics

    from dealscope.operators.preprocess import exact_medians

    draw = random.Random(3)
    rows = [(draw.random(), float(draw.randrange(3)), draw.choice([None, 1.0, 2.0]) if i else 7.0) for i in range(30_000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r["_fi"]: r["median"] for r in exact_medians(df, ["a", "b", "c"]).collect()}
    assert got == {i: statistics.median(r[i] for r in rows if r[i] is not None) for i in range(3)}


def test_missing_deal_time_fails_history(spark):
    from dealscope.plans.history import with_event_history

    deals = spark.createDataFrame([(1, 1, None)], "id long, account_id long, created_date timestamp_ntz")
    contact = spark.createDataFrame([(1, ts(1), True)], "account_id long, created_date timestamp_ntz, is_primary boolean")
    orders = spark.createDataFrame([(1, ts(1), 5.0)], "account_id long, created_date timestamp_ntz, total_amount double")
    with pytest.raises(Exception, match="no created_date"):
        with_event_history(deals, contact, orders).collect()
