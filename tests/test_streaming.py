"""Streaming jobs: results equal the batch answer, and a restart from the
checkpoint neither loses nor double counts rows."""

import math
import os

from pyspark.sql import functions as F

from dealscope.streaming import deal_history
from dealscope.streaming.deal_history import run_deal_history
from dealscope.streaming.order_totals import order_totals, run_order_totals
from oracle import data_dir


def _split_copy(spark, src, folder, parts):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)) == i).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}")
        )
    return df


def _stage(spark, src_df, tmp, name, which):
    """Copy the chosen part folders' files into a flat feed folder named like the table."""
    import glob
    import shutil

    feed = os.path.join(tmp, "feed")
    os.makedirs(feed, exist_ok=True)
    for i in which:
        for f in glob.glob(os.path.join(tmp, "parts", f"part{i}", "*.parquet")):
            shutil.copy(f, os.path.join(feed, f"{name}-{i}-" + os.path.basename(f)))
    return feed


def test_order_totals_restart_without_double_counting(spark, tmp_path):
    src = os.path.join(data_dir("odd"), "purchase_order.parquet")
    full = _split_copy(spark, src, str(tmp_path / "parts"), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed = _stage(spark, full, str(tmp_path), "orders", [0])
    run_order_totals(spark, feed, "orders-*", out, ckpt)
    feed = _stage(spark, full, str(tmp_path), "orders", [1, 2])
    got = {r["account_id"]: r for r in run_order_totals(spark, feed, "orders-*", out, ckpt).collect()}
    want = {r["account_id"]: r for r in order_totals(full).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key]["order_rows"] == row["order_rows"]
        assert got[key]["last_order_at"] == row["last_order_at"]
        # Sums of doubles may differ in the last bits with the order of addition.
        assert math.isclose(got[key]["order_value"], row["order_value"], rel_tol=1e-9, abs_tol=1e-6)


def test_deal_history_restart_keeps_each_deal_once(spark, tmp_path):
    base = data_dir("odd")
    full = _split_copy(spark, os.path.join(base, "opportunity.parquet"), str(tmp_path / "parts"), 2)
    contact = spark.read.parquet(os.path.join(base, "contact.parquet"))
    orders = spark.read.parquet(os.path.join(base, "purchase_order.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed = _stage(spark, full, str(tmp_path), "opp", [0])
    run_deal_history(spark, feed, "opp-*", contact, orders, out, ckpt)
    feed = _stage(spark, full, str(tmp_path), "opp", [1])
    got = run_deal_history(spark, feed, "opp-*", contact, orders, out, ckpt)
    closed = full.where(F.col("stage_name").isin("Closed Won", "Closed Lost")).count()
    assert got.count() == closed == got.select("id").distinct().count()


def test_deal_history_spreads_large_tables_over_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(100).select(
        "id", (F.col("id") % 7).alias("account_id"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("created_date"),
        F.lit("Closed Won").alias("stage_name"), F.lit(True).alias("is_primary"), F.lit(1.0).alias("total_amount"),
        F.lit(1).alias("owner_id"), F.lit(1.0).alias("amount"), F.lit("Web").alias("lead_source"),
    )
    rows.write.parquet(str(tmp_path / "feed" / "opp"))
    tasks, write = [], deal_history.write_attempt

    def noted(df, root, epoch):
        tasks.append(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return write(df, root, epoch)

    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(deal_history, "write_attempt", noted)
    monkeypatch.setattr(deal_history, "TASK_ROWS", 300 // (2 * usual))
    got = run_deal_history(spark, str(tmp_path / "feed"), "opp", rows, rows, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert len(tasks) == 1 and tasks[0] >= 2 * usual and int(spark.conf.get("spark.sql.shuffle.partitions")) == usual
    assert {r["id"]: r["prior_order_count"] for r in got.collect()} == {i: i // 7 for i in range(100)}


def test_streamed_scoring_scores_every_opportunity_row(spark, tmp_path):
    from dealscope.plans.deals import with_leads
    from dealscope.streaming.scoring import stream_score_new_deals

    base = data_dir("sf0.001")
    got = stream_score_new_deals(spark, base, output=str(tmp_path / "out"))
    opp = spark.read.parquet(os.path.join(base, "opportunity.parquet"))
    leads = spark.read.parquet(os.path.join(base, "sales_lead.parquet"))
    expected = with_leads(opp.select("id", "created_date"), leads).count()
    assert got.count() == expected
    assert got.where(F.col("Won_Probability").isNull() | (F.col("Won_Probability") < 0)
                     | (F.col("Won_Probability") > 1)).count() == 0
    assert got.where((F.col("Predicted_Class") == 1) != (F.col("Predicted_Label") == "Closed Won")).count() == 0
