"""Scoring new opportunities as they arrive, with the saved winning model.

Before the stream starts, the job prepares what every micro-batch needs and
freezes it to the checkpoint folder:

* contact and order history collapsed to one row per (account, instant),
* closed deal rows collapsed to one row per (key, instant) for the account,
  owner and lead-source outcome history, plus the overall win rate g,
* the best model that the latest training run saved as terms, or the run's winning
  model from a given store.

Each micro-batch of opportunities is then turned into the 34 inputs as of each
deal's creation time, using the same as-of operator as the batch jobs (outcome
history here counts closed deals created strictly earlier), scored, and written
to a new attempt folder of its batch id; readers take one completed attempt
per batch (see ``streaming.commits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.operators.additive import additive_probability
from dealscope.operators.asof import prior_totals
from dealscope.operators.models import win_probability
from dealscope.plans.deals import DEAL_COLUMNS, with_account, with_leads, with_owner
from dealscope.plans.features import FEATURES
from dealscope.plans.history import RATE_KEYS, _event_sums, history_events
from dealscope.plans.scoring import run_winner
from dealscope.session import freeze, work_path
from dealscope.sources import registry as R
from dealscope.sources.model_store import load_models
from dealscope.sources.tables import CRM_TABLES, read_table, table_path
from dealscope.streaming.commits import read_committed, write_attempt
from dealscope.streaming.order_totals import feed

SCORE_COLUMNS = ("id", "lead_id", "created_date", "stage_name", "Won_Probability", "Predicted_Class", "Predicted_Label")


def history_inputs(tables: dict[str, DataFrame]):
    events = freeze(
        history_events(tables["contact"], tables["purchase_order"])
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", "created_date")
        .agg(F.sum("contact_n").alias("contact_n"), F.sum("primary_n").alias("primary_n"),
             F.sum("order_n").alias("order_n"), F.sum("order_value").alias("order_value"))
    )
    deal_rows = with_leads(
        tables["opportunity"].where(C.is_closed("stage_name")).select(*DEAL_COLUMNS, C.won_label("stage_name").alias("target")),
        tables["sales_lead"],
    ).select("account_id", "owner_id", "lead_source", "created_date", "target")
    outcomes = freeze(deal_rows)
    g = outcomes.agg(F.avg(F.col("target").cast("double"))).first()[0]
    return events, outcomes, g


def batch_features(batch: DataFrame, tables: dict[str, DataFrame], events: DataFrame, outcomes: DataFrame, g) -> DataFrame:
    """The model inputs of a batch of opportunities, as of each one's creation time."""
    rows = batch.select(*DEAL_COLUMNS, "stage_name")
    rows = with_leads(rows, tables["sales_lead"])
    totals = prior_totals(rows, events, "account_id", "created_date", _event_sums())
    rows = rows.join(totals, ["account_id", "created_date"], "left").withColumns({
        "prior_contact_count": F.coalesce("prior_contact_count", F.lit(0)).cast("long"),
        "prior_primary_contact_count": F.coalesce("prior_primary_contact_count", F.lit(0)).cast("long"),
        "prior_order_count": F.coalesce("prior_order_count", F.lit(0)).cast("long"),
        "prior_order_value": F.coalesce("prior_order_value", F.lit(0.0)).cast("double"),
    })
    for key, p, strength in RATE_KEYS:
        prior = prior_totals(rows, outcomes.withColumnRenamed("target", "_t"), key, "created_date",
                             {f"prior_{p}_opps": F.count(F.lit(1)), f"_w_{p}": F.sum("_t")})
        rows = rows.join(prior, [key, "created_date"], "left")
        present = F.col(key).isNotNull()
        opps = F.when(present, F.coalesce(F.col(f"prior_{p}_opps"), F.lit(0))).cast("long")
        wins = F.when(present, F.coalesce(F.col(f"_w_{p}"), F.lit(0)))
        rows = rows.withColumns({
            f"prior_{p}_opps": opps,
            f"prior_{p}_win_rate": (wins + F.lit(float(strength) * (g or 0.0))) / (opps + F.lit(float(strength))),
        }).drop(f"_w_{p}")
    rows = with_account(rows, tables["account"])
    rows = with_owner(rows, tables["sales_user"])
    return rows.withColumns(C.calendar_parts("created_date"))


def stream_score_new_deals(spark: SparkSession, base: str, output: str | None = None, store: str | None = None) -> DataFrame:
    """Win probability, class and label of every opportunity in the stream, with the
    latest run's winning model; outcome and activity history as of creation."""
    output = (output or work_path(spark, "stream-scores")).rstrip("/")
    tables = {n: read_table(spark, base, n) for n in CRM_TABLES}
    registry = read_table(spark, base, "model_registry")
    if store:
        model_name = run_winner(registry) or "Gradient Boosting"
        model = load_models(spark, store, [model_name])[0][model_name]
    else:
        terms = R.saved_winner(registry, read_table(spark, base, "saved_model_term"))
        model_name, chance = terms[0]["model_name"], additive_probability(terms)
    row = R.model_thresholds(registry).where(F.col("model_name") == model_name).first()
    threshold = float(row["threshold"]) if row is not None and row["threshold"] is not None else R.DEFAULT_THRESHOLD
    events, outcomes, g = history_inputs(tables)

    path = table_path(base, "opportunity")
    folder, name = path.rsplit("/", 1)
    stream = feed(spark, folder, name, tables["opportunity"].schema)
    batches = f"{output}/batches"

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch_features(batch, tables, events, outcomes, g)
        if store:
            # ``rank`` is only a row key here (neighbour models join their votes back on it).
            rows = rows.withColumn("rank", F.xxhash64("id", "lead_id"))
            scored = win_probability(model, rows.select("rank", *FEATURES, "id", "lead_id", "created_date", "stage_name"),
                                     "Won_Probability")
        else:
            scored = rows.withColumn("Won_Probability", chance)
        cls = C.predicted_class("Won_Probability", F.lit(threshold))
        out = scored.select("id", "lead_id", "created_date", "stage_name", "Won_Probability",
                            cls.alias("Predicted_Class"), C.predicted_label(cls).alias("Predicted_Label"))
        write_attempt(out, batches, epoch)

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = ("id bigint, lead_id bigint, created_date timestamp_ntz, stage_name string, "
              "Won_Probability double, Predicted_Class int, Predicted_Label string")
    return read_committed(spark, batches, schema)
