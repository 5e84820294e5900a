"""History features of deals: earlier contacts, orders and outcomes.

* Contact and order history is a strict as-of lookup: for a deal created at t,
  count the account's events created before t (same instant excluded).  It runs
  as a union of deal instants and collapsed events under one keyed window, with
  contacts and orders in the same pass (see ``operators.asof``).
* Outcome history counts earlier closed deal rows sharing the account, owner or
  lead source, in the exact time order of deal rows, and smooths the win rate
  toward the overall rate g: (wins + s*g) / (count + s).  g is taken over all
  deal rows, as the modelling rows are built; pass ``prior`` to use another rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.operators.asof import prior_totals, running_totals
from dealscope.operators.ordering import global_rank, prior_totals_by_keys
from dealscope.plans.deals import DEAL_ROW_ORDER, closed_deals, deal_rows
from dealscope.sources.tables import read_table

# Smoothing strength of each outcome-history key: (key column, feature prefix, strength).
RATE_KEYS = (("account_id", "account", 5), ("owner_id", "owner", 10), ("lead_source", "source", 10))

HISTORY_COLUMNS = (
    "prior_contact_count", "prior_primary_contact_count", "prior_order_count", "prior_order_value",
)


def history_events(contact: DataFrame, purchase_order: DataFrame) -> DataFrame:
    """Contacts and orders as one event table keyed by account and creation time."""
    contacts = contact.select(
        "account_id",
        "created_date",
        F.lit(1).cast("long").alias("contact_n"),
        F.when(F.col("is_primary"), 1).otherwise(0).cast("long").alias("primary_n"),
        F.lit(0).cast("long").alias("order_n"),
        F.lit(None).cast("double").alias("order_value"),
    )
    orders = purchase_order.select(
        "account_id",
        "created_date",
        F.lit(0).cast("long").alias("contact_n"),
        F.lit(0).cast("long").alias("primary_n"),
        F.lit(1).cast("long").alias("order_n"),
        F.col("total_amount").cast("double").alias("order_value"),
    )
    return contacts.unionByName(orders)


def _event_sums() -> dict:
    return {
        "prior_contact_count": F.sum("contact_n"),
        "prior_primary_contact_count": F.sum("primary_n"),
        "prior_order_count": F.sum("order_n"),
        "prior_order_value": F.sum("order_value"),
    }


def with_event_history(deals: DataFrame, contact: DataFrame, purchase_order: DataFrame) -> DataFrame:
    """Add the four contact/order history columns to rows keyed by account_id and created_date."""
    # A missing creation time (for example unreadable text in an export) fails the
    # job instead of silently counting no history.
    deals = deals.where(C.require_present("created_date", "a deal has no created_date"))
    events = history_events(contact, purchase_order).where(
        C.require_present("created_date", "a contact or order has no created_date")
    )
    totals = prior_totals(deals, events, "account_id", "created_date", _event_sums())
    joined = deals.join(totals, ["account_id", "created_date"], "left")
    return joined.withColumns(
        {
            "prior_contact_count": F.coalesce("prior_contact_count", F.lit(0)).cast("long"),
            "prior_primary_contact_count": F.coalesce("prior_primary_contact_count", F.lit(0)).cast("long"),
            "prior_order_count": F.coalesce("prior_order_count", F.lit(0)).cast("long"),
            "prior_order_value": F.coalesce("prior_order_value", F.lit(0.0)).cast("double"),
        }
    )


def ranked_deal_rows(opportunity: DataFrame, sales_lead: DataFrame) -> DataFrame:
    """Deal rows numbered 0..n-1 in time order, with ``deal_rows`` (n) and ``wins`` totals."""
    rows = deal_rows(opportunity, sales_lead)
    return global_rank(
        rows,
        DEAL_ROW_ORDER,
        name="rank",
        totals={"deal_rows": F.count(F.lit(1)), "wins": F.sum("target")},
    )


def with_outcome_history(ranked: DataFrame, prior=None, keys=RATE_KEYS) -> DataFrame:
    """Add prior_<p>_opps, prior_<p>_wins and prior_<p>_win_rate for each rate key.

    ``ranked`` comes from :func:`ranked_deal_rows`.  ``prior`` overrides the
    overall rate g (a number or a column); by default g = wins / deal_rows.
    All keys share one stacked window pass over (rank, key, label), joined back
    to the full rows once.
    """
    g = (F.col("wins") / F.col("deal_rows")) if prior is None else (
        prior if not isinstance(prior, (int, float)) else F.lit(float(prior))
    )
    totals = prior_totals_by_keys(ranked, [k for k, _, _ in keys], "rank", "target")
    out = ranked.join(totals, "rank").withColumn("_g", g.cast("double"))
    for i, (_, p, strength) in enumerate(keys):
        opps, wins = F.col(f"_n{i}"), F.col(f"_s{i}")
        out = out.withColumns({
            f"prior_{p}_opps": opps.cast("long"),
            f"prior_{p}_wins": wins.cast("long"),
            f"prior_{p}_win_rate": (wins + F.lit(float(strength)) * F.col("_g")) / (opps + F.lit(float(strength))),
        })
    return out.drop("_g", *[f"_n{i}" for i in range(len(keys))], *[f"_s{i}" for i in range(len(keys))])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def running_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Per account and contact instant: contacts and primary contacts created so far."""
    contact = read_table(spark, base, "contact")
    out = running_totals(
        contact,
        "account_id",
        "created_date",
        {
            "contacts_upto": F.count(F.lit(1)),
            "primary_upto": F.sum(F.when(F.col("is_primary"), 1).otherwise(0)),
        },
    )
    return out.select(
        "account_id", "created_date",
        F.col("contacts_upto").cast("long").alias("contacts_upto"),
        F.col("primary_upto").cast("long").alias("primary_upto"),
    )


RUNNING_CONTACTS_SQL = """
WITH pts AS (SELECT DISTINCT account_id, created_date FROM contact WHERE account_id IS NOT NULL)
SELECT p.account_id, p.created_date, CAST(count(*) AS BIGINT) AS contacts_upto,
       CAST(count(*) FILTER (WHERE c.is_primary) AS BIGINT) AS primary_upto
FROM pts p JOIN contact c ON c.account_id = p.account_id AND c.created_date <= p.created_date
GROUP BY p.account_id, p.created_date
"""


def running_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per account and order instant: orders and their value created so far."""
    orders = read_table(spark, base, "purchase_order")
    out = running_totals(
        orders,
        "account_id",
        "created_date",
        {"orders_upto": F.count(F.lit(1)), "value_upto": F.sum(F.col("total_amount").cast("double"))},
    )
    return out.select(
        "account_id", "created_date",
        F.col("orders_upto").cast("long").alias("orders_upto"),
        F.coalesce(F.col("value_upto"), F.lit(0.0)).alias("value_upto"),
    )


RUNNING_ORDERS_SQL = """
WITH pts AS (SELECT DISTINCT account_id, created_date FROM purchase_order WHERE account_id IS NOT NULL)
SELECT p.account_id, p.created_date, CAST(count(*) AS BIGINT) AS orders_upto,
       CAST(coalesce(sum(o.total_amount), 0) AS DOUBLE) AS value_upto
FROM pts p JOIN purchase_order o ON o.account_id = p.account_id AND o.created_date <= p.created_date
GROUP BY p.account_id, p.created_date
"""


def _closed_with_history(spark: SparkSession, base: str, events: str) -> DataFrame:
    """Closed deals with the history that the table ``events`` gives; the other one is never scanned."""
    deals = closed_deals(read_table(spark, base, "opportunity"))
    contacts, orders = (read_table(spark, base, t).where(F.lit(t == events)) for t in ("contact", "purchase_order"))
    return with_event_history(deals, contacts, orders)


def prior_contacts_asof(spark: SparkSession, base: str) -> DataFrame:
    """Per closed deal: the account's contacts (and primary ones) created strictly before it."""
    return _closed_with_history(spark, base, "contact").select(
        "id", "prior_contact_count", "prior_primary_contact_count"
    )


PRIOR_CONTACTS_ASOF_SQL = """
WITH d AS (SELECT id, account_id, created_date FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost'))
SELECT d.id, CAST(count(c.account_id) AS BIGINT) AS prior_contact_count,
       CAST(count(*) FILTER (WHERE c.is_primary) AS BIGINT) AS prior_primary_contact_count
FROM d LEFT JOIN contact c ON c.account_id = d.account_id AND c.created_date < d.created_date
GROUP BY d.id
"""


def prior_orders_asof(spark: SparkSession, base: str) -> DataFrame:
    """Per closed deal: the account's orders created strictly before it, and their value."""
    return _closed_with_history(spark, base, "purchase_order").select("id", "prior_order_count", "prior_order_value")


PRIOR_ORDERS_ASOF_SQL = """
WITH d AS (SELECT id, account_id, created_date FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost'))
SELECT d.id, CAST(count(o.account_id) AS BIGINT) AS prior_order_count,
       CAST(coalesce(sum(o.total_amount), 0) AS DOUBLE) AS prior_order_value
FROM d LEFT JOIN purchase_order o ON o.account_id = d.account_id AND o.created_date < d.created_date
GROUP BY d.id
"""


def _ranked(spark: SparkSession, base: str) -> DataFrame:
    return ranked_deal_rows(read_table(spark, base, "opportunity"), read_table(spark, base, "sales_lead"))


def global_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Deal rows, wins and overall win rate, after fanning deals out to converting leads."""
    rows = deal_rows(read_table(spark, base, "opportunity"), read_table(spark, base, "sales_lead"))
    return rows.agg(
        F.count(F.lit(1)).alias("deal_rows"),
        F.coalesce(F.sum("target"), F.lit(0)).cast("long").alias("wins"),
    ).withColumn("win_rate", F.try_divide(F.col("wins").cast("double"), F.col("deal_rows")))


# Deal rows in time order, as SQL shared by the outcome-history statements.
DEAL_ROWS_SQL = """
WITH d AS (
  SELECT id, account_id, owner_id, amount, lead_source, created_date,
         CASE WHEN stage_name = 'Closed Won' THEN 1 ELSE 0 END AS target
  FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost')),
r AS (
  SELECT d.*, l.id AS lead_id, l.lead_source AS lead_source_from_lead, l.created_date AS lead_created_date
  FROM d LEFT JOIN sales_lead l ON l.converted_opportunity_id = d.id),
o AS (
  SELECT r.*, row_number() OVER (ORDER BY created_date NULLS FIRST, id NULLS FIRST,
         lead_created_date NULLS FIRST, lead_source_from_lead NULLS FIRST, lead_id NULLS FIRST) - 1 AS rk,
         avg(target) OVER () AS g
  FROM r)
"""

GLOBAL_WIN_RATE_SQL = DEAL_ROWS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS deal_rows, CAST(coalesce(sum(target), 0) AS BIGINT) AS wins,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(target) / count(*) END AS win_rate
FROM o
"""


def _rate_job(spark: SparkSession, base: str, key: str, p: str, strength: int) -> DataFrame:
    out = with_outcome_history(_ranked(spark, base), keys=((key, p, strength),))
    return out.select(
        "id", "lead_id", key, f"prior_{p}_opps",
        F.col(f"prior_{p}_wins").cast("long").alias(f"prior_{p}_wins"), f"prior_{p}_win_rate",
    )


def account_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed win rate of each deal row's account over strictly earlier deal rows."""
    return _rate_job(spark, base, "account_id", "account", 5)


def owner_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed win rate of each deal row's owner over strictly earlier deal rows."""
    return _rate_job(spark, base, "owner_id", "owner", 10)


def source_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed win rate of each deal row's own lead source over strictly earlier deal rows."""
    return _rate_job(spark, base, "lead_source", "source", 10)


def _rate_sql(key: str, p: str, strength: int) -> str:
    w = f"(PARTITION BY {key} ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return DEAL_ROWS_SQL + f"""
SELECT id, lead_id, {key},
       CAST(CASE WHEN {key} IS NULL THEN NULL ELSE count(*) OVER {w} END AS BIGINT) AS prior_{p}_opps,
       CAST(CASE WHEN {key} IS NULL THEN NULL ELSE coalesce(sum(target) OVER {w}, 0) END AS BIGINT) AS prior_{p}_wins,
       CASE WHEN {key} IS NULL THEN NULL
            ELSE (coalesce(sum(target) OVER {w}, 0) + {strength} * g) / (count(*) OVER {w} + {strength}) END
         AS prior_{p}_win_rate
FROM o
"""


ACCOUNT_WIN_RATE_SQL = _rate_sql("account_id", "account", 5)
OWNER_WIN_RATE_SQL = _rate_sql("owner_id", "owner", 10)
SOURCE_WIN_RATE_SQL = _rate_sql("lead_source", "source", 10)


def deal_history_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten history features of every deal row: contacts, orders and smoothed win rates."""
    ranked = _ranked(spark, base)
    with_rates = with_outcome_history(ranked)
    out = with_event_history(
        with_rates, read_table(spark, base, "contact"), read_table(spark, base, "purchase_order")
    )
    return out.select(
        "id", "lead_id", *HISTORY_COLUMNS,
        "prior_account_opps", "prior_account_win_rate",
        "prior_owner_opps", "prior_owner_win_rate",
        "prior_source_opps", "prior_source_win_rate",
    )


def _history_sql() -> str:
    parts = []
    for key, p, s in RATE_KEYS:
        w = f"(PARTITION BY {key} ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        parts.append(
            f"CAST(CASE WHEN {key} IS NULL THEN NULL ELSE count(*) OVER {w} END AS BIGINT) AS prior_{p}_opps, "
            f"CASE WHEN {key} IS NULL THEN NULL ELSE (coalesce(sum(target) OVER {w}, 0) + {s} * g) "
            f"/ (count(*) OVER {w} + {s}) END AS prior_{p}_win_rate"
        )
    return DEAL_ROWS_SQL + f""",
c AS (
  SELECT o.rk, CAST(count(c.account_id) AS BIGINT) AS prior_contact_count,
         CAST(count(*) FILTER (WHERE c.is_primary) AS BIGINT) AS prior_primary_contact_count
  FROM o LEFT JOIN contact c ON c.account_id = o.account_id AND c.created_date < o.created_date
  GROUP BY o.rk),
od AS (
  SELECT o.rk, CAST(count(p.account_id) AS BIGINT) AS prior_order_count,
         CAST(coalesce(sum(p.total_amount), 0) AS DOUBLE) AS prior_order_value
  FROM o LEFT JOIN purchase_order p ON p.account_id = o.account_id AND p.created_date < o.created_date
  GROUP BY o.rk),
rates AS (SELECT rk, id, lead_id, {', '.join(parts)} FROM o)
SELECT rates.id, rates.lead_id, c.prior_contact_count, c.prior_primary_contact_count,
       od.prior_order_count, od.prior_order_value,
       prior_account_opps, prior_account_win_rate, prior_owner_opps, prior_owner_win_rate,
       prior_source_opps, prior_source_win_rate
FROM rates JOIN c USING (rk) JOIN od USING (rk)
"""


DEAL_HISTORY_FEATURES_SQL = _history_sql()
