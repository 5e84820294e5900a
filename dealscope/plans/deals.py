"""Closed deals and their dimension attributes.

A closed deal is an opportunity whose stage is exactly 'Closed Won' (label 1) or
'Closed Lost' (label 0); open, misspelt and null stages are left out.  The jobs
here attach account, owner and converting-lead attributes with left equi-joins.
Joins are not hinted: adaptive execution broadcasts a side only once its real
size is known to be small, and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import columns as C
from dealscope.sources.tables import read_table

# Columns a closed deal carries into the feature build.
DEAL_COLUMNS = ("id", "account_id", "owner_id", "amount", "lead_source", "created_date")


def closed_deals(opportunity: DataFrame) -> DataFrame:
    """Closed opportunities with ``target`` (1 won, 0 lost)."""
    return opportunity.where(C.is_closed("stage_name")).select(
        *DEAL_COLUMNS, C.won_label("stage_name").alias("target")
    )


def account_attributes(account: DataFrame) -> DataFrame:
    """Account columns renamed for the deal table, keyed by ``account_id``."""
    return account.where(F.col("id").isNotNull()).select(
        F.col("id").alias("account_id"),
        F.col("type").alias("account_type"),
        "industry",
        F.col("annual_revenue").cast("double").alias("annual_revenue"),
        F.col("employee_count").cast("double").alias("employee_count"),
        "billing_state",
        "billing_country",
        F.col("is_active").alias("_account_is_active"),
    )


def with_account(deals: DataFrame, account: DataFrame) -> DataFrame:
    """Left-join account attributes and derive the amount transforms."""
    joined = deals.join(account_attributes(account), "account_id", "left")
    return joined.withColumns(
        {
            "account_active": C.flag("_account_is_active"),
            "amount_log": C.clipped_log("amount"),
            "revenue_log": C.clipped_log("annual_revenue"),
            "emp_log": C.clipped_log("employee_count"),
            "amount_revenue_ratio": C.plus_one_ratio("amount", "annual_revenue"),
            "amount_per_employee": C.plus_one_ratio("amount", "employee_count"),
        }
    ).drop("_account_is_active")


def owner_attributes(sales_user: DataFrame) -> DataFrame:
    """Owner columns keyed by ``owner_id``, with the text hire date parsed."""
    return sales_user.where(F.col("id").isNotNull()).select(
        F.col("id").alias("owner_id"),
        F.col("role").alias("owner_role"),
        F.col("department").alias("owner_department"),
        F.col("is_active").alias("_owner_is_active"),
        C.parse_local_timestamp("hire_date").alias("hire_ts"),
    )


def with_owner(deals: DataFrame, sales_user: DataFrame) -> DataFrame:
    joined = deals.join(owner_attributes(sales_user), "owner_id", "left")
    return joined.withColumns(
        {
            "owner_active": C.flag("_owner_is_active"),
            "owner_tenure_days": C.elapsed_days("hire_ts", "created_date"),
        }
    ).drop("_owner_is_active")


def lead_attributes(sales_lead: DataFrame) -> DataFrame:
    """Converting leads keyed by the deal id they converted into."""
    return sales_lead.where(F.col("converted_opportunity_id").isNotNull()).select(
        F.col("converted_opportunity_id").alias("id"),
        F.col("id").alias("lead_id"),
        F.col("lead_source").alias("lead_source_from_lead"),
        F.col("created_date").alias("lead_created_date"),
    )


def with_leads(deals: DataFrame, sales_lead: DataFrame) -> DataFrame:
    """One row per (deal, converting lead); a deal without a lead keeps one row.

    Leads are not deduplicated: a deal converted from two leads gives two rows.
    """
    joined = deals.join(lead_attributes(sales_lead), "id", "left")
    return joined.withColumn("lead_age_days", C.elapsed_days("lead_created_date", "created_date"))


# Time order of deal rows: creation time, then deal id, then the lead's keys.
DEAL_ROW_ORDER = ("created_date", "id", "lead_created_date", "lead_source_from_lead", "lead_id")


def deal_rows(opportunity: DataFrame, sales_lead: DataFrame) -> DataFrame:
    """Closed deals fanned out to their converting leads: the modelling rows."""
    return with_leads(closed_deals(opportunity), sales_lead)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def closed_deal_labels(spark: SparkSession, base: str) -> DataFrame:
    """Closed deals with their won/lost label."""
    return closed_deals(read_table(spark, base, "opportunity"))


CLOSED_DEAL_LABELS_SQL = """
SELECT id, account_id, owner_id, amount, lead_source, created_date,
       CAST(CASE WHEN stage_name = 'Closed Won' THEN 1 ELSE 0 END AS INTEGER) AS target
FROM opportunity
WHERE stage_name IN ('Closed Won', 'Closed Lost')
"""


def deal_account_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Account attributes and amount transforms of each closed deal."""
    deals = closed_deals(read_table(spark, base, "opportunity"))
    out = with_account(deals, read_table(spark, base, "account"))
    return out.select(
        "id", "account_type", "industry", "annual_revenue", "employee_count", "billing_state",
        "billing_country", "account_active", "amount_log", "revenue_log", "emp_log",
        "amount_revenue_ratio", "amount_per_employee",
    )


DEAL_ACCOUNT_ATTRIBUTES_SQL = """
WITH d AS (SELECT * FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost')),
j AS (
  SELECT d.id, d.amount, a.type AS account_type, a.industry,
         CAST(a.annual_revenue AS DOUBLE) AS annual_revenue,
         CAST(a.employee_count AS DOUBLE) AS employee_count,
         a.billing_state, a.billing_country, a.is_active
  FROM d LEFT JOIN account a ON d.account_id = a.id
)
SELECT id, account_type, industry, annual_revenue, employee_count, billing_state, billing_country,
       CAST(CASE WHEN is_active THEN 1 ELSE 0 END AS INTEGER) AS account_active,
       ln(1 + CASE WHEN amount < 0 THEN 0 ELSE amount END) AS amount_log,
       ln(1 + CASE WHEN annual_revenue < 0 THEN 0 ELSE annual_revenue END) AS revenue_log,
       ln(1 + CASE WHEN employee_count < 0 THEN 0 ELSE employee_count END) AS emp_log,
       CASE WHEN annual_revenue + 1 = 0 THEN NULL ELSE amount / (annual_revenue + 1) END AS amount_revenue_ratio,
       CASE WHEN employee_count + 1 = 0 THEN NULL ELSE amount / (employee_count + 1) END AS amount_per_employee
FROM j
"""


def parse_hire_dates(spark: SparkSession, base: str) -> DataFrame:
    """Owners' text hire dates parsed to timestamps; unreadable text becomes null."""
    users = read_table(spark, base, "sales_user")
    return users.select(
        "id",
        F.col("hire_date").alias("hire_date_text"),
        C.parse_local_timestamp("hire_date").alias("hire_ts"),
    )


# Hire-date parsing as SQL: only the two accepted shapes, invalid dates null.
HIRE_TS_SQL = (
    "CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
    "THEN try_cast(hire_date AS TIMESTAMP) END"
)

PARSE_HIRE_DATES_SQL = f"""
SELECT id, hire_date AS hire_date_text, {HIRE_TS_SQL} AS hire_ts FROM sales_user
"""


def deal_owner_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Owner role, department, activity flag and tenure of each closed deal."""
    deals = closed_deals(read_table(spark, base, "opportunity"))
    out = with_owner(deals, read_table(spark, base, "sales_user"))
    return out.select("id", "owner_role", "owner_department", "owner_active", "owner_tenure_days")


DEAL_OWNER_ATTRIBUTES_SQL = f"""
WITH d AS (SELECT * FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost')),
u AS (SELECT id, role, department, is_active, {HIRE_TS_SQL} AS hire_ts FROM sales_user)
SELECT d.id, u.role AS owner_role, u.department AS owner_department,
       CAST(CASE WHEN u.is_active THEN 1 ELSE 0 END AS INTEGER) AS owner_active,
       CAST(CASE WHEN u.hire_ts IS NULL THEN NULL
                 WHEN date_sub('day', u.hire_ts, d.created_date) < 0 THEN 0
                 ELSE date_sub('day', u.hire_ts, d.created_date) END AS BIGINT) AS owner_tenure_days
FROM d LEFT JOIN u ON d.owner_id = u.id
"""


def deal_lead_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Converting lead source and age of each closed deal, one row per matching lead."""
    rows = deal_rows(read_table(spark, base, "opportunity"), read_table(spark, base, "sales_lead"))
    return rows.select("id", "lead_id", "lead_source_from_lead", "lead_created_date", "lead_age_days")


DEAL_LEAD_ATTRIBUTES_SQL = """
WITH d AS (SELECT * FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost'))
SELECT d.id, l.id AS lead_id, l.lead_source AS lead_source_from_lead,
       l.created_date AS lead_created_date,
       CAST(CASE WHEN l.created_date IS NULL THEN NULL
                 WHEN date_sub('day', l.created_date, d.created_date) < 0 THEN 0
                 ELSE date_sub('day', l.created_date, d.created_date) END AS BIGINT) AS lead_age_days
FROM d LEFT JOIN sales_lead l ON l.converted_opportunity_id = d.id
"""


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """Year, month, quarter and Monday-based weekday of each closed deal's creation."""
    deals = closed_deals(read_table(spark, base, "opportunity"))
    return deals.select("id", *[c.alias(n) for n, c in C.calendar_parts("created_date").items()])


CALENDAR_PARTS_SQL = """
SELECT id,
       CAST(year(created_date) AS INTEGER) AS created_year,
       CAST(month(created_date) AS INTEGER) AS created_month,
       CAST(quarter(created_date) AS INTEGER) AS created_quarter,
       CAST(isodow(created_date) - 1 AS INTEGER) AS created_dow
FROM opportunity WHERE stage_name IN ('Closed Won', 'Closed Lost')
"""
