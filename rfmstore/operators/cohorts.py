"""Retention of customers by the month of their first purchase.

Lines shrink to one row per customer and month before anything else happens; what follows works on
counts per cohort and month, whose number depends on the calendar only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.functions import exact_money, money_to_double, round_half_even
from rfmstore.operators.cleaning import CLEAN_LINES_SQL, money_total_sql
from rfmstore.session import cut_lineage


def months_between(start: str, end: str):
    """Calendar months from one first-of-month date to another."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("long")


def cohort_months(clean: DataFrame) -> DataFrame:
    """Customers and exact revenue per cohort and month with a purchase; lines without a time are left out."""
    month = F.trunc(F.to_date("invoice_ts"), "month")
    monthly = clean.where(F.col("invoice_ts").isNotNull()).groupBy("customer_id", month.alias("month")).agg(
        F.sum(exact_money("revenue")).alias("money"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("money").alias("money"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each cohort buy in each later month, and what they spend.

    Every cohort has a row for each month up to the latest purchase of any customer, also for months
    in which none of its customers bought.
    """
    active = cut_lineage(cohort_months(clean))
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    latest = active.agg(F.max("month")).first()[0]
    months = F.expr("explode(sequence(cohort_month, latest, interval 1 month))")
    calendar = sizes.withColumn("latest", F.lit(latest).cast("date")).withColumn("month", months).drop("latest")
    customers = F.coalesce("customers", F.lit(0))
    revenue = round_half_even(money_to_double(F.coalesce("money", F.lit(0))), 2)
    return calendar.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", months_between("cohort_month", "month").alias("month_number"), "cohort_size",
        customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"), revenue.alias("revenue"))


# Expected-result SQL (DuckDB), over a view named invoice_lines.
COHORT_RETENTION_SQL = f"""
WITH lines AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, revenue
  FROM ({CLEAN_LINES_SQL}) clean WHERE invoice_ts IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
active AS (
  SELECT cohort_month, month, count(DISTINCT customer_id) AS customers, {money_total_sql('revenue')} AS revenue
  FROM lines JOIN cohorts USING (customer_id) GROUP BY cohort_month, month),
calendar AS (
  SELECT cohort_month, cohort_size,
         CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM lines), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes)
SELECT cohort_month, date_diff('month', cohort_month, month) AS month_number, cohort_size,
       coalesce(customers, 0) AS customers, coalesce(customers, 0) / cohort_size AS retention,
       round_even(coalesce(revenue, 0) * 100, 0) / 100 AS revenue
FROM calendar LEFT JOIN active USING (cohort_month, month)
"""
