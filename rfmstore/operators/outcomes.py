"""What the customers of each stored segment bought after the snapshot.

Every purchase day is matched with the snapshots whose following period it falls into.  The snapshot
dates are a short list (one per stored snapshot), so this is a filter on that list and not a range
join; overlapping periods each get their own copy of the day's revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmstore.functions import exact_money, money_to_double
from rfmstore.operators.cleaning import CLEAN_LINES_SQL, money_total_sql


def snapshot_dates(history: DataFrame) -> list:
    """The dates of all dated snapshots, in order."""
    rows = history.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct().collect()
    return sorted(row.snapshot_date for row in rows)


def later_purchases(clean: DataFrame, dates: list, days: int) -> DataFrame:
    """Per customer and snapshot date: exact revenue of the ``days`` days after the snapshot's own day."""
    day = F.to_date("invoice_ts")
    daily = clean.where(F.col("invoice_ts").isNotNull()).groupBy("customer_id", day.alias("day")).agg(
        F.sum(exact_money("revenue")).alias("money"))
    after = lambda date: (F.col("day") > date) & (F.col("day") <= F.date_add(date, days))
    known = F.array(*[F.lit(date) for date in dates])
    return daily.select("customer_id", "money", F.explode(F.filter(known, after)).alias("snapshot_date")).groupBy(
        "customer_id", "snapshot_date").agg(F.sum("money").alias("money"))


SCHEMA = "snapshot_date date, segment string, customers long, buyers long, buy_rate double, revenue double, complete boolean"


def segment_outcomes(history: DataFrame, clean: DataFrame, days: int = 90) -> DataFrame:
    """Customers, later buyers and later revenue per dated snapshot and segment.

    ``complete`` tells whether purchases are known up to the end of the period.  A purchase counts in
    every period that it falls into.
    """
    dates = snapshot_dates(history)
    if not dates:
        return history.sparkSession.createDataFrame([], SCHEMA)
    latest = clean.agg(F.to_date(F.max("invoice_ts"))).first()[0]
    stored = history.where(F.col("snapshot_date").isNotNull()).select("snapshot_date", "segment", "customer_id")
    bought = stored.join(later_purchases(clean, dates, days), ["customer_id", "snapshot_date"], "left")
    counts = bought.groupBy("snapshot_date", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count("money").alias("buyers"), F.sum("money").alias("money"))
    complete = F.coalesce(F.lit(latest) >= F.date_add("snapshot_date", days), F.lit(False))
    return counts.select(
        "snapshot_date", "segment", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("buy_rate"),
        F.coalesce(money_to_double("money"), F.lit(0.0)).alias("revenue"), complete.alias("complete"))


# Expected-result SQL (DuckDB), over views named after the tables.
SEGMENT_OUTCOMES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
bought AS (
  SELECT f.snapshot_date, f.customer_id, {money_total_sql('c.revenue')} AS revenue
  FROM feature_snapshots f JOIN clean c
    ON c.customer_id = f.customer_id AND CAST(c.invoice_ts AS DATE) > f.snapshot_date
   AND CAST(c.invoice_ts AS DATE) <= f.snapshot_date + 90
  GROUP BY f.snapshot_date, f.customer_id)
SELECT f.snapshot_date, f.segment, count(*) AS customers, count(b.revenue) AS buyers,
       count(b.revenue) / count(*) AS buy_rate, coalesce(sum(b.revenue), 0) AS revenue,
       coalesce((SELECT max(CAST(invoice_ts AS DATE)) FROM clean) >= f.snapshot_date + 90, false) AS complete
FROM feature_snapshots f LEFT JOIN bought b USING (snapshot_date, customer_id)
WHERE f.snapshot_date IS NOT NULL GROUP BY f.snapshot_date, f.segment
"""
