"""Training rows for repurchase models: what was stored about a customer before each purchase day.

Purchase days and stored snapshots of a customer are put in one order of dates, and each day takes the
last snapshot before it.  That needs one shuffle by customer and no range join, and a snapshot stored
on the purchase day or later can't leak into the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.operators.cleaning import CLEAN_LINES_SQL
from rfmstore.schemas import FEATURE_COLUMNS

FEATURES = [name for name in FEATURE_COLUMNS if name not in ("customer_id", "snapshot_date")]


def training_examples(history: DataFrame, clean: DataFrame, days: int = 90) -> DataFrame:
    """One row per customer and purchase day: the features stored before it, and ``bought_again``.

    ``bought_again`` says whether the customer bought on one of the ``days`` following days; it is null
    while these days are not over.  Features are null if no dated snapshot is older than the day.
    """
    latest = clean.agg(F.to_date(F.max("invoice_ts"))).first()[0]
    purchases = clean.where(F.col("invoice_ts").isNotNull()).select(
        "customer_id", F.to_date("invoice_ts").alias("purchase_date")).distinct()
    stored = history.where(F.col("snapshot_date").isNotNull()).select(
        "customer_id", F.date_add("snapshot_date", 1).alias("date"), F.struct("snapshot_date", *FEATURES).alias("stored"))
    dated = purchases.withColumn("date", F.col("purchase_date")).unionByName(stored, allowMissingColumns=True)

    by_date = Window.partitionBy("customer_id").orderBy("date")
    so_far = by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # In descending order the purchases after a day come before it.
    later = Window.partitionBy("customer_id").orderBy(F.desc("date"), F.col("purchase_date").isNull()).rowsBetween(
        Window.unboundedPreceding, -1)
    known = F.lit(latest).cast("date") >= F.date_add("purchase_date", days)
    again = F.coalesce(F.col("next_date") <= F.date_add("purchase_date", days), F.lit(False))
    return dated.withColumn("stored", F.last("stored", ignorenulls=True).over(so_far)).withColumn(
        "next_date", F.min("purchase_date").over(later)).where(F.col("purchase_date").isNotNull()).select(
        "customer_id", "purchase_date", "stored.*", F.when(known, again).alias("bought_again"))


# Expected-result SQL (DuckDB), over views named after the tables.
TRAINING_EXAMPLES_SQL = f"""
WITH purchases AS (
  SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS purchase_date
  FROM ({CLEAN_LINES_SQL}) clean WHERE invoice_ts IS NOT NULL),
stored AS (SELECT DISTINCT * FROM feature_snapshots WHERE snapshot_date IS NOT NULL)
SELECT p.customer_id, p.purchase_date, s.snapshot_date, {", ".join(f"s.{name}" for name in FEATURES)},
       CASE WHEN (SELECT max(purchase_date) FROM purchases) >= p.purchase_date + 90 THEN EXISTS (
         SELECT 1 FROM purchases q WHERE q.customer_id = p.customer_id
         AND q.purchase_date > p.purchase_date AND q.purchase_date <= p.purchase_date + 90) END AS bought_again
FROM purchases p LEFT JOIN stored s ON s.customer_id = p.customer_id AND s.snapshot_date = (
  SELECT max(t.snapshot_date) FROM stored t WHERE t.customer_id = p.customer_id AND t.snapshot_date < p.purchase_date)
"""
