"""Basket statistics for snapshots that were stored without them, as of each snapshot's date.

All dates are served by one scan of the purchase lines.  Each line counts from the first snapshot date
on or after its day; an invoice, product or country counts once, from the date on which it was first
seen.  Running sums over a customer's few dates then give the statistics of every snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.functions import exact_money, is_weekend
from rfmstore.operators.aggregates import customer_base_sql, stats_columns, stats_select_sql
from rfmstore.operators.cleaning import CLEAN_LINES_SQL
from rfmstore.schemas import FEATURE_COLUMNS, STATS_COLUMNS
from rfmstore.session import cut_lineage
from rfmstore.sources.store import FeatureStore

STATISTICS = STATS_COLUMNS[1:]
SUMS = ["total_items", "price_total", "price_lines", "weekend_lines", "invoices", "unique_products", "unique_countries"]


def additions(clean: DataFrame, dates: list) -> DataFrame:
    """What each date adds to a customer's statistics: customer_id, date and the columns of SUMS."""
    known = F.array(*[F.lit(date) for date in sorted(dates)])
    since = F.get(F.filter(known, lambda date: date >= F.to_date("invoice_ts")), F.lit(0))
    lines = clean.select("customer_id", "invoice", "stock_code", "country", "quantity", "price", "invoice_ts", since.alias("date"))
    amounts = [
        F.col("quantity").alias("total_items"), exact_money("price").alias("price_total"),
        F.lit(1).cast("long").alias("price_lines"), is_weekend("invoice_ts").cast("long").alias("weekend_lines")]
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(SUMS, ["long", "decimal(38,0)", "long", "long"])]
    entry = lambda kind, value, numbers: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), *numbers)
    entries = F.array(
        entry("line", F.col("date"), amounts), entry("invoices", F.col("invoice"), nothing),
        entry("unique_products", F.col("stock_code"), nothing), entry("unique_countries", F.col("country"), nothing))
    seen = lines.where(F.col("date").isNotNull()).select("customer_id", "date", F.inline(entries)).where(
        F.col("value").isNotNull()).groupBy("customer_id", "kind", "value").agg(
        F.min("date").alias("date"), *[F.sum(name).alias(name) for name in SUMS[:4]])
    return seen.groupBy("customer_id", "date").agg(
        *[F.sum(name).alias(name) for name in SUMS[:4]],
        *[F.count_if(F.col("kind") == name).alias(name) for name in SUMS[4:]])


def complete_statistics(history: DataFrame, clean: DataFrame, dates: list) -> DataFrame:
    """Rows of the dated snapshots in ``dates`` with each missing statistic filled in.

    A value is computed from the customer's purchases up to the end of the snapshot's date; it stays
    missing if there is none.  Stored values are kept.
    """
    stored = history.where(F.col("snapshot_date").isin(dates)).withColumn("date", F.col("snapshot_date"))
    stored = stored.select("customer_id", "date", F.struct(*FEATURE_COLUMNS).alias("row"))
    together = stored.unionByName(additions(clean, dates), allowMissingColumns=True)
    # Additions of a date count for the snapshot of that date: equal dates share one frame.
    so_far = Window.partitionBy("customer_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = together.select("customer_id", "row", *[F.sum(name).over(so_far).alias(name) for name in SUMS])
    known = summed.where(F.col("row").isNotNull()).select("row", *stats_columns())
    return known.select(*[
        F.coalesce(F.col(f"row.{name}"), F.col(name)).alias(name) if name in STATISTICS else F.col(f"row.{name}")
        for name in FEATURE_COLUMNS])


def adopt_snapshots(store: FeatureStore, snapshots: DataFrame) -> None:
    """Add dated snapshots of another source, except for dates that the store already holds."""
    held = store.history().select("snapshot_date").distinct().where(F.col("snapshot_date").isNotNull())
    new = snapshots.join(F.broadcast(held), "snapshot_date", "left_anti")  # one row per stored date
    store.write_history("customer_features", new)


def backfill_statistics(store: FeatureStore, clean: DataFrame) -> DataFrame:
    """Fill in the missing statistics of all dated snapshots of a store; returns the whole store.

    Only dates with a missing value are written again, each as a whole.  Running it twice changes
    nothing, and neither do purchases after a snapshot's date.
    """
    history = store.history()
    lacking = history.where(F.greatest(*[F.col(name).isNull() for name in STATISTICS]))
    dates = [r[0] for r in lacking.where("snapshot_date is not null").select("snapshot_date").distinct().collect()]
    if dates:
        # Saved first, as the dates read here are the ones replaced.
        store.write_history("customer_features", cut_lineage(complete_statistics(history, clean, dates)))
    return store.history()


_LINES_BY_DATE = f"""
SELECT d.snapshot_date, c.* FROM ({CLEAN_LINES_SQL}) c
JOIN (SELECT DISTINCT snapshot_date FROM held WHERE snapshot_date IS NOT NULL) d
  ON CAST(c.invoice_ts AS DATE) <= d.snapshot_date
"""
_COMPLETED = ", ".join(
    f"CASE WHEN h.snapshot_date IS NULL THEN h.{c} ELSE coalesce(h.{c}, s.{c}) END AS {c}" if c in STATISTICS else f"h.{c}"
    for c in FEATURE_COLUMNS)

# Expected-result SQL (DuckDB), over views named after the tables.
BACKFILL_SQL = f"""
WITH held AS (
  SELECT * FROM feature_snapshots
  UNION ALL BY NAME
  SELECT * FROM older_snapshots WHERE snapshot_date NOT IN (
    SELECT snapshot_date FROM feature_snapshots WHERE snapshot_date IS NOT NULL)),
base AS ({customer_base_sql(_LINES_BY_DATE, ("snapshot_date",))}),
stats AS ({stats_select_sql(("snapshot_date",))})
SELECT {_COMPLETED} FROM held h
LEFT JOIN stats s ON s.customer_id = h.customer_id AND s.snapshot_date = h.snapshot_date
"""
