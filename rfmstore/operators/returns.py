"""Net sales: returned goods taken off the sales they came from.

Per customer and product, a return takes its units off the latest sale that has units left, then off
the one before.  The units still held therefore form a stack: sales put units on top, returns take
them from the top, and a return that finds the stack empty has no effect.  A sale keeps the units that
the stack never sinks below again, so everything follows from the height of the stack over time and
its later minimum; both are running sums and minima.

They are computed month by month, with one small row per month to carry the height from one month
into the next and the later minimum back.  No task has to hold all purchases of a wholesale customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.functions import normalized_customer_key, parse_invoice_time
from rfmstore.operators.cleaning import CLEAN_LINES_SQL, has_customer
from rfmstore.schemas import RAW_LINE_COLUMNS, require_columns

SALE = ["customer_id", "stock_code", "invoice", "invoice_ts", "price"]
PRODUCT = ["customer_id", "stock_code"]

# Stands for a missing stock code while months are joined, as a null equals nothing there.
NO_CODE = "\0"


def sale_groups(clean: DataFrame) -> DataFrame:
    """Units per customer, product, invoice, time and price."""
    return clean.groupBy(*SALE).agg(F.sum("quantity").alias("units"))


def returned_goods(raw: DataFrame) -> DataFrame:
    """Units returned per customer, product and time: cancelled lines of negative quantity."""
    require_columns(raw, RAW_LINE_COLUMNS, "invoice lines")
    returns = raw.where(
        F.col("invoice").startswith("C") & (F.col("quantity") < 0) & F.col("invoice_date").isNotNull() & has_customer())
    return returns.select(
        normalized_customer_key("customer_id").alias("customer_id"), "stock_code",
        parse_invoice_time("invoice_date").alias("invoice_ts"), "quantity",
    ).groupBy(*PRODUCT, "invoice_ts").agg(F.sum("quantity").alias("units"))


def months_of_stock(moves: DataFrame) -> DataFrame:
    """Per customer, product and month: the height before it (start) and the least height after it (later).

    ``moves`` holds every change with ``sum``, the running sum of changes within the month.
    """
    months = moves.groupBy(*PRODUCT, "month").agg(F.sum("change").alias("change"), F.min("sum").alias("lowest"))
    by_month = Window.partitionBy(*PRODUCT).orderBy("month")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    after = by_month.rowsBetween(1, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    # The height is the running sum, lifted by its lowest point below zero.
    months = months.withColumn("_sum", F.coalesce(F.sum("change").over(before), zero))
    months = months.withColumn("_low", F.coalesce(F.min(F.col("_sum") + F.col("lowest")).over(before), zero))
    months = months.withColumn("start", F.col("_sum") - F.least("_low", zero))
    return months.select(
        *PRODUCT, "month", "start", F.min(F.greatest(zero, F.col("start") + F.col("lowest"))).over(after).alias("later"))


def net_sales(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Every sale with the units returned from it and the revenue that remains.

    Sales are clean lines added up per customer, product, invoice, time and price.  Of sales at the
    same time the one with the greatest invoice is taken back first (no invoice: last), then the
    highest price.  Sales without a time lose nothing; returns without one are ignored.
    """
    sales = sale_groups(clean)
    timed = sales.where(F.col("invoice_ts").isNotNull()).withColumn("change", F.col("units"))
    returns = returned_goods(raw).select(*PRODUCT, "invoice_ts", F.col("units").alias("change"))
    moves = timed.unionByName(returns, allowMissingColumns=True).withColumn(
        "stock_code", F.coalesce("stock_code", F.lit(NO_CODE))).withColumn("month", F.trunc("invoice_ts", "month"))
    in_month = Window.partitionBy(*PRODUCT, "month").orderBy(
        "invoice_ts", F.col("units").isNull(), F.col("invoice").asc_nulls_first(), "price")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = in_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moves = moves.withColumn("sum", F.sum("change").over(so_far)).withColumn("low", F.min("sum").over(so_far))
    months = months_of_stock(moves)
    height = F.col("sum") + F.greatest(F.col("start"), -F.col("low"))
    moves = moves.join(months, [*PRODUCT, "month"]).withColumn("height", height)
    least = F.least(F.min("height").over(from_here), "later")
    kept = F.greatest(F.lit(0).cast("long"), least - (F.col("height") - F.col("units")))
    settled = moves.withColumn("returned_units", F.col("units") - kept).where(F.col("units").isNotNull()).withColumn(
        "stock_code", F.nullif(F.col("stock_code"), F.lit(NO_CODE)))
    columns = [*SALE, "units", "returned_units"]
    untimed = sales.where(F.col("invoice_ts").isNull()).withColumn("returned_units", F.lit(0).cast("long"))
    return settled.select(*columns).unionByName(untimed.select(*columns)).withColumn(
        "net_revenue", (F.col("units") - F.col("returned_units")) * F.col("price"))


# Expected-result SQL (DuckDB), over a view named invoice_lines: the same stack without months.
NET_SALES_SQL = f"""
WITH sales AS (
  SELECT customer_id, stock_code, invoice, invoice_ts, price, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({CLEAN_LINES_SQL}) clean GROUP BY ALL),
moves AS (
  SELECT *, units AS change FROM sales WHERE invoice_ts IS NOT NULL
  UNION ALL
  SELECT CAST(CAST(trunc(customer_id) AS BIGINT) AS VARCHAR), stock_code, NULL,
         strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), NULL, NULL, quantity
  FROM invoice_lines
  WHERE starts_with(invoice, 'C') AND quantity < 0 AND invoice_date IS NOT NULL
    AND customer_id IS NOT NULL AND CAST(customer_id AS VARCHAR) NOT IN ('nan', '-nan')),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code
                               ORDER BY invoice_ts, units IS NULL, invoice NULLS FIRST, price) AS place FROM moves),
summed AS (
  SELECT *, sum(change) OVER (PARTITION BY customer_id, stock_code ORDER BY place) AS total FROM placed),
heights AS (
  SELECT *, total - least(0, min(total) OVER (PARTITION BY customer_id, stock_code ORDER BY place)) AS height FROM summed),
settled AS (
  SELECT *, min(height) OVER (PARTITION BY customer_id, stock_code ORDER BY place
                              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS least_height FROM heights),
result AS (
  SELECT customer_id, stock_code, invoice, invoice_ts, price, units,
         CAST(units - greatest(0, least_height - (height - units)) AS BIGINT) AS returned_units
  FROM settled WHERE units IS NOT NULL
  UNION ALL
  SELECT *, 0 FROM sales WHERE invoice_ts IS NULL)
SELECT *, (units - returned_units) * price AS net_revenue FROM result
"""
