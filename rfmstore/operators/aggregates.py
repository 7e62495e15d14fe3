"""Per-customer aggregation: the shared base aggregate and the views derived from it.

Both feature views (RFM and basket statistics) are projections of ONE aggregate
per customer.  It keeps only mergeable, exact parts (counts, decimal sums, minima
and maxima, exact distinct counts), which makes it independent of partitioning
and lets incremental jobs recompute it for the customers a batch touches.

Lines are first summed per invoice, and products are listed once per customer.
Both tables are much smaller than the lines.  Counting distinct values among the
lines themselves would keep every sum beside every (customer, product) pair, and
a task's memory would fill with them.

Skew: one wholesale customer may hold a third of all lines.  The first grouping
spreads them by invoice and by product over many tasks, so the final merge per
customer reads few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.functions import (
    elapsed_days,
    exact_money,
    exact_money_squared,
    is_weekend,
    money_to_double,
    normalized_customer_key,
    round_half_even,
    sample_stddev,
)
from rfmstore.operators.cleaning import (
    CLEAN_LINES_SQL,
    has_customer,
    money_total_sql,
    money_units_sql,
)
from rfmstore.schemas import RAW_LINE_COLUMNS, RFM_COLUMNS, STATS_COLUMNS, require_columns
from rfmstore.session import cut_lineage

BASE_COLUMNS = [
    "customer_id",
    "lines",
    "invoices",
    "revenue_total",
    "revenue_sq_total",
    "revenue_max",
    "first_ts",
    "last_ts",
    "total_items",
    "unique_products",
    "price_total",
    "price_lines",
    "unique_countries",
    "weekend_lines",
]


def customer_base(clean: DataFrame) -> DataFrame:
    """One row per customer with every exact part the feature views need."""
    return base_of_parts(invoice_parts(clean), bought_products(clean))


def invoice_parts(clean: DataFrame, *keys: str) -> DataFrame:
    """The mergeable parts of each customer's invoices, one row per country and further ``keys``."""
    lines = clean.select(
        "customer_id",
        "invoice",
        "country",
        *keys,
        "quantity",
        "revenue",
        "invoice_ts",
        exact_money("revenue").alias("_money"),
        exact_money_squared("revenue").alias("_money_sq"),
        exact_money("price").alias("_price"),
        is_weekend("invoice_ts").alias("_weekend"),
    )
    return lines.groupBy("customer_id", "invoice", "country", *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_money").alias("revenue_total"),
        F.sum("_money_sq").alias("revenue_sq_total"),
        F.max("revenue").alias("revenue_max"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("quantity").alias("total_items"),
        F.sum("_price").alias("price_total"),
        F.count("_price").alias("price_lines"),
        F.count_if("_weekend").alias("weekend_lines"),
    )


def bought_products(clean: DataFrame) -> DataFrame:
    """Each product once per customer, with the time of its first purchase."""
    return clean.groupBy("customer_id", "stock_code").agg(F.min("invoice_ts").alias("first_bought"))


def base_of_parts(parts: DataFrame, products: DataFrame) -> DataFrame:
    """The base aggregate of ``invoice_parts`` and ``bought_products``."""
    totals = parts.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        F.countDistinct("invoice").alias("invoices"),
        F.sum("revenue_total").alias("revenue_total"),
        F.sum("revenue_sq_total").alias("revenue_sq_total"),
        F.max("revenue_max").alias("revenue_max"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("total_items").alias("total_items"),
        F.sum("price_total").alias("price_total"),
        F.sum("price_lines").alias("price_lines"),
        F.countDistinct("country").alias("unique_countries"),
        F.sum("weekend_lines").alias("weekend_lines"),
    )
    # A left join on a unique key: views without this count don't read the products at all.
    counted = products.groupBy("customer_id").agg(F.count("stock_code").alias("unique_products"))
    return totals.join(counted, "customer_id", "left").select(*BASE_COLUMNS)


def to_snapshot_ts(snapshot) -> dt.datetime | None:
    """Accept a datetime, a date (meaning midnight) or ISO text; None stays None."""
    if snapshot is None:
        return None
    if isinstance(snapshot, dt.datetime):
        return snapshot
    if isinstance(snapshot, dt.date):
        return dt.datetime(snapshot.year, snapshot.month, snapshot.day)
    text = str(snapshot).strip()
    if len(text) == 10:
        return dt.datetime.fromisoformat(text + "T00:00:00")
    return dt.datetime.fromisoformat(text)


def snapshot_column(snapshot: dt.datetime | Column) -> Column:
    if isinstance(snapshot, Column):
        return snapshot.cast("timestamp_ntz")
    # From text: a Python datetime would pass through the session's time zone.
    return F.lit(snapshot.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_purchase(base: DataFrame) -> dt.datetime | None:
    """The default snapshot: the latest purchase time of all customers (one scalar)."""
    return base.agg(F.max("last_ts")).first()[0]


def rfm_columns(snapshot: Column) -> list[Column]:
    """The nine RFM columns from base-aggregate columns, at the given snapshot time."""
    total = money_to_double("revenue_total")
    invoices = F.col("invoices")
    return [
        F.col("customer_id"),
        invoices.cast("long").alias("frequency"),
        round_half_even(total, 2).alias("monetary"),
        round_half_even(sample_stddev("lines", "revenue_total", "revenue_sq_total"), 2).alias(
            "std_order_value"
        ),
        round_half_even("revenue_max", 2).alias("max_order_value"),
        elapsed_days("last_ts", snapshot).alias("recency_days"),
        round_half_even(F.when(invoices > 0, total / invoices), 2).alias("avg_order_value"),
        elapsed_days("first_ts", "last_ts").alias("purchase_span_days"),
        F.to_date(snapshot).alias("snapshot_date"),
    ]


def stats_columns() -> list[Column]:
    """The six basket statistics from base-aggregate columns."""
    invoices = F.col("invoices")
    return [
        F.col("total_items").cast("long").alias("total_items"),
        F.col("unique_products").cast("long").alias("unique_products"),
        round_half_even(money_to_double("price_total") / F.col("price_lines"), 2).alias(
            "avg_unit_price"
        ),
        F.col("unique_countries").cast("long").alias("unique_countries"),
        round_half_even(F.when(invoices > 0, F.col("total_items") / invoices), 2).alias(
            "avg_basket_size"
        ),
        round_half_even(F.when(invoices > 0, F.col("weekend_lines") / invoices), 4).alias(
            "weekend_purchase_rate"
        ),
    ]


RFM_BASE_COLUMNS = [
    "customer_id", "invoices", "lines", "revenue_total", "revenue_sq_total", "revenue_max", "first_ts", "last_ts",
]


def customer_rfm(clean: DataFrame, snapshot=None) -> DataFrame:
    """Per-customer RFM view; the snapshot defaults to the latest purchase.

    The snapshot only moves the origin of recency: later purchases still count.
    """
    base = customer_base(clean)
    ts = to_snapshot_ts(snapshot)
    if ts is None:
        # The snapshot depends on every customer, so the aggregate is saved once
        # and read twice instead of scanning the lines twice.  Only what the view
        # needs is computed: no distinct products and countries.
        base = cut_lineage(base.select(*RFM_BASE_COLUMNS))
        ts = latest_purchase(base)
    return rfm_view(base, ts)


def rfm_view(base: DataFrame, snapshot: dt.datetime | None) -> DataFrame:
    """The RFM columns of a base aggregate at a snapshot time (None: no snapshot)."""
    snap = snapshot_column(snapshot) if snapshot is not None else F.lit(None).cast("timestamp_ntz")
    return base.select(*rfm_columns(snap)).select(*RFM_COLUMNS)


def customer_stats(clean: DataFrame) -> DataFrame:
    """Per-customer basket statistics view."""
    return customer_base(clean).select("customer_id", *stats_columns()).select(*STATS_COLUMNS)


def default_snapshot(clean: DataFrame) -> DataFrame:
    """One row: the latest clean purchase time and its date (null without times)."""
    return clean.agg(F.max("invoice_ts").alias("snapshot_ts")).select(
        F.col("snapshot_ts").cast("timestamp_ntz").alias("snapshot_ts"),
        F.to_date("snapshot_ts").alias("snapshot_date"),
    )


def customer_product_features(clean: DataFrame) -> DataFrame:
    """Per (customer, product): units, exact revenue, distinct invoices, last purchase."""
    return clean.groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").cast("long").alias("units"),
        round_half_even(money_to_double(F.sum(exact_money("revenue"))), 2).alias("revenue"),
        F.countDistinct("invoice").alias("invoices"),
        F.max("invoice_ts").cast("timestamp_ntz").alias("last_purchase"),
    )


def customer_top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each customer's ``k`` most-bought products by units; ties go to the smaller stock code.

    Every task keeps only its own first ``k`` products of a customer before the
    rows are shuffled by customer, so a wholesale customer fills no task.
    """
    order = Window.partitionBy("customer_id").orderBy(F.desc("units"), "stock_code")
    products = customer_product_features(clean).select("customer_id", "stock_code", "units", "revenue")
    return products.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "customer_id", F.col("rank").cast("long").alias("rank"), "stock_code", "units", "revenue"
    )


def customer_return_rate(raw: DataFrame) -> DataFrame:
    """Share of a customer's invoices that were cancellations, from raw lines.

    No quantity or price filter: a cancellation line is usually negative.
    Only an upper-case C marks a cancellation.
    """
    require_columns(raw, RAW_LINE_COLUMNS, "invoice lines")
    lines = raw.where(has_customer()).select(
        normalized_customer_key("customer_id").alias("customer_id"), "invoice"
    )
    cancelled = F.when(F.col("invoice").startswith("C"), F.col("invoice"))
    agg = lines.groupBy("customer_id").agg(
        F.countDistinct("invoice").alias("invoices"),
        F.countDistinct(cancelled).alias("cancelled_invoices"),
    )
    return agg.select(
        "customer_id",
        "invoices",
        "cancelled_invoices",
        round_half_even(
            F.when(F.col("invoices") > 0, F.col("cancelled_invoices") / F.col("invoices")), 4
        ).alias("return_rate"),
    )


# --- expected-result SQL (DuckDB), over a view named invoice_lines ------------------------

def customer_base_sql(clean_sql: str = CLEAN_LINES_SQL, keys: tuple[str, ...] = ()) -> str:
    """Per-customer base aggregate over a clean-line query, optionally per extra keys."""
    prefix = "".join(f"{k}, " for k in keys)
    return f"""
SELECT {prefix}customer_id,
       count(*) AS lines,
       count(DISTINCT invoice) AS invoices,
       sum({money_units_sql('revenue')}) AS revenue_total,
       sum({money_units_sql('revenue')} * {money_units_sql('revenue')}) AS revenue_sq_total,
       max(revenue) AS revenue_max,
       min(invoice_ts) AS first_ts,
       max(invoice_ts) AS last_ts,
       CAST(sum(quantity) AS BIGINT) AS total_items,
       count(DISTINCT stock_code) AS unique_products,
       sum({money_units_sql('price')}) AS price_total,
       count(price) AS price_lines,
       count(DISTINCT country) AS unique_countries,
       count(*) FILTER (WHERE isodow(invoice_ts) >= 6) AS weekend_lines
FROM ({clean_sql}) clean
GROUP BY {prefix}customer_id
"""


CUSTOMER_BASE_SQL = customer_base_sql()


def _r(x: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"round_even(({x}) * {scale}, 0) / {scale}"


def _days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def rfm_select_sql(snapshot: str, keys: tuple[str, ...] = ()) -> str:
    """RFM columns from a relation ``base`` (CUSTOMER_BASE_SQL) at a snapshot expression."""
    prefix = "".join(f"{k}, " for k in keys)
    total = "(CAST(revenue_total AS DOUBLE) / CAST(10000 AS DOUBLE))"
    n = "CAST(lines AS DOUBLE)"
    total_sq = "(CAST(revenue_sq_total AS DOUBLE) / CAST(100000000 AS DOUBLE))"
    var = f"({total_sq} - {total} * {total} / {n}) / ({n} - 1.0)"
    std = f"CASE WHEN lines > 1 THEN sqrt(greatest({var}, 0.0)) ELSE 0.0 END"
    return f"""
SELECT {prefix}customer_id,
       CAST(invoices AS BIGINT) AS frequency,
       {_r(total)} AS monetary,
       {_r(std)} AS std_order_value,
       {_r('revenue_max')} AS max_order_value,
       {_days('last_ts', snapshot)} AS recency_days,
       CASE WHEN invoices > 0 THEN {_r(total + ' / invoices')} END AS avg_order_value,
       {_days('first_ts', 'last_ts')} AS purchase_span_days,
       CAST({snapshot} AS DATE) AS snapshot_date
FROM base"""


def stats_select_sql(keys: tuple[str, ...] = ()) -> str:
    prefix = "".join(f"{k}, " for k in keys)
    return f"""
SELECT {prefix}customer_id,
       total_items,
       CAST(unique_products AS BIGINT) AS unique_products,
       {_r('(CAST(price_total AS DOUBLE) / CAST(10000 AS DOUBLE)) / price_lines')} AS avg_unit_price,
       CAST(unique_countries AS BIGINT) AS unique_countries,
       CASE WHEN invoices > 0 THEN {_r('total_items / invoices')} END AS avg_basket_size,
       CASE WHEN invoices > 0 THEN {_r('weekend_lines / invoices', 4)} END AS weekend_purchase_rate
FROM base"""


LATEST_PURCHASE_SQL = "(SELECT max(last_ts) FROM base)"

CUSTOMER_RFM_SQL = f"WITH base AS ({CUSTOMER_BASE_SQL}) {rfm_select_sql(LATEST_PURCHASE_SQL)}"

AS_OF_SQL = "TIMESTAMP '2024-06-30 00:00:00'"

CUSTOMER_RFM_AT_SQL = f"WITH base AS ({CUSTOMER_BASE_SQL}) {rfm_select_sql(AS_OF_SQL)}"

CUSTOMER_STATS_SQL = f"WITH base AS ({CUSTOMER_BASE_SQL}) {stats_select_sql()}"

DEFAULT_SNAPSHOT_SQL = f"""
SELECT max(invoice_ts) AS snapshot_ts, CAST(max(invoice_ts) AS DATE) AS snapshot_date
FROM ({CLEAN_LINES_SQL}) clean
"""

CUSTOMER_PRODUCT_FEATURES_SQL = f"""
SELECT customer_id, stock_code,
       CAST(sum(quantity) AS BIGINT) AS units,
       {_r(money_total_sql('revenue'))} AS revenue,
       count(DISTINCT invoice) AS invoices,
       max(invoice_ts) AS last_purchase
FROM ({CLEAN_LINES_SQL}) clean
GROUP BY customer_id, stock_code
"""

CUSTOMER_RETURN_RATE_SQL = f"""
WITH keyed AS (
  SELECT CAST(CAST(trunc(customer_id) AS BIGINT) AS VARCHAR) AS customer_id, invoice
  FROM invoice_lines WHERE customer_id IS NOT NULL AND CAST(customer_id AS VARCHAR) NOT IN ('nan', '-nan')),
agg AS (
  SELECT customer_id, count(DISTINCT invoice) AS invoices,
         count(DISTINCT CASE WHEN starts_with(invoice, 'C') THEN invoice END) AS cancelled_invoices
  FROM keyed GROUP BY customer_id)
SELECT customer_id, invoices, cancelled_invoices,
       CASE WHEN invoices > 0 THEN {_r('cancelled_invoices / invoices', 4)} END AS return_rate
FROM agg
"""


def customer_lifecycle(clean: DataFrame) -> DataFrame:
    """First and last purchase month and number of months with a purchase, per customer.

    Months are calendar months of the invoice time (``yyyy-MM``); lines without
    a time are ignored, and a customer with no timed line gets nulls and 0.
    """
    month = F.date_format("invoice_ts", "yyyy-MM")
    return clean.groupBy("customer_id").agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.countDistinct(month).alias("active_months"),
    )


CUSTOMER_LIFECYCLE_SQL = f"""
SELECT customer_id,
       min(strftime(invoice_ts, '%Y-%m')) AS first_month,
       max(strftime(invoice_ts, '%Y-%m')) AS last_month,
       count(DISTINCT strftime(invoice_ts, '%Y-%m')) AS active_months
FROM ({CLEAN_LINES_SQL}) clean
GROUP BY customer_id
"""

CUSTOMER_TOP_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT customer_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, stock_code) AS rank,
         stock_code, units, revenue
  FROM ({CUSTOMER_PRODUCT_FEATURES_SQL})) WHERE rank <= 10
"""
