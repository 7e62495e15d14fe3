"""Reports over lines and customers: profiles, sales breakdowns, distributions, quantiles.

Every report is one partially aggregated ``groupBy`` (map-side combine before the
shuffle) or works on a small derived table (a histogram, a handful of groups).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmstore.functions import (
    exact_money,
    money_to_double,
    normalized_customer_key,
    parse_invoice_time,
    round_half_even,
)
from rfmstore.operators.cleaning import (
    CLEAN_LINES_SQL,
    money_total_sql,
    has_customer,
    not_cancelled,
    positive_quantity_and_price,
)
from rfmstore.operators.aggregates import CUSTOMER_RFM_SQL
from rfmstore.operators.features import CUSTOMER_FEATURES_SQL, RFM_SEGMENTS_SQL
from rfmstore.schemas import RAW_LINE_COLUMNS, require_columns


def _money_total(col: str = "revenue") -> F.Column:
    return round_half_even(money_to_double(F.sum(exact_money(col))), 2)


def transaction_profile(raw: DataFrame) -> DataFrame:
    """One row: raw and clean line counts, customers, countries, revenue and time range.

    A single pass over the raw lines; the clean-line measures are conditional
    aggregates, so the cleaning rules are applied exactly as in
    ``clean_transactions``.
    """
    require_columns(raw, RAW_LINE_COLUMNS, "invoice lines")
    is_clean = not_cancelled() & has_customer() & positive_quantity_and_price()
    ts = F.when(is_clean, parse_invoice_time("invoice_date"))
    return raw.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(is_clean).alias("clean_lines"),
        F.countDistinct(F.when(is_clean, normalized_customer_key("customer_id"))).alias(
            "customers"
        ),
        F.countDistinct(F.when(is_clean, F.col("country"))).alias("countries"),
        round_half_even(
            money_to_double(
                F.sum(F.when(is_clean, exact_money(F.col("quantity") * F.col("price"))))
            ),
            2,
        ).alias("total_revenue"),
        F.min(ts).cast("timestamp_ntz").alias("first_ts"),
        F.max(ts).cast("timestamp_ntz").alias("last_ts"),
    )


def revenue_by_month(clean: DataFrame) -> DataFrame:
    """Lines, invoices, customers and revenue per calendar month of clean lines."""
    return clean.groupBy("invoice_year", "invoice_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("invoice").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
        _money_total().alias("revenue"),
    )


def revenue_by_country(clean: DataFrame) -> DataFrame:
    """Lines, customers and revenue per exact country text of clean lines."""
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        _money_total().alias("revenue"),
    )


def approx_distinct_customers(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country (mergeable sketches)."""
    return clean.groupBy("country").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("customers")
    )


def _share(count_col: str, total: F.Column) -> F.Column:
    return round_half_even(F.lit(100.0) * F.col(count_col) / total, 1)


def score_distribution(scored: DataFrame) -> DataFrame:
    """Customers and percentage per total RFM score (null forms its own row)."""
    counts = scored.groupBy("rfm_score").agg(F.count(F.lit(1)).alias("customers"))
    # At most 14 groups, so a window over all of them is a single tiny partition.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select("rfm_score", "customers", _share("customers", total).alias("pct"))


def segment_profile(features: DataFrame) -> DataFrame:
    """Customers and rounded mean monetary, frequency, recency and units per segment."""

    def mean(col: str, exact: bool = False) -> F.Column:
        if exact:
            total = money_to_double(F.sum(exact_money(col)))
        else:
            total = F.sum(F.col(col).cast("double"))
        return round_half_even(total / F.count(col), 2)

    return features.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        mean("monetary", exact=True).alias("mean_monetary"),
        mean("frequency").alias("mean_frequency"),
        mean("recency_days").alias("mean_recency_days"),
        mean("total_items").alias("mean_total_items"),
    )


EDGE_SCHEMA = T.StructType(
    [T.StructField("k", T.IntegerType()), T.StructField("edge", T.DoubleType())]
)


def quantile_edges(df: DataFrame, value_col: str, bins: int = 5) -> DataFrame:
    """The ``bins + 1`` linearly interpolated quantile edges of a column with a small domain.

    Edge k sits at position p = k(n-1)/bins of the sorted values:
    v[floor(p)] + (p - floor(p)) * (v[floor(p)+1] - v[floor(p)]).  Values are
    located through the running counts of the value histogram, whose size is
    the number of distinct values, so no row-level sort is needed.
    """
    spark = df.sparkSession
    hist = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.count(F.lit(1)).alias("_count")
    )
    running = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(value_col, F.sum("_count").over(running).alias("_end"))
    n = hist.agg(F.max("_end")).first()[0] or 0
    if n == 0:
        return spark.createDataFrame([], EDGE_SCHEMA)

    plan = []
    positions = set()
    for k in range(bins + 1):
        p = k * (n - 1) / bins
        low = math.floor(p)
        high = min(low + 1, n - 1)
        plan.append((k, low, high, p - low))
        positions.update((low, high))
    picked = hist.agg(
        *[
            F.min(F.when(F.col("_end") > i, F.col(value_col))).cast("double").alias(f"_v{i}")
            for i in sorted(positions)
        ]
    )
    rows = [
        F.struct(
            F.lit(k).cast("int").alias("k"),
            (
                F.col(f"_v{low}") + F.lit(frac) * (F.col(f"_v{high}") - F.col(f"_v{low}"))
                if frac > 0
                else F.col(f"_v{low}")
            ).alias("edge"),
        )
        for k, low, high, frac in plan
    ]
    return picked.select(F.inline(F.array(*rows)))


APPROX_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_quantiles(
    df: DataFrame, value_col: str, percentiles=APPROX_PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles from mergeable quantile sketches (``percentile_approx``).

    The rank error is at most n / accuracy.  No rows for an empty input.
    """
    sketch = df.agg(
        F.percentile_approx(value_col, list(percentiles), accuracy).alias("_values")
    )
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return sketch.where(F.col("_values").isNotNull()).select(
        F.inline(
            F.arrays_zip(ps.alias("p"), F.col("_values").cast("array<double>").alias(value_col))
        )
    ).select(F.col("p").cast("double"), F.col(value_col).cast("double"))


# --- expected-result SQL (DuckDB), over views named after the tables ----------------------


def _pct_sql(part: str, whole: str) -> str:
    return f"round_even(CAST(100.0 AS DOUBLE) * {part} / {whole} * 10, 0) / 10"


def _money_sql(col: str = "revenue") -> str:
    return f"round_even({money_total_sql(col)} * 100, 0) / 100"


TRANSACTION_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS raw_lines,
       count(*) AS clean_lines,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT country) AS countries,
       {_money_sql()} AS total_revenue,
       min(invoice_ts) AS first_ts,
       max(invoice_ts) AS last_ts
FROM ({CLEAN_LINES_SQL}) clean
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT invoice_year, invoice_month, count(*) AS lines, count(DISTINCT invoice) AS invoices,
       count(DISTINCT customer_id) AS customers, {_money_sql()} AS revenue
FROM ({CLEAN_LINES_SQL}) clean
GROUP BY invoice_year, invoice_month
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       {_money_sql()} AS revenue
FROM ({CLEAN_LINES_SQL}) clean
GROUP BY country
"""

RECENCY_QUINTILE_EDGES_SQL = f"""
WITH v AS (
  SELECT recency_days AS x, row_number() OVER (ORDER BY recency_days) - 1 AS i
  FROM ({CUSTOMER_RFM_SQL}) WHERE recency_days IS NOT NULL),
total AS (SELECT count(*) AS n FROM v),
pos AS (
  SELECT k, CAST(k * (n - 1) AS DOUBLE) / 5 AS p
  FROM (SELECT unnest(range(6)) AS k) ks, total WHERE n > 0)
SELECT CAST(k AS INTEGER) AS k,
       CASE WHEN p = floor(p) THEN CAST(v0.x AS DOUBLE)
            ELSE CAST(v0.x AS DOUBLE) + (p - floor(p)) * (CAST(v1.x AS DOUBLE) - CAST(v0.x AS DOUBLE))
       END AS edge
FROM pos JOIN v v0 ON v0.i = floor(pos.p) LEFT JOIN v v1 ON v1.i = floor(pos.p) + 1
"""

RFM_SCORE_DISTRIBUTION_SQL = f"""
SELECT rfm_score, count(*) AS customers,
       {_pct_sql('count(*)', f'(SELECT count(*) FROM ({RFM_SEGMENTS_SQL}))')} AS pct
FROM ({RFM_SEGMENTS_SQL})
GROUP BY rfm_score
"""

SEGMENT_PROFILE_SQL = f"""
SELECT segment, count(*) AS customers,
       round_even({money_total_sql('monetary')} / count(monetary) * 100, 0) / 100 AS mean_monetary,
       round_even(sum(CAST(frequency AS DOUBLE)) / count(frequency) * 100, 0) / 100 AS mean_frequency,
       round_even(sum(CAST(recency_days AS DOUBLE)) / count(recency_days) * 100, 0) / 100 AS mean_recency_days,
       round_even(sum(CAST(total_items AS DOUBLE)) / count(total_items) * 100, 0) / 100 AS mean_total_items
FROM ({CUSTOMER_FEATURES_SQL})
GROUP BY segment
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS sale_date, count(*) AS lines,
       count(DISTINCT invoice) AS invoices, {_money_sql()} AS revenue
FROM ({CLEAN_LINES_SQL}) clean
WHERE invoice_ts IS NOT NULL
GROUP BY CAST(invoice_ts AS DATE)
"""
