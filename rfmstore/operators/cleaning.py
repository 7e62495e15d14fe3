"""Cleaning raw invoice lines into the sale lines every feature view consumes.

Each rule is its own ``DataFrame -> DataFrame`` step so that it can be reused
and checked alone; ``clean_transactions`` fuses them into one narrow stage (no
shuffle): Catalyst merges the filters and pushes the column reads into the scan.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rfmstore.functions.expressions import MONEY_SCALE
from rfmstore.functions import (
    exact_money,
    is_weekend,
    money_to_double,
    nan_to_null,
    normalized_customer_key,
    parse_invoice_time,
    round_half_even,
)
from rfmstore.schemas import CLEAN_LINE_COLUMNS, RAW_LINE_COLUMNS, require_columns

log = logging.getLogger(__name__)


def not_cancelled() -> F.Column:
    """Invoice does not start with upper-case C; a null invoice is not a cancellation."""
    return ~F.coalesce(F.col("invoice").startswith("C"), F.lit(False))


def has_customer() -> F.Column:
    return F.col("customer_id").isNotNull() & ~F.isnan("customer_id")


def positive_quantity_and_price() -> F.Column:
    return F.coalesce(
        (F.col("quantity") > 0) & (nan_to_null("price") > 0), F.lit(False)
    )


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Remove lines of cancelled invoices (upper-case C prefix only); nothing is netted off."""
    return lines.where(not_cancelled())


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Remove lines without a customer number (null or NaN)."""
    return lines.where(has_customer())


def normalize_customer_id(lines: DataFrame) -> DataFrame:
    """Replace the numeric customer number with its text key; anonymous lines are dropped."""
    return drop_anonymous(lines).withColumn(
        "customer_id", normalized_customer_key("customer_id")
    )


def positive_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0; null or NaN values fail."""
    return lines.where(positive_quantity_and_price())


def line_revenue(lines: DataFrame) -> DataFrame:
    """Append revenue = quantity x price, unrounded."""
    return lines.withColumn("revenue", F.col("quantity") * F.col("price"))


def parse_timestamp(lines: DataFrame) -> DataFrame:
    """Append ``invoice_ts``, the invoice time text read as zone-less wall-clock time."""
    return lines.withColumn("invoice_ts", parse_invoice_time("invoice_date"))


def calendar_parts(lines: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    """Append year, month and day of month of the invoice time (null stays null)."""
    ts = F.col(ts_col) if ts_col in lines.columns else parse_invoice_time("invoice_date")
    return (
        lines.withColumn("invoice_year", F.year(ts))
        .withColumn("invoice_month", F.month(ts))
        .withColumn("invoice_day", F.dayofmonth(ts))
    )


def weekend_flag(lines: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    """Append ``is_weekend``: Saturday or Sunday; a null time gives false."""
    ts = F.col(ts_col) if ts_col in lines.columns else parse_invoice_time("invoice_date")
    return lines.withColumn("is_weekend", is_weekend(ts))


def clean_transactions(raw: DataFrame, log_profile: bool = False) -> DataFrame:
    """Raw invoice lines -> clean sale lines (12 columns).

    Keeps lines that are not cancelled, have a customer, and have positive
    quantity and price; the customer number becomes a text key, the time a
    ``timestamp_ntz``; revenue and calendar parts are added.  Repeated lines are
    kept.  A time text in another form stops the job.

    With ``log_profile`` the raw and clean line counts, customers (estimated)
    and revenue are collected as metrics of the job that consumes the result
    and logged when it finishes: no extra pass over the lines.
    """
    require_columns(raw, RAW_LINE_COLUMNS, "invoice lines")
    raw_metrics = clean_metrics = None
    if log_profile:
        raw_metrics, clean_metrics = Observation("raw_lines"), Observation("clean_lines")
        raw = raw.observe(raw_metrics, F.count(F.lit(1)).alias("raw_lines"))
    kept = raw.where(not_cancelled() & has_customer() & positive_quantity_and_price())
    typed = kept.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        parse_invoice_time("invoice_date").alias("invoice_ts"),
        "price",
        normalized_customer_key("customer_id").alias("customer_id"),
        "country",
        (F.col("quantity") * F.col("price")).alias("revenue"),
    )
    # The time is parsed once; the calendar parts read the parsed column.
    ts = F.col("invoice_ts")
    clean = typed.select(
        "*",
        F.year(ts).alias("invoice_year"),
        F.month(ts).alias("invoice_month"),
        F.dayofmonth(ts).alias("invoice_day"),
    ).select(*CLEAN_LINE_COLUMNS)
    if clean_metrics is not None:
        clean = clean.observe(
            clean_metrics,
            F.count(F.lit(1)).alias("clean_lines"),
            F.approx_count_distinct("customer_id").alias("customers"),
            F.sum(exact_money("revenue")).alias("revenue_units"),
        )
        _log_when_observed(raw_metrics, clean_metrics)
    return clean


def _log_when_observed(raw_metrics: Observation, clean_metrics: Observation) -> None:
    """Log the line profile once the consuming job has reported its metrics."""

    def wait_and_log() -> None:
        raw_values, clean_values = raw_metrics.get, clean_metrics.get
        units = clean_values.get("revenue_units")
        log_line_profile(
            raw_values.get("raw_lines"),
            clean_values.get("clean_lines"),
            clean_values.get("customers"),
            None if units is None else round(float(units) / MONEY_SCALE, 2),
        )

    threading.Thread(target=wait_and_log, name="line-profile", daemon=True).start()


REJECT_REASONS = (
    "cancelled",
    "no_customer",
    "quantity_not_positive",
    "price_not_positive",
    "kept",
)


def reject_reason() -> F.Column:
    """The first cleaning rule a raw line fails, or ``kept``."""
    cancelled, no_customer, bad_quantity, bad_price, kept = REJECT_REASONS
    return (
        F.when(~not_cancelled(), F.lit(cancelled))
        .when(~has_customer(), F.lit(no_customer))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit(bad_quantity))
        .when(~F.coalesce(nan_to_null("price") > 0, F.lit(False)), F.lit(bad_price))
        .otherwise(F.lit(kept))
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines and their revenue charged to the first cleaning rule each fails.

    One map-side-combined aggregation over the raw lines; the five labels are
    always present.  The label table is the fixed list of rules, not data.
    """
    require_columns(raw, RAW_LINE_COLUMNS, "invoice lines")
    valid_amount = F.col("quantity").isNotNull() & nan_to_null("price").isNotNull()
    money = F.when(valid_amount, exact_money(F.col("quantity") * F.col("price")))
    counted = raw.groupBy(reject_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money).alias("_money")
    )
    labels = raw.sparkSession.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
    return labels.join(F.broadcast(counted), "reason", "left").select(
        "reason",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce(round_half_even(money_to_double("_money"), 2), F.lit(0.0)).alias(
            "revenue"
        ),
    )


def log_line_profile(raw_lines: int, clean_lines: int, customers: int, revenue) -> None:
    log.info(
        "invoice lines: raw %s, clean %s, customers about %s, revenue %s",
        raw_lines,
        clean_lines,
        customers,
        revenue,
    )


# Money in the expected-result SQL follows the library: exact integer units of 1/10000
# pound, summed exactly and turned back into pounds at the end.
def money_units_sql(amount: str) -> str:
    return f"TRY_CAST(round(({amount}) * 10000) AS HUGEINT)"


def money_total_sql(amount: str) -> str:
    return f"(CAST(sum({money_units_sql(amount)}) AS DOUBLE) / CAST(10000 AS DOUBLE))"


# DuckDB folds isnan() to false from Parquet statistics, which do not record NaN,
# so the expected-result SQL tests NaN through its text form.
# Expected-result SQL (DuckDB) for the clean lines, over a view named invoice_lines.
CLEAN_LINES_SQL = """
SELECT invoice, stock_code, description, quantity,
       strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_ts,
       price,
       CAST(CAST(trunc(customer_id) AS BIGINT) AS VARCHAR) AS customer_id,
       country,
       quantity * price AS revenue,
       CAST(year(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_year,
       CAST(month(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_month,
       CAST(day(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_day
FROM invoice_lines
WHERE NOT coalesce(starts_with(invoice, 'C'), false)
  AND customer_id IS NOT NULL AND NOT CAST(customer_id AS VARCHAR) IN ('nan', '-nan')
  AND coalesce(quantity > 0, false)
  AND coalesce(price > 0 AND NOT CAST(price AS VARCHAR) IN ('nan', '-nan'), false)
"""

# Expected-result SQL (DuckDB) for the cleaning-reject counts.
CLEANING_REJECTS_SQL = f"""
WITH labelled AS (
  SELECT CASE
           WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
           WHEN customer_id IS NULL OR CAST(customer_id AS VARCHAR) IN ('nan', '-nan') THEN 'no_customer'
           WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_not_positive'
           WHEN NOT coalesce(price > 0 AND NOT CAST(price AS VARCHAR) IN ('nan', '-nan'), false) THEN 'price_not_positive'
           ELSE 'kept' END AS reason,
         CASE WHEN quantity IS NOT NULL AND price IS NOT NULL AND NOT CAST(price AS VARCHAR) IN ('nan', '-nan')
              THEN quantity * price END AS amount
  FROM invoice_lines),
labels(reason) AS (VALUES ('cancelled'), ('no_customer'), ('quantity_not_positive'),
                          ('price_not_positive'), ('kept'))
SELECT l.reason, CAST(count(x.reason) AS BIGINT) AS lines,
       coalesce(round_even({money_total_sql('x.amount')} * 100, 0) / 100, 0.0) AS revenue
FROM labels l LEFT JOIN labelled x ON x.reason = l.reason
GROUP BY l.reason
"""

# Expected-result SQL (DuckDB) for the single-rule steps, over a view named invoice_lines.
PARSE_TIMESTAMP_SQL = """
SELECT *, strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_ts FROM invoice_lines
"""

DROP_CANCELLED_SQL = """
SELECT * FROM invoice_lines WHERE NOT coalesce(starts_with(invoice, 'C'), false)
"""

DROP_ANONYMOUS_SQL = """
SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT CAST(customer_id AS VARCHAR) IN ('nan', '-nan')
"""

NORMALIZE_CUSTOMER_ID_SQL = """
SELECT * REPLACE (CAST(CAST(trunc(customer_id) AS BIGINT) AS VARCHAR) AS customer_id)
FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT CAST(customer_id AS VARCHAR) IN ('nan', '-nan')
"""

POSITIVE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE coalesce(quantity > 0, false) AND coalesce(price > 0 AND NOT CAST(price AS VARCHAR) IN ('nan', '-nan'), false)
"""

LINE_REVENUE_SQL = """
SELECT *, quantity * price AS revenue FROM invoice_lines
"""

CALENDAR_PARTS_SQL = """
SELECT *,
       CAST(year(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_year,
       CAST(month(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_month,
       CAST(day(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS invoice_day
FROM invoice_lines
"""

WEEKEND_FLAG_SQL = """
SELECT *, coalesce(isodow(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) >= 6, false) AS is_weekend
FROM invoice_lines
"""
