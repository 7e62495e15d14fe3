"""The aggregate per customer: what its distinct counts carry along."""

from __future__ import annotations

import datetime as dt

from rfmstore import jobs
from rfmstore.operators.aggregates import RFM_BASE_COLUMNS, customer_base
from rfmstore.operators.cleaning import clean_transactions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sums_are_not_kept_beside_every_product(spark, small_tables):
    base = customer_base(clean_transactions(jobs.invoice_lines(spark, small_tables)))
    copied = [line for line in plan_of(base).splitlines() if "Expand [" in line]
    assert copied and not any("stock_code" in line for line in copied)


def test_views_without_product_counts_read_the_lines_once(spark, small_tables):
    base = customer_base(clean_transactions(jobs.invoice_lines(spark, small_tables)))
    assert plan_of(base).count("FileScan parquet") == 2
    assert plan_of(base.select(*RFM_BASE_COLUMNS)).count("FileScan parquet") == 1
