"""Shared baskets: large baskets in blocks, and the share and lift of a few known invoices."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from rfmstore import jobs
from rfmstore.operators import baskets
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partners_match_expected_sql(spark, scale):
    folder = tables_dir(scale)
    assert_matches_sql(jobs.products_bought_together(spark, folder), folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_large_baskets_are_counted_in_blocks(spark):
    sizes = {"a": 1, "b": 2, "c": 37, "d": 90, "e": 11}
    rows = [(invoice, f"p{i * step}") for step, (invoice, size) in enumerate(sizes.items(), 1) for i in range(size)]
    items = spark.createDataFrame(rows, "invoice string, stock_code string")
    want = Counter()
    for invoice in sizes:
        want.update(combinations(sorted({code for own, code in rows if own == invoice}), 2))
    found = baskets.shared_baskets(items, block_products=8).collect()
    assert {(row.a, row.b): row.baskets for row in found} == want and len(found) == len(want)


def test_a_basket_of_ten_thousand_products_is_dealt_out(spark):
    items = spark.range(10_000).selectExpr("'huge' AS invoice", "CAST(id AS STRING) AS stock_code")
    blocks = [len(row.products) for row in baskets.product_blocks(items).collect()]
    assert sum(blocks) == 10_000 and len(blocks) == 50 and max(blocks) < 2 * baskets.BLOCK_PRODUCTS


def test_baskets_are_dealt_out_in_one_shuffle(spark):
    items = spark.createDataFrame([("a", "p1"), ("a", "p2"), ("b", "p1")], "invoice string, stock_code string")
    plan = baskets.product_blocks(items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
