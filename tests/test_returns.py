"""Net sales against a loop that takes every return off the latest sale with units left."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rfmstore import jobs
from rfmstore.operators import returns
from rfmstore.operators.cleaning import clean_transactions
from rfmstore.schemas import RAW_LINE_SCHEMA
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_net_sales_match_expected_sql(spark, scale):
    folder = tables_dir(scale)
    assert_matches_sql(jobs.net_sales(spark, folder), folder, returns.NET_SALES_SQL)


def invented_lines(seed: int) -> list[tuple]:
    """Made-up sales and returns of few customers and products, with many equal times."""
    draw = random.Random(seed)
    lines = []
    for _ in range(400):
        back = draw.random() < 0.35
        time = f"2024-{draw.randint(1, 4):02d}-{draw.choice((1, 2, 28)):02d} {draw.choice((0, 9)):02d}:00:00"
        invoice = draw.choice(["C1", "C2", "c3"]) if back else draw.choice([None, "1", "2", "10", "A1"])
        quantity = -draw.randint(1, 9) if back else draw.choice([1, 2, 3, 5, 0, -1])
        lines.append((
            invoice, draw.choice(["x", "y"]), None, quantity, draw.choice([time] * 12 + [None]),
            draw.choice([0.5, 1.25, 0.0]), draw.choice([7.0, 8.0, 8.0, None]), "France"))
    return lines


def looped(lines: list[tuple]) -> dict[tuple, tuple[int, int]]:
    units: dict[tuple, int] = {}
    for invoice, code, _, quantity, time, price, customer, _ in lines:
        if customer and quantity > 0 and price > 0 and not (invoice or "").startswith("C"):
            key = (str(int(customer)), code, invoice, time, price)
            units[key] = units.get(key, 0) + quantity
    left = dict(units)
    backs = [x for x in lines if (x[0] or "").startswith("C") and x[3] < 0 and x[4] and x[6]]
    for _, code, _, quantity, time, _, customer, _ in sorted(backs, key=lambda x: x[4]):
        open_sales = [k for k in left if k[:2] == (str(int(customer)), code) and k[3] and k[3] <= time]
        for key in sorted(open_sales, key=lambda k: (k[3], k[2] is not None, k[2] or "", k[4]), reverse=True):
            taken = min(left[key], -quantity)
            left[key] -= taken
            quantity += taken
    return {key: (n, n - left[key]) for key, n in units.items()}


@pytest.mark.parametrize("seed", range(3))
def test_same_as_taking_returns_one_by_one(spark, seed):
    lines = invented_lines(seed)
    raw = spark.createDataFrame(lines, RAW_LINE_SCHEMA)
    found = returns.net_sales(raw, clean_transactions(raw)).withColumn("time", F.col("invoice_ts").cast("string")).collect()
    rows = {(r.customer_id, r.stock_code, r.invoice, r.time, r.price): (r.units, r.returned_units) for r in found}
    want = looped(lines)
    assert rows == want and len(found) == len(want)
    assert all(r.net_revenue == (r.units - r.returned_units) * r.price for r in found)
    assert any(0 < taken < n for n, taken in want.values())
