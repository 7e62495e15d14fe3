"""Builds from raw exports, serving from a named store, hot lookup keys and top products."""

from __future__ import annotations

import pytest

from rfmstore import jobs
from rfmstore.__main__ import main
from rfmstore.operators import aggregates, retrieval, scoring
from rfmstore.sources.store import EmptyStoreError, FeatureStore

# Export lines made up for these tests.
PLAIN = [
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    '1,A,"MUG, ""BLUE""",2,2024-01-02 10:00:00,1.50,7.0,France',
    "2,B,BOWL,1,1/3/2024 09:30,4.00,8.0,France",
    "2,B,BOWL,one,1/3/2024 09:30,4.00,8.0,France",
]
REORDERED = [
    "Till,Country,Customer ID,Price,InvoiceDate,Quantity,Description,StockCode,Invoice",
    '4,France,7.0,1.50,2024-01-02 10:00:00,2,"MUG, ""BLUE""",A,1',
    "4,France,8.0,4.00,1/3/2024 09:30,1,BOWL,B,2",
    "4,France,8.0,4.00,1/3/2024 09:30,1,BOWL,B",
]


def export_lines(spark, **files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_command_line_builds_into_a_store_that_another_run_serves(spark, small_tables, tmp_path):
    main(["build_feature_snapshot", small_tables, str(tmp_path / "view"), "--store", str(tmp_path / "store")])
    main(["top_customers_by_request", small_tables, str(tmp_path / "top"), "--store", str(tmp_path / "store")])
    latest = FeatureStore(spark, str(tmp_path / "store")).latest()
    best = latest.orderBy(latest.monetary.desc(), "customer_id").first()
    top = spark.read.parquet(str(tmp_path / "top"))
    assert top.where("rank = 1").where(top.customer_id == best.customer_id).count() > 0
    with pytest.raises(EmptyStoreError):
        jobs.top_customers_by_request(spark, small_tables, str(tmp_path / "nothing-here"))
    with pytest.raises(SystemExit):
        main(["customer_rfm", small_tables, "--store", str(tmp_path / "store")])


def test_requests_for_a_hot_key_are_dealt_to_several_partitions(spark):
    requests = spark.range(2000).selectExpr(
        "id as request_id", "1L as position", "if(id % 2 = 0, 'hot', cast(id as string)) as customer_id")
    hits = spark.createDataFrame([("hot", 1), ("1", 2)], "customer_id string, value int")
    joined = retrieval.join_hot_keys(requests, hits, ["request_id", "position"])
    values = joined.groupBy("value").count().collect()
    assert {r["value"]: r["count"] for r in values} == {1: 1000, 2: 1, None: 999}


@pytest.mark.parametrize("n", [1, 5, 250])
def test_top_n_is_the_same_by_selection_and_by_ranking(spark, monkeypatch, n):
    rows = spark.range(230).selectExpr("cast(id as string) as customer_id", "id % 7 as value")
    order = [rows.value.desc(), rows.customer_id.asc()]
    selected = retrieval.top_n(rows, order, n).collect()
    monkeypatch.setattr(retrieval, "SELECTION_ROWS", 0)
    ranked = retrieval.top_n(rows, order, n).select("customer_id", "value", "rank").collect()
    assert sorted(map(tuple, selected)) == sorted(map(tuple, ranked))


@pytest.mark.parametrize("proposing", [300, 20_000])
def test_bin_boundaries_are_counted_over_all_customers(spark, proposing):
    rows = spark.range(5000).selectExpr("lpad(id, 5, '0') as customer_id", "id div 1000 as frequency").persist()
    found = scoring.counted_boundaries(rows, ["frequency", "customer_id"], 5000, proposing)
    allowed = 100 if proposing < 5000 else 0
    for (_, key), end in zip(found, (1000, 2000, 3000, 4000)):
        assert abs(int(key) + 1 - end) <= allowed


def test_top_products_break_ties_by_stock_code(spark):
    lines = [("7", c, q, 1.0, "i") for c, q in [("B", 2), ("A", 2), ("C", 1), ("C", 3), ("a", 1)]]
    clean = spark.createDataFrame(lines, "customer_id string, stock_code string, quantity long, revenue double, invoice string")
    top = aggregates.customer_top_products(clean.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' as invoice_ts"), k=3)
    assert [(r["rank"], r.stock_code, r.units) for r in top.orderBy("rank").collect()] == [(1, "C", 4), (2, "A", 2), (3, "B", 2)]
