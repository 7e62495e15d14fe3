"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmstore import jobs
from rfmstore.schemas import FEATURE_SCHEMA
from rfmstore.sources.store import FeatureStore

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        jobs.clean_transactions,
        jobs.customer_rfm,
        jobs.customer_stats,
        jobs.customer_features,
        jobs.feature_lookup_batch,
        jobs.top_customers_by_request,
        jobs.csv_scan,
        jobs.latest_features_per_customer,
        jobs.transaction_profile,
    ],
)
def test_no_python_udf_in_plans(spark, small_tables, capsys, job):
    text = plan_text(job(spark, small_tables), capsys)
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_line_scan_reads_only_needed_columns(spark, small_tables, capsys):
    text = plan_text(jobs.revenue_by_country(spark, small_tables), capsys)
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("description" not in line for line in scan)
    assert any("PushedFilters" in line and "IsNotNull(customer_id)" in line for line in text.splitlines())


def test_latest_snapshot_prunes_partitions(spark, tmp_path, capsys):
    store = FeatureStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame(
        [("1", dt.date(2024, 1, 1)), ("2", dt.date(2024, 2, 1)), ("3", dt.date(2024, 2, 1))],
        "customer_id string, snapshot_date date",
    )
    for field in FEATURE_SCHEMA.fields:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    store.write_history("customer_features", rows)
    latest = store.latest()
    assert latest.count() == 2
    text = plan_text(latest, capsys)
    assert "PartitionFilters" in text and "2024-02-01" in text


def test_rank_offsets_are_broadcast(spark, small_tables, capsys):
    text = plan_text(jobs.ordinal_rank_by_frequency(spark, small_tables), capsys)
    assert "BroadcastHashJoin" in text


def test_top_customers_are_chosen_where_they_lie(spark, small_tables, capsys):
    text = plan_text(jobs.top_by_monetary(spark, small_tables), capsys)
    assert "TakeOrderedAndProject" in text and "hashpartitioning(customer_id" not in text


@pytest.mark.parametrize("job", [jobs.feature_lookup_batch, jobs.lookup_coverage])
def test_lookups_do_not_move_the_snapshot(spark, small_tables, job):
    plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString().splitlines()
    start = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line and "LeftSemi" in line)
    scan = next(i for i in range(start, len(plan)) if "FileScan" in plan[i])
    assert not any("Exchange" in line for line in plan[start:scan])


def test_every_rejected_request_is_stored(spark):
    rows = [(i, 3, "spend") for i in range(40)] + [(99, 3, "monetary"), (100, None, None)]
    requests = spark.createDataFrame(rows, "request_id long, n long, metric string")
    stored = spark.read.parquet(jobs.store_rejected_requests(requests))
    assert sorted(r.request_id for r in stored.collect()) == list(range(40))
    assert jobs.store_rejected_requests(requests.where("request_id > 98")) is None
