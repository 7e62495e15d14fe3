"""Cohorts, training rows and recommendations: against expected SQL and on made-up purchases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmstore import jobs
from rfmstore.operators import baskets, cohorts, training
from rfmstore.schemas import FEATURE_SCHEMA
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL), (jobs.training_examples, training.TRAINING_EXAMPLES_SQL),
    (jobs.product_recommendations, baskets.PRODUCT_RECOMMENDATIONS_SQL)])
def test_jobs_match_expected_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def purchases(spark, rows: list[tuple]):
    """Made-up clean lines: (customer, time, revenue)."""
    lines = spark.createDataFrame(rows, "customer_id string, invoice_ts string, revenue double")
    return lines.withColumn("invoice_ts", F.col("invoice_ts").cast("timestamp_ntz"))


def test_months_without_purchases_are_listed(spark):
    clean = purchases(spark, [
        ("1", "2023-11-30 23:59:00", 1.0), ("2", "2023-11-01 00:00:00", 2.0), ("1", "2024-01-01 00:00:00", 4.0),
        ("3", "2024-01-31 00:00:00", 8.0), ("4", None, 16.0)])
    rows = sorted(map(tuple, cohorts.cohort_retention(clean).collect()))
    november, january = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert rows == [(november, 0, 2, 2, 1.0, 3.0), (november, 1, 2, 0, 0.0, 0.0), (november, 2, 2, 1, 0.5, 4.0),
                    (january, 0, 1, 1, 1.0, 8.0)]
    assert cohorts.cohort_retention(clean.limit(0)).collect() == []


def test_examples_know_only_earlier_snapshots(spark):
    clean = purchases(spark, [("1", "2024-01-10 09:00:00", 1.0), ("1", "2024-01-10 10:00:00", 1.0),
                              ("1", "2024-01-20 00:00:00", 1.0), ("2", "2024-02-01 00:00:00", 1.0)])
    names = FEATURE_SCHEMA.fieldNames()
    stored = [dict.fromkeys(names) | {"customer_id": "1", "snapshot_date": day, "frequency": number}
              for number, day in enumerate([dt.date(2024, 1, 9), dt.date(2024, 1, 10), dt.date(2024, 1, 20), None])]
    history = spark.createDataFrame([tuple(row[name] for name in names) for row in stored], FEATURE_SCHEMA)
    found = {(r.customer_id, r.purchase_date.day): (r.frequency, r.bought_again)
             for r in training.training_examples(history, clean, 10).collect()}
    assert found == {("1", 10): (0, True), ("1", 20): (1, False), ("2", 1): (None, None)}
    assert training.training_examples(history, clean.limit(0)).collect() == []
