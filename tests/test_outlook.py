"""Outcomes of segments, drift of features, and predicted purchases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmstore import jobs
from rfmstore.operators import drift, outcomes, repurchase
from rfmstore.schemas import FEATURE_SCHEMA
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.segment_outcomes, outcomes.SEGMENT_OUTCOMES_SQL), (jobs.feature_drift, drift.FEATURE_DRIFT_SQL)])
def test_jobs_match_expected_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def snapshots(spark, rows: list[tuple]):
    """Made-up snapshots of one feature: (date, monetary)."""
    names = FEATURE_SCHEMA.fieldNames()
    full = []
    for number, (date, value) in enumerate(rows):
        row = dict.fromkeys(names) | {"customer_id": str(number), "snapshot_date": date, "monetary": value, "segment": "Lost"}
        full.append(tuple(row[name] for name in names))
    return spark.createDataFrame(full, FEATURE_SCHEMA)


def test_distance_of_few_values(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    some = [-1e300, -2.0, -0.5, 0.0, 0.25, 0.25, 1e300, float("inf"), None, float("nan")]
    more = [0.0, 0.251, 0.252, 7.0]
    rows = [(old, x) for x in some] + [(new, x) for x in more] + [(None, 5.0)]
    # At 0.25 the shares are 6 of 8 and 1 of 4.
    for history in (rows, [(new if d == old else old if d == new else d, x) for d, x in rows]):
        found = {r.feature: r for r in drift.feature_drift(snapshots(spark, history)).collect()}
        assert found["monetary"].distance == 0.5
        assert sorted([found["monetary"].missing, found["monetary"].previous_missing]) == [0.0, 0.2]
        assert found["frequency"].distance is None and found["frequency"].missing == 1.0
        assert len(found) == 17


def test_purchase_in_two_periods_counts_in_both(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 15)
    history = snapshots(spark, [(first, 1.0), (second, 1.0)]).withColumn("customer_id", F.lit("7"))
    clean = spark.createDataFrame(
        [("7", "2024-01-15 23:00:00", 2.0), ("7", "2024-01-31 23:59:00", 3.5), ("7", "2024-02-01 00:00:00", 9.0), ("7", None, 4.0)],
        "customer_id string, invoice_ts string, revenue double").withColumn("invoice_ts", F.col("invoice_ts").cast("timestamp_ntz"))
    found = {r.snapshot_date: r for r in outcomes.segment_outcomes(history, clean, 30).collect()}
    assert (found[first].revenue, found[first].complete) == (5.5, True)
    assert (found[second].revenue, found[second].complete) == (12.5, False)


def test_predictions_are_better_than_guessing(spark):
    folder = tables_dir("sf0.1")
    at = dt.datetime(2024, 9, 1)
    clean = jobs.clean_lines(spark, folder)
    scores = {r.customer_id: r.probability for r in jobs.repurchase_scores(spark, folder, at).collect()}
    past = repurchase.history_at(clean, at, 90).select("customer_id", "purchases").collect()
    later = clean.where("invoice_ts > timestamp_ntz'2024-09-01' and invoice_ts <= timestamp_ntz'2024-11-30'")
    buyers = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    assert {r.customer_id for r in past} == set(scores) and all(0 <= x <= 1 for x in scores.values())
    bought = np.array([r.customer_id in buyers for r in past])
    chance, often = np.array([scores[r.customer_id] for r in past]), np.array([r.purchases for r in past])
    rate = bought.mean()
    assert ((chance - bought) ** 2).mean() <= 0.9 * rate * (1 - rate)

    def ordered(values):
        gaps = values[bought][:, None] - values[~bought]
        return ((gaps > 0) + 0.5 * (gaps == 0)).mean()

    assert ordered(chance) >= ordered(often) - 0.02


def test_later_purchases_change_no_prediction(spark, small_tables):
    clean = jobs.clean_lines(spark, small_tables)
    at = "2024-03-01"
    early = clean.where("invoice_ts <= timestamp_ntz'2024-03-01'")
    rows = lambda lines: sorted(map(tuple, repurchase.repurchase_scores(lines, at).collect()))
    assert rows(clean) == rows(early)
    assert rows(clean.limit(0)) == []
