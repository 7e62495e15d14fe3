"""Store jobs checked against independent computations."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from rfmstore import jobs
from rfmstore.operators.cleaning import CLEAN_LINES_SQL
from tests.compare import assert_same_rows


def test_snapshot_write_keeps_other_dates(spark, tables):
    store_rows = jobs.snapshot_write(spark, tables)
    built = jobs.customer_features(spark, tables)
    date = built.select(F.max("snapshot_date")).first()[0]
    assert store_rows.where(F.col("snapshot_date") == F.lit(date)).count() == built.count()
    original = spark.read.parquet(f"{tables}/feature_snapshots.parquet")
    kept = original.where(F.col("snapshot_date").isNull() | (F.col("snapshot_date") != F.lit(date)))
    assert store_rows.where(
        F.col("snapshot_date").isNull() | (F.col("snapshot_date") != F.lit(date))
    ).count() == kept.count()


def test_newest_transition_equals_segment_migration(spark, tables):
    transitions = jobs.segment_transitions(spark, tables)
    newest = transitions.agg(F.max("to_date")).first()[0]
    last_pair = transitions.where(F.col("to_date") == F.lit(newest)).select(
        "from_segment", "to_segment", "customers"
    )
    migration = jobs.segment_migration(spark, tables)
    assert_same_rows(last_pair, migration.columns, [tuple(r) for r in migration.collect()])
