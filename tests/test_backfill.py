"""Statistics of old snapshots: against expected SQL, run twice, and without later purchases."""

from __future__ import annotations

import pytest

from rfmstore import jobs
from rfmstore.plans import backfill
from rfmstore.schemas import FEATURE_SCHEMA
from rfmstore.session import scratch_path
from rfmstore.sources.store import FeatureStore
from rfmstore.sources.tables import read_table
from tests.compare import assert_matches_sql, normalized
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_expected_sql(spark, scale):
    folder = tables_dir(scale)
    assert_matches_sql(jobs.backfill_older_snapshots(spark, folder), folder, backfill.BACKFILL_SQL)


def test_second_run_and_later_purchases_change_nothing(spark, small_tables):
    clean = jobs.clean_lines(spark, small_tables)
    old = read_table(spark, small_tables, "older_snapshots", FEATURE_SCHEMA)
    last = old.agg({"snapshot_date": "max"}).first()[0]
    found = []
    for lines in (clean, clean.where(f"invoice_ts < date_add(date'{last}', 1)")):
        store = FeatureStore(spark, scratch_path(spark, "backfill-test"))
        store.write_history("customer_features", old)
        found.append(normalized(backfill.backfill_statistics(store, lines).collect()))
        found.append(normalized(backfill.backfill_statistics(store, lines).collect()))
    assert found[0] == found[1] == found[2] == found[3]
