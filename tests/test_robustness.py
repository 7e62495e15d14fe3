"""Results that must not depend on time zones, table layout, crashes or the size of amounts."""

from __future__ import annotations

import datetime as dt

import pytest

from rfmstore import jobs
from rfmstore.functions import exact_money, exact_money_squared, sample_stddev
from rfmstore.functions.expressions import parse_invoice_time
from rfmstore.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from rfmstore.sources.store import CurrentTable
from rfmstore.sources.tables import read_table
from pyspark.sql import functions as F


def test_snapshots_ignore_the_session_time_zone(spark, small_tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([sorted(map(str, job(spark, small_tables).collect()))
                          for job in (jobs.customer_rfm_at, jobs.features_point_in_time)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2] and found[0][0]


def test_streams_read_a_table_of_many_files(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "invoice_lines")
    lines.repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    rows = lambda folder: sorted(map(str, jobs.streaming_daily_revenue(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(small_tables) != []


def test_half_written_versions_are_not_read(spark, small_tables, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "current"))
    history = read_table(spark, small_tables, "feature_snapshots", FEATURE_SCHEMA)
    before = table.upsert(history).count()
    part = history.limit(1).select(*FEATURE_COLUMNS)
    part.write.parquet(str(tmp_path / "current" / "version=2"))  # as a crash would leave it
    assert table.current().count() == before == table.upsert(history.limit(3)).count()


def test_history_has_columns_that_older_files_lack(spark, small_tables, tmp_path):
    history = read_table(spark, small_tables, "feature_snapshots")
    history.limit(5).drop("total_items", "avg_basket_size").write.parquet(str(tmp_path / "feature_snapshots.parquet"))
    found = jobs.snapshot_history(spark, str(tmp_path))
    assert found.columns == FEATURE_SCHEMA.fieldNames() and found.where("total_items is null").count() == 5


def test_equal_large_lines_have_no_deviation(spark):
    amounts = spark.range(1, 200).select((F.col("id") * 5023.17).alias("amount"), F.explode(F.array(*map(F.lit, range(7)))))
    sums = amounts.groupBy("amount").agg(F.count("*").alias("n"), F.sum(exact_money("amount")).alias("s"),
                                         F.sum(exact_money_squared("amount")).alias("q"))
    assert {r[0] for r in sums.select(sample_stddev("n", "s", "q")).collect()} == {0.0}


def test_times_end_where_the_text_ends(spark):
    frame = spark.createDataFrame([("2024-01-02 03:04:05",)], "t string")
    assert frame.select(parse_invoice_time("t")).first()[0] == dt.datetime(2024, 1, 2, 3, 4, 5)
    with pytest.raises(Exception, match="invalid invoice time"):
        frame.select(parse_invoice_time(F.concat("t", F.lit("\n")))).collect()
