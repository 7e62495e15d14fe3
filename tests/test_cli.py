"""The command-line runner."""

from __future__ import annotations

from rfmstore.__main__ import job_names, main


def test_every_listed_job_is_runnable_by_name():
    names = job_names()
    assert {"customer_features", "csv_scan", "streaming_daily_revenue"} <= set(names)
    assert "clean_lines" not in names


def test_cli_writes_job_output(spark, small_tables, tmp_path):
    out = tmp_path / "rfm"
    main(["customer_rfm", small_tables, str(out)])
    written = spark.read.parquet(str(out))
    assert written.count() > 0 and "recency_days" in written.columns
