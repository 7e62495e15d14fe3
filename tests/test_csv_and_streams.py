"""CSV export parsing on odd lines, and streaming jobs fed in pieces with restarts."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rfmstore.operators import aggregates, cleaning
from rfmstore.plans import incremental
from rfmstore.sources.tables import read_table
from rfmstore.streaming import invoice_streams
from tests.compare import assert_same_rows

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
# Made-up export lines for the test, with deliberately malformed ones.
EXPORT_LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, '7001,48856,"BAG, ""sold as set""",1,2023-02-09 13:32:00,0.59,4711.0,United Kingdom'),
    ("a.csv", 3, "7001,39594S,GARLAND,4,2/9/2023 10:06,3.13,10268.0,United Kingdom"),
    ("a.csv", 4, "7002,73700,NAPKINS,lZx,2023-02-09 10:06:00,3.25,10268.0,United Kingdom"),
    ("a.csv", 5, "7002,73700,NAPKINS,2,2023-02-09 10:06:00"),
    ("a.csv", 6, "7003,32426,COASTERS,12,2023-13-45 25:61:00,3.99,10316.0,United Kingdom"),
    ("a.csv", 7, "7004,57220,ZINC NAPKINS,2,2023-02-09 15:15:00,2.53,,United Kingdom"),
    ("a.csv", 8, "7004,57220,ZINC NAPKINS,2,2023-02-09 15:15:00,2.53,NA,United Kingdom"),
    ("a.csv", 9, "7005,1,,2,2023-02-09 15:15:00,2.53,12.0,"),
    ("a.csv", 10, ""),
    ("a.csv", 11, "7006,1,X,2,2023-02-09 15:15:00,abc,12.0,France"),
    ("a.csv", 12, "7006,1,X,2,2023-02-09 15:15:00,1.5,twelve,France"),
    ("a.csv", 13, "7007,1,X,2,2/30/2023 10:00,1.5,12.0,France"),
    ("b.csv", 1, "country,invoice,stockcode,description,quantity,invoicedate,price,customer id"),
    ("b.csv", 2, "Spain,8001,22,MUG,3,2024-01-05 08:00:00,2.5,77.0"),
    ("b.csv", 3, ""),
    ("c.csv", 1, "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Country"),
    ("c.csv", 2, "9001,22,MUG,3,2024-01-05 08:00:00,2.5,Spain"),
]
LINE_SCHEMA = "file_name string, line_no bigint, line string"


def export_lines(spark):
    return spark.createDataFrame(EXPORT_LINES, LINE_SCHEMA)


def write_chunks(folder, table: pa.Table, pieces: int, seed: int, shuffle: bool) -> list[str]:
    """Split a table into Parquet files; returns their paths in arrival order."""
    index = list(range(table.num_rows))
    if shuffle:
        random.Random(seed).shuffle(index)
    paths = []
    size = -(-len(index) // pieces)
    for i in range(pieces):
        part = table.take(pa.array(index[i * size:(i + 1) * size], type=pa.int64()))
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(part, path)
        paths.append(str(path))
    return paths


def invoice_chunks(tmp_path, small_tables, pieces=3):
    table = pq.read_table(f"{small_tables}/invoice_lines.parquet")
    staging = tmp_path / "staging"
    staging.mkdir()
    return write_chunks(staging, table, pieces, seed=5, shuffle=True)


def run_in_two_starts(spark, tmp_path, paths, start):
    """Feed the first files, stop, then feed the rest to a restarted stream."""
    source = tmp_path / "source"
    source.mkdir()
    cut = max(1, len(paths) // 2)
    for chosen in (paths[:cut], paths[cut:]):
        for p in chosen:
            (source / p.split("/")[-1]).write_bytes(open(p, "rb").read())
        stream = invoice_streams.invoice_line_stream(spark, str(source), files_per_batch=1)
        start(stream).awaitTermination()


def test_clean_line_stream_restarts_without_loss_or_duplicates(spark, tmp_path, small_tables):
    paths = invoice_chunks(tmp_path, small_tables)
    table, checkpoint = str(tmp_path / "clean"), str(tmp_path / "checkpoint")
    run_in_two_starts(
        spark, tmp_path, paths,
        lambda s: invoice_streams.start_clean_lines(s, table, checkpoint),
    )
    want = cleaning.clean_transactions(read_table(spark, small_tables, "invoice_lines"))
    got = spark.read.parquet(table).select(*want.columns)
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_daily_revenue_stream_counts_late_lines(spark, tmp_path, small_tables):
    paths = invoice_chunks(tmp_path, small_tables, pieces=4)
    sink = invoice_streams.DailyRevenueSink(spark, str(tmp_path / "tables"))
    checkpoint = str(tmp_path / "checkpoint")
    run_in_two_starts(
        spark, tmp_path, paths,
        lambda s: invoice_streams.start_daily_revenue(s, sink, checkpoint),
    )
    from rfmstore.operators.reports import DAILY_REVENUE_SQL
    from tests.compare import duckdb_rows

    columns, rows = duckdb_rows(small_tables, DAILY_REVENUE_SQL)
    assert_same_rows(sink.result(), columns, rows)


def test_customer_state_survives_merges_and_replays(spark, tmp_path, small_tables, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    clean = cleaning.clean_transactions(read_table(spark, small_tables, "invoice_lines"))
    batch = lambda n: clean.where(F.pmod(F.xxhash64("invoice", "stock_code"), F.lit(5)) == n)
    state = incremental.CustomerState(spark, str(tmp_path / "state"))
    assert state.rfm().count() == 0
    for number in [0, 1, 1, 2, 3, 3, 4]:  # batches 1 and 3 end in a merge and arrive twice
        state.apply(batch(number), number)
    own = spark.read.parquet(str(tmp_path / "state" / "parts")).where("batch_id = 4")
    assert own.count() == batch(4).select("customer_id").distinct().count()
    want = aggregates.customer_base(clean).select(*aggregates.BASE_COLUMNS)
    assert_same_rows(state.base(), want.columns, [tuple(r) for r in want.collect()])
