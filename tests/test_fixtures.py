"""Exact expectations on small hand-built inputs: cleaning, views, scoring, store, serving."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmstore.operators import aggregates, cleaning, retrieval, scoring
from rfmstore.schemas import FEATURE_SCHEMA, RAW_LINE_SCHEMA
from rfmstore.sources.csv_files import read_export_csv
from rfmstore.sources.store import EmptyStoreError, FeatureStore


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CLEAN_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, "
    "invoice_ts timestamp_ntz, price double, customer_id string, country string, "
    "revenue double, invoice_year int, invoice_month int, invoice_day int"
)


def clean_rows(spark, rows):
    """Clean lines from (invoice, stock, qty, time, price, customer, country) tuples."""
    full = []
    for invoice, stock, qty, when, price, customer, country in rows:
        t = ts(when) if when else None
        full.append(
            (
                invoice,
                stock,
                f"item {stock}",
                qty,
                t,
                price,
                customer,
                country,
                qty * price,
                t.year if t else None,
                t.month if t else None,
                t.day if t else None,
            )
        )
    return spark.createDataFrame(full, CLEAN_SCHEMA)


# Two customers, six lines, already clean.
SIX_LINES = [
    ("R10", "P1", 4, "2022-03-07 09:00:00", 1.5, "C001", "UK"),
    ("R10", "P2", 2, "2022-03-07 09:00:00", 6.0, "C001", "UK"),
    ("R11", "P3", 1, "2022-03-17 09:00:00", 10.0, "C001", "UK"),
    ("R20", "P1", 10, "2022-04-02 12:00:00", 1.5, "C002", "Spain"),
    ("R20", "P4", 1, "2022-04-02 12:00:00", 3.0, "C002", "Spain"),
    ("R21", "P2", 2, "2022-04-06 12:00:00", 6.0, "C002", "Spain"),
]


# A made-up raw export for the test, in ISO-8859-1.
RAW_CSV = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    '100,A,"café 7"" tray, red",2,2021-01-04 09:30:00,1.25,11.0,France\n'
    "101,B,repeated line,1,2021-01-05 10:00:00,4.00,11.0,France\n"
    "101,B,repeated line,1,2021-01-05 10:00:00,4.00,11.0,France\n"
    "c102,B,lower-case prefix,1,2021-01-06 10:00:00,3.00,12.0,Spain\n"
    ",B,no invoice,1,2021-01-06 11:00:00,5.00,12.0,Spain\n"
    "C103,A,cancelled,2,2021-01-07 10:00:00,1.25,11.0,France\n"
    "104,A,no customer,1,2021-01-07 10:00:00,1.25,,France\n"
    "105,A,missing token,1,2021-01-07 10:00:00,1.25,NA,France\n"
    "106,A,negative quantity,-1,2021-01-07 10:00:00,1.25,11.0,France\n"
    "107,A,free,1,2021-01-07 10:00:00,0,11.0,France\n"
)


def test_raw_csv_file_is_read_and_cleaned(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(RAW_CSV.encode("iso-8859-1"))
    clean = cleaning.clean_transactions(read_export_csv(spark, str(path)))
    rows = clean.collect()
    assert len(rows) == 5
    assert {r["customer_id"] for r in rows} == {"11", "12"}
    assert round(sum(r["revenue"] for r in rows), 2) == 18.5
    assert rows[0]["description"] == 'café 7" tray, red' or any(
        r["description"] == 'café 7" tray, red' for r in rows
    )
    rfm = {r["customer_id"]: r for r in aggregates.customer_rfm(clean).collect()}
    assert rfm["12"]["frequency"] == 1 and rfm["12"]["monetary"] == 8.0


SCORING_INPUT = [
    ("1", 0, 9, 900.0),
    ("10", 5, 2, 300.0),
    ("2", 10, 2, 300.0),
    ("3", 10, 4, 100.0),
    ("4", 30, 1, 500.0),
    ("5", 60, 3, 50.0),
    ("6", 90, 1, 20.0),
]
SCORING_EXPECTED = {
    "1": (5, 5, 5, 15, "Champions"),
    "10": (5, 2, 3, 10, "Loyal"),
    "2": (4, 3, 4, 11, "Loyal"),
    "3": (4, 5, 2, 11, "Loyal"),
    "4": (2, 1, 5, 8, "At Risk"),
    "5": (1, 4, 1, 6, "At Risk"),
    "6": (1, 1, 1, 3, "Lost"),
}
SCORE_SCHEMA = "customer_id string, recency_days bigint, frequency bigint, monetary double"


def score(spark, rows):
    df = spark.createDataFrame(rows, SCORE_SCHEMA)
    out = scoring.rfm_segments(df).collect()
    return {
        r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["rfm_score"], r["segment"])
        for r in out
    }


def test_scoring_with_ties_and_text_key_order(spark):
    assert score(spark, SCORING_INPUT) == SCORING_EXPECTED


def test_scoring_degenerate_inputs(spark):
    same = [(str(i), 7, i, float(i)) for i in range(1, 8)]
    assert {v[0] for v in score(spark, same).values()} == {5}
    assert score(spark, [("only", 3, 2, 10.0)]) == {"only": (5, 1, 1, 7, "At Risk")}
    assert score(spark, []) == {}
    with_null = SCORING_INPUT + [("7", None, 1, 1.0)]
    got = score(spark, with_null)
    assert got["7"][0] is None and got["7"][3] is None and got["7"][4] is None


def test_segment_label_boundaries(spark):
    from rfmstore.functions import segment_label

    df = spark.createDataFrame([(s,) for s in (3, 5, 6, 8, 9, 11, 12, 15)] + [(None,)], "s bigint")
    labels = dict(df.select("s", segment_label("s").alias("l")).collect())
    assert labels == {
        3: "Lost", 5: "Lost", 6: "At Risk", 8: "At Risk", 9: "Loyal", 11: "Loyal",
        12: "Champions", 15: "Champions", None: None,
    }


def as_feature_view(df):
    """Pad a frame with typed nulls to the twenty feature columns."""
    for field in FEATURE_SCHEMA.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.select(*FEATURE_SCHEMA.fieldNames())


def test_snapshot_store_rules(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    with pytest.raises(EmptyStoreError):
        store.history()
    base = spark.createDataFrame(SCORING_INPUT, SCORE_SCHEMA)
    full = as_feature_view(scoring.rfm_segments(base)).orderBy("customer_id")
    store.write("customer_features", full.limit(1), None)
    assert store.latest().count() == 1
    store.write("customer_features", full.limit(4), dt.date(2021, 2, 1))
    store.write("customer_features", full.limit(3), dt.date(2021, 1, 1))
    assert store.latest().count() == 4
    assert store.history().count() == 8
    store.write("customer_features", full.limit(2), dt.date(2021, 2, 1))
    assert store.latest().count() == 2
    assert store.history().count() == 6
    with pytest.raises(ValueError):
        store.write("customer_features", full.limit(0), dt.date(2021, 3, 1))
    assert store.history().count() == 6


def test_serving_on_scored_customers(spark):
    scored = scoring.rfm_segments(spark.createDataFrame(SCORING_INPUT, SCORE_SCHEMA))
    latest = as_feature_view(scored.withColumn("snapshot_date", F.lit(dt.date(2021, 1, 1))))
    # Made-up lookup batch: keys as a client might send them.
    requests = spark.createDataFrame(
        [(1, 0, "2"), (1, 1, "99"), (1, 2, "2"), (1, 3, "1.0"), (1, 4, " 1"), (1, 5, "")],
        "request_id bigint, position bigint, customer_id string",
    )
    batch = retrieval.feature_lookup_batch(requests, latest).orderBy("position").collect()
    assert [r["found"] for r in batch] == [True, False, True, False, False, False]
    coverage = retrieval.lookup_coverage(requests, latest).first()
    assert (coverage["total"], coverage["found"], coverage["not_found"]) == (6, 2, 4)
    top = retrieval.top_customers(latest, "monetary", 3).orderBy("rank").collect()
    assert [r["customer_id"] for r in top] == ["1", "4", "10"]
    recent = retrieval.top_customers(latest, "recency_days", 3).orderBy("rank").collect()
    assert [r["customer_id"] for r in recent] == ["1", "10", "2"]
    assert retrieval.top_customers(latest, "monetary", 0).count() == 0
    assert retrieval.top_customers(latest, "monetary", -1).count() == 0
    assert retrieval.top_customers(latest, "monetary", 10**9).count() == 7
    with pytest.raises(ValueError):
        retrieval.top_customers(latest, "total_items", 3)
    dist = {r["segment"]: (r["customers"], r["pct"], r["total_customers"])
            for r in retrieval.segment_distribution(latest).collect()}
    assert dist == {
        "Loyal": (3, 42.9, 7), "At Risk": (2, 28.6, 7), "Champions": (1, 14.3, 7), "Lost": (1, 14.3, 7)
    }
    assert retrieval.feature_lookup(latest, "1").count() == 1
    assert retrieval.feature_lookup(latest, "1.0").count() == 0


def test_bad_invoice_time_stops_the_job(spark):
    raw = spark.createDataFrame(
        [("1", "A", "x", 1, "2023/01/05 10:00", 1.0, 5.0, "UK")], RAW_LINE_SCHEMA
    )
    with pytest.raises(Exception) as err:
        cleaning.clean_transactions(raw).collect()
    assert "2023/01/05 10:00" in str(err.value)


def test_cleaning_rules_on_odd_raw_lines(spark):
    rows = [
        ("C1", "A", "x", 1, "2023-01-05 10:00:00", 1.0, 5.0, "UK"),      # cancelled
        ("c2", "A", "x", 1, "2023-01-05 10:00:00", 1.0, 5.0, "UK"),      # lower-case: kept
        (None, "A", "x", 1, "2023-01-05 10:00:00", 1.0, 5.0, "UK"),      # null invoice: kept
        ("3", "A", "x", 1, "2023-01-05 10:00:00", 1.0, None, "UK"),      # no customer
        ("4", "A", "x", 0, "2023-01-05 10:00:00", 1.0, 5.0, "UK"),       # zero quantity
        ("5", "A", "x", 1, "2023-01-05 10:00:00", float("nan"), 5.0, "UK"),  # NaN price
        ("6", "A", "x", 2, None, 1.5, 13085.0, "UK"),                    # null time: kept
        ("6", "A", "x", 2, None, 1.5, 13085.0, "UK"),                    # repeated line: kept
    ]
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    clean = cleaning.clean_transactions(raw).collect()
    assert sorted(r["invoice"] or "" for r in clean) == ["", "6", "6", "c2"]
    assert {r["customer_id"] for r in clean} == {"5", "13085"}
    rejects = dict((r["reason"], r["lines"]) for r in cleaning.cleaning_rejects(raw).collect())
    assert rejects == {
        "cancelled": 1, "no_customer": 1, "quantity_not_positive": 1,
        "price_not_positive": 1, "kept": 4,
    }
    weekend = cleaning.weekend_flag(raw).where(F.col("invoice") == "6").first()["is_weekend"]
    assert weekend is False


def test_elapsed_days_ignore_session_time_zone(spark):
    from rfmstore.functions import elapsed_days

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = [
            ("2023-03-26 00:30:00", "2023-03-27 00:15:00", 0),  # across the spring clock change
            ("2023-10-28 23:00:00", "2023-10-29 23:00:00", 1),  # across the autumn clock change
            ("2021-01-02 23:00:00", "2021-01-03 01:00:00", 0),
            ("2021-01-02 23:00:00", "2021-01-02 22:00:00", -1),
        ]
        df = spark.createDataFrame(rows, "a string, b string, want int").select(
            F.col("a").cast("timestamp_ntz").alias("a"),
            F.col("b").cast("timestamp_ntz").alias("b"),
            "want",
        )
        got = df.select(elapsed_days("a", "b").alias("got"), "want").collect()
        assert all(r["got"] == r["want"] for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_history_reads_missing_columns_of_older_snapshots_as_null(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    full = as_feature_view(
        scoring.rfm_segments(spark.createDataFrame(SCORING_INPUT, SCORE_SCHEMA))
    )
    store.write("customer_features", full, dt.date(2021, 2, 1))
    # An older snapshot saved before the basket statistics existed.
    older = full.select("customer_id", "frequency", "monetary", "segment").limit(3)
    older.write.parquet(f"{store.path('customer_features')}/snapshot_date=2020-01-01")
    history = store.history()
    assert history.count() == 10
    old_rows = history.where(F.col("snapshot_date") == F.lit(dt.date(2020, 1, 1))).collect()
    assert len(old_rows) == 3
    assert all(r["total_items"] is None and r["rfm_score"] is None for r in old_rows)
    assert store.latest().count() == 7
