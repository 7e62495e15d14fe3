"""Runnable jobs over a table folder.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder (``<tables_dir>/<table>.parquet``) and returns a DataFrame.
Jobs that write (snapshot stores, streaming sinks) do so under a fresh folder in
the session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rfmstore.operators import (
    aggregates, baskets, cleaning, cohorts, drift, features, outcomes, reports, repurchase, retrieval, returns, scoring,
    training,
)
from rfmstore.operators.ranking import ordinal_rank
from rfmstore.plans import backfill, build
from rfmstore.schemas import CLEAN_LINE_COLUMNS, FEATURE_SCHEMA
from rfmstore.session import scratch_path
from rfmstore.sources import csv_exports, store
from rfmstore.sources.tables import read_table
from rfmstore.sources.text_lines import read_numbered_lines
from rfmstore.streaming import export_stream, invoice_streams

log = logging.getLogger(__name__)

# Snapshot used by the "features at a given time" jobs when none is passed.
DEFAULT_AS_OF = "2024-06-30 00:00:00"

# Time from which purchases are predicted when none is passed.
DEFAULT_SCORED_AT = "2024-09-01 00:00:00"


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(invoice_lines(spark, tables_dir))


# --- cleaning ---------------------------------------------------------------------


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sale lines, one per surviving raw line; logs the line profile when run."""
    return cleaning.clean_transactions(invoice_lines(spark, tables_dir), log_profile=True)


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines and revenue per first failed cleaning rule."""
    return cleaning.cleaning_rejects(invoice_lines(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines plus their parsed zone-less invoice time."""
    return cleaning.parse_timestamp(invoice_lines(spark, tables_dir))


def drop_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without cancellations."""
    return cleaning.drop_cancelled(invoice_lines(spark, tables_dir))


def drop_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that carry a customer number."""
    return cleaning.drop_anonymous(invoice_lines(spark, tables_dir))


def normalize_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the customer number turned into the text key."""
    return cleaning.normalize_customer_id(invoice_lines(spark, tables_dir))


def positive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with positive quantity and price."""
    return cleaning.positive_lines(invoice_lines(spark, tables_dir))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines plus quantity x price."""
    return cleaning.line_revenue(invoice_lines(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines plus year, month and day of their invoice time."""
    return cleaning.calendar_parts(invoice_lines(spark, tables_dir))


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines plus a Saturday/Sunday flag."""
    return cleaning.weekend_flag(invoice_lines(spark, tables_dir))


# --- profiles and reports ---------------------------------------------------------


def transaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of raw and clean lines."""
    return reports.transaction_profile(invoice_lines(spark, tables_dir))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-line sales per calendar month."""
    return reports.revenue_by_month(clean_lines(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-line sales per country."""
    return reports.revenue_by_country(clean_lines(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per country (HyperLogLog++)."""
    return reports.approx_distinct_customers(clean_lines(spark, tables_dir))


# --- customer views ---------------------------------------------------------------


def default_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest clean purchase time and its date."""
    return aggregates.default_snapshot(clean_lines(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM view at the default snapshot."""
    return aggregates.customer_rfm(clean_lines(spark, tables_dir))


def customer_rfm_at(spark: SparkSession, tables_dir: str, snapshot=DEFAULT_AS_OF) -> DataFrame:
    """RFM view at a given snapshot; later purchases still count."""
    return aggregates.customer_rfm(clean_lines(spark, tables_dir), snapshot)


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket statistics per customer."""
    return aggregates.customer_stats(clean_lines(spark, tables_dir))


def customer_product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue, invoices and last purchase per customer and product."""
    return aggregates.customer_product_features(clean_lines(spark, tables_dir))


def customer_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each customer's most-bought products by units."""
    return aggregates.customer_top_products(clean_lines(spark, tables_dir), k)


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each product, the products most often bought on the same invoice."""
    return baskets.products_bought_together(clean_lines(spark, tables_dir), k)


def product_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each customer, products not bought yet that sell with those bought."""
    return baskets.product_recommendations(clean_lines(spark, tables_dir), n)


def net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale less the goods returned from it."""
    return returns.net_sales(invoice_lines(spark, tables_dir), clean_lines(spark, tables_dir))


def customer_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled invoices per customer, from raw lines."""
    return aggregates.customer_return_rate(invoice_lines(spark, tables_dir))


def ordinal_rank_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ascending rank of customers by frequency, ties by text key."""
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    ranked = ordinal_rank(
        rfm.select("customer_id", "frequency"), scoring.frequency_order(), "frequency_rank"
    )
    return ranked.select("customer_id", "frequency", "frequency_rank")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    return scoring.rfm_segments(rfm)


def recency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency quintile score per customer (5 = most recent)."""
    return scoring.recency_score(aggregates.customer_rfm(clean_lines(spark, tables_dir)))


def frequency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency quintile score per customer, by ordinal rank."""
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    return scoring.ordinal_score(rfm, "frequency", "f_score")


def monetary_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monetary quintile score per customer, by ordinal rank."""
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    return scoring.ordinal_score(rfm, "monetary", "m_score")


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored RFM view with total score and segment."""
    return scoring.scored_view(_scored(spark, tables_dir))


def approx_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored RFM view from approximate rank boundaries."""
    # customer_rfm saves its aggregate once, so the sampling passes reread it cheaply.
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    return scoring.scored_view(scoring.approx_rfm_segments(rfm))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined twenty-column feature view at the default snapshot."""
    return features.customer_features(clean_lines(spark, tables_dir))


def features_point_in_time(spark: SparkSession, tables_dir: str, snapshot=DEFAULT_AS_OF) -> DataFrame:
    """Leak-free feature view: only purchases at or before the snapshot count."""
    return features.customer_features(clean_lines(spark, tables_dir), snapshot, point_in_time=True)


def recency_quintile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six interpolated quantile edges of customer recency."""
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    return reports.quantile_edges(rfm, "recency_days")


def rfm_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and share per total RFM score."""
    return reports.score_distribution(_scored(spark, tables_dir))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean spend, frequency, recency and units per segment."""
    return reports.segment_profile(features.customer_features(clean_lines(spark, tables_dir)))


def approx_monetary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of customer spend."""
    rfm = aggregates.customer_rfm(clean_lines(spark, tables_dir))
    return reports.approx_quantiles(rfm, "monetary")



# --- serving over stored snapshots ------------------------------------------------------


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The declared schema: columns that some stored files lack read as null.
    return read_table(spark, tables_dir, "feature_snapshots", FEATURE_SCHEMA)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.latest_rows(_history(spark, tables_dir))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored snapshot row, dated and undated; an empty store is an error."""
    history = _history(spark, tables_dir)
    if history.isEmpty():
        raise store.EmptyStoreError("the feature store holds no snapshot")
    return history


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored snapshot, the table every serving job reads."""
    return _latest(spark, tables_dir)


def feature_lookup(spark: SparkSession, tables_dir: str, key: str = "4711") -> DataFrame:
    """Stored features of one customer key from the latest snapshot."""
    return retrieval.feature_lookup(_latest(spark, tables_dir), key)


def feature_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch lookup request answered with features or a miss."""
    requests = read_table(spark, tables_dir, "lookup_requests")
    return retrieval.feature_lookup_batch(requests, _latest(spark, tables_dir))


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys asked, found and not found per batch lookup request."""
    requests = read_table(spark, tables_dir, "lookup_requests")
    return retrieval.lookup_coverage(requests, _latest(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and share per segment in the latest snapshot."""
    return retrieval.segment_distribution(_latest(spark, tables_dir))


def top_by_monetary(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top-N customers by total spend."""
    return retrieval.top_customers(_latest(spark, tables_dir), "monetary", n)


def top_by_frequency(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top-N customers by number of invoices."""
    return retrieval.top_customers(_latest(spark, tables_dir), "frequency", n)


def top_by_recency(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top-N most recently active customers."""
    return retrieval.top_customers(_latest(spark, tables_dir), "recency_days", n)


def top_by_rfm_score(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top-N customers by total RFM score."""
    return retrieval.top_customers(_latest(spark, tables_dir), "rfm_score", n)


def top_customers_by_request(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Every top-N request of the request table, answered from a store or the snapshot table.

    Requests that are not allowed are stored as a table, whose path is logged.
    """
    requests = read_table(spark, tables_dir, "top_requests")
    store_rejected_requests(requests)
    if store_path is None:
        return retrieval.top_customers_by_request(requests, _latest(spark, tables_dir))
    return retrieval.top_customers_by_request(requests, store.FeatureStore(spark, store_path).latest())


def store_rejected_requests(requests: DataFrame) -> str | None:
    """Store all top-N requests that are not allowed, with the reason; returns the table's path, if any."""
    rejected = retrieval.rejected_top_requests(requests)
    if rejected.isEmpty():
        return None
    path = scratch_path(requests.sparkSession, "rejected-top-requests")
    rejected.write.parquet(path)
    log.warning("some top-N requests were rejected; they are listed in %s", path)
    return path


def store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, feature count and date of the latest snapshot."""
    return retrieval.store_summary(_latest(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment moves between the two newest dated snapshots."""
    return retrieval.segment_migration(_history(spark, tables_dir))


def segment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sizes and shares in every dated snapshot."""
    return retrieval.segment_trend(_history(spark, tables_dir))


def latest_features_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current features per customer, upserted from the snapshot history."""
    current = store.CurrentTable(spark, scratch_path(spark, "current-features"))
    return current.upsert(_history(spark, tables_dir))


# --- building and storing snapshots --------------------------------------------------


def seeded_store(spark: SparkSession, tables_dir: str, name: str) -> store.FeatureStore:
    """A fresh store whose customer_features view starts as the stored snapshot table."""
    feature_store = store.FeatureStore(spark, scratch_path(spark, name))
    feature_store.write_history("customer_features", _history(spark, tables_dir))
    return feature_store


def snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store today's feature view under its date; return the whole store afterwards."""
    feature_store = seeded_store(spark, tables_dir, "snapshot-write")
    views = features.compute_feature_views(clean_lines(spark, tables_dir))
    date = views.snapshot_ts.date() if views.snapshot_ts is not None else None
    feature_store.write("customer_features", views.features, date)
    return feature_store.history("customer_features")


def snapshot_write_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store today's feature view as the undated copy; return the whole store afterwards."""
    feature_store = seeded_store(spark, tables_dir, "snapshot-write-undated")
    views = features.compute_feature_views(clean_lines(spark, tables_dir))
    feature_store.write("customer_features", views.features, None)
    return feature_store.history("customer_features")


def build_feature_snapshot(
    spark: SparkSession, tables_dir: str, snapshot=None, store_path: str | None = None
) -> DataFrame:
    """Full build into the named store, or a fresh one; returns the joined feature view."""
    feature_store = store.FeatureStore(spark, store_path or scratch_path(spark, "feature-store"))
    return build.build_feature_snapshot(invoice_lines(spark, tables_dir), feature_store, snapshot)


def _build_from_lines(spark: SparkSession, lines: DataFrame, store_path: str | None) -> tuple[DataFrame, DataFrame]:
    """Build from export lines of any column order; returns the feature view and the lines set aside."""
    typed, quarantine = csv_exports.ingest_exports(lines, scratch_path(spark, "export-ingest"), more_columns=True)
    feature_store = store.FeatureStore(spark, store_path or scratch_path(spark, "feature-store"))
    return build.build_feature_snapshot(csv_exports.as_invoice_lines(typed), feature_store), quarantine


def build_from_exports(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Full build from the raw CSV exports of all shops, whatever order their columns have.

    Unusable lines go to a quarantine table beside the typed lines.
    """
    lines = read_table(spark, tables_dir, "export_files").unionByName(
        read_table(spark, tables_dir, "shop_exports"))
    return _build_from_lines(spark, lines, store_path)[0]


def build_from_csv_files(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Full build from all CSV files under a folder; returns the lines that had to be set aside.

    The files are in ISO-8859-1 and start with a header line; see ``build_from_exports``.
    """
    _, quarantine = _build_from_lines(spark, read_numbered_lines(spark, folder), store_path)
    return quarantine.select("file_name", "line_no", "line")


def backfill_older_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adopt snapshots stored without basket statistics and compute these as of their dates."""
    feature_store = seeded_store(spark, tables_dir, "backfilled-store")
    backfill.adopt_snapshots(feature_store, read_table(spark, tables_dir, "older_snapshots", FEATURE_SCHEMA))
    return backfill.backfill_statistics(feature_store, clean_lines(spark, tables_dir))


def build_and_serve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build into a store of its own, then answer the top-N requests from that store."""
    store_path = scratch_path(spark, "served-store")
    build_feature_snapshot(spark, tables_dir, store_path=store_path)
    return top_customers_by_request(spark, tables_dir, store_path)


def build_snapshot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One build per row of the build request table, stored under each date."""
    root = scratch_path(spark, "snapshot-series")
    runner = build.SeriesRunner(spark, store.FeatureStore(spark, f"{root}/store"), f"{root}/work")
    requests = read_table(spark, tables_dir, "build_requests")
    return runner.run(clean_lines(spark, tables_dir), requests)


# --- streaming ------------------------------------------------------------------------


def _invoice_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_streams.invoice_line_stream(spark, tables_dir, "invoice_lines.parque[t]")


def streaming_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream invoice lines into an appended clean-line table; return the table."""
    root = scratch_path(spark, "stream-clean-lines")
    query = invoice_streams.start_clean_lines(
        _invoice_stream(spark, tables_dir), f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table").select(*CLEAN_LINE_COLUMNS)


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream invoice lines into daily sales totals; return the totals table."""
    root = scratch_path(spark, "stream-daily-revenue")
    sink = invoice_streams.DailyRevenueSink(spark, f"{root}/tables")
    query = invoice_streams.start_daily_revenue(
        _invoice_stream(spark, tables_dir), sink, f"{root}/checkpoint"
    )
    query.awaitTermination()
    return sink.result()


def streaming_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream invoice lines into per-customer state; return the RFM view of it."""
    root = scratch_path(spark, "stream-customer-rfm")
    sink = invoice_streams.CustomerStateSink(spark, f"{root}/tables", rescore=False)
    query = invoice_streams.start_customer_state(
        _invoice_stream(spark, tables_dir), sink, f"{root}/checkpoint"
    )
    query.awaitTermination()
    return sink.rfm()


def streaming_segment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream invoice lines, rescoring every customer after each batch; return the features."""
    root = scratch_path(spark, "stream-segments")
    sink = invoice_streams.CustomerStateSink(spark, f"{root}/tables", rescore=True)
    query = invoice_streams.start_customer_state(
        _invoice_stream(spark, tables_dir), sink, f"{root}/checkpoint"
    )
    query.awaitTermination()
    return sink.features()


# --- CSV exports --------------------------------------------------------------------


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines parsed from the CSV export lines, stored as a table."""
    lines = read_table(spark, tables_dir, "export_files")
    typed, _ = csv_exports.ingest_exports(lines, scratch_path(spark, "export-ingest"))
    return typed


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines set aside as malformed, with the failed check (the quarantine table)."""
    lines = read_table(spark, tables_dir, "export_files")
    _, quarantine = csv_exports.ingest_exports(lines, scratch_path(spark, "export-ingest"))
    return quarantine


def streaming_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream CSV export lines into typed lines (and a quarantine); return the typed table."""
    root = scratch_path(spark, "stream-export-ingest")
    sink = export_stream.ExportIngestSink(spark, f"{root}/tables")
    stream = export_stream.export_line_stream(spark, tables_dir, "export_files.parque[t]")
    export_stream.start_export_ingest(stream, sink, f"{root}/checkpoint").awaitTermination()
    return sink.typed()


# --- history and cohort reports ----------------------------------------------------


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment moves between every pair of consecutive dated snapshots."""
    return retrieval.segment_transitions(_history(spark, tables_dir))


def customer_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase month and active months per customer."""
    return aggregates.customer_lifecycle(clean_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue of each first-purchase month in every later month."""
    return cohorts.cohort_retention(clean_lines(spark, tables_dir))


def training_examples(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Each customer's purchase days with the features stored before and whether another purchase followed."""
    return training.training_examples(_history(spark, tables_dir), clean_lines(spark, tables_dir), days)


def segment_outcomes(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """What the customers of each stored segment bought after the snapshot."""
    return outcomes.segment_outcomes(_history(spark, tables_dir), clean_lines(spark, tables_dir), days)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored feature's distribution moved from snapshot to snapshot."""
    return drift.feature_drift(_history(spark, tables_dir))


def repurchase_scores(spark: SparkSession, tables_dir: str, at=DEFAULT_SCORED_AT) -> DataFrame:
    """The chance that each customer buys again within 90 days."""
    return repurchase.repurchase_scores(clean_lines(spark, tables_dir), at)
