"""The offline feature store: one Parquet table per view, partitioned by snapshot date.

Layout under the store root::

    <root>/<view>/snapshot_date=2024-12-09/part-*.parquet
    <root>/<view>/snapshot_date=__HIVE_DEFAULT_PARTITION__/...   (the undated copy)
    <root>/_build_log/snapshot_date=.../                          (build progress)

Writing a date uses dynamic partition overwrite: only that date's partition is
replaced, atomically per job (a failed write leaves the previous files of the
date in place).  The undated copy is the partition of a null date, so it is
replaced the same way.  "Latest" is the greatest date; the undated copy is read
only when the store holds no dated snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmstore.operators.features import CUSTOMER_FEATURES_SQL
from rfmstore.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, view_schema
from rfmstore.sources.batch_tables import read_version, versions, write_version

VIEW_COLUMNS = {
    "customer_rfm": FEATURE_COLUMNS[:14],
    "customer_stats": ["customer_id"] + FEATURE_COLUMNS[14:] + ["snapshot_date"],
    "customer_features": FEATURE_COLUMNS,
}

BUILD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("views_written", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


class EmptyStoreError(FileNotFoundError):
    """Raised when a store (or one of its views) holds no snapshot at all."""


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def latest_rows(history: DataFrame) -> DataFrame:
    """Rows of the greatest non-null snapshot date; the undated rows if no row has a date.

    The date is fetched first (one scalar) and then used as a literal filter,
    which prunes the partitions of a partitioned store and the row groups of a
    flat table.  An empty history is an error.
    """
    latest = history.agg(F.max("snapshot_date")).first()[0]
    if latest is None:
        undated = history.where(F.col("snapshot_date").isNull())
        if undated.isEmpty():
            raise EmptyStoreError("the feature store holds no snapshot")
        return undated
    return history.where(F.col("snapshot_date") == F.lit(latest))


class FeatureStore:
    """Dated snapshots of the customer views under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, view: str) -> str:
        return f"{self.root}/{view}"

    # -- writing -----------------------------------------------------------------

    def write(
        self, view: str, df: DataFrame, snapshot_date: dt.date | None, checked: bool = False
    ) -> str:
        """Save ``df`` as the view's snapshot for ``snapshot_date`` (None: the undated copy).

        Only that date's earlier rows are replaced.  An empty frame is refused,
        because an empty dynamic overwrite would silently keep the old rows;
        ``checked`` skips that test when the caller has already made it.
        """
        if snapshot_date is not None and not isinstance(snapshot_date, dt.date):
            raise TypeError("snapshot_date must be a date or None")
        if isinstance(snapshot_date, dt.datetime):
            snapshot_date = snapshot_date.date()
        columns = [c for c in VIEW_COLUMNS.get(view, df.columns) if c != "snapshot_date"]
        out = df.select(*columns).withColumn(
            "snapshot_date", F.lit(snapshot_date).cast("date")
        )
        if not checked and out.isEmpty():
            raise ValueError(f"refusing to write an empty {view} snapshot")
        path = self.path(view)
        (
            # Files sorted by key keep tight per-row-group key ranges, so a
            # point lookup skips most row groups of a large snapshot.
            out.sortWithinPartitions("customer_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(path)
        )
        return path

    def write_history(self, view: str, history: DataFrame) -> None:
        """Load many snapshots at once (for example a copy of another store)."""
        columns = [c for c in VIEW_COLUMNS.get(view, history.columns) if c != "snapshot_date"]
        (
            history.select(*columns, "snapshot_date")
            .sortWithinPartitions("snapshot_date", "customer_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self.path(view))
        )

    # -- reading -----------------------------------------------------------------

    def history(self, view: str = "customer_features") -> DataFrame:
        """Every stored snapshot of a view, dated and undated; columns an older
        snapshot lacks read as null.  A view without any snapshot is an error."""
        columns = VIEW_COLUMNS.get(view, FEATURE_COLUMNS)
        try:
            df = (
                self.spark.read.schema(view_schema(columns))
                .option("basePath", self.path(view))
                .parquet(self.path(view))
            )
            if df.isEmpty():
                raise EmptyStoreError(f"no snapshot stored for {view} under {self.root}")
        except AnalysisException as err:
            if _is_missing_path(err):
                raise EmptyStoreError(f"no snapshot stored for {view} under {self.root}") from err
            raise
        return df.select(*columns)

    def latest(self, view: str = "customer_features") -> DataFrame:
        return latest_rows(self.history(view))

    # -- build progress ------------------------------------------------------------

    def _log_path(self) -> str:
        return f"{self.root}/_build_log"

    def mark_build(self, snapshot_date: dt.date, status: str, views: list[str]) -> None:
        row = [(status, list(views), dt.datetime.now().replace(microsecond=0), snapshot_date)]
        (
            self.spark.createDataFrame(row, BUILD_LOG_SCHEMA)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self._log_path())
        )

    def build_status(self, snapshot_date: dt.date) -> str | None:
        """``started``, ``complete`` or None when no build of that date was recorded."""
        try:
            log = self.spark.read.schema(BUILD_LOG_SCHEMA).parquet(self._log_path())
        except AnalysisException as err:
            if _is_missing_path(err):
                return None
            raise
        rows = log.where(F.col("snapshot_date") == F.lit(snapshot_date)).select("status").collect()
        return rows[0]["status"] if rows else None


class CurrentTable:
    """A table holding the newest row per customer, upserted in versions.

    Each upsert merges the current version with the incoming rows (newest
    snapshot date wins per customer) and writes the result as a new version, so
    a reader never sees a half-written table and a failed upsert leaves the
    previous version in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> DataFrame | None:
        newest = read_version(self.spark, self.root, FEATURE_SCHEMA)
        return None if newest is None else newest.select(*FEATURE_COLUMNS)

    def upsert(self, rows: DataFrame) -> DataFrame:
        from rfmstore.operators.retrieval import newest_per_customer

        existing = self.current()
        merged_input = rows.select(*FEATURE_COLUMNS)
        if existing is not None:
            merged_input = existing.unionByName(merged_input)
        merged = newest_per_customer(merged_input).select(*FEATURE_COLUMNS)
        write_version(merged, self.root, max(versions(self.spark, self.root), default=0) + 1)
        return self.current()


# --- expected-result SQL (DuckDB), over views named after the tables ----------------------

# The store after writing today's feature view under its date.
SNAPSHOT_WRITE_SQL = f"""
WITH written AS ({CUSTOMER_FEATURES_SQL})
SELECT * FROM feature_snapshots
WHERE snapshot_date IS NULL OR snapshot_date <> (SELECT max(snapshot_date) FROM written)
UNION ALL
SELECT * FROM written
"""

# The store after writing today's feature view as the undated copy.
SNAPSHOT_WRITE_UNDATED_SQL = f"""
WITH written AS ({CUSTOMER_FEATURES_SQL})
SELECT * FROM feature_snapshots WHERE snapshot_date IS NOT NULL
UNION ALL
SELECT * REPLACE (CAST(NULL AS DATE) AS snapshot_date) FROM written
"""
