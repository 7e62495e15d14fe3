"""Streaming jobs over arriving invoice lines.

All of them read raw lines with Structured Streaming, clean them with the same
``clean_transactions`` as the batch jobs, and keep their progress in a
checkpoint location, so a stopped job restarts where it left off:

* ``start_clean_lines``: appends clean lines to a Parquet table through the
  file sink, which commits each micro-batch exactly once.
* ``start_daily_revenue``: per micro-batch, appends per (day, invoice) partial
  totals and writes a new version of the daily totals with the days the batch
  touched recounted.  Late lines simply update their own day; nothing is
  dropped for lateness, so no watermark bounds the state: it lives in tables,
  not in executor memory.
* ``start_customer_state``: per micro-batch, adds the lines to the
  per-customer state (``CustomerState``) and, when asked, rescores every
  customer and writes a new version of the feature table.

Every ``foreachBatch`` writer keys its output by the batch id, so a batch
replayed after a failure overwrites exactly what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rfmstore.functions import exact_money, money_to_double, round_half_even
from rfmstore.operators.cleaning import clean_transactions
from rfmstore.plans.incremental import CustomerState
from rfmstore.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, RAW_LINE_SCHEMA
from rfmstore.sources.batch_tables import (
    read_batches,
    read_version,
    write_batch_partition,
    write_version,
)


def invoice_line_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw invoice lines arriving as Parquet files, or folders of them, in ``folder``.

    ``pattern`` is a glob: ``lines.parque[t]`` reads one table, be it a file or a folder.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- clean lines --------------------------------------------------------------------


def start_clean_lines(
    raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        clean_transactions(raw_stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


# --- daily revenue ------------------------------------------------------------------

DAY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("money", T.DecimalType(38, 0)),
        T.StructField("sale_month", T.StringType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


class DailyRevenueSink:
    """Per-batch writer of (day, invoice) partials and of the daily totals they change.

    Partials are appended per batch and partitioned by month, so recounting the
    days a batch touched reads only those months.  The daily totals table has
    one row per calendar day; each batch writes a new version of it with the
    touched days replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials = f"{root.rstrip('/')}/partials"
        self.daily = f"{root.rstrip('/')}/daily"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("invoice_ts").isNotNull())
        partial = timed.groupBy(F.to_date("invoice_ts").alias("sale_date"), "invoice").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(exact_money("revenue")).alias("money")
        )
        partial = partial.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
        write_batch_partition(partial, self.partials, batch_id, ("sale_month",))
        # The days one batch touches are bounded by the calendar; listing them
        # lets the recount read only the months they fall in.
        written = read_batches(self.spark, self.partials, DAY_PARTIAL_SCHEMA)
        mine = written.where(F.col("batch_id") == F.lit(batch_id))
        days = [r[0] for r in mine.select("sale_date").distinct().collect()]
        previous = read_version(self.spark, self.daily, DAILY_SCHEMA, before=batch_id)
        if not days:
            if previous is not None:
                write_version(previous, self.daily, batch_id)
            return
        months = sorted({d.strftime("%Y-%m") for d in days})
        history = written.where(
            (F.col("batch_id") <= F.lit(batch_id))
            & F.col("sale_month").isin(months)
            & F.col("sale_date").isin(days)
        )
        totals = history.groupBy("sale_date").agg(
            F.sum("lines").alias("lines"),
            F.countDistinct("invoice").alias("invoices"),
            round_half_even(money_to_double(F.sum("money")), 2).alias("revenue"),
        )
        if previous is not None:
            kept = previous.where(~F.col("sale_date").isin(days))
            totals = kept.select(*DAILY_SCHEMA.fieldNames()).unionByName(totals)
        write_version(totals.select(*DAILY_SCHEMA.fieldNames()), self.daily, batch_id)

    def result(self) -> DataFrame:
        df = read_version(self.spark, self.daily, DAILY_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return df.select("sale_date", "lines", "invoices", "revenue")


def start_daily_revenue(
    raw_stream: DataFrame, sink: DailyRevenueSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        clean_transactions(raw_stream)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# --- per-customer state -----------------------------------------------------------


class CustomerStateSink:
    """Per-batch merge into the customer state, optionally rescoring everyone."""

    def __init__(self, spark: SparkSession, root: str, rescore: bool):
        self.spark = spark
        self.state = CustomerState(spark, f"{root.rstrip('/')}/state")
        self.features_path = f"{root.rstrip('/')}/features"
        self.rescore = rescore

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.state.apply(batch, batch_id)
        if self.rescore:
            write_version(self.state.features().features, self.features_path, batch_id)

    def rfm(self) -> DataFrame:
        return self.state.rfm()

    def features(self) -> DataFrame:
        df = read_version(self.spark, self.features_path, FEATURE_SCHEMA)
        if df is None:
            raise FileNotFoundError("no feature version written yet")
        return df.select(*FEATURE_COLUMNS)


def start_customer_state(
    raw_stream: DataFrame, sink: CustomerStateSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        clean_transactions(raw_stream)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)
