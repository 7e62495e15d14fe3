"""Streaming ingest of CSV export lines into typed invoice lines and a quarantine.

Lines may arrive in any order, a file's data lines possibly before its header.
Each micro-batch:

1. stores the header lines it carries (one partition per batch);
2. takes its data lines plus the lines still waiting from earlier batches;
3. parses those whose file header is known, appending well-formed lines to the
   typed table and malformed ones to the quarantine (one partition per batch);
4. writes the rest as the new version of the waiting table.

Everything a batch writes is keyed by its batch id, so a replay after a
failure replaces its own output and the final tables never hold a line twice.
Waiting lines live in a table, never in executor memory, so a file whose
header is late cannot exhaust a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rfmstore.sources.batch_tables import (
    read_batches,
    read_version,
    write_batch_partition,
    write_version,
)
from rfmstore.sources.csv_exports import (
    REJECT_COLUMNS,
    REJECT_SCHEMA,
    SCAN_COLUMNS,
    SCAN_SCHEMA,
    header_positions,
    is_blank,
    parse_export_lines,
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LINE_COLUMNS = EXPORT_LINE_SCHEMA.fieldNames()


def export_line_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


class ExportIngestSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.headers_path = f"{root}/headers"
        self.waiting_path = f"{root}/waiting"
        self.typed_path = f"{root}/typed"
        self.quarantine_path = f"{root}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS)
        write_batch_partition(lines.where(F.col("line_no") == 1), self.headers_path, batch_id)
        known_headers = read_batches(
            self.spark, self.headers_path, EXPORT_LINE_SCHEMA, upto=batch_id
        ).select(*LINE_COLUMNS)
        headers = header_positions(known_headers).dropDuplicates(["file_name"])

        candidates = lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
        waiting = read_version(self.spark, self.waiting_path, EXPORT_LINE_SCHEMA, before=batch_id)
        if waiting is not None:
            candidates = candidates.unionByName(waiting.select(*LINE_COLUMNS))
        files = headers.select("file_name")
        ready = candidates.join(files, "file_name", "left_semi")
        still_waiting = candidates.join(files, "file_name", "left_anti")

        parsed = parse_export_lines(ready, headers)
        write_batch_partition(
            parsed.where(F.col("reason").isNull()).select(*SCAN_COLUMNS), self.typed_path, batch_id
        )
        write_batch_partition(
            parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
            self.quarantine_path,
            batch_id,
        )
        write_version(still_waiting, self.waiting_path, batch_id)

    def typed(self) -> DataFrame:
        return read_batches(self.spark, self.typed_path, SCAN_SCHEMA).select(*SCAN_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine_path, REJECT_SCHEMA).select(*REJECT_COLUMNS)


def start_export_ingest(
    line_stream: DataFrame, sink: ExportIngestSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = line_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
