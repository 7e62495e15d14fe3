"""Reading the Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """One table of ``tables_dir``, stored as ``<name>.parquet``.

    Only the columns and rows a plan uses are read: Catalyst pushes projections
    and filters into the Parquet scan.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
