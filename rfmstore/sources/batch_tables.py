"""Tables written once per batch, so replaying a batch after a failure is idempotent.

* Batch-partitioned tables: each batch writes its rows into its own
  ``batch_id=N`` partition with dynamic overwrite; replaying batch N replaces
  exactly what the first attempt wrote.
* Versioned tables: each batch writes a complete new ``version=N`` of a small
  state table, computed from the newest version below N; a replay recomputes
  the same version from the same predecessor.  A version counts once its number
  stands in the table ``<path>-complete``, which is written last, so a version
  that a crash left half written is never read.
* Merged tables (``read_merged``): batch partitions that are summed up in a version
  now and then, so each batch writes only its own rows and reads stay short.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch_partition(
    df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()
) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None
) -> DataFrame:
    """All batch partitions written so far (up to ``upto``), or an empty frame."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    if upto is not None:
        df = df.where(F.col("batch_id") <= F.lit(upto))
    return df


def versions(spark: SparkSession, path: str) -> list[int]:
    try:
        listing = spark.read.schema("version long").parquet(f"{path}-complete")
    except AnalysisException:
        return []
    return sorted(r[0] for r in listing.select("version").distinct().collect())


def read_version(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame | None:
    """The newest version (below ``before`` when given), or None when there is none."""
    candidates = [v for v in versions(spark, path) if before is None or v < before]
    if not candidates:
        return None
    return spark.read.schema(schema).parquet(f"{path}/version={candidates[-1]}")


def read_merged(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """A batch table as its newest merge (below ``before``) and the batches after that.

    Merges are versions of ``<path>-merged``, each holding all batches up to its
    number; ``before`` itself is the last batch read.
    """
    names = schema.fieldNames()
    batches = read_batches(spark, path, schema, upto=before)
    done = [v for v in versions(spark, f"{path}-merged") if before is None or v < before]
    if not done:
        return batches.select(*names)
    merged = spark.read.schema(schema).parquet(f"{path}-merged/version={done[-1]}")
    return merged.unionByName(batches.where(F.col("batch_id") > F.lit(done[-1])).select(*names))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    done = df.sparkSession.range(1).select(F.lit(version).cast("long").alias("version"))
    done.write.mode("append").parquet(f"{path}-complete")
