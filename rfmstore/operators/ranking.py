"""Exact global ranks without funnelling a table through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a single
partition.  Here ranks are computed the way a distributed sort would:

* ``ordinal_rank`` range-partitions the rows by the full sort key (value, then
  the unique customer key, so heavily tied values still split across tasks),
  numbers rows inside each sorted partition, and adds the number of rows in all
  earlier partitions.  The per-partition counts form a table with one row per
  partition, a size fixed by the partition count, which is broadcast.
* ``tie_rank`` ("1 + number of smaller values", ties share a rank) works on the
  histogram of a value with a small domain, such as whole days of recency;
  adaptive execution measures the histogram after its aggregation and
  broadcasts it only when it is small, otherwise it joins by shuffle.

Range bounds are sampled, so the numbered rows are checkpointed once to the
shared checkpoint folder; the counting pass and the rank pass then read
identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.session import cut_lineage, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def ordinal_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str,
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Append a distinct 1-based rank following ``order`` (which must be a total order).

    ``total_col``, when given, receives the number of ranked rows.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("_row_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_offset") + F.col("_pos") + 1
    )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total"))
    return ranked.drop("_row_id", "_part", "_pos", "_offset", "_total")


def value_histogram(df: DataFrame, value_col: str) -> DataFrame:
    """Rows per non-null value with the rank of the first row holding it, and the total."""
    hist = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.count(F.lit(1)).alias("_count")
    )
    running = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        value_col,
        "_count",
        (F.sum("_count").over(running) - F.col("_count") + 1).alias("_first_rank"),
        F.sum("_count").over(Window.partitionBy()).alias("_total"),
    )


def tie_rank(df: DataFrame, value_col: str, rank_col: str, total_col: str) -> DataFrame:
    """Append rank = 1 + number of rows with a smaller value (ties share it) and the total.

    Null values get a null rank and are not counted in the total.  The
    histogram has one row per distinct value; adaptive execution measures it
    after its aggregation and broadcasts it when it is small (the usual case:
    whole days of recency), otherwise it falls back to a shuffle join.
    """
    hist = value_histogram(df, value_col).select(
        value_col, F.col("_first_rank").alias(rank_col), F.col("_total").alias(total_col)
    )
    columns = df.columns + [rank_col, total_col]
    return df.join(hist, value_col, "left").select(*columns)
