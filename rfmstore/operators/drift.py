"""How far the distribution of each stored feature moved between consecutive snapshots.

The distance of two distributions is the largest gap between their cumulative shares (the
Kolmogorov-Smirnov statistic), exact over all rows.  Cumulative shares need the values in order; to
avoid sorting a feature in one task, values are put into bins of about one percent's width.  Small
running sums over the bins give each bin its start, and the values are ordered within their bin only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmstore.functions import nan_to_null
from rfmstore.operators.outcomes import snapshot_dates
from rfmstore.schemas import FEATURE_COLUMNS
from rfmstore.session import cut_lineage

NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("customer_id", "snapshot_date", "segment")]

# Bins per unit of ln(1 + |x|).
BINS = 100

SCHEMA = (
    "snapshot_date date, feature string, previous_date date, missing double, previous_missing double, distance double"
)


def value_bin(value: Column) -> Column:
    """A bin that never decreases as the value grows."""
    return F.floor(F.signum(value) * F.least(F.log1p(F.abs(value)), F.lit(1000.0)) * BINS)


def value_counts(history: DataFrame) -> DataFrame:
    """Rows per snapshot date, feature and value; a missing value (null or NaN) is a null."""
    features = F.array(*[
        F.struct(F.lit(name).alias("feature"), nan_to_null(F.col(name).cast("double")).alias("value"))
        for name in NUMERIC_FEATURES])
    return history.select("snapshot_date", F.inline(features)).groupBy("snapshot_date", "feature", "value").agg(
        F.count(F.lit(1)).alias("rows"))


def largest_gaps(pairs: DataFrame) -> DataFrame:
    """Per snapshot date and feature: row counts of both dates and the largest gap of their shares.

    ``pairs`` has the rows of each value at the date (new) and at the one before (old).
    """
    keys = ["snapshot_date", "feature"]
    values = pairs.where(F.col("value").isNotNull()).withColumn("bin", value_bin(F.col("value")))
    bins = values.groupBy(*keys, "bin").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    earlier = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*keys)
    starts = bins.select(
        *keys, "bin",
        *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("new", "old")],
        *[F.sum(side).over(everything).alias(f"{side}_all") for side in ("new", "old")])
    running = Window.partitionBy(*keys, "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side: (F.col(f"{side}_before") + F.sum(side).over(running)) / F.col(f"{side}_all")
    gaps = values.join(starts, [*keys, "bin"]).where((F.col("new_all") > 0) & (F.col("old_all") > 0))
    return gaps.select(*keys, F.abs(share("new") - share("old")).alias("gap")).groupBy(*keys).agg(
        F.max("gap").alias("distance"))


def feature_drift(history: DataFrame) -> DataFrame:
    """Every dated snapshot but the first, compared with the one before it, feature by feature.

    ``missing`` and ``previous_missing`` are the shares of rows without a value; ``distance`` runs
    from 0 (alike) to 1 (apart) and is null if either date has no value at all.
    """
    dates = snapshot_dates(history)
    if len(dates) < 2:
        return history.sparkSession.createDataFrame([], SCHEMA)
    counts = value_counts(history.where(F.col("snapshot_date").isNotNull()))
    following = F.create_map(*[F.lit(date) for pair in zip(dates, dates[1:]) for date in pair])
    none = F.lit(0).cast("long")
    side = lambda date, new, old: F.struct(date.alias("snapshot_date"), new.alias("new"), old.alias("old"))
    sides = F.array(
        side(F.col("snapshot_date"), F.col("rows"), none),
        side(F.element_at(following, F.col("snapshot_date")), none, F.col("rows")))
    pairs = counts.select("feature", "value", F.inline(sides)).where(
        F.col("snapshot_date").isNotNull() & (F.col("snapshot_date") > F.lit(dates[0])))
    pairs = cut_lineage(pairs.groupBy("snapshot_date", "feature", "value").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")))
    missing = lambda side: F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)) / F.sum(side)
    shares = pairs.groupBy("snapshot_date", "feature").agg(
        missing("new").alias("missing"), missing("old").alias("previous_missing"))
    previous = F.create_map(*[F.lit(date) for pair in zip(dates[1:], dates) for date in pair])
    return shares.join(largest_gaps(pairs), ["snapshot_date", "feature"], "left").select(
        "snapshot_date", "feature", F.element_at(previous, F.col("snapshot_date")).alias("previous_date"),
        "missing", "previous_missing", "distance")


def _drift_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT snapshot_date, '{name}' AS feature, CAST({name} AS DOUBLE) AS x FROM feature_snapshots "
        "WHERE snapshot_date IS NOT NULL" for name in NUMERIC_FEATURES)
    return f"""
WITH v AS (SELECT snapshot_date, feature, CASE WHEN CAST(x AS VARCHAR) NOT IN ('nan', '-nan') THEN x END AS x FROM ({values})),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM v)),
n AS (SELECT snapshot_date, feature, count(*) AS all_rows, count(x) AS filled FROM v GROUP BY ALL),
c AS (
  SELECT d.snapshot_date, v.feature, v.x,
         count(*) FILTER (WHERE v.snapshot_date = d.snapshot_date) AS new,
         count(*) FILTER (WHERE v.snapshot_date = d.previous_date) AS old
  FROM d JOIN v ON v.snapshot_date IN (d.snapshot_date, d.previous_date)
  WHERE d.previous_date IS NOT NULL AND v.x IS NOT NULL GROUP BY ALL),
s AS (SELECT snapshot_date, feature, sum(new) OVER w AS new, sum(old) OVER w AS old FROM c
      WINDOW w AS (PARTITION BY snapshot_date, feature ORDER BY x))
SELECT d.snapshot_date, n.feature, d.previous_date, 1 - n.filled / n.all_rows AS missing,
       1 - p.filled / p.all_rows AS previous_missing,
       (SELECT max(abs(s.new / n.filled - s.old / p.filled)) FROM s
        WHERE s.snapshot_date = d.snapshot_date AND s.feature = n.feature AND n.filled > 0 AND p.filled > 0) AS distance
FROM d JOIN n ON n.snapshot_date = d.snapshot_date JOIN n p ON p.snapshot_date = d.previous_date AND p.feature = n.feature
"""


# Expected-result SQL (DuckDB), over a view named feature_snapshots.
FEATURE_DRIFT_SQL = _drift_sql()
