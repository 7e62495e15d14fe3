"""Read queries over stored snapshots: lookups, top-N, distributions and history.

Lookups compare keys exactly (no trimming, case folding or number parsing).
Batch lookups first reduce the latest snapshot to the requested customers, in place,
and then join only these with the requests.  The requests for a key that holds more
than a partition's share of them are dealt to all partitions, each with a copy of that
customer's features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmstore.functions import round_half_even
from rfmstore.operators.ranking import ordinal_rank
from rfmstore.schemas import FEATURE_COLUMNS, TOP_METRICS
from rfmstore.session import shuffle_partitions

# A top-N merges up to n rows of every partition in one task.  Beyond this many in
# all, the whole table is ranked in a distributed way; both give the same rows.
SELECTION_ROWS = 1_000_000

# Ranked rows meet top-N requests by blocks of so many ranks.
RANKS_PER_BLOCK = 100

# Requested keys of up to so many bytes are sent to all executors.
BROADCAST_KEY_BYTES = 64 << 20

DEFAULT_TOP_N = 10
DEFAULT_TOP_METRIC = "monetary"


def unique_customers(snapshot: DataFrame) -> DataFrame:
    """One row per customer key; rows repeating a key within a snapshot are copies."""
    return snapshot.dropDuplicates(["customer_id"])


def feature_lookup(latest: DataFrame, key: str) -> DataFrame:
    """All stored features of one customer, or no row for an unknown key."""
    return unique_customers(latest.where(F.col("customer_id") == F.lit(key)))


def requested_customers(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """The snapshot's rows of requested customers.

    The keys go to where the snapshot lies, if their measured size allows it; otherwise the whole
    snapshot is returned and meets the requests in a shuffled join.  The empty key matches nobody.
    """
    keys = requests.select("customer_id").where(F.col("customer_id") != F.lit("")).distinct()
    size = keys.agg(F.sum(F.octet_length("customer_id") + 16)).first()[0] or 0
    if size > BROADCAST_KEY_BYTES:
        return latest.where(F.col("customer_id") != F.lit(""))
    return latest.join(F.broadcast(keys), "customer_id", "left_semi")


def join_hot_keys(requests: DataFrame, hits: DataFrame, spread_by: list[str]) -> DataFrame:
    """Left join on customer_id that deals the requests for a hot key to all partitions.

    A key is hot if it holds more than one partition's share of all requests, so
    there are fewer hot keys than partitions and their list is broadcast.
    """
    parts = shuffle_partitions(requests.sparkSession)
    share = max(1.0, requests.count() / parts)
    hot = F.broadcast(
        requests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_asked"))
        .where(F.col("_asked") > share).select("customer_id", F.lit(parts).alias("_copies"))
    )
    dealt = F.when(F.col("_copies").isNotNull(), F.pmod(F.xxhash64(*spread_by), F.lit(parts))).otherwise(0)
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_copies", F.lit(1)).cast("long") - 1))
    left = requests.join(hot, "customer_id", "left").withColumn("_copy", dealt.cast("long")).drop("_copies")
    right = hits.join(hot, "customer_id", "left").select(*hits.columns, copies.alias("_copy"))
    return left.join(right, ["customer_id", "_copy"], "left").drop("_copy")


def feature_lookup_batch(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Each request row, in request and position order, with ``found`` and the
    customer's features or nulls."""
    hits = unique_customers(requested_customers(requests, latest)).withColumn("_hit", F.lit(True))
    feature_cols = [c for c in FEATURE_COLUMNS if c != "customer_id"]
    joined = join_hot_keys(requests, hits, ["request_id", "position"])
    return joined.select(
        "request_id",
        "position",
        "customer_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        *feature_cols,
    ).orderBy("request_id", "position")


def lookup_coverage(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Per request: keys asked (repeats count), found and not found."""
    keys = requested_customers(requests, latest.select("customer_id")).distinct().withColumn("_hit", F.lit(True))
    asked = requests.groupBy("request_id", "customer_id").agg(F.count(F.lit(1)).alias("_times"))
    joined = join_hot_keys(asked, keys, ["request_id"])
    hit = F.col("_hit").isNotNull()
    return joined.groupBy("request_id").agg(
        F.sum("_times").alias("total"),
        F.sum(F.when(hit, F.col("_times")).otherwise(0)).alias("found"),
        F.sum(F.when(hit, 0).otherwise(F.col("_times"))).alias("not_found"),
    )


def segment_distribution(latest: DataFrame) -> DataFrame:
    """Customers and share per non-null segment, with the snapshot's total on every row."""
    if "segment" not in latest.columns:
        raise ValueError("the stored snapshot has no segment column")
    counts = latest.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    # One row per segment value (four labels and null), so one tiny window partition.
    total = F.sum("customers").over(Window.partitionBy())
    with_total = counts.select("segment", "customers", total.alias("total_customers"))
    return with_total.where(F.col("segment").isNotNull()).select(
        "segment",
        "customers",
        round_half_even(F.lit(100.0) * F.col("customers") / F.col("total_customers"), 1).alias(
            "pct"
        ),
        "total_customers",
    )


# --- top-N ------------------------------------------------------------------------------


def metric_order(metric: str) -> list[Column]:
    """Ranking order of a metric: recency ascending, others descending; nulls last; key ties."""
    if metric not in TOP_METRICS:
        raise ValueError(f"metric must be one of {', '.join(TOP_METRICS)}, not {metric!r}")
    value = F.col(metric)
    first = value.asc_nulls_last() if metric == "recency_days" else value.desc_nulls_last()
    return [first, F.col("customer_id").asc()]


def top_n(df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their 1-based position.

    ``n`` None means 10; ``n <= 0`` gives no rows; ``n`` beyond the table gives all.
    Small ``n`` uses a bounded top-k selection; large ``n`` a distributed rank.
    """
    if n is None:
        n = DEFAULT_TOP_N
    if n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("long"))
    if n * shuffle_partitions(df.sparkSession) <= SELECTION_ROWS:
        top = df.orderBy(*order).limit(n)
        # At most n rows remain, so numbering them in one window partition is bounded.
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranked = ordinal_rank(df, order, rank_col)
    return ranked.where(F.col(rank_col) <= n)


def top_customers(latest: DataFrame, metric: str, n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Top-N customers by one allowed metric: rank, key, metric, segment and spend.

    A snapshot holds each customer once, so the selection runs where the rows lie.
    """
    ranked = top_n(latest, metric_order(metric), n)
    extra = [] if metric == "monetary" else ["monetary"]
    return ranked.select("rank", "customer_id", metric, "segment", *extra).orderBy("rank")


def normalized_top_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        F.coalesce(F.col("n"), F.lit(DEFAULT_TOP_N)).cast("long").alias("n"),
        F.coalesce(F.col("metric"), F.lit(DEFAULT_TOP_METRIC)).alias("metric"),
    )


def rejected_top_requests(requests: DataFrame) -> DataFrame:
    """Requests whose metric is not exactly one of the allowed names."""
    reqs = normalized_top_requests(requests)
    return reqs.where(~F.col("metric").isin(*TOP_METRICS)).withColumn(
        "reason", F.lit("metric not allowed")
    )


TOP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("segment", T.StringType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)


def top_customers_by_request(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Answer every top-N request; requests with a metric not allowed give no rows
    (see ``rejected_top_requests``).

    Each allowed metric is ranked once, up to the largest ``n`` asked for it,
    and each request meets the blocks of ranks that it reaches into.
    """
    spark = latest.sparkSession
    reqs = normalized_top_requests(requests)
    valid = reqs.where(F.col("metric").isin(*TOP_METRICS) & (F.col("n") > 0))
    widest = {r["metric"]: r["max_n"] for r in valid.groupBy("metric").agg(F.max("n").alias("max_n")).collect()}
    everyone = F.lit(latest.count())
    block = lambda rank: F.call_function("div", rank - 1, F.lit(RANKS_PER_BLOCK))
    parts = []
    for metric in TOP_METRICS:
        if metric not in widest:
            continue
        ranked = top_n(latest, metric_order(metric), widest[metric]).select(
            "rank",
            "customer_id",
            F.col(metric).cast("double").alias("metric_value"),
            "segment",
            "monetary",
        )
        asks = valid.where(F.col("metric") == F.lit(metric)).select(
            "request_id",
            F.col("n").alias("_n"),
            F.explode(F.sequence(F.lit(0).cast("long"), block(F.least("n", everyone)))).alias("_block"),
        )
        matched = ranked.withColumn("_block", block(F.col("rank"))).join(asks, "_block").where("rank <= _n")
        parts.append(matched.select(*TOP_REQUEST_SCHEMA.fieldNames()))
    if not parts:
        return spark.createDataFrame([], TOP_REQUEST_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("request_id", "rank")


# --- summaries and history ----------------------------------------------------------


def store_summary(latest: DataFrame) -> DataFrame:
    """Customers in the latest snapshot, its feature count and its date (or ``unknown``)."""
    features = len([c for c in latest.columns if c not in ("customer_id", "snapshot_date")])
    return latest.agg(
        F.count(F.lit(1)).alias("customers"),
        F.lit(features).cast("long").alias("features"),
        F.coalesce(
            F.date_format(F.max("snapshot_date"), "yyyy-MM-dd"), F.lit("unknown")
        ).alias("snapshot_date"),
    )


MIGRATION_SCHEMA = T.StructType(
    [
        T.StructField("from_segment", T.StringType()),
        T.StructField("to_segment", T.StringType()),
        T.StructField("customers", T.LongType()),
    ]
)


def segment_migration(history: DataFrame) -> DataFrame:
    """Customers per (segment at the previous date, segment at the latest date).

    A customer present at only one of the two dates has a null on the other
    side.  One aggregation per customer replaces a full outer join.
    """
    dates = [
        r[0]
        for r in history.where(F.col("snapshot_date").isNotNull())
        .select("snapshot_date")
        .distinct()
        .orderBy(F.col("snapshot_date").desc())
        .limit(2)
        .collect()
    ]
    if len(dates) < 2:
        return history.sparkSession.createDataFrame([], MIGRATION_SCHEMA)
    latest, previous = dates
    two = history.where(F.col("snapshot_date").isin(latest, previous))
    date = F.col("snapshot_date")
    per_customer = two.groupBy("customer_id").agg(
        F.max(F.when(date == F.lit(previous), F.col("segment"))).alias("from_segment"),
        F.max(F.when(date == F.lit(latest), F.col("segment"))).alias("to_segment"),
    )
    return per_customer.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_trend(history: DataFrame) -> DataFrame:
    """Customers and share per segment in every dated snapshot."""
    counts = (
        history.where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    total = F.sum("customers").over(Window.partitionBy("snapshot_date"))
    return counts.select(
        "snapshot_date",
        "segment",
        "customers",
        round_half_even(F.lit(100.0) * F.col("customers") / total, 1).alias("pct"),
    )


_NO_DATE = "0001-01-01"


def newest_per_customer(rows: DataFrame) -> DataFrame:
    """Each customer's row with the greatest snapshot date; an undated row only
    when the customer has no dated one.  Partially aggregated per key, so a
    customer with many snapshots never collects them in one place."""
    columns = [c for c in rows.columns if c != "customer_id"]
    order = F.coalesce(F.col("snapshot_date"), F.lit(_NO_DATE).cast("date"))
    picked = rows.groupBy("customer_id").agg(
        F.max_by(F.struct(*columns), order).alias("_row")
    )
    return picked.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in columns])


def latest_features_per_customer(history: DataFrame) -> DataFrame:
    """One current row per customer from the whole snapshot history."""
    return newest_per_customer(history).select(*FEATURE_COLUMNS)


# --- expected-result SQL (DuckDB), over views named after the tables ----------------------

LATEST_SNAPSHOT_SQL = """
SELECT * FROM feature_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM feature_snapshots)
   OR (snapshot_date IS NULL AND (SELECT max(snapshot_date) FROM feature_snapshots) IS NULL)
"""

SNAPSHOT_HISTORY_SQL = "SELECT * FROM feature_snapshots"

_UNIQUE_LATEST = f"(SELECT DISTINCT * FROM ({LATEST_SNAPSHOT_SQL}))"

FEATURE_LOOKUP_SQL = f"SELECT * FROM {_UNIQUE_LATEST} WHERE customer_id = '4711'"

_FEATURE_VALUES = ", ".join(f"l.{c}" for c in FEATURE_COLUMNS if c != "customer_id")

FEATURE_LOOKUP_BATCH_SQL = f"""
SELECT r.request_id, r.position, r.customer_id, l.customer_id IS NOT NULL AS found, {_FEATURE_VALUES}
FROM lookup_requests r
LEFT JOIN (SELECT * FROM {_UNIQUE_LATEST} WHERE customer_id <> '') l ON r.customer_id = l.customer_id
"""

LOOKUP_COVERAGE_SQL = f"""
SELECT r.request_id, count(*) AS total, count(l.customer_id) AS found,
       count(*) - count(l.customer_id) AS not_found
FROM lookup_requests r
LEFT JOIN (SELECT DISTINCT customer_id FROM ({LATEST_SNAPSHOT_SQL}) WHERE customer_id <> '') l
  ON r.customer_id = l.customer_id
GROUP BY r.request_id
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL})
SELECT segment, count(*) AS customers,
       round_even(CAST(100.0 AS DOUBLE) * count(*) / (SELECT count(*) FROM latest) * 10, 0) / 10 AS pct,
       (SELECT count(*) FROM latest) AS total_customers
FROM latest WHERE segment IS NOT NULL GROUP BY segment
"""


def _top_sql(metric: str, extra: str, n: int = 10) -> str:
    direction = "ASC NULLS LAST" if metric == "recency_days" else "DESC NULLS LAST"
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {metric} {direction}, customer_id) AS BIGINT) AS rank,
         customer_id, {metric}, segment{extra}
  FROM {_UNIQUE_LATEST}) WHERE rank <= {n}
"""


TOP_BY_MONETARY_SQL = _top_sql("monetary", "")
TOP_BY_FREQUENCY_SQL = _top_sql("frequency", ", monetary")
TOP_BY_RECENCY_SQL = _top_sql("recency_days", ", monetary")
TOP_BY_RFM_SCORE_SQL = _top_sql("rfm_score", ", monetary")

TOP_CUSTOMERS_BY_REQUEST_SQL = f"""
WITH u AS {_UNIQUE_LATEST},
reqs AS (SELECT request_id, coalesce(n, 10) AS n, coalesce(metric, 'monetary') AS metric FROM top_requests),
ranked AS (
  SELECT 'monetary' AS metric, row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS rank,
         customer_id, CAST(monetary AS DOUBLE) AS metric_value, segment, monetary FROM u
  UNION ALL
  SELECT 'frequency', row_number() OVER (ORDER BY frequency DESC NULLS LAST, customer_id),
         customer_id, CAST(frequency AS DOUBLE), segment, monetary FROM u
  UNION ALL
  SELECT 'recency_days', row_number() OVER (ORDER BY recency_days ASC NULLS LAST, customer_id),
         customer_id, CAST(recency_days AS DOUBLE), segment, monetary FROM u
  UNION ALL
  SELECT 'rfm_score', row_number() OVER (ORDER BY rfm_score DESC NULLS LAST, customer_id),
         customer_id, CAST(rfm_score AS DOUBLE), segment, monetary FROM u)
SELECT r.request_id, CAST(k.rank AS BIGINT) AS rank, k.customer_id, k.metric_value, k.segment, k.monetary
FROM reqs r JOIN ranked k ON k.metric = r.metric AND k.rank <= r.n
"""

STORE_SUMMARY_SQL = f"""
SELECT count(*) AS customers, CAST(18 AS BIGINT) AS features,
       coalesce(strftime(max(snapshot_date), '%Y-%m-%d'), 'unknown') AS snapshot_date
FROM ({LATEST_SNAPSHOT_SQL})
"""

SEGMENT_MIGRATION_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM feature_snapshots WHERE snapshot_date IS NOT NULL
           ORDER BY snapshot_date DESC LIMIT 2),
bounds AS (SELECT max(snapshot_date) AS l, min(snapshot_date) AS p, count(*) AS n FROM d),
per AS (
  SELECT customer_id,
         max(CASE WHEN snapshot_date = bounds.p THEN segment END) AS from_segment,
         max(CASE WHEN snapshot_date = bounds.l THEN segment END) AS to_segment
  FROM feature_snapshots, bounds
  WHERE bounds.n = 2 AND snapshot_date IN (bounds.p, bounds.l)
  GROUP BY customer_id)
SELECT from_segment, to_segment, count(*) AS customers FROM per GROUP BY from_segment, to_segment
"""

SEGMENT_TREND_SQL = """
SELECT snapshot_date, segment, count(*) AS customers,
       round_even(CAST(100.0 AS DOUBLE) * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) * 10, 0) / 10 AS pct
FROM feature_snapshots WHERE snapshot_date IS NOT NULL
GROUP BY snapshot_date, segment
"""

LATEST_FEATURES_PER_CUSTOMER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC NULLS LAST) AS rn
  FROM feature_snapshots) WHERE rn = 1
"""


TRANSITION_SCHEMA = T.StructType(
    [
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("from_segment", T.StringType()),
        T.StructField("to_segment", T.StringType()),
        T.StructField("customers", T.LongType()),
    ]
)


def segment_transitions(history: DataFrame) -> DataFrame:
    """Customers per segment move between every pair of consecutive dated snapshots.

    Like ``segment_migration`` but over the whole history: each stored row is
    counted as the "to" side of the pair ending at its date and the "from"
    side of the pair starting there, so every row is read once and emitted at
    most twice.  The table of consecutive dates has one row per snapshot date
    and is broadcast.
    """
    dated = history.where(F.col("snapshot_date").isNotNull())
    dates = dated.select("snapshot_date").distinct()
    pairs = dates.select(
        F.col("snapshot_date").alias("_date"),
        F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("_previous"),
        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("_next"),
    )
    rows = dated.select("customer_id", "snapshot_date", "segment").join(
        F.broadcast(pairs), F.col("snapshot_date") == F.col("_date")
    )
    sides = rows.select(
        "customer_id",
        "segment",
        F.inline(
            F.array(
                F.struct(
                    F.col("_previous").alias("from_date"),
                    F.col("_date").alias("to_date"),
                    F.lit("to").alias("side"),
                ),
                F.struct(
                    F.col("_date").alias("from_date"),
                    F.col("_next").alias("to_date"),
                    F.lit("from").alias("side"),
                ),
            )
        ),
    ).where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
    per_customer = sides.groupBy("from_date", "to_date", "customer_id").agg(
        F.max(F.when(F.col("side") == "from", F.col("segment"))).alias("from_segment"),
        F.max(F.when(F.col("side") == "to", F.col("segment"))).alias("to_segment"),
    )
    return per_customer.groupBy("from_date", "to_date", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


SEGMENT_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM feature_snapshots WHERE snapshot_date IS NOT NULL),
pairs AS (
  SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS from_date, snapshot_date AS to_date FROM d),
per AS (
  SELECT p.from_date, p.to_date, f.customer_id,
         max(CASE WHEN f.snapshot_date = p.from_date THEN f.segment END) AS from_segment,
         max(CASE WHEN f.snapshot_date = p.to_date THEN f.segment END) AS to_segment
  FROM pairs p JOIN feature_snapshots f ON f.snapshot_date IN (p.from_date, p.to_date)
  WHERE p.from_date IS NOT NULL
  GROUP BY p.from_date, p.to_date, f.customer_id)
SELECT from_date, to_date, from_segment, to_segment, count(*) AS customers
FROM per GROUP BY from_date, to_date, from_segment, to_segment
"""
