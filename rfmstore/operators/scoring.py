"""Quintile scores, total RFM score and segment labels, exact and approximate.

Scores follow interpolated quantile edges (see ``quintile_bin``):

* recency is binned by the rank of its *value* (ties share a score) and reversed,
  so the most recent customers score 5;
* frequency and monetary are binned by an ordinal rank (value, then the text key
  in code-point order), so tied customers may split across scores.

Frequency and monetary scores compare each customer with the four keys that end
a bin. Exact scoring finds them by ranking narrow (value, key) rows; approximate
scoring lets a sample propose them, counts all customers against the proposals,
and needs no global sort at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmstore.functions import quintile_bin, segment_label
from rfmstore.operators.ranking import ordinal_rank, tie_rank
from rfmstore.schemas import SCORED_RFM_COLUMNS
from rfmstore.session import cut_lineage

# About so many customers propose the keys that may end a bin; all customers are
# then counted against the proposals, which lie about 0.2% of the customers apart.
PROPOSING_CUSTOMERS = 20_000
PROPOSALS_PER_SIDE = 8


def frequency_order() -> list[Column]:
    return [F.col("frequency").asc(), F.col("customer_id").asc()]


def score_columns(r_bin: Column, f_bin: Column, m_bin: Column) -> list[Column]:
    r_score = (F.lit(6) - r_bin).cast("long")
    total = r_score + f_bin + m_bin
    return [
        r_score.alias("r_score"),
        f_bin.cast("long").alias("f_score"),
        m_bin.cast("long").alias("m_score"),
        total.cast("long").alias("rfm_score"),
        segment_label(total).alias("segment"),
    ]


def bin_ends(rfm: DataFrame, metric: str) -> list[tuple]:
    """The last (value, key) of each quintile by exact ordinal rank; at most four tuples.

    Only the metric and the key are ranked. A tuple that ends several bins, as happens with
    fewer than six customers, stands in the list once for each.
    """
    narrow = rfm.select(metric, "customer_id")
    ranked = ordinal_rank(narrow, [F.col(metric).asc(), F.col("customer_id").asc()], "_rank", "_n")
    ended = quintile_bin(F.col("_rank") + 1, "_n") - quintile_bin("_rank", "_n")
    ends = ranked.where(F.col("_rank") < F.col("_n")).withColumn("_ended", ended).where("_ended > 0")
    return [(row[metric], row["customer_id"]) for row in ends.collect() for _ in range(int(row["_ended"]))]


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Append r/f/m scores, their sum and the segment to an RFM view (any extra columns kept).

    Null recency gives null r_score, rfm_score and segment.  Empty input gives
    no rows; one customer scores 5, 1, 1.  The view is saved once, because the
    ranks and the scores both read it.
    """
    saved = cut_lineage(rfm)
    frequency, monetary = (
        bin_by_ends(saved, metric, bin_ends(saved, metric)) for metric in ("frequency", "monetary")
    )
    return tie_rank(saved, "recency_days", "_r_rank", "_r_n").select(
        *rfm.columns, *score_columns(quintile_bin("_r_rank", "_r_n"), frequency, monetary)
    )


def recency_score(rfm: DataFrame) -> DataFrame:
    """customer_id, recency_days and r_score alone; no global sort."""
    ranked = tie_rank(rfm.select("customer_id", "recency_days"), "recency_days", "_rank", "_n")
    score = (F.lit(6) - quintile_bin("_rank", "_n")).cast("long")
    return ranked.select("customer_id", "recency_days", score.alias("r_score"))


def ordinal_score(rfm: DataFrame, metric: str, score: str) -> DataFrame:
    """customer_id, a metric and its quintile score by ordinal rank, from narrow rows."""
    order = [F.col(metric).asc(), F.col("customer_id").asc()]
    ranked = ordinal_rank(rfm.select("customer_id", metric), order, "_rank", "_n")
    return ranked.select("customer_id", metric, quintile_bin("_rank", "_n").cast("long").alias(score))


def scored_view(scored: DataFrame) -> DataFrame:
    return scored.select(*SCORED_RFM_COLUMNS)


# --- approximate scoring ----------------------------------------------------------


def _boundary_ranks(n: int, bins: int = 5) -> list[int]:
    """Largest rank of each bin 1..bins-1: bin(r) <= k exactly when r <= 1 + k(n-1)/bins."""
    return [1 + (k * (n - 1)) // bins for k in range(1, bins)]


def counted_boundaries(
    df: DataFrame, order_cols: list[str], n: int, proposing: int = PROPOSING_CUSTOMERS, seed: int = 17
) -> list[tuple]:
    """The (value, key) tuples nearest to the last rank of bins 1 to 4.

    A sample only proposes tuples around each boundary.  One aggregation over
    all ``n`` rows gives every proposal its exact rank, and the nearest one wins.
    """
    if n <= 1:
        return []
    sample = df.select(*order_cols).sample(fraction=min(1.0, proposing / n), seed=seed)
    keys = sorted(tuple(row) for row in sample.collect())
    # The proposals reach five standard errors of a sample quantile to either side.
    apart = math.ceil(2.5 * math.sqrt(len(keys)) / PROPOSALS_PER_SIDE)
    ends = _boundary_ranks(n)
    places = {
        round(end * len(keys) / n) - 1 + step * apart
        for end in ends
        for step in range(-PROPOSALS_PER_SIDE, PROPOSALS_PER_SIDE + 1)
    }
    proposals = [keys[place] for place in sorted(places) if 0 <= place < len(keys)]
    up_to = [F.count_if(~_after(df, order_cols, key)).alias(f"p{i}") for i, key in enumerate(proposals)]
    ranks = df.agg(*up_to).first()
    return [min(zip(proposals, ranks), key=lambda x: abs(x[1] - end))[0] for end in ends]


def _after(df: DataFrame, order_cols: list[str], boundary: tuple) -> Column:
    """True when the row's (value, key) tuple sorts strictly after ``boundary``, nulls first."""
    limit = [F.lit(x).cast(df.schema[c].dataType).alias(c) for c, x in zip(order_cols, boundary)]
    return F.struct(*order_cols) > F.struct(*limit)


def bin_by_ends(df: DataFrame, metric: str, ends: list[tuple]) -> Column:
    """1 + number of bin ends strictly below the row's (metric, customer_id) tuple."""
    total = F.lit(1).cast("long")
    for end in ends:
        total = total + _after(df, [metric, "customer_id"], end).cast("long")
    return total


def approx_rfm_segments(rfm: DataFrame, sample_size: int = PROPOSING_CUSTOMERS) -> DataFrame:
    """RFM scores from counted boundary keys: no global sort, no checkpoint of ranks.

    Recency keeps its exact score, from the small histogram of whole days.
    Frequency and monetary scores may differ from the exact ones only for
    customers whose exact rank lies near a bin boundary (well within 1% of the
    customers for the default sample size).
    """
    n = rfm.count()
    f_bounds = counted_boundaries(rfm, ["frequency", "customer_id"], n, sample_size)
    m_bounds = counted_boundaries(rfm, ["monetary", "customer_id"], n, sample_size)
    ranked = tie_rank(rfm, "recency_days", "_r_rank", "_r_n")
    return ranked.select(
        *rfm.columns,
        *score_columns(
            quintile_bin("_r_rank", "_r_n"),
            bin_by_ends(rfm, "frequency", f_bounds),
            bin_by_ends(rfm, "monetary", m_bounds),
        ),
    )
