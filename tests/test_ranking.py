"""Distributed ranks against plain single-partition windows, and approximate results
against exact ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rfmstore import jobs
from rfmstore.operators import aggregates, reports, scoring
from rfmstore.operators.cleaning import clean_transactions
from rfmstore.operators.ranking import ordinal_rank, tie_rank
from rfmstore.sources.tables import read_table


def random_customers(spark, n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Heavy ties: most customers share a handful of values.
        freq = rng.choice([1, 1, 1, 1, 2, 2, 3, rng.randint(1, 50)])
        money = rng.choice([10.0, 10.0, 20.5, round(rng.uniform(0, 1000), 2)])
        recency = rng.choice([None, 0, 5, 5, 5, rng.randint(-3, 400)]) if i else 0
        rows.append((str(rng.randint(0, 10**6)) + f"-{i}", freq, money, recency))
    return spark.createDataFrame(
        rows, "customer_id string, frequency bigint, monetary double, recency_days bigint"
    )


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ordinal_rank_equals_plain_window(spark, partitions):
    df = random_customers(spark, 3000, seed=partitions)
    order = [F.col("frequency").asc(), F.col("customer_id").asc()]
    got = ordinal_rank(df, order, "r", "n", partitions=partitions)
    want = df.withColumn("r", F.row_number().over(Window.orderBy(*order)))
    joined = got.join(want.select("customer_id", F.col("r").alias("w")), "customer_id")
    assert joined.where(F.col("r") != F.col("w")).count() == 0
    assert joined.count() == 3000
    assert got.select(F.max("n")).first()[0] == 3000


def test_descending_rank_with_nulls_last(spark):
    df = random_customers(spark, 500, seed=7)
    order = [F.col("recency_days").desc_nulls_last(), F.col("customer_id").asc()]
    got = ordinal_rank(df, order, "r")
    want = df.withColumn("w", F.row_number().over(Window.orderBy(*order)))
    assert got.join(want, ["customer_id"]).where(F.col("r") != F.col("w")).count() == 0


def test_tie_rank_equals_rank(spark):
    df = random_customers(spark, 2000, seed=11)
    got = tie_rank(df, "recency_days", "r", "n")
    non_null = df.where(F.col("recency_days").isNotNull())
    want = non_null.withColumn("w", F.rank().over(Window.orderBy("recency_days")))
    joined = got.join(want.select("customer_id", "w"), "customer_id", "left")
    assert joined.where(F.col("w").isNull() != F.col("r").isNull()).count() == 0
    assert joined.where(F.col("r") != F.col("w")).count() == 0
    assert got.where(F.col("n").isNotNull()).select(F.max("n")).first()[0] == non_null.count()


def test_quantile_edges_match_numpy(spark):
    df = random_customers(spark, 1234, seed=3)
    values = [r[0] for r in df.where(F.col("recency_days").isNotNull()).select("recency_days").collect()]
    want = np.quantile(np.array(values, dtype=float), [k / 5 for k in range(6)], method="linear")
    got = [r["edge"] for r in reports.quantile_edges(df, "recency_days").orderBy("k").collect()]
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_approximate_scores_stay_near_bin_boundaries(spark, tables):
    rfm = aggregates.customer_rfm(clean_transactions(read_table(spark, tables, "invoice_lines")))
    rfm = rfm.cache()
    n = rfm.count()
    exact = {r["customer_id"]: r for r in scoring.rfm_segments(rfm).collect()}
    # A sample far smaller than the table forces the sampled path.
    approx = scoring.approx_rfm_segments(rfm, sample_size=max(20, n // 3)).collect()
    f_rank = {
        r["customer_id"]: i + 1
        for i, r in enumerate(sorted(exact.values(), key=lambda r: (r["frequency"], r["customer_id"])))
    }
    m_rank = {
        r["customer_id"]: i + 1
        for i, r in enumerate(sorted(exact.values(), key=lambda r: (r["monetary"], r["customer_id"])))
    }
    edges = [1 + k * (n - 1) / 5 for k in range(1, 5)]

    def near_edge(rank: int, slack: float) -> bool:
        return any(abs(rank - e) <= slack for e in edges)

    assert len(approx) == n
    for row in approx:
        e = exact[row["customer_id"]]
        assert row["r_score"] == e["r_score"]
        assert row["rfm_score"] == row["r_score"] + row["f_score"] + row["m_score"]
        # The sample here is a third of the table, so allow a wider band than 1%.
        if row["f_score"] != e["f_score"]:
            assert abs(row["f_score"] - e["f_score"]) == 1
            assert near_edge(f_rank[row["customer_id"]], 0.15 * n)
        if row["m_score"] != e["m_score"]:
            assert abs(row["m_score"] - e["m_score"]) == 1
            assert near_edge(m_rank[row["customer_id"]], 0.15 * n)
    rfm.unpersist()


def test_approximate_scores_are_exact_when_sample_covers_table(spark, tables):
    got = {r["customer_id"]: r for r in jobs.approx_rfm_segments(spark, tables).collect()}
    want = {r["customer_id"]: r for r in jobs.rfm_segments(spark, tables).collect()}
    assert got == want


def test_approximate_quantiles_within_one_percent(spark, tables):
    rfm = jobs.customer_rfm(spark, tables)
    values = sorted(r[0] for r in rfm.select("monetary").collect())
    n = len(values)
    for row in jobs.approx_monetary_quantiles(spark, tables).collect():
        target = int(np.ceil(row["p"] * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == row["monetary"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approximate_distinct_customers_within_five_percent(spark, tables):
    exact = {r["country"]: r["customers"] for r in jobs.revenue_by_country(spark, tables).collect()}
    approx = {r["country"]: r["customers"] for r in jobs.approx_distinct_customers(spark, tables).collect()}
    assert set(exact) == set(approx)
    for country, count in exact.items():
        assert abs(approx[country] - count) <= 0.05 * count


def test_heavily_tied_values_still_split_across_partitions(spark):
    # 90% of the customers share one frequency value.
    rows = [(f"c{i:05d}", 1 if i % 10 else i % 97 + 2) for i in range(20_000)]
    df = spark.createDataFrame(rows, "customer_id string, frequency bigint")
    order = [F.col("frequency").asc(), F.col("customer_id").asc()]
    ranked = ordinal_rank(df, order, "r", partitions=8)
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 8
    assert max(sizes) <= 2 * (20_000 / 8)
    assert ranked.select(F.min("r"), F.max("r"), F.countDistinct("r")).first() == (1, 20_000, 20_000)


def test_quintile_bin_matches_interpolated_quantile_edges(spark):
    from rfmstore.functions import quintile_bin

    rng = np.random.default_rng(5)
    sizes = sorted(set(rng.integers(2, 400, size=60).tolist()) | {2, 3, 4, 5, 6, 7, 11})
    rows, expected = [], {}
    for n in sizes:
        ranks = np.arange(1, n + 1, dtype=float)
        edges = np.quantile(ranks, [0.2, 0.4, 0.6, 0.8], method="linear")
        for r in range(1, n + 1):
            # Right-closed bins; the minimum belongs to the first bin.
            expected[(n, r)] = int(np.searchsorted(edges, r, side="left")) + 1
            rows.append((n, r))
    df = spark.createDataFrame(rows, "n bigint, r bigint")
    got = {(row["n"], row["r"]): row["b"] for row in df.select("n", "r", quintile_bin("r", "n").alias("b")).collect()}
    assert got == expected
