"""Shares, repeatability and whole rows of the mixed corpus."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rfmstore.llm import mixing
from rfmstore.llm.mixing import mix_sources


def corpus(spark):
    source = F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "books")
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), source.alias("source"),
        F.lit(1).alias("rate"), F.lit("x").alias("place"))


def test_reaches_target_shares(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs, weights={"web": 1.0, "books": 3.0})
    assert mixed.columns == docs.columns
    share = {r.source: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert abs(share["web"] - 0.25) < 0.02 and abs(share["books"] - 0.75) < 0.03 and None not in share


def test_counts_follow_a_poisson_distribution(spark):
    docs = corpus(spark).where("source = 'web'")
    large = docs.limit(3000).unionByName(docs.limit(1000).withColumn("source", F.lit("rare")))
    mixed = mix_sources(large, weights={"rare": 1.0}).groupBy("doc_id").count().collect()
    assert abs(sum(r["count"] for r in mixed) / 1000 - 4) < 0.3
    counts = Counter(r["count"] for r in mix_sources(docs).groupBy("doc_id").count().collect())
    assert abs(counts[1] / docs.count() - 0.3679) < 0.02 and abs(counts[2] / docs.count() - 0.1839) < 0.02


def test_same_result_for_any_partitioning(spark):
    docs = corpus(spark)
    rows = lambda frame: sorted(r.doc_id for r in mix_sources(frame).collect())
    assert rows(docs) == rows(docs.repartition(13)) != rows(docs.withColumn("text", F.lit("other")))


def test_documents_are_shuffled_once(spark, monkeypatch):
    docs = corpus(spark)
    text_shuffles = lambda frame: sum(
        "Exchange hashpartitioning" in line and "place" in line or "SortMergeJoin" in line
        for line in frame._jdf.queryExecution().executedPlan().toString().splitlines())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        small = mix_sources(docs)
        assert text_shuffles(small) == 1
        monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
        large = mix_sources(docs)
        assert text_shuffles(large) == 2
        assert sorted(r.doc_id for r in small.collect()) == sorted(r.doc_id for r in large.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_and_null_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, None, None)] * 3, schema)
    assert mix_sources(odd, exponent=1.0).count() % 3 == 0
