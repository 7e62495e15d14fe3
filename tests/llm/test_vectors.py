"""Nearest vectors against a full comparison."""

from __future__ import annotations

import math
import random

from rfmstore.llm import vectors
from rfmstore.llm.vectors import nearest_vectors, whole_number_vectors


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATES_PER_BLOCK", 60)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 10)
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(40)]) for i in range(300)]
    rows += [(300 + i, rows[50][1]) for i in range(20)]
    rows += [(400, None), (450, [None] * 40), (500, [math.nan] * 40), (550, [math.inf] * 40),
             (600, [0.5, 1.0]), (601, [0.25, 1.0]), (650, []), (None, rows[0][1]), rows[50], (700, [1e6] * 3), (701, [1e6] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(whole_number_vectors(frame), "vec_id % 50 = 0", 5).collect()
    whole = {}
    for i, x in rows:
        if i is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            whole[i] = [math.floor(256 * v) for v in x]
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], c)), i) for i, c in whole.items()
                  if i != q and len(c) == len(whole[q])]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, block int")
    assert nearest_vectors(whole_number_vectors(empty), "true").count() == 0


def test_other_vectors_of_the_same_id_take_no_place(spark):
    rows = [(1, [9, 0]), (1, [8, 0]), (1, [7, 0])] + [(i, [1, i]) for i in range(2, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest_vectors(vectors, "vec_id = 1 and vector[0] = 9", 5).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]


def test_vectors_are_not_sent_through_the_driver(spark):
    rows = [(i, [i % 7, i % 11, 1]) for i in range(200)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest_vectors(frame, "vec_id % 50 = 0", 5)
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
