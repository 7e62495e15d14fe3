"""Benchmark items planted in made-up documents."""

from __future__ import annotations

import random

from rfmstore.llm import contamination
from rfmstore.llm.contamination import drop_contaminated, find_benchmark_items


def test_finds_planted_items_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS_PER_INDEX", 20)
    monkeypatch.setattr(contamination, "INDEXES_PER_PASS", 3)
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "ka lo mi ne pu ra so ti".split() for b in "ba do gu fe ji nu xa zo".split()]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    items = [(i, f"{prose(draw.randint(8, 30)).capitalize()}? {prose(draw.randint(5, 12))}.") for i in range(80)]
    items += [(80, prose(300)), (81, None), (82, "..."), (None, "one"), (83, "Question one two three four. Answer: 42")]
    docs, expected = [], set()
    for i in range(300):
        parts = [prose(draw.randint(0, 150)), prose(draw.randint(0, 150))]
        if i % 4 == 0:
            item = draw.choice(items[:81])
            parts.insert(1, item[1].upper() if i % 8 else item[1].replace(" ", "\n "))
            expected.add((i, item[0]))
        docs.append((i, " ".join(parts)))
    docs += [(400, items[5][1].split("?")[0]), (401, None), (402, ""), (None, items[7][1]), (403, "word " * 50_000)]
    expected.add((None, 7))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 score")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(frame, benchmark).collect()}
    assert found == expected
    kept = drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and kept.count() == len(docs) - len({i for i, _ in expected})


def test_scores_do_not_depend_on_how_items_are_dealt(spark, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(f"w{int(draw.paretovariate(0.5)) % 500}" for _ in range(draw.randint(20, 90))) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(t.split()[3:])) for i, t in enumerate(texts)], "doc_id long, text string")
    scores = []
    for size in (1000, 10):
        monkeypatch.setattr(contamination, "ITEMS_PER_INDEX", size)
        found = find_benchmark_items(docs, benchmark, 0.5, 0.3).collect()
        scores.append({(r.doc_id, r.item_id): round(r.score, 9) for r in found})
    assert scores[0] and scores[0] == scores[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items).count() == 0 and drop_contaminated(docs, items).count() == 1
    assert find_benchmark_items(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
