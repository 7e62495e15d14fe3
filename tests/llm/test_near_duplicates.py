"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rfmstore.llm.near_duplicates import meetings, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def edited_copies(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents in families: copies with a few words replaced."""
    draw = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = [(None, "a b c"), (5000, None), (5001, " "), (5002, "one two"), (5003, "One  TWO")]
    number = 0
    line = " ".join(draw.choice(WORDS) for _ in range(30))
    for size in [1] * 20 + [2] * 15 + [5] * 5 + [60]:
        base = [draw.choice(WORDS) for _ in range(draw.randint(5, 200))]
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            rows.append((number, " ".join(copy) + (" " + line if number % 3 == 0 else "")))
            number += 1
    return rows


@pytest.mark.parametrize("words", [4, 5])
def test_matches_all_pairs(spark, words):
    rows = edited_copies(words)
    sets = {}
    for doc, text in rows:
        units = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(units[i : i + words]) for i in range(max(1, len(units) - words + 1))} if units else set()
    label = {doc: doc for doc in sets if doc is not None}
    docs = sorted(label)
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in docs:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {d: len(sets[d]) for d in docs}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == label
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_a_text_meets_all_its_copies(spark):
    """Made-up copies that are near to one text with a large id, but not to each other."""
    draw = random.Random(5)
    base = [f"b{i}" for i in range(304)]
    rows = [(5000, " ".join(base))]
    for number in range(999):
        copy = list(base)
        for at in draw.sample(range(2, 300, 6), 5):
            copy[at] = f"c{number}"
        rows.append((number, " ".join(copy)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(300)} for _, t in rows[:3]]
    share = lambda a, b: len(a & b) / len(a | b)
    assert share(sets[0], sets[1]) > 0.8 > share(sets[1], sets[2])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, a int, b int")).count() == 0


def test_members_of_one_group_do_not_meet_again(spark):
    """Two groups in ten large nodes: only strangers meet, not every member in every node."""
    rows = [(doc, node, 0 if doc < 90 else 90) for node in range(10) for doc in range(100)]
    pairs, large = meetings(spark.createDataFrame(rows, "doc_id long, node long, group long"))
    met = [tuple(pair) for pair in pairs.collect()]
    assert large.count() == 1000
    assert {b for a, b in met if a == 0} >= set(range(91, 100))
    assert all(a < 90 <= b for a, b in met)


def test_members_of_many_large_nodes_meet_few_documents(spark):
    """However many large nodes strangers share, each meets two documents at most."""
    rows = [(doc, node, doc) for node in range(20) for doc in range(100)]
    pairs, large = meetings(spark.createDataFrame(rows, "doc_id long, node long, group long"))
    met = [tuple(pair) for pair in pairs.collect()]
    assert large.count() == 2000
    assert {b for a, b in met if a == 0} == set(range(1, 100))
    assert len(met) <= 200
