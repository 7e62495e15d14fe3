"""Ranked documents against a plain search that counts every term of every text."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from rfmstore.llm import lexical_search
from rfmstore.llm.lexical_search import search
from tests.llm.corpora import invented_texts


def terms_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    filled = sum(bool(terms) for _, terms in counted)
    total = sum(sum(terms.values()) for _, terms in counted)
    held = Counter(term for _, terms in counted for term in terms)
    items: dict[int, list[str]] = {}
    for item, text in queries:
        if item is not None:
            items.setdefault(item, []).extend(terms_of(text))
    rows = []
    for item, wanted in items.items():
        scores = []
        for doc_id, terms in counted:
            if doc_id is None:
                continue
            length = 75 + 25 * sum(terms.values()) * filled // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
                * (1_000_000_000 * terms[term] // (1000 * terms[term] + 12 * length))
                for term in wanted if term in terms)
            scores += [(-score, doc_id)] if score > 0 else []
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


QUERIES = [
    (1, "Baba, bebi? BABA ko-12"), (2, None), (3, ""), (4, "dudu 漢é Éé ßß a-12 x"), (5, "nothing matches"),
    (6, "baba " * 40 + "kiki"), (6, "kokobe"), (None, "baba"), (-7, "dede\x00dudu;" * 3), (8, "ba"),
]


@pytest.mark.parametrize("k, block", [(3, 8 << 20), (20, 50)])
def test_same_ranks_as_a_plain_search(spark, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    docs = invented_texts(11, 90) + [(None, "baba dudu"), (5, "baba"), (5, "baba"), (8000, "Ba\x00bA " * 9), (8001, "KIKI")]
    frame = spark.createDataFrame([(i, text, 7, "x") for i, text in docs], "doc_id long, text string, score int, item_id string")
    queries = spark.createDataFrame([(i, text, "x") for i, text in QUERIES], "item_id long, text string, doc_id string")
    assert sorted(map(tuple, search(frame.repartition(5), queries, k).collect())) == plain_search(docs, QUERIES, k)


def test_long_texts_are_cut_between_terms(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 16)
    docs = [(1, "baba dudu,漢漢 " * 50 + "x" * 99 + " baba"), (2, "bababa" * 9), (3, "baba")]
    # The searching functions themselves, as workers would not see the smaller pieces.
    automaton = lexical_search.term_automaton(["baba", "漢漢"])
    texts = lexical_search.guarded_texts(pa.array([text for _, text in docs]))
    found = [lexical_search.count_hits(automaton, parts) for _, parts in texts]
    assert found == [{0: 51, 1: 50}, {}, {0: 1}]


def test_no_rows(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), "item_id long, text string"
    assert search(docs, spark.createDataFrame([], none)).collect() == []
    assert search(docs.limit(0), spark.createDataFrame([(1, "a")], none)).collect() == []
