"""Repeated substrings and passages against plain searches over every window."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import Row

from rfmstore.llm.passages import drop_repeated_passages
from rfmstore.llm.substrings import drop_repeated_substrings, sort_suffixes
from tests.llm.corpora import invented_texts


def without_earlier(units_by_id: dict, length: int, within: bool) -> dict:
    first: dict = {}
    for doc, units in sorted(units_by_id.items()):
        for i in range(len(units) - length + 1):
            first.setdefault(tuple(units[i : i + length]), (doc, i))
    gone = {}
    for doc, units in units_by_id.items():
        hit = [False] * len(units)
        for i in range(len(units) - length + 1):
            earliest = first[tuple(units[i : i + length])]
            if earliest < (doc, i) and (within or earliest[0] < doc):
                hit[i : i + length] = [True] * length
        gone[doc] = hit
    return gone


@pytest.mark.parametrize("seed", [1, 2])
def test_substrings_match_plain_search(spark, seed):
    rows = invented_texts(seed)
    texts = {doc: (text or "").encode() for doc, text in rows}
    gone = without_earlier(texts, 50, False)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in drop_repeated_substrings(docs).collect()}
    assert found.keys() == texts.keys()
    for doc, data in texts.items():
        kept = bytes(b for b, hit in zip(data, gone[doc]) if not hit)
        assert (found[doc].n_bytes, found[doc].n_removed) == (len(data), sum(gone[doc]))
        assert bytes(found[doc].kept) == kept
        spans = [m.span() for m in re.finditer("1+", "".join("01"[hit] for hit in gone[doc]))]
        assert [(s.start, s.stop) for s in found[doc].removed] == spans
    assert sum(map(sum, gone.values())) > 1000


@pytest.mark.parametrize("seed", [3, 4])
def test_passages_match_plain_search(spark, seed):
    rows = invented_texts(seed)
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    gone = without_earlier(words, 20, True)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert found.keys() == words.keys()
    for doc, units in words.items():
        kept = " ".join(w for w, hit in zip(units, gone[doc]) if not hit)
        assert (found[doc].n_words, found[doc].n_removed) == (len(units), sum(gone[doc]))
        assert found[doc].kept == kept
    assert sum(map(sum, gone.values())) > 200


@pytest.mark.parametrize("operator", [drop_repeated_substrings, drop_repeated_passages])
def test_odd_tables(spark, operator):
    """Null ids and texts, repeated rows, clashing extra columns and an empty table."""
    schema = "doc_id long, text string, kept string, block int, bucket int"
    long_text = "word " * 40_000
    rows = [Row(None, None, "a", 1, 2), Row(None, "abc", None, None, None), Row(1, "abc", "b", 1, 1),
            Row(2, long_text, "", 0, 0), Row(2, long_text, "", 0, 0), Row(3, long_text, "", 0, 0)]
    found = operator(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 0, 1, 2, 2, 3]
    assert next(r for r in found if r.doc_id == 3).kept in (b"", "")
    assert operator(spark.createDataFrame([], schema)).count() == 0


def test_suffix_order():
    """The two-stage order equals a plain sort, for random bytes and for long runs."""
    draw = np.random.default_rng(5)
    for letters in (1, 2, 5, 250):
        sizes = draw.integers(12, 40, 50)
        data = draw.integers(0, letters, sizes.sum()).astype(np.uint8)
        stops = np.cumsum(sizes)
        starts = np.concatenate([np.arange(b - n, b - 9) for b, n in zip(stops, sizes)])
        order = [i for i in sort_suffixes(data, starts, stops, 10) if i in set(starts.tolist())]
        keys = [data[i : i + 10].tobytes() for i in order]
        assert len(order) == len(starts) and keys == sorted(keys)


def test_digest_is_of_the_kept_text(spark, tmp_path):
    from rfmstore.llm import jobs

    spark.createDataFrame([(1, "a b é")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    digest = hashlib.sha256("a b é".encode()).hexdigest()
    for job in (jobs.repeated_substrings, jobs.repeated_passages):
        assert job(spark, str(tmp_path)).first().kept_sha256 == digest
