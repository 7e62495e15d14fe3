"""Spelling forms against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rfmstore.llm import spelling
from rfmstore.llm.spelling import letter_runs, spelling_forms


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(words: list[str | None], min_letters: int, min_count: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    forms, sizes = {}, {}
    for word, n in counts.items():
        close = [x for x in counts if near(word, x)]
        sizes[word] = len(close)
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, sizes[word], counts.get(forms[word])))
    return rows


def invented_words(seed: int) -> list[str]:
    """Made-up words and misspellings of them, a few very frequent."""
    draw = random.Random(seed)
    alphabet = "aab á¡!é漢𝄞z"
    words = ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, 8))) for _ in range(60)]
    for _ in range(500):
        word = draw.choice(words)
        at = draw.randrange(len(word) + 1)
        words.append(word[:at] + draw.choice(["", draw.choice(alphabet)]) + word[at + draw.randint(0, 1) :])
    return [word for word in words for _ in range(draw.choice([1, 1, 2, 3, 9, 40, 200]))] + ["a" * 900] * 9 + ["a" * 901] * 50


@pytest.mark.parametrize("cell, sample", [(8192, 50_000), (20, 50_000), (20, 40)])
def test_same_forms_as_comparing_all_words(spark, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    words = invented_words(cell + sample)
    frame = spark.createDataFrame([(w, 1, "x") for w in [*words, None, ""]], "word string, n int, form string")
    found = [tuple(row) for row in spelling_forms(frame, 3, 2, 4).collect()]
    want = plain_forms(words, 3, 2, 4)
    assert len(found) == len(want) and set(found) == want
    assert sum(row[1] is not None and row[1] != row[2] for row in want) > 3


def test_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-2x ÉaZ漢b"), (None, "A"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(letter_runs(docs).select("word").collect()) == [("a",), ("b",), ("x",), ("Éaz",), ("Été",)]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).collect() == []


def test_short_runs_are_left_out_whole(spark):
    docs = spark.createDataFrame([(1, "abc abcd-abcde")], "doc_id long, text string")
    assert sorted(letter_runs(docs, 4).select("word").collect()) == [("abcd",), ("abcde",)]
