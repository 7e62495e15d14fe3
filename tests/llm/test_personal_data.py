"""Patterns against their plain regular expressions, and what the random field adds."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rfmstore.llm.personal_data import (
    MentionField, find_personal_data, luhn, pattern_spans, redact, redact_personal_data, train_field)

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind: int, text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return (True, kind == 1 and all(int(x) <= 255 for x in text.split(".")),
            13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]


def test_patterns_match_plain_expressions():
    """Made-up strings of characters that matter to the patterns."""
    draw = random.Random(11)
    for _ in range(6000):
        text = "".join(draw.choice("aZ@@..-+ ()0123456789é\n_") for _ in range(draw.randint(0, 60)))
        expected = [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if valid(k, m[0])]
        assert pattern_spans(text) == expected
    assert pattern_spans("a@b.c 4111 1111 1111 1111, 10.0.0.1 +1 (555) 010-9999") == [
        (0, 0, 5), (1, 27, 35), (2, 6, 25), (3, 36, 53)]


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "@" * 500_000, "+1 " * 300_000, "1." * 500_000):
        pattern_spans(text)


def test_lookalikes_share_a_label(spark):
    text = "Call +1 (778) 555-8933 now. Later: (778) 555-8933, or room 200-300-4000-12."
    docs = spark.createDataFrame([(1, text), (2, "(778) 555-8933"), (3, None), (None, "")], "doc_id long, text string")
    field = train_field(docs)
    found = {r.doc_id: [(s.kind, text[s.start : s.stop], s.base) for s in r.spans]
             for r in find_personal_data(docs, field).collect()}
    assert found == {1: [("phone", "+1 (778) 555-8933", True), ("phone", "(778) 555-8933", False)], 2: [], 3: [], None: []}
    assert redact(text, field) == "Call <phone> now. Later: <phone>, or room 200-300-4000-12."


@pytest.mark.parametrize("times", [1, 3, 30, 300])
def test_every_repeat_of_a_known_number_is_found(spark, times):
    """A made-up number, repeated without its mark and among other numbers."""
    text = "Call +1 (778) 555-8933." + " Or (778) 555-8933, room 200-300-4000-12." * times
    expected = "Call <phone>." + " Or <phone>, room 200-300-4000-12." * times
    ten_to_one = MentionField({"999-9999": tuple(np.log([1 / 14, 1 / 14, 1 / 14, 10 / 14, 1 / 14]))})
    assert redact(text, ten_to_one) == expected
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert redact(text, train_field(docs)) == expected


def test_mentions_without_a_pattern_match_in_their_text():
    """Made-up numbers and addresses; the shapes' potentials alone decide."""
    sure = lambda kind: tuple(0.0 if k == kind else -9.0 for k in range(5))
    field = MentionField({"999-9999": sure(3), "letters": sure(0)})
    assert redact("Call (778) 555-8933 now.", field) == "Call <phone> now."
    assert redact("Write to joe [at] example [dot] com now.", field) == "Write to <email> now."
    assert redact("Call (778) 555-8933 now.", MentionField({})) == "Call (778) 555-8933 now."


def test_redaction_keeps_columns(spark):
    schema = "start int, text string, doc_id long, spans string"
    docs = spark.createDataFrame([(1, "at a@b.cd", 1, "x"), (None, None, None, None)], schema)
    clean = redact_personal_data(docs, MentionField({}))
    assert clean.columns == docs.columns
    assert sorted(str(r.text) for r in clean.collect()) == ["None", "at <email>"]
    assert redact_personal_data(spark.createDataFrame([], schema), MentionField({})).count() == 0


def test_long_runs_of_zeros():
    """A made-up address whose first part has more digits than Python turns into a number."""
    zeros = "0" * 10_000
    assert pattern_spans(f"{zeros}1.2.3.4")[0] == (1, 0, len(zeros) + 7)
    assert not [span for span in pattern_spans(f"1{zeros}.2.3.4") if span[0] == 1]
