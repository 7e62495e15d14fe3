"""Tokens of chunked texts against the tokenizer's own result on the whole text."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from rfmstore.llm.token_counts import count_tokens, load_encoder, token_ids
from tests.llm.corpora import invented_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return load_encoder(file.read())


def awkward_texts() -> list[str]:
    """Made-up texts that are hard to cut: long runs, rare characters, spelled special tokens."""
    draw = random.Random(5)
    pool = ["the ", "ing", " ", "  ", "\n", "\t", "a", "aa", "é", "漢", "𝄞", "▁", "<s>", "<0x41>", "1", "0", "\x00", "ß.", "é"]
    mixed = ["".join(draw.choice(pool) for _ in range(draw.randint(0, 400))) for _ in range(60)]
    return mixed + ["", " ", "a" * 999, " " * 777, "ab" * 500, "漢" * 300, "𝄞" * 100, "\n" * 500, "=" * 640 + "the" * 99]


@pytest.mark.parametrize("chunk, overlap", [(7, 1), (40, 4), (64, 16), (1000, 2)])
def test_chunks_give_the_tokens_of_the_whole_text(encoder, chunk, overlap):
    encode, covered = encoder
    for text in awkward_texts():
        assert token_ids(text, encode, covered, chunk, overlap).tolist() == encode(text), text[:60]


def test_counts_of_every_row(spark):
    rows = invented_texts(3) + [(None, "no id"), (3, "again"), (7000, "ab é\n" * 60_000), (7001, "x" * 300_000)]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, n_tokens string, n_bytes int")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [(i, len((text or "").encode()), len(library.encode(text or ""))) for i, text in rows]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, count_tokens(docs, MODEL).collect()), key=key) == sorted(want, key=key)


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []
