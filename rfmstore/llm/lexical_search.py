"""The documents that rank highest for each of a set of queries, found by scanning the texts.

There is no index of the documents. All terms of the queries form one Aho-Corasick automaton; every
term is guarded by a boundary on both sides, so that it matches whole terms only. The automaton runs
over the texts twice: first to count how many documents hold each term, then to score. A term's
output leads to the queries that hold it, and each task keeps only its best documents per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rfmstore.llm.units import text_buffer

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Queries are searched in blocks of about so many bytes of terms, one automaton each.
BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 22

Terms = list[tuple[int, str, int]]  # query number, term, repeats


def boundary_table() -> np.ndarray:
    """Maps bytes so that A-Z is lower-cased and every byte outside a term is a space."""
    table = np.full(256, 32, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


BOUNDARIES = boundary_table()


def guarded_texts(texts: pa.Array) -> Iterator[tuple[int, Iterator[str]]]:
    """Per text: its number of terms, and the text in pieces that begin and end with a boundary."""
    data, bounds = text_buffer(texts)
    data = BOUNDARIES[data]
    starts = data != 32
    starts[1:] &= data[:-1] == 32
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        first = int(start < stop and data[start] != 32)  # a term may begin where the text does
        yield first + int(np.count_nonzero(starts[start + 1 : stop])), pieces(data[start:stop])


def pieces(data: np.ndarray) -> Iterator[str]:
    """Cut a text at boundaries into pieces of about PIECE_BYTES."""
    text = b" %b " % data.tobytes()
    start = 0
    while start < len(text) - 1:
        stop = text.find(b" ", min(start + PIECE_BYTES, len(text) - 1))
        yield text[start : stop + 1].decode("utf-8")
        start = stop


def term_automaton(vocabulary: list[str]) -> ahocorasick.Automaton:
    """Finds every term of the vocabulary between two boundaries; its output is the term's number."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(vocabulary):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def count_hits(automaton: ahocorasick.Automaton, parts: Iterator[str]) -> Counter[int]:
    """How often each term occurs in a text."""
    hits: Counter[int] = Counter()
    for part in parts:
        hits.update(number for _, number in automaton.iter(part))
    return hits


def collection_counts(docs: DataFrame, vocabulary: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(vocabulary)
        holding = np.zeros(len(vocabulary), np.int64)
        filled = terms = 0
        for batch in batches:
            for size, parts in guarded_texts(batch["text"]):
                if size:
                    filled, terms = filled + 1, terms + size
                    holding[list(count_hits(automaton, parts))] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, [-2, -1])), pa.array(np.append(holding[held], [filled, terms]))],
            ["term", "documents"])

    sums = docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    found = dict(map(tuple, sums.collect()))  # one row per term of the queries
    holding = np.array([found.get(number, 0) for number in range(len(vocabulary))], np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


class BestScores:
    """The ``k`` best documents of each query seen so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.room = k, 2 * k * queries + 1024
        self.rows: list[np.ndarray] = []  # of query, id and score
        self.waiting = 0
        self.least = np.ones(queries, np.int64)  # a score that a newcomer must reach

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        fit = np.flatnonzero(scores >= self.least)
        if len(fit):
            self.rows.append(np.stack([fit, np.full(len(fit), doc_id), scores[fit]]))
            self.waiting += len(fit)
            if self.waiting > self.room:
                self.waiting = self.best().shape[1]

    def best(self) -> np.ndarray:
        rows = np.concatenate([np.zeros((3, 0), np.int64), *self.rows], 1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[2]
        self.rows = [rows[:, place < self.k]]
        return self.rows[0]


def score_batches(
    items: list[int], terms: Terms, vocabulary: list[str], counts: tuple[int, int, np.ndarray], k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of every query within one task: (item_id, doc_id, score)."""
    filled, total, holding = counts
    number = {term: i for i, term in enumerate(vocabulary)}
    weights = [math.floor(1000 * math.log((2 * filled + 2) / (2 * x + 1))) for x in holding.tolist()]
    # Queries by term: those of term t lie at outputs[t] : outputs[t + 1].
    listed = sorted((number[term], query, repeats) for query, term, repeats in terms)
    outputs = np.searchsorted([x[0] for x in listed], np.arange(len(vocabulary) + 1))
    holders = np.array([x[1] for x in listed], np.int64)
    worth = np.array([weights[term] * repeats for term, _, repeats in listed], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(vocabulary)
        best = BestScores(len(items), k)
        for batch in batches:
            for doc_id, (size, parts) in zip(batch["doc_id"].to_pylist(), guarded_texts(batch["text"])):
                hits = count_hits(automaton, parts) if size else None
                if not hits:
                    continue
                length = 75 + 25 * size * filled // total
                found = np.fromiter(hits.keys(), np.int64, len(hits))
                times = np.fromiter(hits.values(), np.int64, len(hits))
                part = 1_000_000_000 * times // (1000 * times + 12 * length)
                starts, sizes = outputs[found], outputs[found + 1] - outputs[found]
                ends = np.cumsum(sizes)
                at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
                scores = np.zeros(len(items), np.int64)
                np.add.at(scores, holders[at], worth[at] * np.repeat(part, sizes))
                best.add(doc_id, scores)
        queries, ids, scores = best.best()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(items, np.int64)[queries]), pa.array(ids), pa.array(scores)],
            ["item_id", "doc_id", "score"])

    return score


def query_terms(queries: DataFrame) -> DataFrame:
    """The terms of every query and how often each occurs in it: item_id, term, repeats."""
    terms = F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0)))
    return queries.where("item_id is not null").select(F.col("item_id").cast("long"), terms.alias("term")).groupBy(
        "item_id", "term").agg(F.count("*").alias("repeats"))


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest BM25 score above 0 for each query (all, if fewer).

    Terms are runs of letters, digits and characters beyond ASCII; A-Z is lower-cased. Scores are
    whole numbers: a term weighs floor(1000 ln((2N + 2) / (2df + 1))) among N documents that have
    terms, and counts in a document by its occurrences and the document's length (k1 1.2, b 0.25).
    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored. Returns
    item_id, rank (from 1), doc_id and score; equal scores are ordered by doc_id. A null or empty
    text has no terms. Documents without an id count for the weights but are never returned, and
    rows that repeat an id are documents of their own. Rows of queries that share an item_id are one
    query; those without an id are left out.

    The queries' terms go to all executors in blocks of bounded size; the texts are scanned twice
    for each block.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    terms = query_terms(queries).cache()
    try:
        size = terms.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
        blocks = -(-size // BLOCK_BYTES)
        block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
        found = [best_of_block(docs, terms.where(block == number).collect(), k) for number in range(blocks)]
    finally:
        terms.unpersist()
    found = [x for x in found if x is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_of_block(docs: DataFrame, rows: list, k: int) -> DataFrame | None:
    """Every task's best documents for one block of queries: item_id, doc_id, score."""
    if not rows:
        return None
    items = sorted({row.item_id for row in rows})
    place = {item: number for number, item in enumerate(items)}
    terms = [(place[row.item_id], row.term, row.repeats) for row in rows]
    vocabulary = sorted({row.term for row in rows})
    counts = collection_counts(docs, vocabulary)
    return docs.where("doc_id is not null").mapInArrow(
        score_batches(items, terms, vocabulary, counts, k), "item_id long, doc_id long, score long")
