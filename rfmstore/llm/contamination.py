"""Finding benchmark items in training documents, by BM25 over an inverted index of the items.

Every passage of every document is a query. As in block-max WAND, an item's lightest words, which
cannot lift it over the threshold, have no postings, and blocks of passage words give an upper
bound of each item's score. Only passages whose bound reaches the threshold are scored in full,
and hits are confirmed by the words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rfmstore.llm.near_duplicates import pieces
from rfmstore.llm.units import PLAIN_WORDS, Units, gram_codes, word_units
from rfmstore.session import cut_lineage

PART_WORDS = 64
BLOCK_WORDS = PART_WORDS  # a passage is two blocks, so every part lies whole in some passage
LIGHT_SHARE = 0.3
ITEMS_PER_INDEX = 1000
INDEXES_PER_PASS = 16
SHINGLE = 5
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before "Answer:" if it has that, else before its last sentence.

    The answer of a text without sentences is its last quarter.
    """
    if marked := re.search(r"\banswer\s*:", text, re.I):
        return text[: marked.start()], text[marked.end() :]
    ends = [m.end() for m in re.finditer(r"[.?!]\s+(?=\S)", text)]
    words = text.split()
    if ends and len(text[ends[-1] :].split()) >= SHINGLE and len(text[: ends[-1]].split()) >= SHINGLE:
        return text[: ends[-1]], text[ends[-1] :]
    cut = len(words) - max(1, len(words) // 4)
    return " ".join(words[:cut]), " ".join(words[cut:])


def shingles(text: str) -> np.ndarray:
    """Distinct codes of five consecutive words, or of all words of a shorter text."""
    codes = word_units(pa.array([text]), PLAIN_WORDS).codes
    return np.unique(gram_codes(codes, min(SHINGLE, len(codes)))) if len(codes) else codes


def item_parts(texts: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(item, distinct words, how often each occurs) of all parts of the items."""
    units = word_units(texts, PLAIN_WORDS)
    parts = []
    for item, (start, stop) in enumerate(zip(units.bounds[:-1], units.bounds[1:])):
        for at in range(start, stop, PART_WORDS):
            begin = max(start, min(at, stop - PART_WORDS))
            codes = units.codes[begin : min(stop, begin + PART_WORDS)]
            parts.append((item, *np.unique(codes, return_counts=True)))
    return parts


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many parts each word occurs; the row without a word counts parts and their words."""
    for batch in batches:
        parts = item_parts(batch["text"])
        if parts:
            words, spread = np.unique(np.concatenate([p[1] for p in parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *words.view(np.int64).tolist()], pa.int64()),
                 pa.array([len(parts), *spread.tolist()], pa.int64()),
                 pa.array([int(sum(p[2].sum() for p in parts)), *[0] * len(words)], pa.int64())],
                ["word", "parts", "length"])


@dataclass
class WordCounts:
    """Counts over the whole benchmark: its parts, their mean length, and the parts with each word."""

    parts: int
    mean: float
    words: np.ndarray
    spread: np.ndarray


@dataclass
class ItemIndex:
    """Up to ITEMS_PER_INDEX items: their words, postings, and what confirms a hit.

    ``parts`` has an item's number, its words' numbers and their shares of its score. The
    postings of word w are the parts and shares from ``starts[w]`` to ``starts[w + 1]``.
    """

    item_ids: list[int]
    parts: list[tuple[int, np.ndarray, np.ndarray]]
    words: np.ndarray
    starts: np.ndarray
    posted: np.ndarray
    shares: np.ndarray
    light: np.ndarray
    sides: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[tuple[int, str]], counts: WordCounts, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
        """BM25 weights of every word in every part of an item, as shares of the part's total."""
        parts = item_parts(pa.array([text for _, text in items], pa.string()))
        words = np.unique(np.concatenate([p[1] for p in parts]))
        spread = counts.spread[np.searchsorted(counts.words, words)]
        rarity = np.log(1 + (counts.parts - spread + 0.5) / (spread + 0.5))
        weighed, heavy = [], []
        light = np.zeros(len(parts))
        for number, (item, codes, times) in enumerate(parts):
            at = np.searchsorted(words, codes)
            weight = rarity[at] * times * (k1 + 1) / (times + k1 * (1 - b + b * times.sum() / counts.mean))
            share = weight / weight.sum()
            order = np.argsort(share, kind="stable")
            few = np.cumsum(share[order]) <= LIGHT_SHARE
            light[number] = share[order[few]].sum()
            kept = order[~few]
            heavy.append((at[kept], np.full(len(kept), number), share[kept]))
            weighed.append((item, at, share))
        word, posted, shares = (np.concatenate(x) for x in zip(*heavy))
        order = np.argsort(word, kind="stable")
        starts = np.searchsorted(word[order], np.arange(len(words) + 2))  # the last is for other words
        sides = [tuple(map(shingles, question_and_answer(text))) for _, text in items]
        return cls([i for i, _ in items], weighed, words, starts, posted[order], shares[order], light, sides)

    def candidates(self, numbers: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, int]]:
        """(text, first word, last word, part) wherever a part's bound reaches the threshold."""
        sizes = np.diff(bounds)
        blocks = -(-sizes // BLOCK_WORDS)
        first_block = np.concatenate([[0], np.cumsum(blocks)])
        text_of_block = np.repeat(np.arange(len(sizes)), blocks)
        count = self.starts[numbers + 1] - self.starts[numbers]
        hits = np.flatnonzero(count)
        text = np.searchsorted(bounds, hits, side="right") - 1
        block = first_block[text] + (hits - bounds[text]) // BLOCK_WORDS
        count = count[hits]
        post = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        post += np.repeat(self.starts[numbers[hits]], count)
        place = np.repeat(block, count) * len(self.parts) + self.posted[post]
        bound = np.bincount(place, self.shares[post], len(text_of_block) * len(self.parts))
        bound = bound.reshape(-1, len(self.parts))
        follows = text_of_block[1:] == text_of_block[:-1]
        bound[:-1][follows] += bound[1:][follows]
        for i, part in np.argwhere(bound + self.light >= threshold - 1e-6).tolist():
            owner = int(text_of_block[i])
            start = int(bounds[owner] + (i - first_block[owner]) * BLOCK_WORDS)
            yield owner, start, min(start + 2 * BLOCK_WORDS, int(bounds[owner + 1])), part

    def search(self, units: Units, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item id, score, question and answer overlap) of every item found in a text."""
        place = np.minimum(np.searchsorted(self.words, units.codes), len(self.words) - 1)
        numbers = np.where(self.words[place] == units.codes, place, len(self.words))
        best: dict[tuple[int, int], float] = {}
        for text, start, stop, part in self.candidates(numbers, units.bounds, threshold):
            item, words, shares = self.parts[part]
            score = float(shares[np.isin(words, numbers[start:stop])].sum())
            if score >= threshold:
                best[text, item] = max(best.get((text, item), 0.0), score)
        for (text_number, item), score in sorted(best.items()):
            codes = units.codes[units.bounds[text_number] : units.bounds[text_number + 1]]
            shares = []
            for side in self.sides[item]:
                size = min(SHINGLE, len(codes)) if len(side) > 1 else None
                shares.append(self._share(side, codes, item, size))
            if min(shares) >= overlap:
                yield text_number, self.item_ids[item], min(1.0, score), *shares

    def _share(self, side: np.ndarray, codes: np.ndarray, item: int, size: int | None) -> float:
        """How much of one side of an item a text holds."""
        if not len(side):
            return 1.0
        sizes = [size] if size else range(1, SHINGLE + 1)  # a single shingle may be shorter
        return max(float(np.isin(side, gram_codes(codes, n)).mean()) for n in sizes)


def item_indexes(benchmark: DataFrame) -> Iterator[list[ItemIndex]]:
    """Indexes of all items that have words, INDEXES_PER_PASS at a time.

    Words are counted over all items, so that scores don't depend on how items are dealt.
    """
    items = benchmark.where(r"text rlike '[^\\s\\p{Punct}]'").select(F.col("item_id").cast("long"), "text").distinct()
    count = -(-items.count() // (ITEMS_PER_INDEX // 2))
    dealt = items.withColumn("number", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, count))))
    if not count:
        return
    count_in = lambda rows: rows.select("text").mapInArrow(count_words, "word long, parts long, length long")
    spread = cut_lineage(count_in(items).groupBy("word").agg(F.sum("parts").alias("parts"), F.sum("length").alias("length")))
    total = spread.where("word is null").first()
    for first in range(0, count, INDEXES_PER_PASS):
        wanted = dealt.where(F.col("number").between(first, first + INDEXES_PER_PASS - 1))
        shares = defaultdict(list)
        for item_id, text, number in wanted.collect():
            shares[number].append((item_id, text))
        known = spread.join(count_in(wanted).select("word").distinct(), "word", "left_semi").select("word", "parts").toArrow()
        words = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        counts = WordCounts(total.parts, total.length / total.parts, words[order], known["parts"].to_numpy()[order])
        yield [ItemIndex.build(share, counts) for share in shares.values()]


def hits_in(
    batch: pa.RecordBatch, indexes: list[ItemIndex], threshold: float, overlap: float
) -> list[tuple[int, int, float, float, float]]:
    """What all indexes find in a batch's texts; the words are split once."""
    units = word_units(batch["text"], PLAIN_WORDS)
    return [hit for index in indexes for hit in index.search(units, threshold, overlap)]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6
) -> DataFrame:
    """Every benchmark item (item_id, text) that a document holds.

    Returns doc_id, item_id, score (the best passage's BM25 score as a share of the item's own)
    and the shares of the question's and the answer's shingles found in the document. Words are
    compared without case and ASCII punctuation. Null texts hold and are nothing; items without
    words are passed over; rows that share an id are judged each on its own. One pass over the
    documents searches INDEXES_PER_PASS indexes of up to ITEMS_PER_INDEX items.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")

    def search_pass(indexes: list[ItemIndex]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch):
                    columns = list(zip(*hits_in(part, indexes, threshold, overlap))) or [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                         *(pa.array(x, pa.float64()) for x in columns[2:])],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.mapInArrow(search, FOUND)

    nothing = docs.sparkSession.createDataFrame([], FOUND)
    return reduce(DataFrame.unionByName, map(search_pass, item_indexes(benchmark)), nothing)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are judged one by one in a single pass without a shuffle, so a null or repeated doc_id
    makes no difference; null texts stay.
    """

    def without(indexes: list[ItemIndex]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[hit[0] for hit in hits_in(part, indexes, threshold, overlap)]] = False
                    yield part.filter(pa.array(clean))

        return keep

    for indexes in item_indexes(benchmark):
        docs = docs.mapInArrow(without(indexes), docs.schema)
    return docs
