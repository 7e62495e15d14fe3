"""Spelling variants of words: which frequent word each rarer one most likely stands for.

Words are points whose coordinates are their letter counts. One inserted, deleted or replaced letter
raises at most one count and lowers at most one, each by one, so the near words of a word lie in a
small box around it. K-d trees, one for each word length, prune everything outside that box; the
order of the letters is compared for what is left. The upper part of the trees deals the words into
cells, which Spark searches in parallel; within a cell a tree of its own goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rfmstore.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

DIMENSIONS = 64  # letters that are a multiple of it apart share a count
CELL_WORDS = 8192
LEAF_WORDS = 16
SAMPLE_WORDS = 50_000  # the upper trees are fitted on one to two times so many; all words are searched
COMPARED = 1 << 22  # letters compared at a time

# A tree is a leaf's number or (dimension, greatest count on the left, left, right).
Tree = int | tuple


def letter_runs(docs: DataFrame, at_least: int = 1) -> DataFrame:
    """One row (doc_id, word) for each longest run of Latin letters of every text; A-Z is lower-cased.

    Runs of fewer than ``at_least`` letters are left out; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{at_least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def letters(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    rows = np.arange(len(codes))[:, None] * DIMENSIONS + codes % DIMENSIONS
    return np.bincount(rows.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)


def grow_tree(counts: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
    """Halve the points, along the count that varies most, down to ``leaf`` points; also each point's leaf."""
    places = np.zeros(len(counts), np.int64)
    leaves = 0

    def grow(rows: np.ndarray) -> Tree:
        nonlocal leaves
        own = counts[rows]
        dimension = int(own.var(0).argmax()) if len(rows) > leaf else 0
        column = own[:, dimension] if len(rows) else own[:0]
        if len(rows) <= leaf or column.min() == column.max():
            places[rows] = leaves
            leaves += 1
            return leaves - 1
        middle = int(np.median(column))
        value = min((v for v in (middle - 1, middle) if column.min() <= v < column.max()),
                    key=lambda v: abs(2 * np.count_nonzero(column <= v) - len(rows)))
        low = column <= value
        return dimension, value, grow(rows[low]), grow(rows[~low])

    return grow(np.arange(len(counts))), places


def reach(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each leaf, the points that some ``more`` letters and ``fewer`` of their own can take into it."""
    none = np.zeros(len(counts), np.int32)
    stack = [(tree, np.arange(len(counts)), none, none, {}, {})]  # points, letters gained and lost, box
    while stack:
        node, rows, gained, lost, least, most = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        dimension, value, left, right = node
        column = counts[rows, dimension]
        missing = lambda count: np.maximum(count - column, 0)
        excess = lambda count: np.maximum(column - count, 0)
        up, down = missing(value + 1), excess(value)
        if dimension in least:
            up = up - missing(least[dimension])
        if dimension in most:
            down = down - excess(most[dimension])
        up, down = gained + up, lost + down
        fit = up <= more
        stack.append((right, rows[fit], up[fit], lost[fit], {**least, dimension: value + 1}, most))
        fit = down <= fewer
        stack.append((left, rows[fit], gained[fit], down[fit], least, {**most, dimension: value}))


def one_edit_apart(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ by one letter: replaced, or inserted into ``first``."""
    length = first.shape[1]
    if second.shape[1] == length:
        return np.count_nonzero(first != second, axis=1) == 1
    head = np.logical_and.accumulate(first == second[:, :length], axis=1).sum(1)
    tail = np.logical_and.accumulate((first == second[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= length


def near_rows(points: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, point) that are one edit apart; queries are as long as points or one shorter."""
    found = [np.zeros((2, 0), np.int64)]
    if len(points) and len(queries):
        tree, places = grow_tree(letter_counts(points), LEAF_WORDS)
        order = np.argsort(places, kind="stable")
        bounds = np.searchsorted(places[order], np.arange(places.max() + 2))
        fewer = int(queries.shape[1] == points.shape[1])
        for leaf, rows in reach(tree, letter_counts(queries), 1, fewer):
            own = order[bounds[leaf] : bounds[leaf + 1]]
            step = max(1, COMPARED // (len(own) * points.shape[1]))
            for start in range(0, len(rows), step):
                some = rows[start : start + step]
                left, right = np.repeat(some, len(own)), np.tile(own, len(some))
                near = one_edit_apart(queries[left], points[right])
                found.append(np.stack([left[near], right[near]]))
    return tuple(np.concatenate(found, 1))


class Cells:
    """The upper k-d trees, one for each word length; lengths that the sample lacks are one cell."""

    def __init__(self, sample: list[str], leaf: int):
        by_length: dict[int, list[str]] = {}
        for word in sorted(sample):
            by_length.setdefault(len(word), []).append(word)
        self.trees = {n: grow_tree(letter_counts(letters(words, n)), leaf)[0] for n, words in by_length.items()}

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word in its own cell (role 0), and in others where near words may be (role 1, or 2 if longer)."""
        for batch in batches:
            words = np.array(batch["word"].to_pylist(), object)
            sizes = np.array([len(word) for word in words])
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                counts = letter_counts(letters(words[rows].tolist(), length))
                tree, longer = self.trees.get(length, 0), self.trees.get(length + 1, 0)
                home = np.zeros(len(rows), np.int64)
                for cell, own in reach(tree, counts, 0, 0):
                    home[own] = cell
                found = []
                for cell, own in reach(tree, counts, 1, 1):
                    own = own[home[own] <= cell]  # two cells meet once
                    found.append((length, cell, own, np.where(home[own] == cell, 0, 1)))
                for cell, own in reach(longer, counts, 1, 0):
                    found.append((length + 1, cell, own, np.full(len(own), 2)))
                for size, cell, own, role in found:
                    picked = batch.select(["word", "n"]).take(pa.array(rows[own]))
                    same = lambda x: pa.array(np.full(len(own), x, np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [same(size), same(cell), pa.array(role), *picked.columns],
                        ["length", "cell", "role", "word", "n"])


def near_in_cell(table: pa.Table) -> pa.Table:
    """All near words that one cell brings together, each pair in both directions."""
    length, role = table["length"][0].as_py(), table["role"].to_numpy()
    rows = np.concatenate([np.flatnonzero(role == x) for x in range(3)])
    points, others, shorter = np.bincount(role, minlength=3).tolist()
    words = table["word"].take(pa.array(rows)).to_pylist()
    same = letters(words[: points + others], length)
    left, right = near_rows(same[:points], same)
    once = (left >= points) | (left < right)
    left, right = left[once], right[once]
    more, longer = near_rows(same[:points], letters(words[points + others :], length - 1))
    left, right = np.append(left, more + points + others), np.append(right, longer)
    one, two = pa.array(rows[np.append(left, right)]), pa.array(rows[np.append(right, left)])
    return pa.table([table["word"].take(one), table["word"].take(two), table["n"].take(two)], names=["word", "near", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every two of the distinct words (word, n) that are one edit apart: word, near, and n of near."""
    total = words.count()
    drawn = F.pmod(F.xxhash64("word"), F.lit(max(1, total // SAMPLE_WORDS))) == 0
    sample = [row.word for row in words.where(drawn).select("word").collect()]
    cells = Cells(sample, max(1, CELL_WORDS * len(sample) // max(total, 1)))
    routed = words.select("word", F.col("n").cast("long")).mapInArrow(
        cells.route, "length long, cell long, role long, word string, n long")
    return routed.groupBy("length", "cell").applyInArrow(near_in_cell, "word string, near string, n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the end: word, root. Each step joins the way so far with itself."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = cut_lineage(roots.join(onward, "root", "left"))
        if further.where("beyond is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("beyond", "root").alias("root"))


def spelling_forms(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The likely spelling of every word that is long and frequent enough.

    ``occurrences`` has a column ``word`` and one row for each time a word occurs; other columns are
    ignored, and so are null and short words. Two words are near if one inserted, deleted or replaced
    character turns one into the other. A word's form is its most frequent near word (of equally
    frequent ones the first in code-point order) if that is at least ``ratio`` times as frequent.
    Returns one row per word: word, form, root (the end of the chain of forms; the word itself if it
    has none), n (occurrences), n_near (near words) and form_n (occurrences of the form).
    """
    words = cut_lineage(
        occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    found = cut_lineage(found.select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
