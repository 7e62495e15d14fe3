"""Finding every window of consecutive units that also occurs earlier in the corpus.

The corpus is dealt into blocks of bounded size. Of each window the run of ``gram`` units with
the smallest code is its anchor, so equal windows have equal anchors, and neighbouring windows
mostly share one. Four steps follow, each grouped by block or by anchor bucket:

1. every block sends the codes of its anchors to their buckets;
2. the buckets answer which anchors occur more than once in the corpus;
3. the blocks send the texts around those anchors (fragments), one per distinct text, to the
   buckets, where a caller's function compares the texts themselves;
4. the blocks receive, for each fragment, which of its windows occur earlier elsewhere.

A text shared by many documents is sent once per block, so hot passages do not fill a bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rfmstore.llm.units import MULTIPLIERS, Units, gram_codes, mix

BLOCK_BYTES = 8_000_000
LEAST_BLOCK_BYTES = 1_000_000
BUCKETS_PER_BLOCK = 4
PIECE = 1 << 16
LAST_ID = np.iinfo(np.int64).max

KEY_ROWS = "bucket int, block int, payload binary"
ANSWER_ROWS = "block int, bucket int, payload binary"


@dataclass
class Fragments:
    """Texts around shared anchors: each holds ``counts`` windows; the lists run in parallel."""

    anchors: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    texts: list[bytes]


@dataclass(frozen=True)
class WindowSearch:
    """What counts as a repeat: window length, anchor size, units, and the text comparison.

    ``compare`` gets a bucket's fragments and returns a 64-bit mask for each, bit i set if its
    i-th window occurs earlier. With ``within_document`` an earlier place in the same document
    counts as well as a smaller document id.
    """

    length: int
    gram: int
    split: Callable[[pa.ChunkedArray], Units]
    compare: Callable[[Fragments], np.ndarray]
    within_document: bool


def block_count(docs: DataFrame, text: str = "text") -> int:
    """Blocks of at most about BLOCK_BYTES; smaller ones if that keeps more tasks busy."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-total // BLOCK_BYTES), min(tasks, total // LEAST_BLOCK_BYTES))


def find_anchors(units: Units, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first window, number of windows, anchor code."""
    span = length - gram + 1
    first, count, code = [], [], []
    total = len(units.codes)
    edges = np.zeros(total + 1, np.int8)
    sizes = np.diff(units.bounds)
    whole = sizes >= length
    edges[units.bounds[:-1][whole]] += 1
    edges[units.bounds[1:][whole] - length + 1] -= 1
    valid = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    for start in range(0, max(0, total - length + 1), PIECE):
        codes = gram_codes(units.codes[start : start + PIECE + length - 1], gram)
        low = (codes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(codes), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if rest := span - width:
            low = np.minimum(low[:-rest], low[rest:])
        at = low & np.uint64(0xFFFFFFFF)
        use = valid[start : start + len(at)]
        turn = np.ones(len(at) + 1, bool)
        turn[1:-1] = (at[1:] != at[:-1]) | (use[1:] != use[:-1])
        turns = np.flatnonzero(turn)
        runs = np.flatnonzero(use[turns[:-1]])
        first.append(turns[runs] + start)
        count.append(turns[runs + 1] - turns[runs])
        code.append(mix(codes[at[turns[runs]].astype(np.int64)]))  # smallest codes, spread again
    if not first:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(first), np.concatenate(count), np.concatenate(code)


def bucket_edges(sorted_codes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted codes; buckets split the code range evenly."""
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_codes, limits), [len(sorted_codes)]])


class Block:
    """One block's documents in a fixed order, so that every step numbers fragments alike."""

    def __init__(self, table: pa.Table, search: WindowSearch):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.search = search
        self.doc_ids = table["doc_id"]
        self.ids = table["doc_id"].fill_null(LAST_ID).to_numpy().astype(np.int64)
        self.units = search.split(table["text"])
        first, count, code = find_anchors(self.units, search.length, search.gram)
        order = np.argsort(code, kind="stable")
        self.first, self.count, self.code = first[order], count[order], code[order]
        fresh = np.ones(len(code), bool)
        fresh[1:] = self.code[1:] != self.code[:-1]
        self.heads = np.flatnonzero(fresh)

    def anchor_rows(self, block: int, buckets: int) -> pa.Table:
        """The block's distinct anchor codes for each bucket, and which of them it repeats."""
        codes = self.code[self.heads]
        again = np.diff(np.append(self.heads, len(self.code))) > 1
        edges = bucket_edges(codes, buckets)
        rows = [
            (i, np.int64(b - a).tobytes() + codes[a:b].tobytes() + np.packbits(again[a:b]).tobytes())
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))
            if b > a
        ]
        return packed_rows("bucket", [i for i, _ in rows], "block", block, [p for _, p in rows])

    def keep_shared(self, answers: pa.Table, buckets: int) -> None:
        """Keep only the fragments around anchors that the buckets found more than once.

        Equal fragments are then numbered once, by code; the smallest place stands for them.
        """
        edges = bucket_edges(self.code[self.heads], buckets)
        shared = np.zeros(len(self.heads), bool)
        for bucket, payload in zip(answers["bucket"].to_pylist(), answers["payload"].to_pylist()):
            a, b = edges[bucket], edges[bucket + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(payload, np.uint8), count=b - a)
        sizes = np.diff(np.append(self.heads, len(self.code)))
        kept = np.repeat(shared, sizes)
        self.first, self.count, self.code = self.first[kept], self.count[kept], self.code[kept]
        content = self._content_codes()
        order = np.lexsort((self.first, content, self.code))
        self.first, self.count, self.code = self.first[order], self.count[order], self.code[order]
        content = content[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (self.code[1:] != self.code[:-1]) | (content[1:] != content[:-1])
        self.heads = np.flatnonzero(fresh)
        self.group = np.cumsum(fresh) - 1

    def _content_codes(self) -> np.ndarray:
        """A second 64-bit code over a fragment's whole text, from grams that cover it."""
        gram = self.search.gram
        extent = self.count + self.search.length - 1
        total = extent.astype(np.uint64)
        codes = self.units.codes
        for piece in range(0, int(extent.max(initial=0)), gram):
            place = self.first + np.minimum(piece, extent - gram)
            part = np.zeros(len(place), np.uint64)
            for i in range(gram):
                part = (part ^ codes[place + i].astype(np.uint64)) * MULTIPLIERS[2]
                part ^= part >> np.uint64(30)
            total = (total ^ part) * MULTIPLIERS[0]
            total ^= total >> np.uint64(32)
        return total

    def document_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.units.bounds, places, side="right") - 1

    def fragment_rows(self, block: int, buckets: int) -> pa.Table:
        """One fragment per distinct text, packed for each bucket."""
        first, count, code = (x[self.heads] for x in (self.first, self.count, self.code))
        edges = bucket_edges(code, buckets)
        document = self.document_of(first)
        begin, end = self.units.extent(first, count + self.search.length - 1)
        columns = (code, self.ids[document] if len(first) else first,
                   first - self.units.bounds[document], count, end - begin)
        numbers, payloads = [], []
        for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                text = b"".join(self.units.data[begin[i] : end[i]].tobytes() for i in range(a, b))
                parts = [np.array([b - a], np.int64), columns[0][a:b], columns[1][a:b]]
                parts += [columns[2][a:b].astype(np.uint32), columns[3][a:b].astype(np.uint8)]
                parts += [columns[4][a:b].astype(np.uint32)]
                payloads.append(b"".join(x.tobytes() for x in parts) + text)
                numbers.append(bucket)
        return packed_rows("bucket", numbers, "block", block, payloads)

    def covered(self, answers: pa.Table, buckets: int) -> np.ndarray:
        """Which units lie in a window that occurs earlier."""
        masks = np.zeros(len(self.heads), np.uint64)
        edges = bucket_edges(self.code[self.heads], buckets)
        for bucket, payload in zip(answers["bucket"].to_pylist(), answers["payload"].to_pylist()):
            masks[edges[bucket] : edges[bucket + 1]] = np.frombuffer(payload, np.uint64)
        mine = masks[self.group]
        head = self.heads[self.group]
        later = np.arange(len(head)) != head
        if not self.search.within_document and len(head):
            document = self.ids[self.document_of(self.first)]
            later = document != document[head]
        mine[later] = np.uint64(0xFFFFFFFFFFFFFFFF)
        edges = np.zeros(len(self.units.codes) + 1, np.int16)  # at most ``length`` overlap
        for place in range(int(self.count.max(initial=0))):
            hit = (place < self.count) & ((mine >> np.uint64(place)) & np.uint64(1)).astype(bool)
            np.add.at(edges, self.first[hit] + place, 1)
            np.add.at(edges, self.first[hit] + place + self.search.length, -1)
        return np.cumsum(edges[:-1], dtype=np.int16) > 0


def packed_rows(
    many: str, numbers: list[int], one: str, number: int, payloads: list[bytes]
) -> pa.Table:
    """Rows of (bucket, block, payload) or (block, bucket, payload), in the order named."""
    return pa.table({
        many: pa.array(numbers, pa.int32()),
        one: pa.array([number] * len(numbers), pa.int32()),
        "payload": pa.array(payloads, pa.binary()),
    })


def shared_anchors(table: pa.Table) -> pa.Table:
    """In one bucket: for every block, which of its anchors occur more than once anywhere."""
    parts = []
    for payload in table["payload"].to_pylist():
        size = int(np.frombuffer(payload, np.int64, 1)[0])
        again = np.frombuffer(payload, np.uint8, offset=8 + size * 8)
        parts.append((np.frombuffer(payload, np.uint64, size, 8), again))
    codes = np.sort(np.concatenate([codes for codes, _ in parts]))
    double = np.unique(codes[1:][codes[1:] == codes[:-1]])
    payloads = []
    for codes, again in parts:
        place = np.minimum(np.searchsorted(double, codes), max(0, len(double) - 1))
        shared = double[place] == codes if len(double) else np.zeros(len(codes), bool)
        shared |= np.unpackbits(again, count=len(codes)).astype(bool)
        payloads.append(np.packbits(shared).tobytes())
    return answer_rows(table, payloads)


def answer_rows(table: pa.Table, payloads: list[bytes]) -> pa.Table:
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "payload": pa.array(payloads, pa.binary())})


def unpack_fragments(payloads: list[bytes]) -> tuple[Fragments, list[int]]:
    """All fragments of a bucket, and how many each payload held."""
    columns: list[list[np.ndarray]] = [[], [], [], []]
    texts: list[bytes] = []
    sizes = []
    for payload in payloads:
        size = int(np.frombuffer(payload, np.int64, 1)[0])
        at = 8
        found = []
        for kind in (np.uint64, np.int64, np.uint32, np.uint8, np.uint32):
            found.append(np.frombuffer(payload, kind, size, at))
            at += size * np.dtype(kind).itemsize
        for column, values in zip(columns, found):
            column.append(values)
        ends = at + np.cumsum(found[4], dtype=np.int64)
        texts += [payload[a:b] for a, b in zip((ends - found[4]).tolist(), ends.tolist())]
        sizes.append(size)
    joined = [np.concatenate(x) for x in columns]
    return Fragments(joined[0], joined[1], joined[2], joined[3].astype(np.int64), texts), sizes


def map_recurring(
    docs: DataFrame,
    search: WindowSearch,
    finish: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finish`` to every block and the mask of its units that repeat earlier ones.

    ``docs`` has doc_id and text. Null ids sort after all others, null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = block_count(docs)
    buckets = blocks * BUCKETS_PER_BLOCK
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        "doc_id", "text",
    )

    def send_anchors(key, table):
        return Block(table, search).anchor_rows(key[0].as_py(), buckets)

    def send_fragments(key, table, answers):
        if not table.num_rows:
            return packed_rows("bucket", [], "block", 0, [])
        block = Block(table, search)
        block.keep_shared(answers, buckets)
        return block.fragment_rows(key[0].as_py(), buckets)

    def compare(table):
        fragments, sizes = unpack_fragments(table["payload"].to_pylist())
        masks = search.compare(fragments).astype(np.uint64)
        parts = np.split(masks, np.cumsum(sizes)[:-1])
        return answer_rows(table, [x.tobytes() for x in parts])

    def complete(key, table, answers):
        steps = np.array(answers["step"].to_pylist())
        block = Block(table, search)
        block.keep_shared(answers.filter(pa.array(steps == 1)), buckets)
        return finish(block, block.covered(answers.filter(pa.array(steps == 2)), buckets))

    by_block = dealt.groupBy("block")
    shared = (
        by_block.applyInArrow(send_anchors, KEY_ROWS)
        .groupBy("bucket").applyInArrow(shared_anchors, ANSWER_ROWS)
    )
    earlier = (
        by_block.cogroup(shared.groupBy("block")).applyInArrow(send_fragments, KEY_ROWS)
        .groupBy("bucket").applyInArrow(compare, ANSWER_ROWS)
    )
    answers = shared.withColumn("step", F.lit(1)).unionByName(earlier.withColumn("step", F.lit(2)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(complete, schema)
