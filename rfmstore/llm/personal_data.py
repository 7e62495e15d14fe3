"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

E-mail and IP addresses, card and phone numbers that match a pattern are always reported. Other
number-like or disguised mentions of any document join them if the random field says so:
its nodes are the mentions in text order and one for each set of look-alikes, which carries their
evidence once. Loopy message passing makes labels agree across the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile("[0-9@]")

NUMBER = re.compile(r"\(?[0-9][0-9 ().-]{5,24}[0-9](?![0-9])")
DISGUISED = re.compile(r"([\w.%+-]{1,64}) ?[(\[]at[)\]] ?([\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+)", re.I)
DISGUISE = re.compile(r"[(\[]at[)\]]", re.I)

SAME_TAIL = 7
SKIP_WEIGHT = 8.0
CHAIN_WEIGHT = 0.3
UNSEEN_WEIGHT = 4.0  # how much evidence a mention without a pattern needs
MOST_SWEEPS = 1000  # messages settle long before, unless they swing for ever
SPAN = "struct<kind: string, start: long, stop: long, base: boolean>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, stop) of all pattern matches, by kind and start; linear in the text."""
    if not HINT.search(text):
        return []
    found = []
    done = 0
    for match in HOST.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            found.append((0, start, done))
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


@dataclass(frozen=True)
class Mention:
    start: int
    stop: int
    label: int  # the kind of a pattern match, else OTHER
    known: bool
    look: str  # what kind of text it is
    key: str  # equal for look-alikes


def describe(text: str) -> tuple[str, str]:
    """A mention's shape (how its last digits are set apart), and its key."""
    digits = "".join(c for c in text if c.isdigit())
    if "@" in text or not digits or any(c.isalpha() for c in text):
        return "letters", re.sub(r"\W+|_|\b(?:at|dot)\b", "", text.lower())
    return re.sub("[0-9]", "9", text.lstrip("+")[-SAME_TAIL - 1 :]), digits[-SAME_TAIL:]


def mentions_of(text: str, base: list[tuple[int, int, int]]) -> list[Mention]:
    """Pattern matches and other candidates that don't overlap them, in text order."""
    taken = sorted((start, stop) for _, start, stop in base)
    found = [Mention(a, b, kind, True, *describe(text[a:b])) for kind, a, b in base]
    patterns = [NUMBER, DISGUISED] if DISGUISE.search(text) else [NUMBER]
    others = sorted(m.span() for pattern in patterns for m in pattern.finditer(text))
    at = 0
    for start, stop in others:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or stop <= taken[at][0]:
            found.append(Mention(start, stop, OTHER, False, *describe(text[start:stop])))
    return sorted(found, key=lambda m: (m.start, m.stop))


@dataclass(frozen=True)
class MentionField:
    """Node potentials by shape; the potentials of the two kinds of edges are constants."""

    potentials: dict[str, tuple[float, ...]]

    def beliefs(self, mentions: list[Mention]) -> np.ndarray:
        """The chance of every label for every mention, by sum-product message passing.

        Rows after those of the mentions belong to sets of look-alikes.
        """
        size = OTHER + 1
        times = Counter(m.key for m in mentions)
        shared = {key: len(mentions) + i for i, key in enumerate(k for k, n in times.items() if n > 1)}
        unseen = Counter(m.key for m in mentions if not m.known)
        nodes = np.zeros((len(mentions) + len(shared), size))
        edges = []
        for i, mention in enumerate(mentions):
            if mention.known:
                nodes[i] = -20.0
                nodes[i, mention.label] = 0.0
            else:  # look-alikes are one piece of evidence, however many there are
                evidence = np.array(self.potentials.get(mention.look, (0.0,) * size))
                evidence[OTHER] += UNSEEN_WEIGHT
                nodes[shared.get(mention.key, i)] += evidence / unseen[mention.key]
            if i:
                most = max(times[mention.key], times[mentions[i - 1].key])
                edges.append((i - 1, i, CHAIN_WEIGHT / most))
            if mention.key in shared:
                edges.append((shared[mention.key], i, SKIP_WEIGHT))
        if not edges:
            return np.exp(nodes - np.logaddexp.reduce(nodes, axis=1)[:, None])
        source = np.array([e[0] for e in edges] + [e[1] for e in edges])
        target = np.array([e[1] for e in edges] + [e[0] for e in edges])
        back = np.roll(np.arange(len(source)), len(edges))
        same = np.exp(np.array([e[2] for e in edges] * 2))[:, None] - 1
        messages = np.zeros((len(source), size))
        for _ in range(MOST_SWEEPS):
            total = nodes.copy()
            np.add.at(total, target, messages)
            carried = total[source] - messages[back]
            carried = np.exp(carried - carried.max(axis=1, keepdims=True))
            fresh = np.log(carried.sum(axis=1, keepdims=True) + same * carried)
            fresh -= fresh.max(axis=1, keepdims=True)
            moved = np.abs(fresh - messages).max()
            messages = 0.5 * (messages + fresh)
            if moved < 1e-3:
                break
        total = nodes.copy()
        np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1)[:, None])

    def spans(self, text: str | None) -> list[tuple[int, int, int, bool]]:
        """(kind, start, stop, from a pattern) of all personal data, by kind and start."""
        base = pattern_spans(text or "")
        found = [(*span, True) for span in base]
        mentions = mentions_of(text or "", base)
        if len(mentions) > len(base):
            for mention, chance in zip(mentions, self.beliefs(mentions)):
                label = int(chance.argmax())
                if not mention.known and label != OTHER and chance[label] >= 0.9:
                    found.append((label, mention.start, mention.stop, False))
        return sorted(found)


def train_field(docs: DataFrame, most_rows: int = 20_000) -> MentionField:
    """Learn which shapes go with which kind, from the pattern matches of a sample.

    About ``most_rows`` documents are picked by hash. Shapes leave out how a number begins, so
    that they describe it with and without the mark by which its pattern knows it. Look-alikes
    count once for each document, as what a pattern says of any of them.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    share = min(1.0, most_rows / max(1, docs.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < int(share * (1 << 50))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                mentions = mentions_of(text, pattern_spans(text))
                known = {m.key: m.label for m in mentions if m.known}
                looks = {(m.key, m.look) for m in mentions}
                seen.update((look, known.get(key, OTHER)) for key, look in looks)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()),
             pa.array(list(seen.values()), pa.int64())], ["look", "label", "times"])

    counted = texts.where(picked).select("text").mapInArrow(count, "look string, label int, times long")
    table: dict[str, np.ndarray] = {}
    for row in counted.groupBy("look", "label").agg(F.sum("times").alias("times")).collect():
        table.setdefault(row.look, np.ones(OTHER + 1))[row.label] += row.times
    return MentionField({look: tuple(np.log(n / n.sum()).tolist()) for look, n in table.items()})


def find_personal_data(docs: DataFrame, field: MentionField) -> DataFrame:
    """All personal data of every document: doc_id and spans (kind, start, stop, base).

    Places count characters, stops are exclusive, spans are ordered by kind and start; ``base``
    tells pattern matches from what the field added. Null texts have none; other columns are
    ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "stop": b, "base": base} for k, a, b, base in field.spans(text)]
                    for text in batch["text"].to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("base", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans array<{SPAN}>")


def redact(text: str | None, field: MentionField) -> str | None:
    """The text with every span replaced by its kind in angle brackets."""
    spans = sorted((start, stop, kind) for kind, start, stop, _ in field.spans(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, stop, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, field: MentionField) -> DataFrame:
    """The documents with personal data replaced in their texts; all columns stay."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(x, field) for x in batch.column(at).to_pylist()], batch.column(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
