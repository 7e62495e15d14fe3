"""Removing word passages that occur earlier in the corpus, located by automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rfmstore.llm.recurring import Block, Fragments, WindowSearch, map_recurring
from rfmstore.llm.substrings import kept_before, span_column
from rfmstore.llm.units import word_units

ANCHOR_WORDS = 6
SHARD_WORDS = 200_000


def earlier_passages(fragments: Fragments, length: int) -> np.ndarray:
    """For each fragment a mask of the windows whose words occur at an earlier place.

    Fragments with equal anchors are kept together and dealt into shards of about SHARD_WORDS
    words. Each shard confirms which passages recur, puts those into one automaton over word
    numbers, and runs all its fragments through it from the earliest place on.
    """
    masks = np.zeros(len(fragments.texts), np.uint64)
    order = np.lexsort((fragments.places, fragments.owners, fragments.anchors))
    anchors = fragments.anchors[order]
    words = np.cumsum(fragments.counts[order] + length - 1)
    fresh = np.ones(len(order), bool)
    fresh[1:] = anchors[1:] != anchors[:-1]
    heads = np.flatnonzero(fresh)
    _, firsts = np.unique(words[heads] // SHARD_WORDS, return_index=True)
    for shard in np.split(order, heads[firsts[1:]]):
        locate(fragments, shard, length, masks)
    return masks


def locate(fragments: Fragments, shard: np.ndarray, length: int, masks: np.ndarray) -> None:
    """Set the masks of one shard's fragments."""
    shard = shard[np.lexsort((fragments.places[shard], fragments.owners[shard]))].tolist()
    numbers: dict[bytes, int] = {}
    streams = [
        tuple(numbers.setdefault(word, len(numbers)) for word in fragments.texts[i].split())
        for i in shard
    ]
    seen: set[tuple[int, ...]] = set()
    recurring: set[tuple[int, ...]] = set()
    whole: set[tuple[int, ...]] = set()
    for stream in streams:
        if stream in whole:
            recurring.update(stream[k : k + length] for k in range(len(stream) - length + 1))
            continue
        whole.add(stream)
        for k in range(len(stream) - length + 1):
            window = stream[k : k + length]
            (recurring if window in seen else seen).add(window)
    if not recurring:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for number, window in enumerate(recurring):
        automaton.add_word(window, number)
    automaton.make_automaton()
    met = bytearray(len(recurring))
    for i, stream in zip(shard, streams):
        mask = 0
        for end, number in automaton.iter(stream):
            if met[number]:
                mask |= 1 << (end - length + 1)
            met[number] = 1
        masks[i] = mask


def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Words are runs of characters other than ASCII white space. Earlier means a smaller doc_id,
    or the same document and an earlier start; windows are judged on the input. Returns one row
    per input row: doc_id, n_words, n_removed, removed (runs of words as start and stop) and
    kept (the remaining words joined by one space). Null texts have no words; a null id counts
    as larger than all others; other columns are ignored. ``length`` may be 8 to 69.
    """
    if not ANCHOR_WORDS + 2 <= length <= ANCHOR_WORDS + 63:
        raise ValueError(f"length must lie between 8 and 69, not {length}")

    def finish(block: Block, covered: np.ndarray) -> pa.Table:
        units = block.units
        texts = []
        for first, stop in zip(units.bounds[:-1].tolist(), units.bounds[1:].tolist()):
            words = []
            if stop > first:
                words = units.data[units.begins[first] : units.ends[stop - 1]].tobytes().split()
            gone = covered[first:stop]
            if gone.any():
                words = [word for word, drop in zip(words, gone.tolist()) if not drop]
            texts.append(b" ".join(words))
        left = kept_before(covered, units.bounds)
        return pa.table({
            "doc_id": block.doc_ids,
            "n_words": np.diff(units.bounds),
            "n_removed": np.diff(units.bounds) - np.diff(left),
            "removed": span_column(covered, units.bounds),
            "kept": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    search = WindowSearch(
        length, ANCHOR_WORDS, word_units, lambda x: earlier_passages(x, length), True
    )
    return map_recurring(
        docs, search, finish,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, stop: long>>, kept string",
    )
