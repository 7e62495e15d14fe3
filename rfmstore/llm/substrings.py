"""Removing byte strings that also start in an earlier document, by sorted suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rfmstore.llm.recurring import Block, Fragments, WindowSearch, map_recurring
from rfmstore.llm.units import byte_units

ANCHOR_BYTES = 20


def sort_suffixes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """The places of ``starts`` ordered by the ``length`` bytes that follow.

    Two stages: suffixes smaller than (or tied on the first byte with) their successor are
    sorted by their bytes; the others follow from their successors' order, bucket by bucket of
    the first byte. Each start belongs to a fragment that ends at the matching stop, and starts
    of a fragment are consecutive.
    """
    padded = np.concatenate([data, np.zeros(length + 1, np.uint8)])
    falls = padded[:-1] > padded[1:]
    falls[stops - 1] = False
    wanted = np.zeros(len(padded), bool)
    wanted[starts] = True
    last = starts[np.append(starts[1:] != starts[:-1] + 1, True) | np.isin(starts + 1, stops)]
    while len(last := last[falls[last]] + 1):  # a falling suffix needs its successor in the order
        last = last[~wanted[last]]
        wanted[last] = True
    places = np.flatnonzero(wanted)
    direct = places[~falls[places]]
    limit = stops[np.searchsorted(stops, direct, side="right")]
    keys = np.lib.stride_tricks.sliding_window_view(padded, length)[direct]
    keys[np.arange(length) >= (limit - direct)[:, None]] = 0
    direct = direct[np.argsort(keys.view(f"S{length}")[:, 0], kind="stable")]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    heads = padded[direct]
    by_head = direct[np.argsort(heads, kind="stable")]
    edges = np.searchsorted(np.sort(heads), np.arange(257))
    order = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], by_head[edges[byte] : edges[byte + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[wanted[before] & falls[before]]
        before = before[np.argsort(padded[before], kind="stable")]
        values, cuts = np.unique(padded[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, cuts[1:])):
            induced[value].append(part)
    return np.concatenate(order) if order else places


def earlier_windows(fragments: Fragments, length: int) -> np.ndarray:
    """For each fragment a mask of the windows that also start in a smaller document."""
    order = np.argsort(fragments.owners, kind="stable")
    first_by_text: dict[bytes, int] = {}
    for i in order.tolist():
        first_by_text.setdefault(fragments.texts[i], i)
    chosen = np.fromiter(first_by_text.values(), np.int64, len(first_by_text))
    data = np.frombuffer(b"".join(first_by_text), np.uint8)
    sizes = np.fromiter(map(len, first_by_text), np.int64, len(first_by_text))
    stops = np.cumsum(sizes)
    counts = fragments.counts[chosen]
    shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(stops - sizes, counts) + shift
    ranked = sort_suffixes(data, starts, stops, length)
    fragment = np.searchsorted(stops, ranked, side="right")
    shift = ranked - (stops - sizes)[fragment]
    whole = shift < counts[fragment]
    ranked, fragment, shift = ranked[whole], fragment[whole], shift[whole]
    owner = fragments.owners[chosen][fragment]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    fresh = np.ones(len(ranked), bool)
    for a in range(1, len(ranked), 1 << 16):  # the common prefix of neighbours, a stretch at a time
        b = min(len(ranked), a + (1 << 16))
        differs = windows[ranked[a:b]] != windows[ranked[a - 1 : b - 1]]
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        fresh[a:b] = common < length
    heads = np.flatnonzero(fresh)
    smallest = np.minimum.reduceat(owner, heads)
    later = owner > np.repeat(smallest, np.diff(np.append(heads, len(owner))))
    masks = np.zeros(len(fragments.texts), np.uint64)
    np.bitwise_or.at(
        masks, chosen[fragment[later]], np.uint64(1) << shift[later].astype(np.uint64)
    )
    same = np.fromiter((first_by_text[x] for x in fragments.texts), np.int64, len(masks))
    copies = fragments.owners > fragments.owners[same]
    masks = masks[same]
    masks[copies] = np.uint64(0xFFFFFFFFFFFFFFFF)
    return masks


def runs_of(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of set units within documents: starts, stops, and runs per document."""
    edge = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    inner = bounds[(bounds > 0) & (bounds < len(mask))]
    cut = np.unique(inner[mask[inner] & mask[inner - 1]]) if len(inner) else inner
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    stops = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
    per_document = np.searchsorted(starts, bounds[1:]) - np.searchsorted(starts, bounds[:-1])
    return starts, stops, per_document


def kept_before(covered: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many units are left before each bound."""
    gone = np.flatnonzero(covered)
    return bounds - np.searchsorted(gone, bounds)


def span_column(mask: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Removed runs of each document as a list of (start, stop), counted from its first unit."""
    starts, stops, per_document = runs_of(mask, bounds)
    base = np.repeat(bounds[:-1], per_document)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - base), pa.array(stops - base)], names=["start", "stop"]
    )
    offsets = np.concatenate([[0], np.cumsum(per_document)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def drop_repeated_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts in a smaller doc_id.

    Texts are read as UTF-8 bytes, strings never cross documents and are judged on the input,
    so overlapping repeats all count. Returns one row per input row: doc_id, n_bytes, n_removed,
    removed (runs of bytes as start and stop) and kept (the remaining bytes). Null texts are
    empty; a null id counts as larger than all others; rows that share an id never remove each
    other's text; other columns are ignored. ``length`` may be 27 to 83.
    """
    if not ANCHOR_BYTES + 7 <= length <= ANCHOR_BYTES + 63:
        raise ValueError(f"length must lie between 27 and 83, not {length}")

    def finish(block: Block, covered: np.ndarray) -> pa.Table:
        bounds, data = block.units.bounds, block.units.data
        left = kept_before(covered, bounds)
        kept = data[~covered].tobytes()
        return pa.table({
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(bounds) - np.diff(left),
            "removed": span_column(covered, bounds),
            "kept": pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary()),
        })

    search = WindowSearch(
        length, ANCHOR_BYTES, byte_units, lambda x: earlier_windows(x, length), False
    )
    return map_recurring(
        docs, search, finish,
        "doc_id long, n_bytes long, n_removed long, "
        "removed array<struct<start: long, stop: long>>, kept binary",
    )
