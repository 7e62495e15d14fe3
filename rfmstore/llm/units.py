"""Numpy views of texts as runs of units (bytes or words) with a 64-bit code per unit."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers that spread bits over a 64-bit word.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


@dataclass
class Units:
    """Texts laid end to end: unit codes, where each text's units start, and the bytes behind.

    ``begins`` and ``ends`` say which bytes a unit covers; None if every byte is a unit.
    """

    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None

    def extent(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the bytes of ``count`` units from ``first`` on begin and end."""
        if self.begins is None or not len(first):
            return first, first + count
        return self.begins[first], self.ends[first + count - 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIERS[1]
    return values ^ (values >> np.uint64(29))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of each text; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_units(texts: pa.Array | pa.ChunkedArray) -> Units:
    """Every byte is a unit."""
    data, bounds = text_buffer(texts)
    return Units(data, bounds, data)


def folded_bytes(drop_punctuation: bool) -> np.ndarray:
    """A table that lower-cases A-Z and, if asked, makes ASCII punctuation white space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if drop_punctuation:
        table[list(string.punctuation.encode())] = 32
    return table


LOWER_CASE = folded_bytes(drop_punctuation=False)
PLAIN_WORDS = folded_bytes(drop_punctuation=True)


def word_units(texts: pa.Array | pa.ChunkedArray, fold: np.ndarray | None = None) -> Units:
    """Every run of bytes other than ASCII white space is a unit; ``fold`` maps bytes first."""
    data, bounds = text_buffer(texts)
    if fold is not None:
        data = fold[data]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inside = ~space
    fresh = inside.copy()
    fresh[1:] &= space[:-1]
    text_starts = bounds[:-1][bounds[:-1] < len(data)]
    fresh[text_starts] = inside[text_starts]
    last = inside.copy()
    last[:-1] &= space[1:]
    text_ends = bounds[1:][bounds[1:] > 0] - 1
    last[text_ends] = inside[text_ends]
    begins, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    return Units(
        _word_codes(data, begins, ends), np.searchsorted(begins, bounds), data, begins, ends
    )


def _word_codes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code per word, from eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    lengths = ends - begins
    codes = lengths.astype(np.uint64) * MULTIPLIERS[2]
    left, rows = lengths, None
    step = 0
    while True:
        at = begins + step if rows is None else begins[rows] + step
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        part = eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - keep))
        if rows is None:
            codes = mix((codes ^ part) * MULTIPLIERS[0])
        else:
            codes[rows] = mix((codes[rows] ^ part) * MULTIPLIERS[0])
        more = np.flatnonzero(left > 8)
        if not len(more):
            return codes
        rows = more if rows is None else rows[more]
        left = left[more] - 8
        step += 8


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for every run of ``size`` consecutive units."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if codes.dtype == np.uint8 and size >= 8:
        eights = np.ndarray((len(codes) - 7,), "<u8", np.ascontiguousarray(codes), strides=(1,))
        total = np.zeros(count, np.uint64)
        for place in [*range(0, size - 8, 8), size - 8]:
            total = (total + eights[place : place + count]) * MULTIPLIERS[0]
            total ^= total >> np.uint64(32)
        return mix(total)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total = (total ^ codes[place : place + count].astype(np.uint64)) * MULTIPLIERS[0]
        total ^= total >> np.uint64(32)
    return mix(total)
