"""Words and word shingles of whole text columns, hashed in NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z read as a-z. Every function works
on the byte buffer of an Arrow column, so no Python object is made for a
word. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values; a different salt gives an independent hash."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_BASE, CHUNK_BYTES)
_INVERSES = powers(_BASE_INVERSE, CHUNK_BYTES)


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes, end to end, and the offset at which each row starts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one piece holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """Words of several texts in reading order."""

    hashes: np.ndarray   # one 64-bit value a word
    start: np.ndarray    # first byte of the word, in the joint buffer
    end: np.ndarray
    first: np.ndarray    # index of each text's first word, then the number of words

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(column: pa.Array, blank: np.ndarray = _SPACE) -> Words:
    """Split the texts of a column into hashed words at ``blank`` bytes; no word spans two texts."""
    data, offsets = byte_buffer(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    solid = ~blank[data]
    begins = np.ones(n + 1, bool)
    begins[1:n] = ~solid[:-1]
    begins[offsets] = True
    start = np.flatnonzero(solid & begins[:n])
    stops = np.ones(n, bool)
    stops[:-1] = begins[1:n] | ~solid[1:]
    end = np.flatnonzero(solid & stops) + 1
    forward, back = (_POWERS, _INVERSES) if n <= CHUNK_BYTES else (powers(_BASE, n), powers(_BASE_INVERSE, n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * back[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets))


def shingles(found: Words, width: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words: (hashes, first word, text).

    ``whole``: a text with fewer words gives all of them as one shingle.
    """
    count = np.diff(found.first)
    runs = np.maximum(count - width + 1, 0)
    row = np.repeat(np.arange(len(count)), runs)
    at = np.arange(len(row)) + (found.first[:-1] - (np.cumsum(runs) - runs))[row]
    hashes = np.zeros(len(at), np.uint64)
    for j in range(width):
        hashes += found.hashes[at + j] * np.uint64(pow(_SHINGLE, j + 1, 1 << 64))
    hashes = mix(hashes, width)
    if whole and len(short := np.flatnonzero((count > 0) & (count < width))):
        own = np.zeros(len(short), np.uint64)
        for j in range(width - 1):
            there = count[short] > j
            own[there] += found.hashes[found.first[short[there]] + j] * np.uint64(pow(_SHINGLE, j + 1, 1 << 64))
        hashes = np.concatenate([hashes, mix(own, width) ^ count[short].astype(np.uint64)])
        at, row = np.concatenate([at, found.first[short]]), np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        hashes, at, row = hashes[order], at[order], row[order]
    return hashes, at, row
