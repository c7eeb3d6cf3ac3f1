"""Words of many documents as numpy arrays: their places, hashes and the hashes of runs of words.

A block is the UTF-8 text of several documents laid end to end. All separators used here are ASCII characters, so
working on bytes gives the same words as working on characters, also for text in other scripts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int, _known: dict = {}) -> np.ndarray:
    if n > BLOCK_BYTES + 1:
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]))
    if base not in _known:
        _known[base] = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(BLOCK_BYTES, base)]))
    return _known[base][:n]


def byte_values(data: np.ndarray) -> np.ndarray:
    """Bytes as the numbers that run_hashes takes."""
    return _BYTE[data]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal runs hash alike wherever they stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=total[1:])
    sums = (total[ends] - total[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
    return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class HashIndex:
    """Finds hashes in a fixed set; most of those that aren't in it cost one look at a small table."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.known >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their places in known."""
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        same = self.known[place] == hashes[maybe] if len(maybe) else np.zeros(0, bool)
        return maybe[same], place[same]


@dataclass
class Words:
    """Words of one block. bounds[d] to bounds[d + 1] are the words of document d."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return run_hashes(byte_values(self.data), self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Positions of the words that start a run of size words inside their document."""
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        if len(owner) < size:
            return np.zeros(0, np.int64)
        return np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])


def split(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; none crosses the end of a document."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:] & ~inside[:-1]
    stops = ~inside[1:] & inside[:-1]
    joints = offsets[(offsets > 0) & (offsets < len(data))]
    joints = np.unique(joints[inside[joints] & inside[joints + 1]])
    begins[joints] = stops[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def texts(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The column as one array, with missing texts empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def blocks(column: pa.LargeStringArray, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and document offsets of consecutive blocks. A longer document is a block of its own."""
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    whole = column.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
