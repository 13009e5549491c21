"""Vectorised hashes of the words and word n-grams of an Arrow text column.

Words are maximal runs of non-white-space bytes of the lower-cased text. All
arithmetic is on 64-bit integers modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP = _powers(BASE, 1 << 16)
_DOWN = _powers(BASE_INVERSE, 1 << 16)


def row_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text is alone in its range."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def _segment_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in bytes that begin and end between words."""
    global _UP, _DOWN
    if len(data) >= len(_UP):
        _UP, _DOWN = _powers(BASE, 2 * len(data)), _powers(BASE_INVERSE, 2 * len(data))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data > 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _DOWN[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one entry more than texts)."""
    lowered = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(column, "")), "", "\n").cast(pa.large_string())
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    if not len(column):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    data = np.frombuffer(lowered.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts, hashes, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + SLICE_BYTES)
        while stop < len(data) and data[stop] > 32:
            stop += 1
        found, value = _segment_words(data[at:stop])
        starts.append(found + at)
        hashes.append(value)
        at = stop
    bounds = np.searchsorted(np.concatenate(starts), offsets - offsets[0])
    return np.concatenate(hashes), bounds


def shingle_hashes(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text of fewer words has one run, of all its words; an empty text has none.
    """
    words, bounds = word_hashes(column)
    counts = np.diff(bounds)
    missing = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    words = np.insert(words, np.repeat(bounds[1:], missing), 0)
    counts = counts + missing
    ends = np.cumsum(counts)
    if not len(words):
        return words, np.zeros(len(counts) + 1, np.int64)
    runs = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        runs *= WORD_STEP
        runs += words[k : len(words) - size + 1 + k]
    whole = np.ones(len(words), bool)
    for k in range(1, size):
        whole[ends[counts > 0] - k] = False
    runs = mix(runs[whole[: len(runs)]])
    return runs, np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])
