"""Words, shingles and byte counts of whole Arrow text columns, without a Python loop per word.

A word is a run of bytes other than the six ASCII white-space characters; A-Z count as
a-z.  Words and shingles are handled as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20260301))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ORDER_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    found = _powers.get(base)
    if found is None or len(found) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        found = _powers[base] = np.cumprod(steps)
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset where each row starts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in lower case, from running sums over the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * _powers_of(_BASE, len(data))[:len(data)], out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 2**64), len(data))
    return mix((sums[ends] - sums[starts]) * inverse[starts] if len(starts) else sums[:0])


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``size`` words of each row, and where each row's set starts.

    A row with fewer words has one shingle, its whole word sequence; a row without words none.
    """
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    count = np.diff(first)
    sums = np.zeros(len(words), np.uint64)
    for k in range(size):
        sums[:max(len(words) - k, 0)] += words[k:] * _ORDER_CODES[k]
    row = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(words)) + size <= first[1:][row]
    for i in np.flatnonzero((count > 0) & (count < size)):
        own = words[first[i]:first[i + 1]]
        sums[first[i]] = (own * _ORDER_CODES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        whole[first[i]] = True
    sums, row = mix(sums[whole]), row[whole]
    begin = np.searchsorted(row, np.arange(len(count) + 1))
    for a, b in zip(begin.tolist(), begin[1:].tolist()):
        sums[a:b].sort()
    new = np.ones(len(sums), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (row[1:] != row[:-1])
    return sums[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, 0 for an empty stretch."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
