"""Hashing the words of an Arrow text column with numpy, whatever the texts' lengths.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 18

# Byte values as hashed: lower-cased, shifted by one so that no byte counts as nothing.
_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[65:91] += np.uint64(32)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_BASE, 2 * _BLOCK)
_INVERSES = _powers(_BASE_INVERSE, 2 * _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and the index of each text's first word.

    The second array has one more entry than there are texts, so text ``i``
    holds the words ``first[i]:first[i + 1]``.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    space = _IS_SPACE[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = ~space[edges]
    ends = ~space
    ends[:-1] &= space[1:]
    ends[edges - 1] = ~space[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(stops, origin + _BLOCK, side="right")))
        size = int(stops[upto - 1] - origin)
        fits = size <= len(_POWERS)
        powers = _POWERS[:size] if fits else _powers(_BASE, size)
        inverses = _INVERSES if fits else _powers(_BASE_INVERSE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_VALUES[raw[origin : origin + size]] * powers, out=sums[1:])
        s, e = starts[at:upto] - origin, stops[at:upto] - origin
        hashes[at:upto] = (sums[e] - sums[s]) * inverses[s]
        at = upto
    return mix(hashes), np.searchsorted(starts, offsets)
