"""Counting quotient filters over whole keys: sorted, compact and lossless counters of 63-bit keys.

An invertible permutation spreads the keys evenly. A permuted key is cut into a
shard, a quotient and a remainder, from its high bits to its low ones. A filter
holds the keys of one shard: how many fall to each quotient, and for each key,
in order, its remainder and its count. As nothing of the remainder is left out,
keys read back exactly. Filters of one shard are merged as sorted runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

KEY_BITS = 63
_MASK = np.uint64(2**KEY_BITS - 1)
_FACTOR = 0x5851F42D4C957F2D
_INVERSE = pow(_FACTOR, -1, 2**KEY_BITS)
_HALF = np.uint64(32)
_FULL_COUNTER = 255


class CountingFilter(NamedTuple):
    """Counters of one shard, as columns of a table row."""

    shard: int
    quotient_bits: int
    fills: bytes
    remainders: bytes
    counters: bytes
    large_counts: bytes


def permute(keys: np.ndarray) -> np.ndarray:
    """Another 63-bit key for each key, never the same for two."""
    keys = keys ^ (keys >> _HALF)
    keys = (keys * np.uint64(_FACTOR)) & _MASK
    return keys ^ (keys >> _HALF)


def restore(keys: np.ndarray) -> np.ndarray:
    """The keys that :func:`permute` was given."""
    keys = keys ^ (keys >> _HALF)
    keys = (keys * np.uint64(_INVERSE)) & _MASK
    return keys ^ (keys >> _HALF)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key of a sorted array, and the sum of its counts."""
    if not len(keys):
        return keys, counts
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count_keys(keys: np.ndarray, shard_bits: int) -> Iterator[CountingFilter]:
    """Filters that count how often each key occurs, one for each shard that has keys."""
    permuted = np.sort(permute(keys))
    permuted, counts = _summed(permuted, np.ones(len(permuted), dtype=np.int64))
    width = KEY_BITS - shard_bits
    shards = (permuted >> np.uint64(width)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]])) if len(shards) else []
    for at, upto in zip(first, [*first[1:], len(shards)]):
        yield pack(int(shards[at]), permuted[at:upto], counts[at:upto], width)


def pack(shard: int, permuted: np.ndarray, counts: np.ndarray, width: int) -> CountingFilter:
    """A filter of distinct, sorted permuted keys that agree in all but their lowest ``width`` bits."""
    quotient_bits = min(width, max(0, len(permuted).bit_length() - 1))
    rest = width - quotient_bits
    low = permuted & np.uint64(2**width - 1)
    fills = np.bincount((low >> np.uint64(rest)).astype(np.int64), minlength=2**quotient_bits).astype("<u4")
    remainders = (low & np.uint64(2**rest - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    return CountingFilter(
        shard,
        quotient_bits,
        fills.tobytes(),
        remainders.tobytes(),
        np.minimum(counts, _FULL_COUNTER).astype(np.uint8).tobytes(),
        counts[counts >= _FULL_COUNTER].astype("<i8").tobytes(),
    )


def unpack(packed: CountingFilter, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of a filter, sorted, and their counts."""
    width = KEY_BITS - shard_bits
    rest = width - packed.quotient_bits
    counts = np.frombuffer(packed.counters, dtype=np.uint8).astype(np.int64)
    counts[counts == _FULL_COUNTER] = np.frombuffer(packed.large_counts, dtype="<i8")
    fills = np.frombuffer(packed.fills, dtype="<u4")
    quotients = np.repeat(np.arange(len(fills), dtype=np.uint64), fills)
    whole = np.zeros((len(counts), 8), dtype=np.uint8)
    stored = -(-rest // 8)
    whole[:, :stored] = np.frombuffer(packed.remainders, dtype=np.uint8).reshape(-1, stored)
    remainders = whole.view("<u8").ravel()
    high = np.uint64(packed.shard << width)
    return high | (quotients << np.uint64(rest)) | remainders, counts


def merge(filters: Iterable[CountingFilter], shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of all filters of a shard, sorted, with the sums of their counts."""
    keys, counts = zip(*(unpack(f, shard_bits) for f in filters))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")  # merges the runs that are sorted already
    return _summed(keys[order], counts[order])
