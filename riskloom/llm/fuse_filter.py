"""Static 8-bit binary-fuse filters: about nine bits a key, no false negatives.

Each key has three places, one in each of three neighbouring segments. The bytes
at a stored key's places XOR to the key's fingerprint; another key passes with a
chance of 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ATTEMPTS = 100


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int
    starts: int
    table: np.ndarray

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        places, prints = _places(keys, self.seed, self.segment, self.starts)
        return np.bitwise_xor.reduce(self.table[places], axis=0) == prints


def _places(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Three table places and a fingerprint for each 64-bit key."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
    first = ((h >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)).astype(np.int64)
    mask = segment - 1
    second = (first + segment) ^ ((h >> np.uint64(14)).astype(np.int64) & mask)
    third = (first + 2 * segment) ^ (h.astype(np.int64) & mask)
    return np.stack([first, second, third]), (h >> np.uint64(24)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """A filter over these 64-bit keys (repeats count once)."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(room / segment) - 2) * segment
    size = starts + 2 * segment
    for seed in range(ATTEMPTS):
        places, prints = _places(keys, seed, segment, starts)
        order = _peel(places, size)
        if order is not None:
            table = np.zeros(size, np.uint8)
            for own, at in reversed(order):
                table[at] = prints[own] ^ np.bitwise_xor.reduce(table[places[:, own]], axis=0)
            return FuseFilter(seed, segment, starts, table)
    raise RuntimeError(f"no filter found for {len(keys)} keys in {ATTEMPTS} attempts")


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the place that only this key still uses); None if some keys remain."""
    n = places.shape[1]
    uses = np.bincount(places.ravel(), minlength=size)
    users = np.bincount(places.ravel(), weights=np.tile(np.arange(n), 3), minlength=size)
    order, left = [], n
    while left:
        alone = np.flatnonzero(uses == 1)
        own, first = np.unique(users[alone].astype(np.int64), return_index=True)
        if not len(own):
            return None
        order.append((own, alone[first]))
        gone = places[:, own].ravel()
        uses -= np.bincount(gone, minlength=size)
        users -= np.bincount(gone, weights=np.tile(own, 3), minlength=size)
        left -= len(own)
    return order
