"""Shingle sets and their parity sketches.

A sketch is a row of 64-bit blocks; every shingle flips one bit of one block. Two
sketches therefore differ in at most as many bits as their sets have shingles that
are not shared. Sets that are similar enough leave at least one block more than that
number equal, if there are enough blocks, so equal blocks find all of them.
"""

from __future__ import annotations

from math import ceil, floor, log

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; A-Z count as lower case.

    A text with fewer words is one shingle of all of them; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - words_each + 1)
    shingles = np.full(n, min(len(words), words_each), np.uint64)
    for k in range(min(len(words), words_each)):
        shingles = mix(shingles * MULTIPLIER + hashes[k:k + n])
    return np.unique(shingles)


class SizeBands:
    """Bands of set sizes, and how many sketch blocks each needs for a Jaccard similarity.

    Band ``b`` finds the pairs whose smaller set lies in it. The larger set is then in
    the same band or the next, so every set takes part in two bands.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.ratio = 100 / percent

    def band(self, size: int) -> int:
        band = floor(log(size) / log(self.ratio))
        while self.ratio ** (band + 1) <= size:
            band += 1
        while self.ratio ** band > size:
            band -= 1
        return band

    def blocks(self, band: int) -> tuple[int, int]:
        """(blocks, blocks that each set publishes) of a band."""
        largest = ceil(self.ratio ** (band + 1)) - 1
        differing = (100 - self.percent) * (largest + largest * 100 // self.percent) // (100 + self.percent)
        spare = 1 + differing // 10 if differing else 0
        return differing + 1 + spare, differing + 1


def block_keys(shingles: np.ndarray, bands: SizeBands) -> np.ndarray:
    """Join keys of a set: its sketch blocks, without the weakest ones, in two bands.

    Similar sets share at least one block more than the number left out. All sets
    rank blocks alike, by set bits and then by value, so the strongest shared block
    is published by both. Blocks with few shingles, which unrelated sets share by
    chance, are the ones left out.
    """
    own = bands.band(len(shingles))
    keys = []
    for band in (own - 1, own):
        if band < 0:
            continue
        n, published = bands.blocks(band)
        place = ((shingles >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        blocks = np.zeros(n, np.uint64)
        np.bitwise_xor.at(blocks, place, np.uint64(1) << (shingles & np.uint64(63)))
        key = mix(blocks * MULTIPLIER + mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 32)))
        strength = (np.bitwise_count(blocks).astype(np.uint64) << np.uint64(57)) | (key >> np.uint64(7))
        keys.append(key[np.argsort(strength)[n - published:]])
    return np.concatenate(keys)


def sketch_of_set(shingles: np.ndarray) -> bytes:
    """One sketch of the whole set, two to four bits a shingle, to rule out pairs before sets are compared."""
    n_words = 1 << max(2, floor(log(max(len(shingles), 1) / 16, 2)))
    blocks = np.zeros(n_words, np.uint64)
    np.bitwise_xor.at(blocks, (shingles >> np.uint64(8)).astype(np.int64) & (n_words - 1),
                      np.uint64(1) << (shingles & np.uint64(63)))
    return blocks.tobytes()


def folded_sketch(sketch: bytes) -> bytes:
    """A quarter of the sketch, half a bit to one bit a shingle. Folding never makes two sketches differ in more bits."""
    blocks = np.frombuffer(sketch, np.uint64)
    return np.bitwise_xor.reduce(blocks.reshape(-1, max(4, len(blocks) // 4))).tobytes()


def aligned_sketches(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of the shortest one's length; halves of longer ones are XORed together."""
    n_words = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, n_words)) for sketch in sketches])


def may_be_similar(a_size: np.ndarray, a_sketch: np.ndarray, b_size: np.ndarray, b_sketch: np.ndarray,
                   percent: int) -> np.ndarray:
    """False where the sketches differ in more bits than similar sets of these sizes could."""
    differing = np.bitwise_count(a_sketch ^ b_sketch).sum(axis=-1, dtype=np.int64)
    return (100 + percent) * differing <= (100 - percent) * (a_size + b_size)
