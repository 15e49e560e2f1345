"""A minimal perfect hash function over a fixed set of numbers, in numpy.

Every key owns one bit: on each level a key takes the bit its hash names if no
other key names it, and the keys that collide go on to the next, smaller
level.  A key's index is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each key, another one on each level."""
    x = keys + np.uint64((level + 1) * int(_MIX[2]) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers each of the distinct ``keys`` (uint64) from 0 without gaps, in under four bits a key."""

    def __init__(self, sizes: list[int], bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, rest = [], [np.zeros(0, bool)], keys
        while len(rest):
            size = -(-len(rest) * 3 // 128) * 64
            at = _places(rest, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(levels), bitorder="little").view("<u8"))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for keys outside the set any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _places(keys[open_], level, size) + start
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[open_[hit]] = self.before[word[hit]] + np.bitwise_count(below)
            open_, start = open_[~hit], start + size
        return found
