"""Bloom filter that holds counts on a logarithmic scale."""

from __future__ import annotations

import numpy as np

from clipledger.llm.text import mixed

#: Ratio between the counts of neighbouring levels.
BASE = 1.3
#: Filter bits per entry, and how many of a 64-bit word's bits mark one: about 1 wrong answer in 1,000.
ENTRY_BITS = 24
MARKS = 6
#: Entries put into the filter at once, which bounds the memory that takes.
PUT = 250_000


def scaled(hashes: np.ndarray, size) -> np.ndarray:
    """Hashes brought down to 0 .. size - 1, in the same order."""
    return ((hashes >> np.uint64(32)) * np.asarray(size, np.uint64)) >> np.uint64(32)


class LogFrequencyFilter:
    """Bloom filter of (n-gram, level) entries, each marked within one 64-bit word."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        parts = [slice(at, at + PUT) for at in range(0, len(hashes), PUT)]
        levels = np.empty(len(hashes), np.uint8)
        for part in parts:
            levels[part] = 1 + np.floor(np.log(counts[part]) / np.log(BASE) + 1e-9)
        self.top = int(levels.max(initial=0))
        self.bits = np.zeros(1 + int(levels.sum(dtype=np.int64)) * ENTRY_BITS // 64, np.uint64)
        for part in parts:
            for level in range(1, int(levels[part].max()) + 1):
                spot, marks = self.entry(hashes[part][levels[part] >= level], level)
                np.bitwise_or.at(self.bits, scaled(spot, len(self.bits)), marks)

    @staticmethod
    def entry(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """For each n-gram at a level, the hash that places its word and the bits marked there."""
        spot = mixed(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        rest, marks = mixed(spot), np.zeros(len(spot), np.uint64)
        for i in range(MARKS):
            marks |= np.uint64(1) << ((rest >> np.uint64(6 * i)) & np.uint64(63))
        return spot, marks

    def counts(self, hashes: np.ndarray, start=0, size=None) -> np.ndarray:
        """Approximate counts: the middle of the highest level found from 1 upwards, or 0.

        Each n-gram may have a part of the filter of its own, from word
        ``start`` on and ``size`` words long.
        """
        start = np.broadcast_to(np.asarray(start, np.uint64), len(hashes))
        size = np.broadcast_to(np.asarray(len(self.bits) if size is None else size, np.uint64), len(hashes))
        level = np.zeros(len(hashes), np.int64)
        left = np.arange(len(hashes))
        for probe in range(1, self.top + 1):
            spot, marks = self.entry(hashes[left], probe)
            left = left[self.bits[start[left] + scaled(spot, size[left])] & marks == marks]
            if not len(left):
                break
            level[left] = probe
        return np.where(level > 0, BASE ** (level - 0.5), 0.0)
