"""Short sketches of shingle sets that estimate how alike two sets are.

A sketch keeps the two low bits of the set's smallest hash under each of many
hash functions.  The share of equal minima is the sets' Jaccard similarity;
unlike minima still agree in two bits one time in four, for which the estimate
is corrected.
"""

from __future__ import annotations

import numpy as np

from clipledger.llm.text import mixed

#: Hash functions.  At a similarity of 0.8 the estimate then has a standard deviation of 0.03.
MINIMA = 256
LOW_BITS = 2
#: 64-bit words of a sketch: first the words of the lowest bits, then those of the next.
WORDS = MINIMA * LOW_BITS // 64
#: Least estimate of a pair that is worth comparing in full: six standard deviations below 0.8.
PLAUSIBLE = 0.62

_MULTIPLIERS = (mixed(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_CHANCE = 2.0 ** -LOW_BITS
#: How many minima may differ for that estimate.
_DIFFERING = int(MINIMA * (1 - _CHANCE - PLAUSIBLE * (1 - _CHANCE)))


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set under each hash function."""
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), 256):
        lowest = np.minimum(lowest, (values[at:at + 256, None] * _MULTIPLIERS).min(axis=0))
    return lowest


def pack(lowest: np.ndarray) -> np.ndarray:
    """The low bits of the minima as a sketch of WORDS words."""
    spread = mixed(lowest.astype(np.uint64))
    bits = np.stack([spread >> np.uint64(place) & np.uint64(1) for place in range(LOW_BITS)]).astype(np.uint8)
    return np.packbits(bits).view(np.uint64)


def differing(one: str, two: str) -> str:
    """SQL for the number of minima that differ between two sketch columns."""
    half = WORDS // LOW_BITS
    return " + ".join(f"bit_count(({one}[{i}] ^ {two}[{i}]) | ({one}[{i + half}] ^ {two}[{i + half}]))" for i in range(half))


def estimate(one: str, two: str) -> str:
    """SQL for the similarity that two sketch columns suggest, corrected for chance agreement."""
    return f"(1 - ({differing(one, two)}) / {MINIMA}D - {_CHANCE}D) / {1 - _CHANCE}D"


def plausible(sketches: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Which of the sets have one of another class, among them, that may be similar enough."""
    half, found = WORDS // LOW_BITS, np.zeros(len(sketches), bool)
    for i in range(len(sketches) - 1):
        apart = sketches[i + 1:] ^ sketches[i]
        near = np.bitwise_count(apart[:, :half] | apart[:, half:]).sum(axis=1) <= _DIFFERING
        near &= classes[i + 1:] != classes[i]
        found[i + 1:] |= near
        found[i] |= near.any()
    return found
