"""Vectorised 64-bit hashes of the words, lines and word windows of many texts at once.

Every byte maps to a random number; prefix sums of those numbers times powers of an odd
base give the hash of any span in constant time. Words are runs of bytes other than
space and the control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np

# Texts are best hashed in runs of about so many bytes: hashing takes some 50 bytes of memory for each.
RUN_BYTES = 256 * 1024
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        with np.errstate(over="ignore"):
            for sign in (1, -1):
                steps = np.full(size, pow(_BASE, sign, 2**64), np.uint64)
                steps[0] = 1
                np.cumprod(steps, out=steps)
                if sign == 1:
                    _powers = steps
                else:
                    _inverses = steps
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Spans:
    """Hashes of byte spans of one buffer."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.powers, self.inverses = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _BYTES)[data] * self.powers[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and in all)."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    first = solid[1:-1] & ~solid[:-2]
    last = solid[1:-1] & ~solid[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = solid[1:-1][cuts]  # a word never continues in the next text
    last[cuts - 1] = solid[1:-1][cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += hashes[i: i + n]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct word-shingle hashes of every text, after lower-casing A to Z.

    A text of fewer than ``size`` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    out, at = [], 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        out += _shingle_sets(data[offsets[at]: offsets[end]], offsets[at: end + 1] - offsets[at], size)
        at = end
    return out


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    starts, ends, first = words(data, offsets)
    hashes = Spans(data, lower=True).hashes(starts, ends)
    shingles = windows(hashes, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found = np.sort(shingles[a: b - size + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            out.append(windows(np.concatenate((hashes[a:b], np.array([b - a], np.uint64))), b - a + 1))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
