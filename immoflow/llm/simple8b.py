"""Simple-8b: as many integers as fit are packed into each 64-bit word.

The top four bits of a word select how many values it holds and how wide they are. Values
of 60 bits or more go to a list of escapes, and their word holds the place in that list.
Words never reach over a block of values, so any block can be decoded on its own.
"""

from __future__ import annotations

import numpy as np

# Selector -> values in the word. Each value has 60 // count bits. The last selector is the escape.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = 15
BLOCK = 1024
_LOW = np.uint64((1 << 60) - 1)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs, 0 for 0; from 2**53 on perhaps one more."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block of ``BLOCK`` values, and the escapes."""
    values = values.astype(np.uint64)
    n = len(values)
    rows = -(-n // BLOCK)
    padded = np.zeros((rows, BLOCK + COUNTS[0]), np.uint64)
    padded[:, :BLOCK].flat[:n] = values
    bits = np.full(padded.shape, 99, np.uint8)  # wider than any word: nothing is packed past a block's end
    need = _bits(values)
    bits[:, :BLOCK].flat[:n] = need
    # widest[k]: the widest value among the 2**k from each position on.
    widest = [bits]
    for k in range(5):
        last = widest[-1]
        widest.append(last.copy())
        np.maximum(last[:, : -(1 << k)], last[:, 1 << k:], out=widest[-1][:, : -(1 << k)])
    choice = np.full((rows, BLOCK), ESCAPE, np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[selector]
        k = count.bit_length() - 1
        top = np.maximum(widest[k][:, :BLOCK], widest[k][:, count - (1 << k): count - (1 << k) + BLOCK])
        choice[top <= 60 // count] = selector
    # Walk from word to word in all blocks at once.
    steps = np.array([*COUNTS, 1, 1], np.int64)
    starts = np.zeros((rows, BLOCK), bool)
    lengths = np.minimum(BLOCK, n - BLOCK * np.arange(rows))
    row, at = np.arange(rows), np.zeros(rows, np.int64)
    while len(row):
        starts[row, at] = True
        at = at + steps[choice[row, at]]
        more = at < lengths[row]
        row, at = row[more], at[more]
    row, at = np.nonzero(starts)
    selectors = choice[row, at]
    words = selectors.astype(np.uint64) << np.uint64(60)
    place = row * padded.shape[1] + at
    for selector, count in enumerate(COUNTS):
        here = np.flatnonzero(selectors == selector)
        for i in range(count if len(here) else 0):
            words[here] |= padded.ravel()[place[here] + i] << np.uint64(i * (60 // count))
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(row, np.arange(rows)).astype(np.uint32), padded.ravel()[place[escaped]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of whole words, of one block or of several in a row."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([*COUNTS, 1, 1])[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector, count in enumerate(COUNTS):
        here = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << (60 // count)) - 1)
        for i in range(count if len(here) else 0):
            out[starts[here] + i] = (words[here] >> np.uint64(i * (60 // count))) & mask
    here = np.flatnonzero(selectors == ESCAPE)
    if len(here):
        out[starts[here]] = escapes[(words[here] & _LOW).astype(np.int64)]
    return out


def decode_range(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, start: int, end: int) -> np.ndarray:
    """Values ``start`` to ``end`` through the block offsets, without decoding other blocks."""
    first, last = start // BLOCK, -(-end // BLOCK)
    stop = offsets[last] if last < len(offsets) else len(words)
    return decode(words[offsets[first]: stop], escapes)[start - first * BLOCK: end - first * BLOCK] if end > start else np.zeros(0, np.uint64)
