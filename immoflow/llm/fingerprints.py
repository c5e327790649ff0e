"""Text fingerprints whose difference gives back the passages that differ.

A paragraph is a line. Within it a passage ends at words that their hash picks, about every
sixth, so an edit changes the passages it touches and no others. A fingerprint is an
invertible Bloom lookup table: every passage digest is added to one cell in each of three
rows of cells. Subtracting the cells of two texts leaves only the passages that one of them
has. Cells with a single digest are read and peeled off until nothing is left. If some
remains, the two texts are compared again with twice as many cells.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.llm.common import map_slices, text_bytes
from immoflow.llm.wordhash import Spans, mix, words

CELLS = 8  # in each of the three rows of a fingerprint
_PASSAGE = np.uint64(6)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the passages of all texts, and the number of the text each belongs to.

    The second occurrence of a passage in a text has a digest of its own, and so on.
    """
    data, offsets = text_bytes(column)
    starts, ends, first = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = Spans(data).hashes(starts, ends)
    text = np.searchsorted(first, np.arange(len(starts)), "right") - 1
    line = np.cumsum(data == 10)[starts]
    closing = (hashes % _PASSAGE == 0) | np.append((line[1:] != line[:-1]) | (text[1:] != text[:-1]), True)
    heads = np.concatenate(([0], np.flatnonzero(closing)[:-1] + 1))
    sizes = np.diff(np.append(heads, len(starts)))
    place = (np.arange(len(starts)) - np.repeat(heads, sizes)).astype(np.uint64)
    digests, owner = mix(np.add.reduceat(mix(hashes + place * _BASE), heads)), text[heads]
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
    run = np.flatnonzero(new)
    return mix(digests + (np.arange(len(digests)) - run[np.cumsum(new) - 1]).astype(np.uint64)), owner


def _places(digests: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The three cells of every digest."""
    rows = [mix(digests + np.uint64(3 * size + row)) % np.uint64(size) + np.uint64(row * size) for row in range(3)]
    return (np.stack(rows).astype(np.int64) + owner * 3 * size).ravel()


def cells(digests: np.ndarray, owner: np.ndarray, texts: int, size: int = CELLS, sign: np.ndarray | None = None) -> np.ndarray:
    """Count, sum of digests and sum of their checks for each cell of every text."""
    out = np.zeros((3, texts * 3 * size), np.uint64)
    at = _places(digests, owner, size)
    sign = np.ones(len(digests), np.uint64) if sign is None else sign.astype(np.uint64)
    for total, value in zip(out, (sign, sign * digests, sign * mix(digests + _BASE))):
        np.add.at(total, at, np.tile(value, 3))
    return out


def peel(left: np.ndarray, texts: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests found in subtracted cells, their text and sign, and which texts came out whole."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while True:
        count = left[0].view(np.int64)
        at = np.flatnonzero(np.abs(count) == 1)
        sign = count[at]
        digests = left[1][at] * sign.astype(np.uint64)
        single = left[2][at] * sign.astype(np.uint64) == mix(digests + _BASE)
        digests, owner, sign = digests[single], at[single] // (3 * size), sign[single]
        if not len(digests):
            break
        order = np.lexsort((digests, owner))  # a digest may be alone in several of its cells
        digests, owner, sign = digests[order], owner[order], sign[order]
        new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
        found.append((digests[new], owner[new], sign[new]))
        left = left - cells(*found[-1][:2], texts, size, found[-1][2])
    whole = ~left.any(axis=0).reshape(texts, -1).any(axis=1)
    return *map(np.concatenate, zip(*found)), whole


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that one of text i of ``a`` and text i of ``b`` has: digest, i, and 1 or -1 for which."""
    size, left, found = CELLS, np.arange(texts), []
    digests, owner = (np.concatenate(x) for x in zip(a, b))
    sign = np.repeat([1, -1], [len(a[0]), len(b[0])])
    while len(left):
        # Texts that failed are numbered anew and get more cells.
        number = np.full(texts, -1)
        number[left] = np.arange(len(left))
        mine = number[owner] >= 0
        digests, owner, sign = digests[mine], owner[mine], sign[mine]
        got, text, which, whole = peel(cells(digests, number[owner], len(left), size, sign), len(left), size)
        found.append((got[whole[text]], left[text[whole[text]]], which[whole[text]]))
        left, size = left[~whole], 2 * size
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _text(table: np.ndarray, texts: int) -> list[str]:
    """The cells of each text as a string: counts, sums of digests, sums of checks."""
    parts = [table[0].astype("<u4"), table[1].astype("<u8"), table[2].astype("<u8")]
    rows = [p.reshape(texts, -1) for p in parts]
    return [base64.b64encode(b"".join(r[i].tobytes() for r in rows)).decode() for i in range(texts)]


def _lists(values: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    offsets = np.searchsorted(owner[order], np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


def compare_texts(rows: DataFrame, keys: list[str], text: str, *others: str) -> DataFrame:
    """Fingerprints of the texts of each row, and how ``text`` differs from each of ``others``.

    Returns the columns ``keys``, ``fingerprint`` and a struct for each of the others, named like it, with its
    fingerprint, the likeness, and the digests of the passages only the other text has (added)
    or only ``text`` has (removed). Likeness is the share of passages in common, from 0 to 1.
    Texts with equal words on equal lines have equal fingerprints. A null text counts as
    empty; two texts without words are alike. Repeated rows and null keys stay rows of their own.
    """
    kind = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64()), ("added", pa.list_(pa.int64())), ("removed", pa.list_(pa.int64()))])

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        own = passages(batch.column("text"))
        out = [*batch.columns[: len(keys)], pa.array(_text(cells(*own, n), n))]
        for i in range(len(others)):
            other = passages(batch.column(f"other{i}"))
            digests, owner, sign = differences(own, other, n)
            total = np.bincount(own[1], minlength=n) + np.bincount(other[1], minlength=n)
            alike = 1 - np.bincount(owner, minlength=n) / np.maximum(total, 1)
            added, removed = (_lists(digests[sign == s], owner[sign == s], n) for s in (-1, 1))
            out.append(pa.StructArray.from_arrays([pa.array(_text(cells(*other, n), n)), pa.array(alike), added, removed], fields=list(kind)))
        return pa.RecordBatch.from_arrays(out, [*(f"key{i}" for i in range(len(keys))), "fingerprint", *(f"other{i}" for i in range(len(others)))])

    taken = rows.select(*(F.col(k).alias(f"key{i}") for i, k in enumerate(keys)), F.col(text).alias("text"), *(F.col(o).alias(f"other{i}") for i, o in enumerate(others)))
    shape = "struct<fingerprint:string,likeness:double,added:array<long>,removed:array<long>>"
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in taken.schema[: len(keys)]]
    done = map_slices(taken, compare, ", ".join([*kept, "fingerprint string", *(f"other{i} {shape}" for i in range(len(others)))]))
    return done.toDF(*keys, "fingerprint", *others)
