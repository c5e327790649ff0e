"""Byte-level BPE over a table of ranks: encode whole texts, and decode ids.

Every distinct chunk of text is split by the vocabulary's pattern and encoded once, by
folding ranked merges over the bytes of its pieces; decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from immoflow.llm.chunks import ChunkTable
from immoflow.llm.common import documents, map_slices, tokenizer_file

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 60
# Pieces of more bytes are merged one by one.
_WIDE = 32
# Texts are encoded in runs of about so many bytes: their chunks take some 50 bytes of memory for each.
RUN_BYTES = 512 * 1024
# Chunks that one Python worker remembers, in about 80 MB, before it starts afresh.
REMEMBERED = 500_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes -> rank, from lines of base64 bytes and a number."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}


class Merges:
    """Ranked merges of many pieces at once. ``ranks`` holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.first = np.array([[ranks.get(bytes([i, j]), _NEVER) for j in range(256)] for i in range(256)], np.int64)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs, self.merged = np.array([*sorted(pairs), (_NEVER << 1, _NEVER)], np.int64).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two neighbouring ids together."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], _NEVER)

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of every piece: its neighbours of lowest rank merge, leftmost first, while any rank applies."""
        out = [[self.ranks[p]] if p in self.ranks else _merge_long(p, self.ranks) if len(p) > _WIDE else None for p in pieces]
        sizes = defaultdict(list)
        for i, found in enumerate(out):
            if found is None:
                sizes[len(pieces[i])].append(i)
        for size, places in sizes.items():
            data = np.frombuffer(b"".join([pieces[i] for i in places]), np.uint8).reshape(-1, size)
            for rows, ids in self._fold(data):
                for row, x in zip(rows.tolist(), ids.tolist()):
                    out[places[row]] = x
        return out

    def _fold(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and ids of the pieces that are done, after each round of one merge a piece."""
        rows, ids, ranks = np.arange(len(data)), self.single[data], self.first[data[:, :-1], data[:, 1:]]
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), at]
            more = low < _NEVER
            yield rows[~more], ids[~more]
            rows, ids, ranks, at, low = (x[more] for x in (rows, ids, ranks, at, low))
            every = np.arange(len(rows))
            ids[every, at] = low
            ids, ranks = _without(ids, at + 1), _without(ranks, at)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
            ranks[left, at[left] - 1] = self.rank(ids[left, at[left] - 1], ids[left, at[left]])
            ranks[right, at[right]] = self.rank(ids[right, at[right]], ids[right, at[right] + 1])
        yield rows, ids


def _without(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values`` less the one at ``at`` in each row."""
    stay = np.ones(values.shape, bool)
    stay[np.arange(len(at)), at] = False
    return values[stay].reshape(len(values), values.shape[1] - 1)


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one long piece: a heap of pairs over linked parts, so time stays near linear."""
    n = len(piece)
    ends, after, before = list(range(1, n + 1)), list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[i: i + 2]], i, i + 2) for i in range(n - 1) if piece[i: i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = after[i] if ends[i] else n
        if j >= n or ends[j] != end:
            continue  # one of the two has been merged since
        ends[i], after[i], ends[j] = end, after[j], 0
        if after[j] < n:
            before[after[j]] = i
        for a, b in ((i, after[i]), (before[i], i)):
            if a >= 0 and b < n and (rank := ranks.get(piece[a: ends[b]])) is not None:
                heapq.heappush(heap, (rank, a, ends[b]))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i: ends[i]]])
        i = after[i]
    return out


class Encoder:
    """Ids of whole texts. Of each distinct chunk only the bytes of its ids are remembered, as 32-bit integers."""

    def __init__(self, data: bytes, pattern: str):
        ranks = read_ranks(data)
        self.merges = Merges(ranks)
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.tokens = {rank: piece for piece, rank in ranks.items()}
        self.numerals = {rank: str(rank) for rank in self.tokens}
        self.chunks = ChunkTable(self._encode, REMEMBERED)

    def _encode(self, new: list[str]) -> Iterator[bytes]:
        found = [self.split.findall(chunk) for chunk in new]
        distinct = list(set().union(*found))
        ids = {p: np.array(x, np.int32).tobytes() for p, x in zip(distinct, self.merges([p.encode() for p in distinct]))}
        return (b"".join([ids[p] for p in pieces]) for pieces in found)

    def __call__(self, texts: Iterable[str | None]) -> pa.ListArray:
        """The ids of every text."""
        found = [b"".join(parts) for parts in self.chunks(texts)]
        offsets = np.cumsum([0, *[len(x) // 4 for x in found]], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(data: bytes, pattern: str) -> Encoder:
    return Encoder(data, pattern)


def encode_text(text: str, data: bytes, pattern: str = PATTERN) -> list[int]:
    return _encoder(data, pattern)([text])[0].as_py()


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """One row per input row: doc_id, ``ids``, and ``text`` decoded from them.

    ``ranks`` is the content of a rank file. A null text counts as empty and has no ids.
    Only doc_id and text are read; repeated rows stay.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(ranks, pattern)
        ids = encoder(batch.column("text").to_pylist())
        decoded = pa.array([encoder.decode(x.values.to_numpy().tolist()).decode() for x in ids], pa.string())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "text"])

    narrow = docs.select("doc_id", "text")
    return map_slices(narrow, encode, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string", size=RUN_BYTES)


def encoding_digests(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, without keeping either."""
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(ranks, pattern)
        counts, digests, decoded = [], [], []
        for found in encoder(batch.column("text").to_pylist()):
            ids = found.values.to_numpy().tolist()
            counts.append(len(ids))
            digests.append(hashlib.sha256(" ".join(map(encoder.numerals.__getitem__, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)],
                                          ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    narrow = docs.select("doc_id", "text")
    return map_slices(narrow, encode, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string", size=RUN_BYTES)


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    with open(tokenizer_file(name, folder), "rb") as f:
        return f.read()


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of every document, with digests that show the round trip."""
    return encoding_digests(documents(spark, data_dir), rank_file())
