"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Where tokens of both end at the same byte, a group ends. To find the groups, every token points
to the token of the other tokenizer that overlaps it and reaches farthest to the right; doubling
these pointers leads each token to the last one of its group. Neither tokenizer joins a word with
the space after it, so this is done once for every distinct word of a worker's texts.

How often two ids are linked is counted over the corpus. Blocks of documents report the distinct
pairs of ids they hold and get the totals of just these back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm.common import broadcast_below, documents, release_memory, slices, stored, text_bytes, tokenizer_file

BLOCK_BYTES = 4 * 1024 * 1024
BLOCKS_PER_FILE = 16
# Words that one Python worker remembers before it starts afresh, and most new ones at a time.
REMEMBERED, NEW = 300_000, 20_000
_CUT = re.compile(r"(?<=\S)(?= )")
_RUN = re.compile(r"^ |\s ")


def words_of(text: str) -> list[str]:
    """The words of `` text``, each without the one space before it; runs of spaces stay with the next word."""
    return [c[1:] for c in _CUT.split(" " + text)] if _RUN.search(text) else text.split(" ")


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B the last B token of its group.

    ``a`` and ``b`` are the ascending end bytes of two gapless token sequences of equal length.
    """
    over_a, over_b = np.searchsorted(b, a), np.searchsorted(a, b)
    to = np.concatenate([over_a + len(a), np.where(a[over_b] > b, over_b, np.arange(len(b)) + len(a))]) if len(a) else np.zeros(0, np.int64)
    while True:
        further = to[to]
        if (further == to).all():
            return to[: len(a)] - len(a), to[len(a):] - len(a)
        to = further


class Aligner:
    """Aligned tokens of words. Numbers of words index the arrays that ``table`` returns."""

    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_model)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # A byte-level vocabulary writes visible bytes as themselves and the others as characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(i): i for i in visible} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in visible)}
        size = self.a.get_vocab_size()
        bytes_a = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in map(self.a.id_to_token, range(size))]
        bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
                   for i in range(self.b.get_piece_size())]
        self.bytes_a, self.bytes_b = ((np.frombuffer(b"".join(x), np.uint8), np.array([len(t) for t in x])) for x in (bytes_a, bytes_b))
        digits = [str(i).encode() for i in range(max(len(bytes_a), len(bytes_b)))]
        self.n_digits = np.array([len(d) for d in digits])
        self.digits = np.array([list(d.ljust(self.n_digits[-1])) for d in digits], np.uint8).T.copy()
        self.space = [self.b.piece_to_id("▁")]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes | None] = []  # None: the bytes of the tokens are not those of the word
        self.counts = [np.zeros((4, 0), np.int64)]
        self.links = [np.zeros(0, np.int64)]

    def add(self, new: list[str]) -> None:
        """Align words that are not in the table yet, many together."""
        for at in range(0, len(new), NEW):
            self._add(new[at: at + NEW])

    def _add(self, new: list[str]) -> None:
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in new], add_special_tokens=False)]
        ids_b = [i or self.space for i in self.b.encode(new, num_threads=1)]
        text = np.frombuffer((" " + " ".join(new)).encode(), np.uint8)
        size = np.diff(text_bytes(pa.array(new, pa.string()))[1]) + 1
        right = np.ones(len(new), bool)
        sides = []
        for ids, table in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum()))
            right &= _spell(flat, n, table, text, size)
            sides.append((n, flat))
        (n_a, a), (n_b, b) = ((np.where(right, n, 0), flat[np.repeat(right, n)]) for n, flat in sides)
        ends_a, ends_b = np.cumsum(self.bytes_a[1][a]), np.cumsum(self.bytes_b[1][b])
        last_a, last_b = group_ends(ends_a, ends_b)
        # Two tokens overlap in just one of the stretches between neighbouring ends.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)[: len(ends)]]
        link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        word = np.repeat(np.arange(len(new)), n_b)
        count = lambda of: np.bincount(word[of], minlength=len(new))
        closing = last_b == np.arange(len(b))
        self.links.append(a[link_a] << 32 | b[link_b])
        self.counts.append(np.stack([n_a, n_b, count(closing), count(link_b)]))
        written, stops = self._written(a, b, last_a, closing)
        stop = np.concatenate(([0], stops))[np.cumsum(n_a + n_b)].tolist()
        for w, r, start, end in zip(new, right.tolist(), [0, *stop], stop):
            self.number[w] = len(self.groups)
            self.groups.append(written[start: end - 1] if r else None)

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, closing: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as text, ``a1,a2|b1;`` and so on, and where each id of it ends."""
        last_of_a = np.append(last_a[1:] != last_a[:-1], True)[: len(a)]
        group_b = np.cumsum(closing) - closing
        # A group's ids of A follow all B ids before the group; its B ids follow its own of A.
        places = np.concatenate([np.arange(len(a)) + np.concatenate(([0], np.flatnonzero(closing) + 1))[np.cumsum(last_of_a) - last_of_a],
                                 np.arange(len(b)) + (np.flatnonzero(last_of_a) + 1)[group_b]]) if len(a) else np.zeros(0, np.int64)
        ids, marks = np.zeros(len(places), np.int64), np.zeros(len(places), np.uint8)
        ids[places] = np.concatenate([a, b])
        marks[places] = np.concatenate([np.where(last_of_a, ord("|"), ord(",")), np.where(closing, ord(";"), ord(","))])
        length = self.n_digits[ids] + 1
        stops = np.cumsum(length)
        out = np.zeros(int(length.sum()), np.uint8)
        out[stops - 1] = marks
        for k, digit in enumerate(self.digits):
            has = np.flatnonzero(length > k + 1)
            out[(stops - length)[has] + k] = digit[ids[has]]
        return out.tobytes(), stops

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Token, group and link counts of every word, and the links of all words in order."""
        self.counts, self.links = [np.concatenate(self.counts, axis=1)], [np.concatenate(self.links)]
        return self.counts[0], self.links[0]


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


def _spell(ids: np.ndarray, n: np.ndarray, table: tuple[np.ndarray, np.ndarray], text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the bytes of each word's ids are those of the word in ``text``."""
    letters, length = table
    total = _sums(length[ids], n)
    same = total == size
    ids = ids[np.repeat(same, n)]
    spelt = letters[_runs((np.cumsum(length) - length)[ids], length[ids])]
    wrong = np.zeros(int(total[same].sum()), np.int64)
    wrong[:] = spelt != text[np.repeat(same, size)]
    same[same] = _sums(wrong, size[same]) == 0
    return same


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several runs, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum over each of the runs that ``values`` consists of."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


_DOC = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
          "pairs array<long>, counts array<long>, n_words binary, words binary, word_links binary, link_pairs binary")


def _block(aligner: Aligner, batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """One row for a slice of documents: their counts, distinct pairs of ids, and how to find a document's pairs."""
    parts = [words_of(t) if t else [] for t in batch.column("text").to_pylist()]
    if len(aligner.number) > REMEMBERED:
        aligner.clear()
    aligner.add(list(set().union(*parts).difference(aligner.number)))
    counts, links = aligner.table()
    digests = []
    for i, part in enumerate(parts):
        numbers = parts[i] = list(map(aligner.number.__getitem__, part))
        try:
            digests.append(hashlib.sha256(b";".join(map(aligner.groups.__getitem__, numbers))).hexdigest() if part else "")
        except TypeError:  # the bytes of some word are lost
            parts[i] = []
            digests.append("")
    n_words = np.array([len(p) for p in parts], np.int64)
    sequence = np.array([i for p in parts for i in p], np.int64)
    words, sequence = np.unique(sequence, return_inverse=True)
    of_words = counts[:, words]
    found = links[_runs((np.cumsum(counts[3]) - counts[3])[words], of_words[3])]
    pairs, link_pairs = np.unique(found, return_inverse=True)
    often = np.bincount(sequence, minlength=len(words))
    times = np.bincount(link_pairs, np.repeat(often, of_words[3]), len(pairs)).astype(np.int64)
    columns = {"block": number, "doc_id": batch.column("doc_id").to_pylist()}
    columns |= {name: _sums(of_words[i][sequence], n_words) for i, name in enumerate(["n_a", "n_b", "n_groups", "n_links"])}
    columns |= {"groups_sha256": digests, "pairs": pairs, "counts": times}
    columns |= {name: x.astype(np.int32).tobytes() for name, x in [("n_words", n_words), ("words", sequence), ("word_links", of_words[3]), ("link_pairs", link_pairs)]}
    kinds = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(columns.values(), kinds)], list(columns))


def align_tokens(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    A is the byte-level tokenizer whose JSON is ``byte_model``, applied to a space and the text; B the
    sentencepiece model ``piece_model``, which adds that space. n_links counts overlapping tokens;
    count_sum adds up how often the ids of each link are linked in all documents, and n_best counts the
    links whose A id is the most frequent partner of the B id, or one of several.

    A text that is null, empty or not given back by both tokenizers (one with U+2581) has no
    tokens: all numbers are 0 and the digest is ''. Repeated rows are documents of their own;
    a null doc_id stays null. Only doc_id and text are read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = _aligner(byte_model, piece_model), TaskContext.get().partitionId() << 32
        for i, batch in enumerate(slices(batches, size=BLOCK_BYTES)):
            yield _block(aligner, batch, first + i)
        release_memory()

    relation = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(blocks, _BLOCK), "aligned-blocks", BLOCKS_PER_FILE)
    entries = relation.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "e")).select(
        "block", "place", F.col("e.pairs").alias("pair"), F.col("e.counts").alias("count"))
    totals = stored(entries.groupBy("pair").agg(F.sum("count").alias("total")), "aligned-pairs")
    b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    most = totals.groupBy(b).agg(F.max("total").alias("most"))
    judged = stored(totals.select("*", b).join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best")), "aligned-totals")
    known = entries.drop("count").join(broadcast_below(judged, 24), "pair").select(F.col("block").alias("of"), "place", "total", "best")

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        _aligner.cache_clear()  # every text is aligned by now
        n_words, words, word_links, link_pairs = (np.frombuffer(block[c][0].as_py(), np.int32) for c in ["n_words", "words", "word_links", "link_pairs"])
        total, best = np.zeros(len(link_pairs) + 1, np.int64), np.zeros(len(link_pairs) + 1, np.int64)
        place = found["place"].to_numpy()
        total[place], best[place] = found["total"].to_numpy(), found["best"].to_numpy()
        sums = [pa.array(_sums(_sums(x[link_pairs], word_links)[words], n_words)) for x in (best, total)]
        return pa.table([*[block[c][0].values for c in _DOC], *sums], [*_DOC, "n_best", "count_sum"])

    # One block at a time meets its pairs: together, the blocks of a task would not fit its memory.
    kept = relation.select("block", *_DOC, "n_words", "words", "word_links", "link_pairs")
    return kept.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document line up."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f, open(tokenizer_file("piece_bpe_32k.model"), "rb") as g:
        return align_tokens(documents(spark, data_dir), f.read(), g.read())
