"""Token files: the ids of a corpus in document order, packed by Simple-8b.

A file is a Parquet part that any Spark store can hold. Its rows are pages of whole
documents; a page has its place in the file, its documents and their lengths, and the
packed ids with block offsets, so a reader decodes just the blocks it needs.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm import simple8b
from immoflow.llm.chunks import ChunkTable
from immoflow.llm.common import documents, slices, tokenizer_file
from immoflow.session import fresh_path

END = 0  # follows every document

_PAGE = "file int, page int, first long, size long, doc_ids array<long>, lengths array<long>, words binary, offsets binary, escapes binary"


# Chunks that keep their ids when they stand on lines of one text.
_WORD = re.compile(r" ?\S+")


@lru_cache(maxsize=1)
def _encoder(model: str) -> ChunkTable:
    """For each distinct chunk, its ids as 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    ids = lambda texts: [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    (line,) = ids(["\n"])[0]

    def encode(new: list[str]) -> Iterator[bytes]:
        # One call for many words: they are written as lines and their ids parted at the line feeds.
        words = [bool(_WORD.fullmatch(c)) for c in new]
        lines = ids(["".join([c + "\n" for c in compress(new, words)])])[0]
        ends = np.flatnonzero(lines == line).tolist()
        raw = lines.tobytes()
        of_words = (raw[4 * a: 4 * b] for a, b in zip([0, *(e + 1 for e in ends)], ends))
        others = (x.tobytes() for x in ids([c for c, word in zip(new, words) if not word]))
        return (next(of_words if word else others) for word in words)

    return ChunkTable(encode)


def write_tokens(docs: DataFrame, path: str, model: str) -> None:
    """Write the ids of every text, each followed by ``END``, in ascending order of doc_id.

    ``model`` is the JSON of a byte-level tokenizer. A null text counts as empty. Rows that share a
    doc_id follow each other; those without one come first. Texts are sorted by ranges, so
    no task sees more than its range, and each writes its pages as it goes.
    """
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = _encoder(model), 0
        end = np.array([END], "<u4").tobytes()
        for page, batch in enumerate(slices(batches)):
            texts = [b"".join(found) + end for found in encoder(batch.column("text").to_pylist())]
            ids = np.frombuffer(b"".join(texts), "<u4")
            packed = [x.tobytes() for x in simple8b.encode(ids)]
            row = [TaskContext.get().partitionId(), page, first, len(ids), batch.column("doc_id").to_pylist(), [len(t) // 4 for t in texts], *packed]
            first += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [
                pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3])],
                ["file", "page", "first", "size", "doc_ids", "lengths", "words", "offsets", "escapes"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pages, _PAGE).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, ``start`` (ids of all documents before it) and its ``ids``."""
    return _read(spark, path, lambda ids: pa.array(ids, pa.list_(pa.int64())), "ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, read from token files: its start, token count and checksum."""
    return _read(spark, path, lambda ids: pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()), "ids_crc32 long")


def _read(spark: SparkSession, path: str, column, kind: str) -> DataFrame:
    pages = spark.read.schema(_PAGE).parquet(path)
    # One number for each file reaches the driver.
    sizes = sorted((r[0], r[1]) for r in pages.groupBy("file").agg(F.sum("size")).collect())
    before = dict(zip([f for f, _ in sizes], accumulate([n for _, n in sizes], initial=0)))

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = simple8b.decode(np.frombuffer(page["words"], np.uint64), np.frombuffer(page["escapes"], np.uint64))
                ends = np.cumsum(page["lengths"])
                starts = ends - page["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page["doc_ids"], pa.int64()), pa.array(starts + page["first"] + before[page["file"]]),
                     pa.array(page["lengths"], pa.int64()), column([ids[a:b] for a, b in zip(starts, ends)])],
                    ["doc_id", "start", "n_tokens", kind.split()[0]])

    return pages.drop("offsets").mapInArrow(documents_of, f"doc_id long, start long, n_tokens long, {kind}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to files, and report what reading them back gives."""
    path = fresh_path(spark, "tokens")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        write_tokens(documents(spark, data_dir), path, f.read())
    return token_checksums(spark, path)
