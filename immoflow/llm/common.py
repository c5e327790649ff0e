"""Shared helpers: stored intermediate tables, size-checked broadcasts, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.session import fresh_path

# A side is broadcast only when its stored rows need at most this many bytes.
BROADCAST_BYTES = 16 * 1024 * 1024
# Texts are handled in slices of about this many bytes, so numpy buffers stay small.
SLICE_BYTES = 2 * 1024 * 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    It cuts the lineage: a lost executor costs no more than the tasks it was running. Files are
    read thousands of rows at a time, so very long rows need a bound on the ``rows_per_file``.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_below(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its rows, of at most ``row_bytes`` each, fit ``limit``; else ``df`` for a join that shuffles.

    ``df`` should be a stored table: it is counted first. Past the limit the hint matters: Spark
    would judge a stored table by its compressed files, and broadcast one of many times that size.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df.hint("merge")


def numbered(docs: DataFrame) -> DataFrame:
    """``node``, a whole number of its own for every row, in the order of doc_id; and ``row``, all columns.

    It is the doc_id itself where each row has another one. Otherwise rows are numbered by
    doc_id, null ones last, and those with one doc_id in an order that their texts decide.
    """
    doc_id = F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("node")).count().where("node is null or count > 1").isEmpty():
        return docs.select(doc_id.alias("node"), F.struct("*").alias("row"))
    rows = docs.orderBy(doc_id.asc_nulls_last(), F.xxhash64("text"), F.monotonically_increasing_id())
    return stored(rows.select(F.monotonically_increasing_id().alias("node"), F.struct("*").alias("row")), "numbered-rows")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows of about ``size`` text bytes each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size)))
            yield batch.slice(at, end - at)
            at = end


def release_memory() -> None:
    """Give freed memory back: Python workers live on after a task, beside those of later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(df: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               text: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``make`` to every slice of ``df``; it may return fewer or more rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(make, slices(batches, text, size))
        release_memory()

    return df.mapInArrow(run, schema)
