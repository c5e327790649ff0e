"""Exact top-k search by inner product, with score bounds from the largest components first.

Vectors are compared in blocks by matrix products; no list is sorted. At each of a few falling
levels, components below the level are masked out. The product with the rest gives each
vector an exact part of its score; the masked components lie below the level, which bounds
what they add. A query stops once few vectors can still reach its k-th best lower bound.
Only the scores of those are then completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DATA_BLOCK = 8192
QUERY_BLOCK = 4096
# Queries whose bounds are held at a time.
STEP = 256
# Shares of all components masked out at each level; the last level masks none.
LEVELS = (0.3, 0.1, 0.0)
# A query stops when at most this share of the vectors can still qualify.
FEW = 0.05


def quantized(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Key and ``floor(scale * x)`` of every vector without null or non-finite components, one for each key."""
    x = F.col(vector)
    whole = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    values = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return vectors.where(whole).where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("id")).agg(F.max(values).alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, padded with zeros to ``width``."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return out


def best_in_block(queries: np.ndarray, own: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query row, ids, scores) of the k best vectors, ties to smaller ids; never the query's own id."""
    top = int(np.abs(queries).max(initial=0)) * int(np.abs(data).max(initial=0)) * max(1, data.shape[1])
    kind = np.float32 if top < 2**23 else np.float64 if top < 2**52 else np.int64  # sums stay exact
    size = np.abs(data)
    levels = sorted({int(np.quantile(size, q)) if q else 0 for q in LEVELS}, reverse=True) if data.size else []
    parts = []
    for level in levels:
        read = size >= max(level, 1)
        parts.append((max(level, 1) - 1, np.where(read, data, 0).astype(kind).T.copy(), (~read).astype(kind).T.copy()))
    for a in range(0, len(queries), STEP):
        rows = np.arange(a, min(a + STEP, len(queries)))
        for depth, (unread, values, missing) in enumerate(parts):
            q = queries[rows].astype(kind)
            score = q @ values
            rest = unread * (np.abs(q) @ missing) if unread else np.zeros(1, kind)
            mine = ids[None, :] == own[rows, None]
            lower = np.where(mine, -top - 1, score - rest)
            kth = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rows), -top - 1, kind)
            open_ = (score + rest >= kth[:, None]) & ~mine
            done = (open_.sum(1) <= max(FEW * len(ids), k)) | (depth == len(parts) - 1)
            for i in np.flatnonzero(done):
                at = np.flatnonzero(open_[i])
                full = data[at] @ queries[rows[i]]
                order = np.lexsort((ids[at], -full))[:k]
                yield int(rows[i]), ids[at][order], full[order]
            rows = rows[~done]
            if not len(rows):
                break


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the highest integer inner product for every query.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. A query
    is not its own result. Vectors that are null or hold null or non-finite components take
    no part, nor do those without a key; shorter vectors count as padded with zeros. Of rows that
    share a key, the one with the greatest vector counts, compared from the first component on.
    An empty table gives no rows.

    Both sides are dealt into blocks of bounded size and each pair of blocks is one group, so
    neither side has to fit anywhere whole. A group returns at most k rows for a query.
    """
    data, asked = quantized(vectors, key, vector, scale), quantized(queries, key, vector, scale)
    n, m = data.count(), asked.count()
    across, down = max(1, -(-n // DATA_BLOCK)), max(1, -(-m // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(across))
    left = asked.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(down)).alias("q"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))).alias("d"))
    right = data.select("id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))).alias("q"), block.alias("d"))

    def search(asked: pa.Table, data: pa.Table) -> pa.Table:
        width = max([0, *(int(t["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (asked, data) if t.num_rows)])
        own, ids = asked["id"].to_numpy(), data["id"].to_numpy()
        found = list(best_in_block(_matrix(asked["v"], width), own, _matrix(data["v"], width), ids, k)) if len(own) and len(ids) else []
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        return pa.table({"query_id": join([np.full(len(i), own[r]) for r, i, _ in found]), "vec_id": join([i for _, i, _ in found]), "score": join([s for _, _, s in found])})

    near = left.groupBy("q", "d").cogroup(right.groupBy("q", "d")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 20, the 20 best matches among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
