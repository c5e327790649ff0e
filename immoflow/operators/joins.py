"""Joins whose broadcast side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows and about this many bytes
# (measured as JSON text). Amenity tables and per-zone aggregates stay far below both;
# anything that grows with the listings does not.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` may be broadcast. One job adds up rows and bytes where they are."""
    probe = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))).alias("b"),
    ).first()
    return probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged.

    Beyond the bounds the plan falls back to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over several partitions for each core.

    For long work on groups of few bytes: left alone, small partitions are merged into a few tasks.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def spread_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores, each of about ``rows`` rows at most.

    For long work on every row: files may hold any number of rows, and a large file that cannot
    be split would keep one task busy. ``key`` should differ from row to row.
    """
    needed = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(needed, key)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    For CPU-heavy per-row work (pair distances) on an input stored in few
    files; a large input already has more partitions than cores and is left alone.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df
