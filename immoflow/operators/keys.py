"""Surrogate keys and primary-key checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_ids(after: int) -> Column:
    """Distinct ids greater than ``after``, assigned without a shuffle.

    ``monotonically_increasing_id`` encodes the partition in its upper bits, so every task
    numbers its own rows and ids never collide; they are not dense. Ids are fixed when the
    table is written, and readers only see written tables.
    """
    return F.lit(int(after) + 1) + F.monotonically_increasing_id()


def highest(df: DataFrame, column: str, default: int) -> int:
    """The greatest value of an id column, ``default`` for a table without rows."""
    found = df.agg(F.max(column)).first()[0]
    return default if found is None else int(found)


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null and duplicate primary keys of one table.

    One ``null_key`` row with the number of null keys (if any), and one ``duplicate_key``
    row per key value held by two or more rows. Keys compare exactly.
    """
    k = F.col(key)
    nulls = df.where(k.isNull()).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
        F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
        F.lit("null_key").alias("violation"), "rows",
    )
    dups = df.where(k.isNotNull()).groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("rows") >= 2
    ).select(
        F.lit(table_name).alias("table_name"), F.col("_k").cast("string").alias("key_value"),
        F.lit("duplicate_key").alias("violation"), "rows",
    )
    return nulls.unionByName(dups)
