"""Pick the latest archived copy of each page without shuffling page markup.

An archive may hold several copies of one page; the copy with the latest ``fetched_at``
wins, and among copies fetched at the same time the greatest markup (binary order) wins.
Comparing markup needs the markup itself, but ties are rare: the choice is made on narrow
rows carrying a 64-bit hash of the markup, and only keys with two different copies at the
latest time read their markup again (a semi-join on those few keys) to break the tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.operators.joins import broadcast_if_small


def markup_hash(html_col: str = "html"):
    return F.xxhash64(F.col(html_col))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def latest_copies(candidates: DataFrame, raw: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., fetched_at, _h, _copy)`` of the winning copy for every key of ``candidates``.

    ``candidates`` holds narrow rows with ``keys``, ``fetched_at``, ``_h`` (markup hash) and
    ``_copy`` (copy id), one or more rows per copy. Identical copies are told apart by
    ``_copy`` and the smallest one wins. ``raw`` is the archive with the same columns plus
    ``html``; it is only read for keys whose latest copies differ in markup.
    """
    copies = candidates.groupBy(*keys, "fetched_at", "_h").agg(F.min("_copy").alias("_copy"))
    top = copies.groupBy(*keys).agg(F.max("fetched_at").alias("_top"))
    at_top = join_null_safe(copies, top, keys).where(F.col("fetched_at") == F.col("_top")).drop("_top")
    spread = at_top.groupBy(*keys).agg(F.count_distinct("_h").alias("_k"))
    at_top = join_null_safe(at_top, spread, keys).checkpoint(eager=True)
    single = at_top.where(F.col("_k") == 1).drop("_k")
    tied = at_top.where(F.col("_k") > 1).drop("_k")
    if tied.limit(1).count() == 0:
        return single
    tied_raw = join_null_safe(
        raw.select(*keys, "fetched_at", "_h", "_copy", "html"), broadcast_if_small(tied), keys + ["fetched_at", "_h", "_copy"]
    )
    best = tied_raw.groupBy(*keys, "fetched_at").agg(F.max_by(F.struct("_h", "_copy"), "html").alias("_w"))
    return single.unionByName(best.select(*keys, "fetched_at", "_w._h", "_w._copy"))
