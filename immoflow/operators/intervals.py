"""Intervals over numbered points, as few aligned blocks.

Every interval is a union of aligned blocks, each of 2^level points, with at most two of
each level. Facts about intervals can be added up per block, and a point then looks up the
one block of each level that it lies in. So intervals are neither compared with each other
nor spread over their points, however many of them cover the same one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def levels_for(points: int) -> int:
    """How many levels of blocks intervals over ``points`` points need."""
    return max(1, points.bit_length())


def _block(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.cast("long").alias("block"))


def blocks_of(start: Column, end: Column, levels: int) -> Column:
    """The disjoint blocks that make up the points from ``start`` until before ``end``."""
    blocks = []
    for level in range(levels):
        first, last = F.shiftright(start + (2**level - 1), level), F.shiftright(end, level)
        blocks.append(F.when((first < last) & (first % 2 == 1), _block(level, first)))
        blocks.append(F.when((first < last) & (last % 2 == 1), _block(level, last - 1)))
    return F.filter(F.array(*blocks), lambda b: b.isNotNull())


def blocks_at(point: Column, levels: int) -> Column:
    """The block of each level that holds ``point``."""
    return F.array(*[_block(level, F.shiftright(point, level)) for level in range(levels)])
