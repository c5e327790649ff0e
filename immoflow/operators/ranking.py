"""Exact positions in a total order and exact medians, without gathering a group in one task.

A window ``row_number()`` over a group, or a global order, runs each group (or the whole
table) in a single task; a group holding a third of the rows would stall it. Here the
rows are range-partitioned on (group, order), so one hot group spreads over many
partitions. Each partition numbers its rows locally (``monotonically_increasing_id``
after the sort), a small table of per-partition counts yields each partition's offset
within each group, and a join adds the offset back. The data is checkpointed once to
the shared folder so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.session import shared_dir


def ordered_positions(
    df: DataFrame,
    order_cols: list,
    group_cols: list[str] | tuple = (),
    num_partitions: int | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Adds ``_pos`` (0-based position within the group in ``order_cols``) and ``_group_rows``.

    ``order_cols`` may hold names or sort columns such as ``F.desc("n")``. Rows that tie on
    every order column get consecutive positions in an unspecified order. With
    ``weight_col`` each row stands for that many rows (e.g. a value and its count): ``_pos``
    is the position of its first one and ``_group_rows`` the total weight of its group.
    """
    group_cols = list(group_cols)
    shared_dir(df.sparkSession)
    keys = [F.col(g) for g in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # Without an explicit count the range shuffle uses the session's partition count and
    # adaptive execution may merge neighbouring ranges, which keeps the order intact.
    spread_out = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = spread_out.sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    if weight_col is None:
        # Local position: the row's index inside its (sorted) partition.
        ranged = ranged.withColumn("_local", F.monotonically_increasing_id()).withColumn("_w", F.lit(1).cast("long"))
    else:
        # Local position: the weight of the rows before it inside its partition.
        run = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
        ranged = ranged.withColumn("_w", F.col(weight_col).cast("long")).withColumn(
            "_local", F.sum("_w").over(run) - F.col("_w")
        )
    ranged = ranged.checkpoint(eager=True)
    stats = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.sum("_w").alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    renamed = {g: f"_g{i}" for i, g in enumerate(group_cols)}
    offsets = stats.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(renamed[g]) for g in group_cols],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias("_group_rows"),
    )
    cond = F.col("_pid") == F.col("_opid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(renamed[g]))
    return ranged.join(offsets, cond, "inner").select(
        *df.columns,
        (F.col("_off") + F.col("_local") - F.col("_first")).alias("_pos"),
        "_group_rows",
    )


def exact_median(df: DataFrame, value_col: str, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Exact median of the non-null values per group: the middle value, or the mean of the
    two middle values for an even count. Groups without a non-null value give no row.

    Values are first reduced to (value, count) per group with map-side aggregation, so a
    group where one value repeats a third of all rows shuffles and sorts one row for it;
    the distinct values are then positioned by weight without gathering a group in a task.
    """
    group_cols = list(group_cols)
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    pos = ordered_positions(counted, [value_col], group_cols, weight_col="_count")
    k1 = F.floor((F.col("_group_rows") - 1) / 2)
    k2 = F.floor(F.col("_group_rows") / 2)

    def covers(k):
        return (F.col("_pos") <= k) & (k < F.col("_pos") + F.col("_count"))

    mid = pos.where(covers(k1) | covers(k2))
    return mid.groupBy(*group_cols).agg(
        ((F.max(F.when(covers(k1), F.col(value_col))) + F.max(F.when(covers(k2), F.col(value_col)))) / 2).alias("median")
    )
