"""Equal-width histograms and Gaussian density curves over a value column.

Both start with one aggregate (minimum, maximum, count, standard deviation) whose few
scalars become literals; the bulk work is then a single map-side-combined aggregation:
per bin for the histogram, per curve point for the density.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bandwidths beyond which the Gaussian kernel underflows to zero (exp(-745) is the
# smallest positive double; 38.7² / 2 > 745), with a margin.
KERNEL_REACH = 39.0

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("value_count", T.LongType()),
    ]
)

DENSITY_SCHEMA = T.StructType(
    [T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType())]
)


def value_stats(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Minimum, maximum, count and sample standard deviation of the non-null, non-NaN
    values of each column, all in one aggregation (a few scalars per column)."""
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.min(v).alias(f"{c}_lo"), F.max(v).alias(f"{c}_hi"), F.count(v).alias(f"{c}_n"),
                 F.stddev_samp(v).alias(f"{c}_sd")]
    row = df.agg(*aggs).first()
    return {c: {"lo": row[f"{c}_lo"], "hi": row[f"{c}_hi"], "n": row[f"{c}_n"], "sd": row[f"{c}_sd"]} for c in cols}


def _range_stats(df: DataFrame, col: str, stats: dict | None = None):
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col))).select(F.col(col).alias("v"))
    row = stats if stats is not None else value_stats(df, [col])[col]
    return vals, row


def bin_layout(lo: float, hi: float, bins: int):
    """Widened range and bin width: a constant range is widened by 0.5 on each side."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def equal_width_histogram(df: DataFrame, col: str, bins: int = 30, stats: dict | None = None) -> DataFrame:
    """``bins`` equal-width bins from the minimum to the maximum of the non-null values.

    A value x falls in bin ``min(floor((x - lo) / w), bins - 1)``, so the maximum lands in
    the last bin; empty bins are present with a zero count.
    """
    spark = df.sparkSession
    vals, row = _range_stats(df, col, stats)
    if row is None or row["n"] == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi, w = bin_layout(row["lo"], row["hi"], bins)
    counts = (
        vals.select(F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("value_count"), F.lit(0)).cast("long").alias("value_count"),
    )


def gaussian_density(df: DataFrame, col: str, bins: int = 30, points: int = 200, stats: dict | None = None) -> DataFrame:
    """Gaussian kernel density of the non-null values on the scale of the histogram.

    Bandwidth ``h = stddev_samp × n^(-1/5)``; ``points`` abscissae evenly spaced from the
    minimum to the maximum; density = ``(w / h) × Σ φ((x - v) / h)``, i.e. ``n × w`` times
    the estimate. Each value is expanded to the curve points inside its task and summed
    per point with partial aggregation, so only ``points`` rows per task are shuffled.
    No rows when there are fewer than two values or they are all equal.
    """
    spark = df.sparkSession
    vals, row = _range_stats(df, col, stats)
    if row is None or row["n"] < 2 or row["sd"] is None or row["sd"] == 0:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    n, lo, hi, sd = row["n"], row["lo"], row["hi"], row["sd"]
    _, _, w = bin_layout(lo, hi, bins)
    h = sd * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    x = F.lit(lo) + F.col("point").cast("double") * F.lit(hi - lo) / F.lit(float(points - 1))
    inv_root_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    z = (x - F.col("v")) / F.lit(h)
    # exp(-z²/2) is exactly 0.0 in double precision once |z| exceeds about 38.6, so a value
    # only needs the curve points within that many bandwidths; the sums are unchanged.
    reach = KERNEL_REACH * h
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - F.lit(reach) - F.lit(lo)) / F.lit(step)).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + F.lit(reach) - F.lit(lo)) / F.lit(step)).cast("int"))
    near = vals.where(first <= last).select(F.explode(F.sequence(first, last)).alias("point"), "v")
    sums = near.groupBy("point").agg(F.sum(F.exp(-(z * z) / 2) * F.lit(inv_root_2pi)).alias("s"))
    spine = spark.range(points).select(F.col("id").cast("int").alias("point"))
    sums = spine.join(sums, "point", "left").select("point", F.coalesce(F.col("s"), F.lit(0.0)).alias("s"))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point").cast("double") * F.lit(hi - lo) / F.lit(float(points - 1))).alias("x"),
        (F.lit(w / h) * F.col("s")).alias("density"),
    )
