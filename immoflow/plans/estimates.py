"""What a listing should cost for what it offers: a regression whose own price has no say.

Listings are dealt into folds by URL. Each fold adds up the products that the normal equations
need; a listing is priced by the equations of all folds but its own. So one pass over the
listings and a few small matrices give every estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.plans.listings import load_listings

FOLDS = 10
# Attributes that act on the logarithm of the price by their own logarithm, or as they are, with a
# usual value and a spread that bring them to a like scale.
BY_RATIO = {"municipal_valuation": (13.0, 1.0), "living_area": (7.0, 1.0), "land_area": (8.0, 1.0)}
BY_STEP = {"bedrooms": (3, 2), "bathrooms": (2, 1), "powder_rooms": (1, 1), "stories": (1, 1),
           "construction_year": (1970, 50), "floors": (2, 5), "parking_spaces": (1, 2)}
# Keeps the equations solvable where an attribute is always missing.
RIDGE = 1e-3


def features() -> Column:
    """An array: 1, and for each attribute its scaled value (0 where missing) and whether it is missing."""
    parts = [F.lit(1.0)]
    for c, (usual, spread) in (BY_RATIO | BY_STEP).items():
        value = F.col(c).cast("double")
        value = F.when((value > 0) & (value < 1e15), F.ln(value)) if c in BY_RATIO else F.when(F.abs(value) < 1e6, value)
        scaled = (value - usual) / spread
        parts += [F.coalesce(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), scaled)), F.lit(0.0)), scaled.isNull().cast("double")]
    return F.array(*parts)


def fold_sums(rows: DataFrame) -> np.ndarray:
    """For each fold the sums of products of the features, with the logarithm of the price as the last one.

    ``rows`` has fold, x and price. Every task adds up its own rows; one matrix for each fold reaches the driver.
    """
    size = 2 * len(BY_RATIO | BY_STEP) + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            x = np.column_stack([batch.column("x").flatten().to_numpy().reshape(-1, size - 1), np.log(batch.column("price").to_numpy())])
            fold = batch.column("fold").to_numpy()
            for f in np.unique(fold):
                total[f] += x[fold == f].T @ x[fold == f]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(FOLDS * size * size)
    for r in rows.select("fold", "x", "price").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[r.cell] = r.value
    return out.reshape(FOLDS, size, size)


def estimate_prices(listings: DataFrame) -> DataFrame:
    """url, price and estimate for every listing with a price above 0.

    The estimate is finite and above 0 whatever attributes are missing. Rows that share a URL share a fold.
    """
    rows = listings.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select(
        "url", "price", F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int").alias("fold"), features().alias("x"))
    sums = fold_sums(rows)
    weights = []
    for fold in range(FOLDS):
        others = np.delete(sums, fold, axis=0).sum(axis=0)
        weights.append(np.linalg.solve(others[:-1, :-1] + RIDGE * np.eye(len(others) - 1), others[:-1, -1]).tolist())
    own = F.get(F.array(*[F.array(*map(F.lit, w)) for w in weights]), F.col("fold"))
    log_price = F.aggregate(F.zip_with("x", own, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    return rows.select("url", "price", F.exp(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), log_price))).alias("estimate"))


def price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced listing beside the price expected from its other attributes."""
    return estimate_prices(load_listings(spark, data_dir))
