"""What raises or lowers prices within a zone: a regression with a constant for every zone.

Taking each zone's means off all columns first gives the same effects as one constant per
zone, so the equations have as many unknowns as terms, however many zones there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.operators.joins import broadcast_if_small
from immoflow.operators.neighbours import nearest
from immoflow.plans.listings import load_listings
from immoflow.sources.tables import read_table

ATTRIBUTES = ["bedrooms", "bathrooms", "parking_spaces", "construction_year", "living_area"]
# Terms that are the distance to the nearest row of a table.
PLACES = {"metro_km": "metro_stops", "charger_km": "ev_chargers", "parking_km": "snow_parking"}
EFFECTS_SCHEMA = "term string, effect double, std_error double, listings long"


def effects_within(rows: DataFrame, zone: str, outcome: str, terms: list[str]) -> DataFrame:
    """Least-squares effect of every term on the outcome, with one constant per zone.

    Columns must not be null. Returns term, effect, its classical standard error and the number
    of rows; nothing if there are too few rows, or the effects are not unique.
    """
    spark, columns = rows.sparkSession, [*terms, outcome]
    rows = rows.select(F.col(zone).alias("zone"), *[F.col(c).cast("double").alias(c) for c in columns])
    means = rows.groupBy("zone").agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    apart = rows.join(broadcast_if_small(means), "zone").select("zone", *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns]).checkpoint(eager=True)

    squares = rows.agg(F.count(F.lit(1)), F.count_distinct("zone"), *[F.sum(F.col(c) * F.col(c)) for c in terms]).first()
    listings, zones, whole = squares[0], squares[1], np.array(squares[2:], dtype=float)
    free = listings - zones - len(terms)
    if free <= 0:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    sums = apart.agg(*[F.sum(F.col(a) * F.col(b)) for a in terms for b in columns]).first()
    sums = np.array(sums, dtype=float).reshape(len(terms), len(columns))
    products, scale = sums[:, :-1], np.sqrt(np.diag(sums))
    # What rounding leaves of a term that is constant in every zone counts as nothing.
    if (scale**2 <= 1e-20 * whole).any() or np.linalg.eigvalsh(products / np.outer(scale, scale))[0] <= 1e-12:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    inverse = np.linalg.inv(products / np.outer(scale, scale)) / np.outer(scale, scale)
    effects = inverse @ sums[:, -1]
    rest = F.col(outcome) - sum((F.col(t) * float(e) for t, e in zip(terms, effects)), F.lit(0.0))
    variance = apart.agg(F.sum(rest * rest)).first()[0] / free
    return spark.createDataFrame(
        [(t, float(e), float(np.sqrt(variance * v)), listings) for t, e, v in zip(terms, effects, np.diag(inverse))], EFFECTS_SCHEMA)


def with_distances(homes: DataFrame, places: dict[str, DataFrame]) -> DataFrame:
    """``homes`` with the distance in km to the nearest row of each table, as a column of its name.

    A home without coordinates, or for which one of the tables has none, is left out.
    """
    homes = homes.withColumns({c: F.col(c) + F.lit(0.0) for c in ("latitude", "longitude")})
    targets = None
    for name, table in places.items():
        part = table.select(F.lit(name).alias("to"), F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
        targets = part if targets is None else targets.unionByName(part)
    asked = homes.select("latitude", "longitude", F.explode(F.array(*map(F.lit, places))).alias("to"))
    near = nearest(asked, targets, 1, "to", "to").select("latitude", "longitude", "to", F.col("found")[0]["distance_km"].alias("km"))
    wide = near.groupBy("latitude", "longitude").agg(*[F.min(F.when(F.col("to") == name, F.col("km"))).alias(name) for name in places])
    return homes.join(wide.dropna(), ["latitude", "longitude"])


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of rooms, size, age and the way to metro, chargers and parking on the logarithm of the price, within an FSA."""
    homes = load_listings(spark, data_dir).where("price > 0 and living_area > 0 and fsa is not null").dropna(subset=ATTRIBUTES)
    homes = homes.select("fsa", F.ln("price").alias("log_price"), *ATTRIBUTES, "latitude", "longitude")
    placed = with_distances(homes, {term: read_table(spark, data_dir, table) for term, table in PLACES.items()}).checkpoint(eager=True)
    return effects_within(placed, "fsa", "log_price", [*ATTRIBUTES, *PLACES])
