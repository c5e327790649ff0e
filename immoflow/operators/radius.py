"""Radius joins and nearest-neighbour distances on the ellipsoid, without a cross join.

Both sides get a grid cell of at least one radius in each direction. The smaller side
(the targets) is copied into its 3 x 3 neighbourhood of cells, the larger side (the
points) keeps its own cell, and an equi-join on the cell pairs every point only with
targets that can be within the radius; the exact geodesic distance then filters.

Cell width in latitude is ``r / 110.574`` degrees (a degree of latitude is never shorter
than 110.574 km). In longitude it is ``r / (111.32 cos φmax)`` degrees, where φmax bounds
the absolute latitude of any target plus one radius; the longitude cells divide 360°
evenly so neighbours wrap across the antimeridian, and near a pole a single longitude
cell is used. A safety margin widens both.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immoflow.functions.geo import (
    KM_PER_DEG_LAT_MIN, KM_PER_DEG_LON_EQUATOR, WGS84_A_KM, WGS84_F, chords_km, geodesic_km_arrays, in_space, with_geodesic_km, with_sphere,
)
from immoflow.operators.joins import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, dealt, spread
from immoflow.operators.neighbours import DISTANCES, nearest

CELL_MARGIN = 1.1
# Counting looks at cells of a quarter of that size, and within one at about so many points together.
QUARTER, TOGETHER = 4, 256


def grid_layout(radius_km: float, max_abs_lat: float):
    """Cell sizes (degrees) and the number of longitude cells for a radius and latitude bound."""
    dlat = radius_km / KM_PER_DEG_LAT_MIN * CELL_MARGIN
    phi = min(90.0, max_abs_lat + dlat)
    if phi >= 89.0 or dlat >= 60.0:
        return dlat, 360.0, 1
    dlon_min = radius_km / (KM_PER_DEG_LON_EQUATOR * math.cos(math.radians(phi))) * CELL_MARGIN
    n_lon = max(1, int(math.floor(360.0 / dlon_min)))
    return dlat, 360.0 / n_lon, n_lon


def _cells(lat, lon, dlat: float, dlon: float, n_lon: int):
    cy = F.floor((lat + F.lit(90.0)) / F.lit(dlat)).cast("long")
    cx = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(dlon)).cast("long"), F.lit(n_lon))
    return cy, cx


def measure_targets(targets: DataFrame, t_lat: str = "t_lat") -> tuple[float, int, int]:
    """Largest absolute latitude, number and size in bytes (as JSON text) of the located
    targets, in one job."""
    row = targets.where(F.col(t_lat).isNotNull()).agg(
        F.max(F.abs(F.col(t_lat))).alias("m"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in targets.columns])))).alias("b"),
    ).first()
    return (float(row["m"]) if row["m"] is not None else 0.0, int(row["n"] or 0), int(row["b"] or 0))


def within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    lat: str = "latitude",
    lon: str = "longitude",
    t_lat: str = "t_lat",
    t_lon: str = "t_lon",
    target_stats: tuple[float, int, int] | None = None,
) -> DataFrame:
    """Every (point, target) pair whose geodesic distance is at most ``radius_km``.

    ``points`` carries ``lat``/``lon``; ``targets`` carries ``t_lat``/``t_lon`` and any other
    columns (names must not clash). Rows with a null coordinate never pair. The result has
    all columns of both sides plus ``distance_km``. ``target_stats`` (see
    ``measure_targets``) saves the job that measures the targets when the caller already
    knows them.
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    tgs = targets.where(F.col(t_lat).isNotNull() & F.col(t_lon).isNotNull())
    if target_stats is None:
        target_stats = measure_targets(tgs, t_lat)
    row = {"m": target_stats[0], "n": target_stats[1], "b": target_stats[2]}
    if not row["n"]:
        empty_targets = [F.lit(None).cast(f.dataType).alias(f.name) for f in tgs.schema.fields]
        return pts.where(F.lit(False)).select("*", *empty_targets, F.lit(None).cast("double").alias("distance_km"))
    dlat, dlon, n_lon = grid_layout(float(radius_km), float(row["m"]))
    ty, tx = _cells(F.col(t_lat), F.col(t_lon), dlat, dlon, n_lon)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    neighbour_x = F.array_distinct(F.transform(offsets, lambda o: F.pmod(tx + o, F.lit(n_lon))))
    expanded = (
        tgs.withColumn("_ty", ty)
        .withColumn("_tx", tx)
        .withColumn("_cy", F.explode(F.transform(offsets, lambda o: F.col("_ty") + o)))
        .withColumn("_cx", F.explode(neighbour_x))
        .drop("_ty", "_tx")
    )
    expanded = with_sphere(expanded, t_lat, t_lon, "_tb")
    py, px = _cells(F.col(lat), F.col(lon), dlat, dlon, n_lon)
    keyed = with_sphere(spread(pts).withColumn("_cy", py).withColumn("_cx", px), lat, lon, "_pb")
    # Each target is copied to at most nine cells, so the copied side's size is known.
    small = row["n"] * 9 <= BROADCAST_MAX_ROWS and row["b"] * 9 <= BROADCAST_MAX_BYTES
    pairs = keyed.join(F.broadcast(expanded) if small else expanded, ["_cy", "_cx"]).drop("_cy", "_cx")
    return with_geodesic_km(pairs, lat, lon, t_lat, t_lon, "distance_km", places=("_pb", "_tb"), max_km=float(radius_km))


def _squared_chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the straight distances between all places of ``a`` and all of ``b``, as one matrix product."""
    ones = lambda x: np.ones((len(x), 1))
    square = lambda x: (x * x).sum(axis=1, keepdims=True)
    return np.hstack([a, square(a), ones(a)]) @ np.hstack([-2 * b, ones(b), square(b)]).T


def _count(points: pa.Table, held: pa.Table, radius_km: float) -> pa.Table:
    """Targets of each kind within the radius of every point: key, kind and targets, where there are any.

    Points are taken in small heaps. Targets that are near or far for a whole heap are not
    compared with its points, and the exact distance is only computed close to the radius.
    """
    kinds = held["kind"].combine_chunks().dictionary_encode()
    kind, kinds = kinds.indices.to_numpy(), kinds.dictionary
    lat, lon, t_lat, t_lon = (t[c].to_numpy() for t, c in ((points, "latitude"), (points, "longitude"), (held, "t_lat"), (held, "t_lon")))
    spots, homes = in_space(lat, lon), in_space(t_lat, t_lon)
    # Chords up to ``sure`` lie within the radius for certain, those over ``most`` outside.
    curve = 2 * WGS84_A_KM * (1 - WGS84_F) ** 2
    sure = curve * math.sin((radius_km - 0.001) / 1.001 / curve) if radius_km < curve / 2 else -1.0
    most = radius_km * 1.001 + 0.001
    found = np.zeros((len(lat), len(kinds)), np.int64)
    steps = math.ceil(math.sqrt(len(lat) / TOGETHER)) if len(homes) else 0
    heap = sum(np.floor((x - x.min()) / (np.ptp(x) + 1e-9) * steps) * f for x, f in ((lat, steps), (lon, 1))) if steps else lat
    order = np.argsort(heap, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(heap[order])) + 1) if steps else []:
        centre = spots[rows].mean(axis=0, keepdims=True)
        wide, away = chords_km(spots[rows], centre).max(), chords_km(centre, homes)[0]
        near = away + wide <= sure
        found[rows] += np.bincount(kind[near], minlength=len(kinds))
        unsure = np.flatnonzero(~near & (away - wide <= most))
        step = max(1, DISTANCES // len(rows))
        for part in (unsure[i: i + step] for i in range(0, len(unsure), step)):
            squares = _squared_chords(spots[rows] - centre, homes[part] - centre)
            within = squares <= math.copysign(sure**2, sure)
            r, c = np.nonzero(within ^ (squares <= most**2))
            within[r, c] = geodesic_km_arrays(lat[rows[r]], lon[rows[r]], t_lat[part[c]], t_lon[part[c]]) <= radius_km
            for i in range(len(kinds)):
                found[rows, i] += within[:, kind[part] == i].sum(axis=1)
    r, c = np.nonzero(found)
    return pa.table({"key": points["key"].take(r), "kind": kinds.take(pa.array(c)), "targets": found[r, c]})


def counts_within(points: DataFrame, targets: DataFrame, radius_km: float, key: str, group: str) -> DataFrame:
    """``(key, group, targets)``: how many targets of each ``group`` lie within ``radius_km`` of every point.

    The same pairs as those of ``within_radius``, counted where they are found: their number grows
    with the product of both sides. A point has no row for a group without a target in the radius.
    """
    real = lambda lat, lon: ~(F.isnull(lat) | F.isnull(lon) | F.isnan(lat) | F.isnan(lon))
    tgs = targets.where(real("t_lat", "t_lon") & F.col(group).isNotNull())
    dlat, dlon, n_lon = grid_layout(float(radius_km), float(tgs.agg(F.max(F.abs("t_lat"))).first()[0] or 0.0))
    layout = dlat / QUARTER, dlon / QUARTER, n_lon * QUARTER
    ty, tx = _cells(F.col("t_lat"), F.col("t_lon"), *layout)
    py, px = _cells(F.col("latitude"), F.col("longitude"), *layout)
    steps = F.array(*[F.lit(i) for i in range(-QUARTER, QUARTER + 1)])
    held = tgs.select(F.col(group).alias("kind"), "t_lat", "t_lon", tx.alias("_tx"), F.explode(F.transform(steps, lambda o: ty + o)).alias("_ty")).select(
        "kind", "t_lat", "t_lon", "_ty", F.explode(F.array_distinct(F.transform(steps, lambda o: F.pmod(F.col("_tx") + o, F.lit(layout[2]))))).alias("_tx"))
    asked = points.where(real("latitude", "longitude")).select(F.col(key).alias("key"), "latitude", "longitude", py.alias("_py"), px.alias("_px"))
    types = [df.schema[c].dataType.simpleString() for df, c in ((asked, "key"), (held, "kind"))]
    counted = dealt(asked, "_py", "_px").groupBy("_py", "_px").cogroup(dealt(held, "_ty", "_tx").groupBy("_ty", "_tx")).applyInArrow(
        lambda a, b: _count(a, b, float(radius_km)), "key {}, kind {}, targets long".format(*types))
    return counted.select(F.col("key").alias(key), F.col("kind").alias(group), "targets")


def nearest_distance(
    points: DataFrame,
    targets: DataFrame,
    key: str,
    lat: str = "latitude",
    lon: str = "longitude",
    group: str | None = None,
) -> DataFrame:
    """``(key, [group,] nearest_km)``: distance from each located point to its nearest target
    (of each ``group`` of targets, e.g. each of a few service types).
    """
    g = group or "_g"
    tgs = targets.select(F.col(group) if group else F.lit(0).alias(g), F.col("t_lat").alias("latitude"), F.col("t_lon").alias("longitude"))
    groups = [r[0] for r in tgs.where("latitude is not null and longitude is not null").select(g).distinct().collect()]
    kind = tgs.schema[g].dataType
    wanted = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        key, F.col(lat).alias("latitude"), F.col(lon).alias("longitude"), F.explode(F.array(*map(F.lit, groups)).cast(T.ArrayType(kind))).alias(g))
    near = nearest(wanted, tgs.withColumn("_t", F.lit(0)), 1, g, "_t")
    return wanted.join(near, [g, "latitude", "longitude"]).select(key, *([group] if group else []), F.col("found")[0]["distance_km"].alias("nearest_km"))
