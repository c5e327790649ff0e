"""Distributed operators against brute force: radius join, nearest distance, exact ranks
and medians, histograms and densities, key checks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from immoflow.operators.histogram import equal_width_histogram, gaussian_density
from immoflow.operators.keys import key_violations
from immoflow.operators.radius import counts_within, grid_layout, within_radius
from immoflow.operators.ranking import exact_median, ordered_positions


def _points(seed, n, lat_range, lon_range):
    rnd = random.Random(seed)
    return [(f"p{i}", rnd.uniform(*lat_range), rnd.uniform(*lon_range)) for i in range(n)]


@pytest.mark.parametrize(
    "lat_range,lon_range,radius",
    [((45.4, 45.7), (-73.95, -73.45), 5.0), ((-10, 10), (178.5, 180.0), 50.0), ((88.5, 89.99), (-180, 180), 30.0), ((-60, 60), (-180, 180), 7000.0)],
    ids=["city", "antimeridian", "pole", "world"],
)
def test_counts_equal_the_radius_join(spark, lat_range, lon_range, radius):
    pts = [*_points(1, 900, lat_range, lon_range), ("nowhere", None, 1.0), ("nan", float("nan"), 1.0)]
    tgs = [(f"t{i % 2}", la, ((lo + 180.02) % 360.0) - 180.0) for i, (_, la, lo) in enumerate(_points(2, 400, lat_range, lon_range))]
    p_df = spark.createDataFrame(pts, "key string, latitude double, longitude double")
    t_df = spark.createDataFrame(tgs, "g string, t_lat double, t_lon double")
    got = {(r.key, r.g): r.targets for r in counts_within(p_df, t_df, radius, "key", "g").collect()}
    want = {(r.key, r.g): r["count"] for r in within_radius(p_df, t_df, radius).groupBy("key", "g").count().collect()}
    assert got == want and want


def test_far_pairs_do_not_leave_the_radius_join(spark):
    """Most targets in the cells around a point are too far away; the join itself drops them."""
    points = spark.range(1000).selectExpr("id", "45.0 + id / 1e4 as latitude", "-73.0D as longitude")
    targets = spark.range(10).selectExpr("id as t", "45.0 + id / 1e2 as t_lat", "-73.0D as t_lon")
    plan = within_radius(points, targets, 5.0)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "<=" in joins[0]


def test_grid_cells_are_wide_enough():
    dlat, dlon, n = grid_layout(5.0, 45.7)
    assert dlat * 110.574 >= 5.0 and dlon * 111.32 * math.cos(math.radians(45.8)) >= 5.0 and n * dlon == pytest.approx(360.0)
    assert grid_layout(20000.0, 0.0)[2] == 1


def test_positions_and_median_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)] + [
        (f"g{i % 40}", float(rnd.randint(0, 1000))) for i in range(1000)
    ] + [(None, 3.0), (None, 4.0), ("g1", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    pos = ordered_positions(df, ["v"], ["g"], num_partitions=7).toPandas()
    for g, part in pos.groupby(pos["g"].fillna("<null>")):
        assert sorted(part["_pos"]) == list(range(len(part)))
        ordered = part.sort_values("_pos")["v"].tolist()
        assert ordered == sorted(ordered, key=lambda x: (not math.isnan(x), x))
    med = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert med[g] == pytest.approx(float(np.median(vals)))


def test_histogram_and_density(spark):
    vals = [1.0, 2.0, 2.5, 10.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = equal_width_histogram(df, "x", 30).orderBy("bin").collect()
    assert len(h) == 30 and sum(r.value_count for r in h) == 4 and h[-1].value_count == 1 and h[0].value_count == 1
    const = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 30).collect()
    assert sum(r.value_count for r in const) == 2 and min(r.lower for r in const) == 2.5
    assert equal_width_histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0
    d = {r.point: r.density for r in gaussian_density(df, "x", 30, 200).collect()}
    v = np.array([1.0, 2.0, 2.5, 10.0])
    h_bw = v.std(ddof=1) * len(v) ** (-0.2)
    w = (10.0 - 1.0) / 30
    x5 = 1.0 + 5 * 9.0 / 199
    expect = (w / h_bw) * np.sum(np.exp(-(((x5 - v) / h_bw) ** 2) / 2) / math.sqrt(2 * math.pi))
    assert len(d) == 200 and d[5] == pytest.approx(expect, rel=1e-9)
    assert gaussian_density(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x").count() == 0


def test_key_violations(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",), ("a ",)], "k string")
    got = sorted((r.key_value or "", r.violation, r.rows) for r in key_violations(df, "t", "k").collect())
    assert got == [("", "null_key", 1), ("a", "duplicate_key", 2)]
