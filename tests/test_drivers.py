"""Effects within zones against a plain regression that has a column for every zone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from immoflow.plans.drivers import effects_within


def test_effects_equal_a_regression_with_zone_columns(spark):
    rng = np.random.default_rng(3)
    n, zones = 400, 9
    zone = rng.integers(0, zones, n)
    x = np.column_stack([rng.integers(1, 6, n), 1900 + rng.integers(0, 120, n), rng.random(n) * 3000]).astype(float)
    y = x @ [0.1, 0.002, 0.0003] + zone * 0.5 + rng.normal(0, 0.2, n)
    rows = spark.createDataFrame([(f"z{z}", *map(float, r), float(v)) for z, r, v in zip(zone, x, y)], "zone string, a double, b double, c double, y double")
    full = np.column_stack([x, np.eye(zones)[zone]])
    beta = np.linalg.lstsq(full, y, rcond=None)[0]
    variance = ((y - full @ beta) ** 2).sum() / (n - zones - 3)
    errors = np.sqrt(variance * np.diag(np.linalg.inv(full.T @ full)))
    got = {r.term: r for r in effects_within(rows, "zone", "y", ["a", "b", "c"]).collect()}
    for i, term in enumerate("abc"):
        assert (got[term].effect, got[term].std_error, got[term].listings) == (pytest.approx(beta[i], rel=1e-7), pytest.approx(errors[i], rel=1e-7), n)
    dearer = {r.term: r.effect for r in effects_within(rows.withColumn("y", F.col("y") + 2), "zone", "y", ["a", "b", "c"]).collect()}
    assert dearer == pytest.approx({t: r.effect for t, r in got.items()})
    # No unique effects: one term follows from others, or is constant in each zone; or too few rows.
    twice = rows.withColumn("d", F.col("a") * 2 + F.col("b") / 3)
    assert effects_within(twice, "zone", "y", ["a", "b", "d"]).isEmpty()
    assert effects_within(rows.withColumn("d", F.hash("zone") / 7), "zone", "y", ["a", "d"]).isEmpty()
    assert effects_within(rows.limit(3), "zone", "y", ["a", "b", "c"]).isEmpty()
    assert effects_within(rows.where("false"), "zone", "y", ["a"]).isEmpty()
