from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from immoflow.plans.estimates import estimate_prices
from immoflow.plans.history import cross_listed
from immoflow.plans.listings import load_listings


def test_estimates_beat_the_median_and_ignore_the_own_price(spark, data_root):
    listings = load_listings(spark, f"{data_root}/sf0.01").cache()
    got = {r.url: r for r in estimate_prices(listings).collect()}
    assert len(got) == listings.where("price > 0").count()
    assert all(0 < r.estimate < 1e12 for r in got.values())
    middle = statistics.median(r.price for r in got.values())
    error = lambda guess: statistics.median(abs(guess(r) - r.price) / r.price for r in got.values())
    assert error(lambda r: r.estimate) <= 0.8 * error(lambda r: middle)
    url = min(got)
    changed = {r.url: r.estimate for r in estimate_prices(listings.withColumn(
        "price", F.when(F.col("url") == url, F.col("price") * 50).otherwise(F.col("price")))).collect()}
    assert abs(changed[url] / got[url].estimate - 1) < 1e-9
    assert any(abs(changed[u] / got[u].estimate - 1) > 1e-6 for u in got)
    few = listings.select("url", "price", *[F.lit(None).cast(f.dataType).alias(f.name) for f in listings.schema if f.name not in ("url", "price")]).limit(3)
    assert all(r.estimate > 0 for r in estimate_prices(few).collect())
    assert estimate_prices(listings.where(F.lit(False))).count() == 0


def test_cross_listed_addresses(spark):
    # Made-up addresses, composed and decomposed.
    rows = [("b", "A", 5, "12, rue  Saint-Étienne"), ("a", "B", None, "12 RUE saint étienne."), ("c", "B", 7, "12 rue Saint Etienne"),
            ("d", "A", 1, "only here"), ("e", "A", 1, "..."), ("f", "B", 1, " -- "), ("g", "A", 1, None), ("h", "B", 1, None)]
    got = cross_listed(spark.createDataFrame(rows, "url string, source string, price long, address string")).collect()
    assert [tuple(r) for r in got] == [("12 rue saint etienne", ["a", "b", "c"], 1, 2, 5, 7)]
