"""Asking prices of homes against a count at every moment, and the blocks behind them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from immoflow.operators.intervals import blocks_at, blocks_of, levels_for
from immoflow.plans.homes import home_prices

DAY = dt.datetime(2026, 1, 1)


def test_blocks_make_up_every_interval(spark):
    points = 21
    levels = levels_for(points)
    spans = spark.createDataFrame([(a, b) for a in range(points) for b in range(a + 1, points + 1)], "a long, b long")
    covered = spans.select("a", "b", F.inline(blocks_of(F.col("a"), F.col("b"), levels)))
    inside = spark.range(points).select("id", F.inline(blocks_at(F.col("id"), levels)))
    found = sorted(tuple(r) for r in covered.join(inside, ["level", "block"]).select("a", "b", "id").collect())
    assert found == [(a, b, i) for a in range(points) for b in range(a + 1, points + 1) for i in range(a, b)]
    assert covered.groupBy("a", "b", "level").count().agg(F.max("count")).first()[0] == 2


def plain_periods(adverts):
    """Adverts and lowest price of each home day by day, joined where nothing changes."""
    out = []
    for home in {a[0] for a in adverts}:
        last = (0, None)
        for day in range(40):
            at = DAY + dt.timedelta(days=day)
            prices = [p for h, p, a, b in adverts if h == home and a <= at and (b is None or at < b)]
            now = (len(prices), min((p for p in prices if p is not None), default=None))
            if now != last:
                if last[0]:
                    out[-1][2] = at
                if now[0]:
                    out.append([home, at, None, *now])
                last = now
    return sorted(map(tuple, out), key=str)


def test_home_prices_equal_a_daily_count(spark):
    rng = random.Random(8)
    adverts = []
    for _ in range(300):  # made-up adverts, also without a price, and one busy home
        a, b = rng.randrange(30), rng.randrange(1, 12)
        price = rng.choice([None, *map(Decimal, ("100.00", "200.00", "300.50"))])
        end = None if rng.random() < 0.1 else DAY + dt.timedelta(days=min(a + b, 31))
        adverts.append((rng.choice(["1 rue a", *[f"{i} rue b" for i in range(60)]]), price, DAY + dt.timedelta(days=a), end))
    spell = lambda text: rng.choice([text, text.upper(), text.replace(" ", " , "), f" {text}."])
    rows = [(spell(h), p, a, b) for h, p, a, b in adverts]
    rows += [(None, None, DAY, None), (" - ", None, DAY, None), ("9 rue c", None, DAY, DAY)]
    frame = spark.createDataFrame(rows, "address string, price decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = home_prices(frame).collect()
    keys = {r.address_key for r in got}
    same = lambda text: "".join(c for c in text.lower() if c.isalnum())
    assert len({same(k) for k in keys}) == len(keys)
    assert sorted(((same(r[0]), *r[1:]) for r in got), key=str) == sorted(((same(r[0]), *r[1:]) for r in plain_periods(adverts)), key=str)
    assert home_prices(frame.where("false")).isEmpty()
