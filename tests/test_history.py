"""Listings over several crawls: versions, change sets, prices by date and the warehouse that follows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immoflow.plans import history, warehouse
from immoflow.plans.changes import LISTING_NAMES, crawl_batch_ts
from immoflow.sources.tables import read_table

KEYS = ["url", "metro_ligne_id", "metro_arret_id", "borne_id", "stationnement_id"]


def plain_versions(events):
    """The same fold, event by event."""
    out, full, opened = [], {}, {}
    for url, state, price, address, at in sorted(events, key=lambda e: e[4]):
        if url in opened:
            out[opened.pop(url)][4] = at
        if state == "new":
            full[url] = address
        if state != "sold":
            opened[url] = len(out)
            out.append([url, price, full.get(url), at, None])
    return sorted(map(tuple, out), key=str)


def test_versions_equal_a_plain_fold(spark):
    rng, day = random.Random(5), dt.datetime(2026, 1, 1)
    events = []
    for u in range(40):  # made-up events, also a sale without a listing and a return after a sale
        for t in sorted(rng.sample(range(30), rng.randrange(1, 8))):
            state = rng.choice(["new", "price_change", "price_change", "sold"])
            events.append((f"u{u}", state, None if state == "sold" else rng.randrange(1000), f"a{u}-{t}" if state == "new" else None, day + dt.timedelta(days=t)))
    frame = spark.createDataFrame([(*e, i) for i, e in enumerate(events)], "url string, state string, price int, address string, update_date timestamp_ntz, dw_id long")
    for c in LISTING_NAMES:
        if c not in frame.columns:
            frame = frame.withColumn(c, F.lit(None).cast("string"))
    got = history.versions(frame).select("url", "price", "address", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, got), key=str) == plain_versions(events)


@pytest.fixture(scope="module")
def followed(spark, data_root, tmp_path_factory):
    """A warehouse that followed two crawls: its store after each of three steps."""
    folder, root = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("store"))
    built = warehouse.build(spark, folder, root)
    before = built.current("fact_listings")
    after = warehouse.refresh_warehouse(spark, folder, root)
    return folder, root, before, after


def test_fact_follows_the_crawl(spark, followed):
    folder, root, before, store = followed
    fact, state = store.current("fact_listings"), store.current("state")
    dims = {name: store.current(name) for name in warehouse.DIMENSIONS}
    listings = warehouse.listing_dimension(state, dt.datetime(2026, 1, 1), 0)
    rebuilt = warehouse.fact_table(dims | {"dim_listings": listings}, dt.datetime(2026, 1, 1))
    rows = lambda df: Counter(tuple(r) for r in df.select(KEYS).collect())
    assert rows(fact) == rows(rebuilt)
    old, new = ({r.fact_id: r for r in df.collect()} for df in (before, fact))
    assert {r.url for r in new.values()} == {r.url for r in state.select("url").collect()}
    assert all(new[i] == old[i] for i in old.keys() & new.keys())
    stored = {r.url for r in old.values()}
    assert len(new) == fact.count() and {r.url in stored for i, r in new.items() if i not in old} == {False}
    log = store.log("dim_listings", "history")
    assert log.count() == log.select("dw_id").distinct().count()
    assert fact.join(log.select(F.col("dw_id").alias("logement_id"), "url"), ["logement_id", "url"], "left_anti").isEmpty()
    # The same crawl again changes nothing.
    assert len(warehouse.refresh_warehouse(spark, folder, root).markers()) == len(store.markers()) == 2


def test_later_crawl_extends_the_history(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", str(tmp_path)
    warehouse.load(spark, folder, root)
    store = history.apply_crawls(spark, folder, root)
    assert len(history.apply_crawls(spark, folder, root).markers()) == len(store.markers()) == 3
    log = store.log("dim_listings", "history")
    assert log.count() == log.select("dw_id").distinct().count()
    state = {r.url: r for r in store.current("state").collect()}
    open_now = {r.url: r for r in history.versions(log).where("valid_to is null").collect()}
    assert state.keys() == open_now.keys()
    changed = history.change_set(store, history.NEXT_CRAWL)
    assert changed.count() == spark.read.parquet(store.batch_path("history", history.NEXT_CRAWL)).count() > 0
    before = {r.url: r.price for r in spark.read.parquet(store.batch_path("state", "first")).collect()}
    for r in changed.collect():
        assert r.old_price == before.get(r.url)
        assert r.action != "price_change" or state[r.url].price == r.price
        assert r.action != "sold" or r.url not in state
    assert crawl_batch_ts(read_table(spark, folder, "web_pages")) == dt.datetime(2026, 11, 4)


def test_appreciation(spark):
    table = lambda rows: spark.createDataFrame(rows, "postal_code string, price double")
    days = [(dt.date(2026, 1, d), table(rows)) for d, rows in [
        (1, [("A", 100.0), ("A", 300.0), ("B", 0.0), ("C", 5.0), (None, 9.0)]), (2, [("A", 300.0), ("B", 4.0), ("D", None)]), (3, [("A", None), ("C", 10.0), ("D", 7.0)])]]
    got = {(r.postal_code, r.as_of.day): (r.listing_count, r.mean_price, r.price_ratio) for r in history.appreciation(days).collect()}
    assert got == {("A", 1): (2, 200.0, None), ("A", 2): (1, 300.0, 1.5), ("A", 3): (1, None, None), ("B", 1): (1, 0.0, None), ("B", 2): (1, 4.0, None),
                   ("C", 1): (1, 5.0, None), ("C", 3): (1, 10.0, None), ("D", 2): (1, None, None), ("D", 3): (1, 7.0, None)}


def test_kept_facts_stay_where_they_are(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "url string, fact_id long")
    kept = warehouse.kept_facts(fact, fact.select("url").distinct(), spark.createDataFrame([("a",), ("c",)], "url string"))
    assert sorted(r.fact_id for r in kept.collect()) == [1, 2]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
