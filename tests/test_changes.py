"""Snapshot diff, next state and history on hand-written stored/snapshot pairs."""

from __future__ import annotations

import datetime as dt

from immoflow.plans.changes import diff, history_rows, next_state
from immoflow.plans.listings import normalize
from immoflow.schemas import LISTINGS

A = "https://duproprio.example/a/{}"


def stored_frame(spark, rows):
    full = []
    for url, price in rows:
        values = [None] * len(LISTINGS.fields)
        values[0], values[1] = url, price
        values[2] = f"{url} address"
        full.append(tuple(values))
    return spark.createDataFrame(full, LISTINGS)


def test_diff_cases(spark):
    stored = stored_frame(spark, [
        (A.format("same"), 500000.0),
        (A.format("cheaper"), 500000.0),
        (A.format("gone"), 500000.0),
        (A.format("no-price-now"), 500000.0),
        (A.format("stored-null"), None),
        (A.format("stored-null-new-price"), None),
        (A.format("stored-nan"), float("nan")),
    ])
    snap = spark.createDataFrame([
        (A.format("same"), 500000), (A.format("cheaper"), 480000), ("https://courtier.example/b/mls1", 400000),
        (A.format("no-price-now"), None), (A.format("never-stored-null"), None),
        (A.format("stored-null"), None), (A.format("stored-null-new-price"), 400000),
    ], "url string, price bigint")
    got = {r.url: (r.action, r.source, r.price, r.old_price) for r in diff(snap, normalize(stored)).collect()}
    assert A.format("same") not in got
    assert got[A.format("cheaper")] == ("price_change", "A", 480000, 500000.0)
    assert got["https://courtier.example/b/mls1"] == ("new", "B", 400000, None)
    assert got[A.format("gone")][0] == "sold"
    assert got[A.format("no-price-now")][0] == "sold"
    assert got[A.format("never-stored-null")][0] == "sold"
    assert got[A.format("stored-null")][0] == "sold"  # two nulls count as different
    assert got[A.format("stored-nan")][0] == "sold"
    assert got[A.format("stored-null-new-price")][0] == "new"
    assert len(got) == 8


def test_next_state_and_history(spark):
    stored = normalize(stored_frame(spark, [(A.format(1), 500000.0), (A.format(2), 500000.0), (A.format(3), None)]))
    snap = spark.createDataFrame([(A.format(1), 450000), (A.format(3), 300000), (A.format(9), 100000)], "url string, price bigint")
    changes = diff(snap, stored)
    new_rows = stored_frame(spark, [(A.format(9), 100000.0), (A.format(3), 300000.0)])
    state = {r.url: r.price for r in next_state(stored, changes, new_rows).collect()}
    assert state == {A.format(1): 450000.0, A.format(3): None, A.format(9): 100000.0}
    state1 = normalize(next_state(stored, changes, new_rows))
    # Replaying the same crawl on the result changes nothing.
    again = {r.url: r.price for r in next_state(state1, diff(snap, state1), new_rows).collect()}
    assert again == state
    hist = history_rows(changes, new_rows, dt.datetime(2026, 11, 3), base_id=41).collect()
    by = {(r.url, r.state): r for r in hist}
    assert by[(A.format(1), "price_change")].price is not None and float(by[(A.format(1), "price_change")].price) == 450000.0
    assert by[(A.format(1), "price_change")].address is None
    assert by[(A.format(2), "sold")].price is None
    assert by[(A.format(9), "new")].address == f"{A.format(9)} address"
    ids = [r.dw_id for r in hist]
    assert len(set(ids)) == len(ids) and min(ids) > 41


def test_diff_by_presence(spark):
    stored = normalize(stored_frame(spark, [(A.format("priced"), 500000.0), (A.format("unpriced"), None),
                                            (A.format("gone"), 1.0)]))
    snap = spark.createDataFrame([(A.format("priced"), None), (A.format("unpriced"), 300000), (A.format("fresh"), None)],
                                 "url string, price bigint")
    got = {r.url: r.action for r in diff(snap, stored, by_presence=True).collect()}
    assert got == {A.format("priced"): "price_change", A.format("unpriced"): "price_change",
                   A.format("gone"): "sold", A.format("fresh"): "new"}
