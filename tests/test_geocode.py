"""Geocoder reply flattening and enrichment on made-up replies (invented addresses)."""

from __future__ import annotations

import datetime as dt

from immoflow.plans.geocode import enrich, flatten, pending_lookups

T = dt.datetime(2026, 11, 2, 18, 0, 0)
SCHEMA = "address string, http_status int, body string, fetched_at timestamp_ntz"


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def test_reply_choice_and_parsing(spark):
    rows = [
        ("1 rue Un", 200, '[{"lat": "45.5", "lon": "-73.6", "address": {"postcode": "H2G 1A1"}}]', at(0)),
        ("2 rue Deux", 429, "Too many requests", at(0)),
        ("2 rue Deux", 200, '[{"lat": "45.6", "lon": "-73.5", "address": {"postcode": "H2G"}}]', at(5)),
        ("3 rue Trois", 200, '[{"lat": "45.6", "lon": "-73.5"}]', at(0)),
        ("3 rue Trois", 429, None, at(9)),
        ("4 rue Quatre", 200, "[]", at(0)),
        ("5 rue Cinq", 200, '[{"lat": "45.6", "lon": "-73', at(0)),
        ("6 rue Six", 200, '{"lat": "45.6", "lon": "-73.5"}', at(0)),
        ("7 rue Sept", 200, '[{"lat": "abc", "lon": "-73.5", "address": {"postcode": "H1A1A1"}}]', at(0)),
        ("8 rue Huit", 429, None, at(3)),
        ("8 rue Huit", 200, '[{"lat": "45.1", "lon": "-73.1"}]', at(3)),
        ("1 rue Un", 200, '[{"lat": "45.5", "lon": "-73.6", "address": {"postcode": "H2G 1A1"}}]', at(0)),
    ]
    replies = spark.createDataFrame(rows, SCHEMA)
    got = {r.address: r for r in flatten(replies).collect()}
    assert len(got) == 8
    one = got["1 rue Un"]
    assert (one.latitude, one.longitude, one.postal_code, one.fsa, one.resolved) == (45.5, -73.6, "H2G 1A1", "H2G", True)
    assert got["2 rue Deux"].postal_code == "H2G" and got["2 rue Deux"].fsa is None and got["2 rue Deux"].resolved
    assert not got["3 rue Trois"].resolved and got["3 rue Trois"].latitude is None  # the later 429 decides
    assert not got["4 rue Quatre"].resolved
    assert not got["5 rue Cinq"].resolved
    assert not got["6 rue Six"].resolved
    seven = got["7 rue Sept"]
    assert seven.resolved and seven.latitude is None and seven.fsa == "H1A"
    assert got["8 rue Huit"].resolved and got["8 rue Huit"].latitude == 45.1  # a tie goes to status 200


def test_enrich_and_pending(spark):
    replies = spark.createDataFrame(
        [("1 rue Un", 200, '[{"lat": "45.5", "lon": "-73.6"}]', T), ("2 rue Deux", 429, None, T)], SCHEMA
    )
    cards = spark.createDataFrame(
        [("u1", "1 rue Un"), ("u2", "2 rue Deux"), ("u3", None), ("u4", "Rue Émile 10/2")], "url string, address string"
    )
    got = {r.url: r for r in enrich(cards, flatten(replies)).collect()}
    assert got["u1"].latitude == 45.5 and got["u2"].latitude is None and got["u3"].latitude is None
    assert enrich(cards.where("false"), flatten(replies)).count() == 0
    pending = {r.address: r.query for r in pending_lookups(cards, replies).collect()}
    assert pending == {"2 rue Deux": "2%20rue%20Deux", "Rue Émile 10/2": "Rue%20%C3%89mile%2010/2"}
