"""Display texts and zone samples checked against plain pandas on the odd tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from immoflow.plans import amenities, listings, market
from immoflow.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _cad(x) -> str | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    whole = round(x)  # Python rounds half to even on the exact binary value
    return f"{whole:,}".replace(",", " ") + " $"


def test_listing_display(spark, odd):
    got = listings.listing_display(spark, odd).toPandas().set_index("url")
    raw = read_table(spark, odd, "listings").select("url", "price", "municipal_valuation").toPandas().set_index("url")
    for url, row in raw.iterrows():
        assert got.at[url, "price_text"] == _cad(row.price)
        assert got.at[url, "valuation_text"] == _cad(row.municipal_valuation)


def test_market_summary_display(spark, odd):
    s = market.market_summary(spark, odd).first()
    d = market.market_summary_display(spark, odd).first()
    assert d.mean_price_text == f"{s.mean_price:,.2f} CAD"
    assert d.median_price_text == f"{s.median_price:,.2f} CAD"
    assert d.max_price_text == f"{s.max_price:,.2f} CAD"
    assert d.listing_count_text == str(s.listing_count)
    assert d.bedrooms_text == f"{s.mean_bedrooms:.2f}" and d.parking_text == f"{s.mean_parking:.2f}"


def _sort_key(v):
    # Ascending with nulls first; text compares by code point (UTF-8 byte order agrees).
    return (v is not None and not (isinstance(v, float) and math.isnan(v)), v if v is not None else 0)


def test_amenity_sample_matches_pandas(spark, odd):
    got = {(r.type, r.fsa, r.rank): dict(r.fields) for r in amenities.amenity_sample(spark, odd).collect()}
    want = {}
    for table, label in amenities.AMENITY_TABLES:
        cols = amenities.DISPLAYED_COLUMNS[table]
        pdf = read_table(spark, odd, table).toPandas()
        pdf = pdf[pdf.fsa.notna()]
        for fsa, part in pdf.groupby("fsa"):
            rows = [tuple(None if pd.isna(v) else v for v in r) for r in part[cols].itertuples(index=False)]
            rows.sort(key=lambda r: tuple(_sort_key(v) for v in r))
            for rank, r in enumerate(rows[:2], start=1):
                want[(label, fsa, rank)] = {c: (None if v is None else str(int(v)) if isinstance(v, float) else str(v))
                                            for c, v in zip(cols, r)}
    assert got == want
