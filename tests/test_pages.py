"""Page extraction on rendered and malformed made-up pages."""

from __future__ import annotations

import pandas as pd

from immoflow.operators.joins import spread_by
from immoflow.operators.markup import parse_html
from immoflow.plans import crawl
from tests.pages import (
    PAGE_SCHEMA,
    detail_page_a,
    detail_page_b,
    page_row,
    search_page_a,
    search_page_b,
)

URL_A = "https://duproprio.example/fr/montreal/maison-a-vendre-{}"
URL_B = "https://courtier.example/fr/propriete/a-vendre/qc/montreal/{0}/mls2000{0}"


def test_tree_handles_loose_markup():
    root = parse_html('<ul><li>a<li>b<br>c</ul><p>x<div class="k  y">z</div><span class="k y">w</span>')
    items = root.find_all("li")
    assert [li.text() for li in items] == ["a", "bc"]
    assert root.find("div", "k").text() == "z"
    assert root.find("div", "k y").text() == "z"
    assert root.find("span", "y k") is None
    assert parse_html("<div><p>cut off <b>mid").find("b").text() == "mid"


def test_cards_of_both_sources(spark):
    a_cards = [
        {"url": URL_A.format(1), "price": "549 000 $", "address": "1 rue  Un,\n Montréal"},
        {"url": URL_A.format(2), "price": "Prix sur demande", "address": "2 rue Deux"},
        {"url": URL_A.format(3), "price": "300 000 $ +tx", "address": "3 rue &amp; Trois"},
    ]
    b_cards = [
        {"url": URL_B.format(7), "price": "1 271 000 $", "address": "7 av. Sept"},
        {"url": URL_B.format(7), "price": "1 271 000 $", "address": "7 av. Sept"},
    ]
    rows = [
        page_row("s1", "A", "search", search_page_a(a_cards, 3), "k", 1),
        page_row("s1", "A", "search", search_page_a(a_cards[:1], 9), "k", 1, minutes=-5),  # older copy
        page_row("s2", "B", "search", search_page_b(b_cards, "12"), "q", 1),
        page_row("s2", "B", "search", search_page_b(b_cards, "12"), "q", 1),  # the same row archived twice
        page_row("d", "A", "detail", "<html></html>"),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {(r.source, r.position): r for r in crawl.cards(pages).collect()}
    assert len(got) == 5
    assert got[("A", 1)].price == 549000 and got[("A", 1)].address == "1 rue Un, Montréal"
    assert got[("A", 2)].price is None and got[("A", 3)].price is None
    assert got[("A", 3)].address == "3 rue & Trois"
    assert got[("B", 1)].price == 1271000 and got[("B", 1)].mls == "20007"
    assert got[("A", 1)].mls is None
    snap = crawl.dedupe(crawl.cards(pages)).collect()
    assert sorted(r.url for r in snap) == sorted({c["url"] for c in a_cards + b_cards})
    comp = {r.source: r for r in crawl.completeness(crawl.latest_search_rows(pages)).collect()}
    assert comp["A"].cards == 3 and comp["A"].advertised == 3 and comp["A"].complete
    assert comp["B"].cards == 2 and comp["B"].distinct_urls == 1 and not comp["B"].complete


def test_detail_attributes(spark):
    a_ok = detail_page_a(
        main=[(3, "chambres"), (2, "salles de bain"), (1, "salle d’eau"), ("x", "étages"), (2, "étage")],
        rows=[("Année de construction", "1996"), ("Style", "Condo"), ("Situé à quel étage?", "13"),
              ("Évaluation municipale du terrain", "100"), ("Évaluation municipale du bâtiment", "250"),
              ("Nombre de stationnements", "2"), ("Style", "Jumelé")],
        living="1 013 pi²", lot="62 x 111",
    )
    a_bad = detail_page_a(main=[(1, "chambre")], rows=[("Nombre de stationnements", "deux")])
    b_ok = detail_page_b(
        [("Chambres :", "2"), ("Salle(s) de bains :", "1"), ("Superficie habitable (approx)", "1 471 pi²"),
         ("Bâti en :", "1911"), ("Évaluation totale :", "742 929 $"), ("Taxes municipales", "5 943 $"),
         ("Taxe scolaire", "742 $"), ("Sans valeur", "")],
        lot="25 x 100",
    )
    rows = [
        page_row(URL_A.format(1), "A", "detail", a_ok),
        page_row(URL_A.format(1), "A", "detail", detail_page_a([(9, "chambres")], [], truncate=True), minutes=30),
        page_row(URL_A.format(2), "A", "detail", a_bad),
        page_row(URL_B.format(5), "B", "detail", b_ok),
        page_row(URL_B.format(6), "B", "detail", None, status=503),
        page_row(URL_B.format(8), "B", "detail", "<html><body>introuvable</body></html>", status=404),
        page_row(URL_B.format(9), "B", "detail", "<html><body>vide</body></html>"),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    latest = crawl.latest_usable_details(pages)
    a = {r.url: r for r in crawl.details_a(latest).collect()}
    r = a[URL_A.format(1)]
    assert (r.bedrooms, r.bathrooms, r.powder_rooms, r.stories) == (3, 2, 1, None)
    assert (r.living_area, r.land_area, r.construction_year) == (1013.0, 62111.0, 1996)
    assert (r.property_style, r.floors, r.municipal_valuation, r.parking_spaces) == ("Jumelé", 13, 350.0, 2)
    r2 = a[URL_A.format(2)]
    assert r2.bedrooms == 1 and r2.parking_spaces is None and r2.municipal_valuation == 0.0
    b = {r.url: r for r in crawl.details_b(latest).collect()}
    rb = b[URL_B.format(5)]
    assert (rb.bedrooms, rb.bathrooms, rb.living_area, rb.land_area) == (2, 1, 1471.0, 25100.0)
    assert (rb.construction_year, rb.municipal_valuation, rb.municipal_tax, rb.school_tax) == (1911, 742929.0, 5943, 742)
    assert rb.stories is None and rb.property_style is None and rb.floors is None
    rejects = sorted((r.url, r.reason) for r in crawl.rejects(crawl.detail_page_rows(pages)).collect())
    assert rejects == sorted([
        (URL_A.format(1), "truncated"),
        (URL_B.format(6), "http_status"),
        (URL_B.format(8), "http_status"),
        (URL_B.format(9), "no_container"),
    ])


def test_cards_with_missing_parts(spark):
    # Made-up result pages: a card without link, one without price element, a page without cards.
    broken_a = search_page_a([{"url": URL_A.format(5), "price": "100 000 $", "address": "5 rue Cinq"}], 2).replace(
        'class="search-results-listings-list__item-bottom-container" href="' + URL_A.format(5) + '"',
        'class="other"',
    )
    b_no_price = search_page_b([{"url": URL_B.format(8), "price": "x", "address": "8 av. Huit"}], "1").replace(
        '<span class="title--h3 price"><span>x</span></span>', ""
    )
    empty_b = search_page_b([], "0")
    rows = [
        page_row("s1", "A", "search", broken_a, "k", 1),
        page_row("s2", "B", "search", b_no_price, "q", 1),
        page_row("s3", "B", "search", empty_b, "q", 2),
        page_row("s4", "B", "search", None, "q", 3),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    cards = crawl.cards(pages).collect()
    by_source = {r.source: r for r in cards}
    assert len(cards) == 2
    assert by_source["A"].url is None and by_source["A"].price == 100000 and by_source["A"].address == "5 rue Cinq"
    assert by_source["B"].price is None and by_source["B"].url == URL_B.format(8)
    assert [r.position for r in crawl.cards_without_url(crawl.cards(pages)).collect()] == [1]
    comp = {r.source: r for r in crawl.completeness(crawl.latest_search_rows(pages)).collect()}
    assert comp["A"].cards == 1 and comp["A"].distinct_urls == 0 and not comp["A"].complete
    assert comp["B"].pages == 3 and comp["B"].max_page == 3 and comp["B"].advertised is None
    assert comp["B"].cards == 1 and not comp["B"].complete


def test_pages_are_dealt_out_and_parsed_in_small_parts(spark):
    copies = spark.range(5000).coalesce(1).withColumnRenamed("id", "_copy")
    sizes = spread_by(copies, "_copy", 100).rdd.glom().map(len).collect()
    assert len(sizes) >= 50 and sum(sizes) == 5000 and max(sizes) < 200
    page = {"source": "A", "search_key": "k", "page_no": 1, "fetched_at": pd.Timestamp("2026-11-02"), "_h": 1, "_copy": 2, "html": "<p>no cards</p>"}
    frames = [len(f) for f in crawl._search_page_rows([pd.DataFrame([page] * 450)])]
    assert frames == [200, 200, 50]


def test_few_detail_pages_are_typed_by_many_tasks(spark):
    # A made-up page; its parsed rows are small, so Spark would hand all of them to one task.
    page = spark.createDataFrame([page_row(URL_A.format(1), "A", "detail", "<p>no listing</p></html>")], PAGE_SCHEMA)
    assert crawl.latest_usable_details(page).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
