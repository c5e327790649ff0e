"""Archived listing-site pages -> listing cards, crawl completeness and typed detail attributes.

Result pages and detail pages of two sites are stored as rows of ``web_pages``. Python
tasks (``mapInPandas``) only parse markup and return the raw text of the elements each
site uses; every cleaning, typing and choice of copy is a Spark expression or
aggregation. Pages are only dealt out evenly to the parsing tasks: the latest copy of a page
is chosen on narrow parsed rows (see ``operators.latest``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.functions.text import (
    WS,
    collapse_ws,
    fold_accents,
    mls_id,
    parse_area,
    parse_money,
    strict_int,
    trim_ws,
)
from immoflow.operators.joins import dealt, spread_by
from immoflow.operators.latest import join_null_safe, latest_copies, markup_hash
from immoflow.operators.markup import parse_html
from immoflow.sources.tables import read_table

SOURCE_A, SOURCE_B = "A", "B"
# Text that marks a listing URL of the first site (source A); other URLs are source B.
SOURCE_A_URL_MARK = "duproprio"

# Element selectors of source A (tag, class); a class with spaces must match the whole attribute.
A_CARD = ("div", "search-results-listings-list__container")
A_TOTAL = ("span", "search-results-listings-header__properties-found__number")
A_CARD_LINK = ("a", "search-results-listings-list__item-bottom-container")
A_CARD_PRICE = ("div", "search-results-listings-list__item-description__price")
A_CARD_ADDRESS = ("div", "search-results-listings-list__item-description__address")
A_DETAIL = ("article", "listing-tab-content__content")
A_MAIN_SPEC = ("div", "listing-main-characteristics__label")
A_LIVING_AREA = ("div", "listing-main-characteristics__item listing-main-characteristics__item--living-space-area")
A_LOT_AREA = ("div", "listing-main-characteristics__item listing-main-characteristics__item--lot-dimensions")
A_AREA_NUMBER = ("span", "listing-main-characteristics__number listing-main-characteristics__number--dimensions")
A_DOTTED_ROW = ("div", "listing-box__dotted-row")

# Element selectors of source B.
B_CARD = ("div", "card card--listing-card js-listing js-property-details")
B_TOTAL_ID = "search-results-result-count"
B_CARD_PRICE = ("span", "title--h3 price")
B_DETAIL = ("div", "property-wrapper feed-3 rlp")
B_SPEC_BOX = ("div", "expandable-box__hidden js-expandable-box-target")

# Spec labels read for source A (main specs: name -> number; dotted rows: label -> value).
A_BEDROOMS = ["chambre", "chambres"]
A_BATHROOMS = ["salle de bain", "salles de bain"]
A_POWDER_ROOMS = ["salle d’eau", "salles d’eau"]
A_STORIES = ["étage", "étages"]
A_YEAR = "Année de construction"
A_STYLE = "Style"
A_FLOOR = "Situé à quel étage?"
A_VALUATION = ["Évaluation municipale", "Évaluation municipale du terrain", "Évaluation municipale du bâtiment"]
A_PARKING = ["Nombre de stationnements", "Nombre de stationnements intérieur", "Nombre de stationnements extérieur"]

# Spec labels read for source B, after accent folding.
B_BEDROOMS = "Chambres"
B_BATHROOMS = "Salle(s) de bains"
B_POWDER_ROOMS = "Salle(s) d'eau"
B_LIVING_AREA = "Superficie habitable (approx)"
B_YEAR = "Bati en"
B_VALUATION = "Evaluation totale"
B_PARKING = "Nbre d'espaces de stationnement"
B_MUNICIPAL_TAX = "Taxes municipales"
B_SCHOOL_TAX = "Taxe scolaire"

PAGE_KEY = ["source", "search_key", "page_no"]
# Pages that one task parses, and that a Python worker turns into objects at a time.
PAGES_PER_TASK, PAGES_AT_ONCE = 1000, 200

SEARCH_ROWS_SCHEMA = (
    "source string, search_key string, page_no int, fetched_at timestamp_ntz, _h bigint, _copy bigint, "
    "advertised_text string, position int, url string, price_text string, address_text string"
)

DETAIL_ROWS_SCHEMA = (
    "url string, source string, fetched_at timestamp_ntz, http_status int, _h bigint, _copy bigint, has_html boolean, "
    "has_container boolean, complete boolean, main_labels array<string>, dotted array<string>, "
    "living_text string, lot_text string, items array<string>"
)


def _text_of(el):
    return el.text() if el is not None else None


def _few_pages(batches):
    """The batches in small parts, so a worker's memory does not follow the size of the archive."""
    for pdf in batches:
        for at in range(0, len(pdf), PAGES_AT_ONCE):
            yield pdf.iloc[at: at + PAGES_AT_ONCE]


def _search_page_rows(batches):
    """Parse result pages: one row per card (``position`` from 1), or one row with a null
    position for a page without cards, always with the advertised-total text."""
    cols = ["source", "search_key", "page_no", "fetched_at", "_h", "_copy", "advertised_text", "position", "url",
            "price_text", "address_text"]
    for pdf in _few_pages(batches):
        out = {c: [] for c in cols}

        def emit(row, adv, pos, url, price, addr):
            for c in ("source", "search_key", "page_no", "fetched_at", "_h", "_copy"):
                out[c].append(row[c])
            out["advertised_text"].append(adv)
            out["position"].append(pos)
            out["url"].append(url)
            out["price_text"].append(price)
            out["address_text"].append(addr)

        for row in pdf.to_dict("records"):
            html = row["html"]
            root = parse_html(html) if isinstance(html, str) else None
            cards = []
            adv = None
            if root is not None and row["source"] == SOURCE_A:
                adv = _text_of(root.find(*A_TOTAL))
                for card in root.find_all(*A_CARD):
                    link = card.find(*A_CARD_LINK)
                    cards.append((
                        link.attrs.get("href") if link is not None else None,
                        _text_of(card.find(*A_CARD_PRICE)),
                        _text_of(card.find(*A_CARD_ADDRESS)),
                    ))
            elif root is not None and row["source"] == SOURCE_B:
                adv = _text_of(root.find("span", id=B_TOTAL_ID))
                for card in root.find_all(*B_CARD):
                    link = card.find("a")
                    holder = card.find(*B_CARD_PRICE)
                    inner = holder.find("span") if holder is not None else None
                    img = card.find("img")
                    cards.append((
                        link.attrs.get("href") if link is not None else None,
                        _text_of(inner),
                        img.attrs.get("alt") if img is not None else None,
                    ))
            if not cards:
                emit(row, adv, None, None, None, None)
            for i, (url, price, addr) in enumerate(cards, start=1):
                emit(row, adv, i, url, price, addr)
        frame = pd.DataFrame(out, columns=cols)
        frame["page_no"] = frame["page_no"].astype("Int32")
        frame["position"] = frame["position"].astype("Int32")
        frame["_h"] = frame["_h"].astype("Int64")
        frame["_copy"] = frame["_copy"].astype("Int64")
        yield frame


def _detail_page_rows(batches):
    """Parse detail pages: container presence, completeness and the raw spec texts."""
    cols = ["url", "source", "fetched_at", "http_status", "_h", "_copy", "has_html", "has_container", "complete",
            "main_labels", "dotted", "living_text", "lot_text", "items"]
    for pdf in _few_pages(batches):
        out = {c: [] for c in cols}
        for row in pdf.to_dict("records"):
            html = row["html"]
            has_html = isinstance(html, str)
            root = parse_html(html) if has_html else None
            main = dotted = items = None
            living = lot = None
            container = None
            if root is not None and row["source"] == SOURCE_A:
                container = root.find(*A_DETAIL)
                if container is not None:
                    main = [el.text() for el in container.find_all(*A_MAIN_SPEC)]
                    dotted = [el.text() for el in container.find_all(*A_DOTTED_ROW)]
                    holder = container.find(*A_LIVING_AREA)
                    living = _text_of(holder.find(*A_AREA_NUMBER)) if holder is not None else None
            elif root is not None and row["source"] == SOURCE_B:
                container = root.find(*B_DETAIL)
                if container is not None:
                    box = container.find(*B_SPEC_BOX)
                    items = [el.text() for el in box.find_all("li")] if box is not None else []
            if container is not None:
                holder = container.find(*A_LOT_AREA)
                lot = _text_of(holder.find(*A_AREA_NUMBER)) if holder is not None else None
            out["url"].append(row["url"])
            out["source"].append(row["source"])
            out["fetched_at"].append(row["fetched_at"])
            out["http_status"].append(row["http_status"])
            out["_h"].append(row["_h"])
            out["_copy"].append(row["_copy"])
            out["has_html"].append(has_html)
            out["has_container"].append(container is not None)
            out["complete"].append(has_html and html.rstrip().endswith("</html>"))
            out["main_labels"].append(main)
            out["dotted"].append(dotted)
            out["living_text"].append(living)
            out["lot_text"].append(lot)
            out["items"].append(items)
        frame = pd.DataFrame(out, columns=cols)
        frame["http_status"] = frame["http_status"].astype("Int32")
        frame["_h"] = frame["_h"].astype("Int64")
        yield frame


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def search_page_copies(pages: DataFrame) -> DataFrame:
    """Status-200 result page copies as ``(source, search_key, page_no, fetched_at, _h, _copy, html)``.

    ``_h`` is a hash of the markup and ``_copy`` tells apart archived copies that are the
    very same row; both are fixed by the scan, so a recomputed task gives the same values.
    """
    return pages.where((F.col("kind") == "search") & (F.col("http_status") == 200)).select(
        *PAGE_KEY, "fetched_at", markup_hash().alias("_h"), F.monotonically_increasing_id().alias("_copy"), "html"
    )


def parse_search_copies(copies: DataFrame) -> DataFrame:
    """Parsed rows (cards plus the advertised text) of result page copies."""
    src = spread_by(copies.select(*PAGE_KEY, "fetched_at", "_h", "_copy", "html"), "_copy", PAGES_PER_TASK)
    return src.mapInPandas(_search_page_rows, SEARCH_ROWS_SCHEMA)


def search_page_rows(pages: DataFrame) -> DataFrame:
    """Parsed rows of every status-200 result page copy (cards plus the advertised text)."""
    return parse_search_copies(search_page_copies(pages))


def latest_search_rows(pages: DataFrame) -> DataFrame:
    """Parsed rows of the latest copy of each result page (ties: greatest markup)."""
    rows = search_page_rows(pages).checkpoint(eager=True)
    winners = latest_copies(rows, search_page_copies(pages), PAGE_KEY)
    # The winner names one copy, so a page archived twice as the very same row counts once.
    return join_null_safe(rows, winners, PAGE_KEY + ["fetched_at", "_h", "_copy"], "left_semi")


def cards_from_rows(rows: DataFrame) -> DataFrame:
    """Typed cards from parsed rows: price digits only, tidy address, MLS number for source B."""
    cards = rows.where(F.col("position").isNotNull())
    return cards.select(
        "source", "search_key", "page_no", "position", "url",
        F.when(F.col("source") == SOURCE_B, mls_id("url")).alias("mls"),
        parse_money("price_text").alias("price"),
        collapse_ws("address_text").alias("address"),
    )


def cards(pages: DataFrame) -> DataFrame:
    return cards_from_rows(latest_search_rows(pages))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per listing card of the latest copy of every archived result page."""
    return cards(_pages(spark, data_dir))


def dedupe(card_rows: DataFrame) -> DataFrame:
    """One card per URL: the first by (source, search_key, page_no, position)."""
    first = card_rows.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min(F.struct("source", "search_key", "page_no", "position", "mls", "price", "address")).alias("c")
    )
    return first.select("url", "c.source", "c.search_key", "c.page_no", "c.position", "c.mls", "c.price", "c.address")


def cards_without_url(card_rows: DataFrame) -> DataFrame:
    """Cards set aside because they carry no URL, with their page and position."""
    return card_rows.where(F.col("url").isNull()).select("source", "search_key", "page_no", "position", "price", "address")


def dedupe_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl snapshot: one card per listing URL across both sources, first appearance wins."""
    return dedupe(extract_cards(spark, data_dir))


def completeness(rows: DataFrame) -> DataFrame:
    """Per search: pages, last page, cards, distinct URLs, the advertised total of the last
    page and whether the distinct URLs reach it."""
    per_page = rows.groupBy(*PAGE_KEY).agg(
        F.count("position").alias("n_cards"),
        F.first("advertised_text", ignorenulls=True).alias("advertised_text"),
    )
    adv_at_last = F.max_by(F.col("advertised_text"), F.col("page_no"))
    pages = per_page.groupBy("source", "search_key").agg(
        F.count_distinct("page_no").alias("pages"),
        F.max("page_no").alias("max_page"),
        F.sum("n_cards").alias("cards"),
        adv_at_last.alias("advertised_text"),
    )
    urls = rows.where(F.col("url").isNotNull()).groupBy("source", "search_key").agg(
        F.count_distinct("url").alias("distinct_urls")
    )
    out = join_null_safe(pages, urls, ["source", "search_key"], "left")
    advertised = strict_int(trim_ws("advertised_text"), "long")
    return out.select(
        "source", "search_key", "pages", "max_page",
        F.col("cards").cast("long").alias("cards"),
        F.coalesce("distinct_urls", F.lit(0)).cast("long").alias("distinct_urls"),
        advertised.alias("advertised"),
    ).withColumn("complete", F.coalesce(F.col("distinct_urls") >= F.col("advertised"), F.lit(False)))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: do the archived result pages hold as many distinct listings as advertised?"""
    return completeness(latest_search_rows(_pages(spark, data_dir)))


# --- detail pages ---------------------------------------------------------------------


def detail_page_rows(pages: DataFrame) -> DataFrame:
    src = pages.where(F.col("kind") == "detail").select(
        "url", "source", "fetched_at", "http_status", markup_hash().alias("_h"),
        F.monotonically_increasing_id().alias("_copy"), "html",
    )
    return spread_by(src, "_copy", PAGES_PER_TASK).mapInPandas(_detail_page_rows, DETAIL_ROWS_SCHEMA)


def _usable(source: str | None = None) -> Column:
    cond = (F.col("http_status") == 200) & F.col("has_html") & F.col("has_container") & F.col("complete")
    if source is not None:
        cond = cond & (F.col("source") == source)
    return cond


def latest_usable_details(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Parsed rows of the latest usable detail page per URL and source (ties: greatest markup).

    They are dealt out evenly: typing their attributes takes longer than their few bytes suggest.
    """
    rows = rows if rows is not None else detail_page_rows(pages).checkpoint(eager=True)
    usable = rows.where(_usable() & F.col("source").isin(SOURCE_A, SOURCE_B))
    raw = pages.where(F.col("kind") == "detail").select(
        "url", "source", "fetched_at", markup_hash().alias("_h"), F.monotonically_increasing_id().alias("_copy"), "html"
    )
    winners = latest_copies(usable, raw, ["url", "source"])
    return dealt(join_null_safe(usable, winners, ["url", "source", "fetched_at", "_h", "_copy"], "left_semi"), "url")


def _last_wins_map(entries: Column) -> Column:
    """``map_from_entries`` keeping the last value of a repeated key (a dictionary's rule)."""
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["k"] == e["k"]),
    )
    return F.map_from_entries(kept)


def main_specs_entries(labels: Column) -> Column:
    """Source A main specs: ``3 chambres`` -> (chambres, 3). Newlines are removed, white-space
    runs become one space, and the text is split at its first space; labels without a
    space are skipped."""
    cleaned = F.transform(labels, lambda t: collapse_ws(F.regexp_replace(t, "\n", "")))
    parts = F.transform(cleaned, lambda t: F.split(t, " ", 2))
    pairs = F.filter(parts, lambda p: F.size(p) == 2)
    return F.transform(pairs, lambda p: F.struct(p[1].alias("k"), p[0].alias("v")))


def dotted_rows_entries(rows: Column) -> Column:
    """Source A dotted rows: first non-blank line is the label, the next one the value."""
    lines = F.transform(rows, lambda t: F.filter(F.transform(F.split(t, "\n"), lambda x: trim_ws(x)), lambda x: x != ""))
    pairs = F.filter(lines, lambda ls: F.size(ls) >= 2)
    return F.transform(pairs, lambda ls: F.struct(ls[0].alias("k"), ls[1].alias("v")))


def list_items_entries(items: Column) -> Column:
    """Source B list items: accent-folded, trimmed, split at each newline together with an
    optional space and colon before it and the white space after it; two-part items only."""
    parts = F.transform(items, lambda t: F.split(trim_ws(fold_accents(t)), f"{WS}?:?\n{WS}*"))
    pairs = F.filter(parts, lambda p: F.size(p) == 2)
    return F.transform(pairs, lambda p: F.struct(p[0].alias("k"), p[1].alias("v")))


def with_spec_maps(df: DataFrame, specs: dict[str, Column], keep: list[str]) -> DataFrame:
    """Adds one label -> value map per entry array of ``specs``.

    The entry arrays are computed in their own projection first, so the last-wins rule,
    which looks at every entry, reads a finished array instead of re-deriving it.
    """
    staged = df.select(*keep, *[e.alias(f"_e_{name}") for name, e in specs.items()])
    return staged.select(*keep, *[_last_wins_map(F.col(f"_e_{name}")).alias(name) for name in specs])


def first_alias_int(m: Column, labels: list[str]) -> Column:
    """Integer of the first label present; null if none is present or any present one is malformed."""
    present = F.filter(F.array(*[F.lit(x) for x in labels]), lambda k: F.map_contains_key(m, k))
    values = F.transform(present, lambda k: strict_int(F.element_at(m, k)))
    return F.when(F.size(present) == 0, F.lit(None)).when(
        F.exists(values, lambda v: v.isNull()), F.lit(None)
    ).otherwise(F.element_at(values, 1)).cast("int")


def sum_aliases_int(m: Column, labels: list[str], dtype: str) -> Column:
    """Sum of the present labels' integers: 0 when none is present, null if any is malformed."""
    present = F.filter(F.array(*[F.lit(x) for x in labels]), lambda k: F.map_contains_key(m, k))
    values = F.transform(present, lambda k: strict_int(F.element_at(m, k), "long"))
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)
    return F.when(F.exists(values, lambda v: v.isNull()), F.lit(None)).otherwise(total).cast(dtype)


def _get(m: Column, label: str) -> Column:
    return F.try_element_at(m, F.lit(label))


DETAIL_COLUMNS = [
    "url", "bedrooms", "bathrooms", "powder_rooms", "stories", "living_area", "land_area",
    "construction_year", "property_style", "floors", "municipal_valuation", "parking_spaces",
]


def details_a(latest: DataFrame) -> DataFrame:
    """Typed attributes of source A detail pages."""
    rows = with_spec_maps(
        latest.where(F.col("source") == SOURCE_A),
        {"m": main_specs_entries(F.col("main_labels")), "o": dotted_rows_entries(F.col("dotted"))},
        ["url", "living_text", "lot_text"],
    )
    m, o = F.col("m"), F.col("o")
    return rows.select(
        "url",
        first_alias_int(m, A_BEDROOMS).alias("bedrooms"),
        first_alias_int(m, A_BATHROOMS).alias("bathrooms"),
        first_alias_int(m, A_POWDER_ROOMS).alias("powder_rooms"),
        first_alias_int(m, A_STORIES).alias("stories"),
        parse_area("living_text").alias("living_area"),
        parse_area("lot_text").alias("land_area"),
        strict_int(_get(o, A_YEAR)).alias("construction_year"),
        _get(o, A_STYLE).alias("property_style"),
        strict_int(_get(o, A_FLOOR)).alias("floors"),
        sum_aliases_int(o, A_VALUATION, "double").alias("municipal_valuation"),
        sum_aliases_int(o, A_PARKING, "int").alias("parking_spaces"),
    )


def details_b(latest: DataFrame) -> DataFrame:
    """Typed attributes and both taxes of source B detail pages."""
    rows = with_spec_maps(
        latest.where(F.col("source") == SOURCE_B), {"m": list_items_entries(F.col("items"))}, ["url", "lot_text"]
    )
    m = F.col("m")
    return rows.select(
        "url",
        strict_int(_get(m, B_BEDROOMS)).alias("bedrooms"),
        strict_int(_get(m, B_BATHROOMS)).alias("bathrooms"),
        strict_int(_get(m, B_POWDER_ROOMS)).alias("powder_rooms"),
        F.lit(None).cast("int").alias("stories"),
        parse_area(_get(m, B_LIVING_AREA)).alias("living_area"),
        parse_area("lot_text").alias("land_area"),
        strict_int(_get(m, B_YEAR)).alias("construction_year"),
        F.lit(None).cast("string").alias("property_style"),
        F.lit(None).cast("int").alias("floors"),
        parse_money(_get(m, B_VALUATION), signed=True).cast("double").alias("municipal_valuation"),
        strict_int(_get(m, B_PARKING)).alias("parking_spaces"),
        parse_money(_get(m, B_MUNICIPAL_TAX), signed=True).alias("municipal_tax"),
        parse_money(_get(m, B_SCHOOL_TAX), signed=True).alias("school_tax"),
    )


def details_source_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed attributes of source A detail pages, one row per listing URL.

    Only source A pages are read and parsed; the source filter reaches the Parquet scan.
    """
    return details_a(latest_usable_details(_pages(spark, data_dir).where(F.col("source") == SOURCE_A)))


def details_source_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed attributes and both taxes of source B detail pages, one row per listing URL."""
    return details_b(latest_usable_details(_pages(spark, data_dir).where(F.col("source") == SOURCE_B)))


def all_details(latest: DataFrame) -> DataFrame:
    """Attributes of both sources in one frame with their ``source`` (taxes dropped)."""
    a = details_a(latest).withColumn("source", F.lit(SOURCE_A))
    b = details_b(latest).select(*DETAIL_COLUMNS).withColumn("source", F.lit(SOURCE_B))
    return a.unionByName(b)


def spec_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw label-to-value specification maps of every usable detail page."""
    latest = latest_usable_details(_pages(spark, data_dir))
    is_a = F.col("source") == SOURCE_A
    maps = with_spec_maps(
        latest,
        {
            "main": main_specs_entries(F.col("main_labels")),
            "dotted": dotted_rows_entries(F.col("dotted")),
            "items": list_items_entries(F.col("items")),
        },
        ["url", "source"],
    )
    per_page = maps.select(
        "url", "source",
        F.when(is_a, F.col("main")).alias("main_specs"),
        F.when(is_a, F.col("dotted")).otherwise(F.col("items")).alias("row_specs"),
    )
    # One row per URL: a page of the URL's own site is preferred over the other site's.
    own_site = F.when(F.col("url").contains(SOURCE_A_URL_MARK), F.lit(SOURCE_A)).otherwise(F.lit(SOURCE_B))
    best = per_page.groupBy("url").agg(
        F.min_by(F.struct("source", "main_specs", "row_specs"),
                 F.struct((F.col("source") != own_site).alias("other"), F.col("source"))).alias("p")
    )
    return best.select("url", "p.source", "p.main_specs", "p.row_specs")


def rejects(rows: DataFrame) -> DataFrame:
    """Detail page rows that yield no listing, with the reason."""
    bad_status = (F.col("http_status") != 200) | F.col("http_status").isNull() | ~F.col("has_html")
    reason = (
        F.when(bad_status, F.lit("http_status"))
        .when(~F.col("has_container"), F.lit("no_container"))
        .when(~F.col("complete"), F.lit("truncated"))
    )
    return rows.select("url", "source", "fetched_at", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def detail_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived detail pages that yield no listing, with the reason, for refetching."""
    return rejects(detail_page_rows(_pages(spark, data_dir)))
