"""Made-up listing-site pages for tests (invented addresses, prices and specs)."""

from __future__ import annotations

import datetime as dt

A_CARD = (
    '<div class="search-results-listings-list__container"><div class="search-results-listings-list__item">'
    '<a class="search-results-listings-list__item-bottom-container" href="{url}">'
    '<div class="search-results-listings-list__item-description__price">\n  {price}\n</div>'
    '<div class="search-results-listings-list__item-description__address">\n   {address}  \n</div>'
    "<p>teaser<br>text</a></div></div>\n"
)

B_CARD = (
    '<div class="card card--listing-card js-listing js-property-details"><a href="{url}">'
    '<img src="/p.jpg" alt="{address}"></a><a href="{url}#contact">Contacter</a>'
    '<span class="title--h3 price"><span>{price}</span></span><p>remarks</div>\n'
)


def search_page_a(cards, total) -> str:
    body = "".join(A_CARD.format(**c) for c in cards)
    return (
        '<!DOCTYPE html><html lang="fr"><head><meta charset="utf-8"><title>t</title></head><body>'
        '<nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>'
        '<div class="search-results-listings-header"><span class="search-results-listings-header__properties-found__number">'
        f" {total} </span> propriétés</div>{body}</body></html>"
    )


def search_page_b(cards, total) -> str:
    body = "".join(B_CARD.format(**c) for c in cards)
    return (
        '<!DOCTYPE html><html lang="fr"><head><meta charset="utf-8"></head><body>'
        f'<h2>Résultats : <span id="search-results-result-count">{total}</span></h2>{body}</body></html>'
    )


def detail_page_a(main, rows, living=None, lot=None, truncate=False) -> str:
    mains = "".join(f'<div class="listing-main-characteristics__label">\n  {n}\n  {label}\n</div>' for n, label in main)
    dims = ""
    if living is not None:
        dims += (
            '<div class="listing-main-characteristics__item listing-main-characteristics__item--living-space-area">'
            f'<span class="listing-main-characteristics__number listing-main-characteristics__number--dimensions">{living}</span></div>'
        )
    if lot is not None:
        dims += (
            '<div class="listing-main-characteristics__item listing-main-characteristics__item--lot-dimensions">'
            f'<span class="listing-main-characteristics__number listing-main-characteristics__number--dimensions">{lot}</span></div>'
        )
    dotted = "".join(f'<div class="listing-box__dotted-row">\n  {k}\n  \n  {v}\n</div>' for k, v in rows)
    html = (
        '<!DOCTYPE html><html><body><main><article class="listing-tab-content__content">'
        f'<div class="listing-main-characteristics">{mains}{dims}</div><section class="listing-box">{dotted}</section>'
        "</article></main><footer><br><img src=x alt=''></footer></body></html>\n  "
    )
    return html[: len(html) // 2] if truncate else html


def detail_page_b(items, lot=None) -> str:
    lis = "".join(f"<li>{k}\n    {v}" for k, v in items)  # unclosed li, as the site writes them
    extra = ""
    if lot is not None:
        extra = (
            '<div class="listing-main-characteristics__item listing-main-characteristics__item--lot-dimensions">'
            f'<span class="listing-main-characteristics__number listing-main-characteristics__number--dimensions">{lot}</span></div>'
        )
    return (
        '<!DOCTYPE html><html><body><main><div class="property-wrapper feed-3 rlp"><h1>x</h1>'
        f'<div class="expandable-box__hidden js-expandable-box-target"><ul>{lis}</ul></div>{extra}'
        "</div></main></body></html>"
    )


T0 = dt.datetime(2026, 11, 2, 6, 0, 0)


def page_row(url, source, kind, html, search_key=None, page_no=None, status=200, minutes=0):
    return (url, source, kind, search_key, page_no, status, T0 + dt.timedelta(minutes=minutes), html)


PAGE_SCHEMA = (
    "url string, source string, kind string, search_key string, page_no int, http_status int, "
    "fetched_at timestamp_ntz, html string"
)
