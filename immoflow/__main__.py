"""Command line: run one job over a folder of tables and write its result.

    python -m immoflow list
    python -m immoflow run market_summary --data /shared/tables --out /shared/results/summary
    python -m immoflow run nearby_service_counts --data /shared/tables --out /shared/results/near \\
        --param radius_km=2

The session comes from ``spark-submit`` or, when run directly, a local one. Results are
written as Parquet to ``--out`` (which must not exist yet), or shown with ``--show N``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from immoflow.plans import amenities, changes, crawl, geocode, listings, market, proximity, warehouse
from immoflow.streaming import pages as page_stream
from immoflow.streaming import refresh as refresh_stream

JOBS = {
    "normalize_listings": listings.normalize_listings,
    "search_listings": listings.search_listings,
    "first_listings": listings.first_listings,
    "listing_display": listings.listing_display,
    "mappable_listings": listings.mappable_listings,
    "locate_address": listings.locate_address,
    "search_with_zone_price": market.search_with_zone_price,
    "avg_price_by_fsa": market.avg_price_by_fsa,
    "avg_price_by_postal_code": market.avg_price_by_postal_code,
    "count_by_fsa": market.count_by_fsa,
    "demand_ranking": market.demand_ranking,
    "price_vs_zone": market.price_vs_zone,
    "market_summary": market.market_summary,
    "market_summary_by_fsa": market.market_summary_by_fsa,
    "market_summary_display": market.market_summary_display,
    "price_per_area": market.price_per_area,
    "nature_index": market.nature_index,
    "price_per_area_histogram": market.price_per_area_histogram,
    "nature_index_histogram": market.nature_index_histogram,
    "price_per_area_density": market.price_per_area_density,
    "nature_index_density": market.nature_index_density,
    "statistics_page": market.statistics_page,
    "amenities_by_fsa": amenities.amenities_by_fsa,
    "amenity_counts": amenities.amenity_counts,
    "amenity_sample": amenities.amenity_sample,
    "describe_parking": amenities.describe_parking,
    "describe_chargers": amenities.describe_chargers,
    "describe_stops": amenities.describe_stops,
    "describe_lines": amenities.describe_lines,
    "amenity_sentences": amenities.amenity_sentences,
    "zone_map_points": amenities.zone_map_points,
    "listing_details_view": amenities.listing_details_view,
    "zone_profile": amenities.zone_profile,
    "listing_amenities_by_postal_code": amenities.listing_amenities_by_postal_code,
    "listings_at_stops": amenities.listings_at_stops,
    "fact_fanout": amenities.fact_fanout,
    "nearby_services": proximity.nearby_services,
    "nearby_service_counts": proximity.nearby_service_counts,
    "services_near_address": proximity.services_near_address,
    "search_near_services": proximity.search_near_services,
    "extract_cards": crawl.extract_cards,
    "dedupe_cards": crawl.dedupe_cards,
    "crawl_completeness": crawl.crawl_completeness,
    "details_source_a": crawl.details_source_a,
    "details_source_b": crawl.details_source_b,
    "spec_maps": crawl.spec_maps,
    "detail_page_rejects": crawl.detail_page_rejects,
    "geocode_flatten": geocode.geocode_flatten,
    "geocode_enrich": geocode.geocode_enrich,
    "pending_geocodes": changes.pending_geocodes,
    "snapshot_diff": changes.snapshot_diff,
    "pending_detail_fetches": changes.pending_detail_fetches,
    "new_listing_rows": changes.new_listing_rows,
    "market_changes_by_fsa": changes.market_changes_by_fsa,
    "refresh": changes.refresh,
    "refresh_history": changes.refresh_history,
    "check_keys": warehouse.check_keys,
    "load_dimensions": warehouse.load_dimensions,
    "build_warehouse": warehouse.build_warehouse,
    "page_extraction_stream": page_stream.page_extraction_stream,
    "refresh_stream": refresh_stream.refresh_stream,
}


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m immoflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet for every stored table")
    run.add_argument("--out", help="new folder for the result as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        from immoflow.session import local_session

        spark = local_session()
    params = dict(p.split("=", 1) for p in args.param)
    df = JOBS[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
