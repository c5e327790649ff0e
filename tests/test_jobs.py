"""Whole jobs on the test tables: laws that hold without reference SQL, and plan shapes."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immoflow.operators.publish import VersionedStore
from immoflow.plans import amenities, changes, crawl, geocode, listings, market, warehouse
from immoflow.streaming.pages import page_extraction_stream, run_page_extraction_stream
from immoflow.streaming.refresh import refresh_stream, run_refresh_stream
from tests.compare import rows_of


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_search_filters_reach_the_scan(spark, sf):
    plan = plan_text(listings.search_listings(spark, sf, min_price=100000, min_bedrooms=2))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(bedrooms,2)" in plan


@pytest.mark.parametrize("job", [market.price_vs_zone, market.search_with_zone_price, amenities.listing_details_view, amenities.fact_fanout])
def test_zone_and_stop_lookups_leave_listings_in_place(spark, sf, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = plan_text(job(spark, sf))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_market_jobs_stay_in_the_jvm(spark, sf):
    for df in (market.market_summary_by_fsa(spark, sf), amenities.zone_map_points(spark, sf)):
        plan = plan_text(df)
        assert "Python" not in plan


def test_search_law_raising_a_minimum_never_adds_rows(spark, sf):
    base = {r.url for r in listings.search_listings(spark, sf).collect()}
    tighter = {r.url for r in listings.search_listings(spark, sf, min_parking=1, min_bedrooms=2).collect()}
    assert tighter <= base


def test_warehouse_fact_matches_fanout_and_has_no_orphans(spark, sf, scratch):
    root = os.path.join(scratch, "wh")
    store = warehouse.build(spark, sf, root)
    fact = store.current("fact_listings")
    expected = amenities.fact_fanout(spark, sf).agg(F.sum("fact_rows")).first()[0]
    assert fact.count() == expected
    assert fact.select("fact_id").distinct().count() == expected
    dims = {n: store.current(n) for n in warehouse.DIMENSIONS}
    assert fact.join(dims["dim_listings"], fact.logement_id == dims["dim_listings"].dw_id, "left_anti").count() == 0
    lines = fact.where(F.col("metro_ligne_id").isNotNull())
    assert lines.join(dims["dim_lines"], lines.metro_ligne_id == dims["dim_lines"].dw_ligne_id, "left_anti").count() == 0
    first_ids = {r.dw_id for r in dims["dim_listings"].select("dw_id").collect()}
    store2 = warehouse.build(spark, sf, root)
    second = store2.current("dim_listings")
    assert second.count() == dims["dim_listings"].count()
    assert min(r.dw_id for r in second.select("dw_id").collect()) > max(first_ids)


def test_refresh_publishes_once_and_replays_to_a_no_op(spark, sf, scratch):
    root = os.path.join(scratch, "refresh")
    store = changes.run_refresh_from_dir(spark, sf, root)
    state = store.current("state").select(*changes.LISTING_NAMES)
    hist = store.all_versions("history").count()
    changes.run_refresh_from_dir(spark, sf, root)  # same batch: skipped
    assert len(store.markers()) == 1 and store.all_versions("history").count() == hist
    inputs = changes.crawl_inputs(spark, sf)
    again = changes.diff(inputs.cards, listings.normalize(state))
    # Only URLs that can never settle remain: sales of unpriced cards and stored null prices.
    assert again.where(F.col("action") == "price_change").count() == 0
    new_rows = inputs.new_rows(inputs.changes())
    assert new_rows.join(state, "url", "left_anti").count() == 0


def test_history_rows_follow_the_guarded_diff(spark, sf):
    hist = changes.refresh_history(spark, sf).toPandas()
    diff = changes.snapshot_diff(spark, sf).toPandas()
    assert set(hist.state) <= {"new", "price_change", "sold"}
    assert hist.dw_id.is_unique
    assert (hist[hist.state == "price_change"].url.isin(diff[diff.action == "price_change"].url)).all()
    assert hist[hist.state == "sold"].price.isna().all()


def test_streams_match_batch_and_resume_without_duplicates(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    # Split the page table into several files so the stream sees several micro-batches.
    folder = os.path.join(scratch, "landing")
    pages = spark.read.parquet(f"{odd}/web_pages.parquet")
    pages.repartition(3, "url").write.parquet(os.path.join(folder, "web_pages.parquet"))
    root = os.path.join(scratch, "stream")
    run_page_extraction_stream(spark, folder, root, max_files_per_trigger=1)
    store = run_page_extraction_stream(spark, folder, root, max_files_per_trigger=1)  # restart: nothing new
    from immoflow.plans.crawl import cards_from_rows
    from immoflow.streaming.pages import current_card_rows

    streamed = cards_from_rows(current_card_rows(store)).toPandas()
    batch = crawl.cards(pages).toPandas()
    assert rows_of(streamed) == rows_of(batch)
    assert len(store.markers()) == 3
    assert rows_of(page_extraction_stream(spark, odd).toPandas()) == rows_of(batch)


def test_markers_are_append_only(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "vs"))
    assert store.markers() == [] and store.current("t") is None
    p1 = store.write("t", spark.range(3), "b1")
    store.publish("b1", {"t": p1})
    p2 = store.write("t", spark.range(5), "b2")
    assert store.current("t").count() == 3  # not visible before its marker
    store.publish("b2", {"t": p2})
    assert store.current("t").count() == 5 and store.all_versions("t").count() == 8


def test_refresh_stream_applies_each_complete_crawl_once(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    folder, root = os.path.join(scratch, "tables"), os.path.join(scratch, "stream")
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    land = lambda name, rows: rows.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    current = lambda store: rows_of(store.current("state").select(*changes.LISTING_NAMES).toPandas())
    early = F.hour("fetched_at") < 9
    land("listings", read("listings"))
    for name in ("crawls", "later_pages", "later_replies", "geocode_replies"):
        land(name, read(name).limit(0))
    land("web_pages", read("web_pages").where(early))
    assert run_refresh_stream(spark, folder, root).markers() == []  # half a crawl changes nothing
    land("web_pages", read("web_pages").where(~early))
    land("geocode_replies", read("geocode_replies"))
    land("crawls", read("crawls").where("crawl = '2026-11-02'"))
    store = run_refresh_stream(spark, folder, root)
    assert current(store) == rows_of(changes.refresh(spark, odd).toPandas())
    first = store.all_versions("history").count()
    for name in ("later_pages", "later_replies"):
        land(name, read(name))
    land("crawls", read("crawls").where("crawl > '2026-11-02'"))  # the third never finished
    store = run_refresh_stream(spark, folder, root)
    history = store.all_versions("history")
    assert len(store.markers()) == 2 and history.count() > first
    assert history.select("dw_id").distinct().count() == history.count()
    after = current(store)
    store = run_refresh_stream(spark, folder, root)
    assert len(store.markers()) == 2 and current(store) == after
    assert rows_of(refresh_stream(spark, odd).toPandas()) == after


def test_one_store_holds_warehouse_and_refreshes(spark, sf, scratch):
    root = os.path.join(scratch, "both")
    warehouse.build(spark, sf, root)
    changes.refresh(spark, sf, store_root=root)
    later = lambda name: spark.read.parquet(f"{sf}/{name}.parquet").where("crawl = '2026-11-09'").drop("crawl")
    changes.run_refresh(spark, root, later("later_pages"), later("later_replies"), spark.read.parquet(f"{sf}/listings.parquet"))
    warehouse.load_dimensions(spark, sf, store_root=root)
    store = VersionedStore(spark, root)
    assert len(store.markers()) == 4  # both crawls took effect without a given timestamp
    ids = store.all_versions("dim_listings").select("dw_id").unionByName(store.all_versions("history").select("dw_id"))
    assert ids.distinct().count() == ids.count()
    dims = {name: store.current(name) for name in warehouse.DIMENSIONS}
    fact = store.current("fact_listings")
    assert {(r.orphan_keys, r.orphan_rows) for r in warehouse.orphan_keys(fact, dims).collect()} == {(0, 0)}
    dims["dim_listings"] = dims["dim_listings"].where("price is not null")
    lost = {r.key_column: r.orphan_keys for r in warehouse.orphan_keys(fact, dims).collect()}
    assert lost["logement_id"] == store.current("dim_listings").where("price is null").count() > 0


def test_market_changes_count_every_url_not_stored(spark, sf):
    stored = {r.url for r in spark.read.parquet(f"{sf}/listings.parquet").select("url").collect()}
    fsa = {r.url: r.fsa for r in geocode.geocode_enrich(spark, sf).collect()}
    got = {r.fsa: r.new_listings for r in changes.market_changes_by_fsa(spark, sf).collect() if r.new_listings}
    assert got == Counter(f for u, f in fsa.items() if u not in stored and f)



def test_fact_takes_few_bytes_a_row(spark, scratch):
    # 2,000 made-up listings with 100 combinations of amenities each.
    fact = spark.range(0, 200_000, 1, 1).selectExpr(
        "id + 1 as fact_id", "concat('https://example.com/listing-', id div 100) as url", "id div 100 as logement_id", "id % 10 as metro_ligne_id",
        "cast(null as long) as metro_arret_id", "cast(id % 100 div 10 as string) as borne_id", "cast(null as long) as stationnement_id")
    dims = {name: spark.range(n).withColumnRenamed("id", key) for (name, key), n in zip(warehouse.FACT_KEYS.values(), (2000, 10, 1, 10, 1))}
    path = warehouse.write_fact(VersionedStore(spark, scratch), fact, dims, "made-up")
    assert rows_of(spark.read.parquet(path).limit(500).toPandas()) == rows_of(fact.limit(500).toPandas())
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet")) < 2 * 200_000
