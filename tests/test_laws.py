"""Laws the jobs must keep on the copy of the tables with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immoflow.plans import amenities, changes, crawl, listings, market, warehouse
from immoflow.plans.listings import normalize
from tests.compare import rows_of


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_normalize_is_idempotent(spark, odd):
    once = listings.normalize_listings(spark, odd)
    assert rows_of(normalize(once).toPandas()) == rows_of(once.toPandas())
    assert once.where(F.col("address") == "").count() == 0
    assert once.where(F.isnan("price")).count() == 0


def test_dedupe_keeps_every_url_once(spark, odd):
    cards = crawl.extract_cards(spark, odd)
    snap = crawl.dedupe(cards)
    urls = {r.url for r in cards.where(F.col("url").isNotNull()).select("url").distinct().collect()}
    got = [r.url for r in snap.select("url").collect()]
    assert len(got) == len(set(got)) and set(got) == urls
    first = cards.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min(F.struct("source", "search_key", "page_no", "position")).alias("k")
    )
    joined = snap.join(first, "url").where(
        (F.col("k.source") != F.col("source")) | (F.col("k.position") != F.col("position"))
    )
    assert joined.count() == 0


def test_histogram_counts_sum_to_values(spark, odd):
    for job, valjob, col in ((market.price_per_area_histogram, market.price_per_area, "price_per_area"),
                             (market.nature_index_histogram, market.nature_index, "nature_index")):
        h = job(spark, odd).agg(F.sum("value_count")).first()[0]
        n = valjob(spark, odd).where(F.col(col).isNotNull()).count()
        assert h == n


def test_fanout_predicts_the_fact(spark, odd, tmp_path):
    store = warehouse.build(spark, odd, str(tmp_path / "wh"))
    predicted = amenities.fact_fanout(spark, odd).agg(F.sum("fact_rows")).first()[0]
    assert store.current("fact_listings").count() == predicted


def test_refresh_replay_and_guard(spark, odd, tmp_path):
    root = str(tmp_path / "refresh")
    store = changes.run_refresh_from_dir(spark, odd, root)
    state = store.current("state")
    # Every source has an incomplete search in these tables, so no stored listing is removed.
    stored = listings.normalize_listings(spark, odd)
    assert stored.join(state, "url", "left_anti").count() == 0
    assert state.groupBy("url").count().where(F.col("count") > 1).count() == 0
    history = store.all_versions("history")
    assert history.where(F.col("state") == "sold").count() == 0
    changes.run_refresh_from_dir(spark, odd, root)
    assert store.all_versions("history").count() == history.count()


def test_rejects_and_usable_pages_partition_detail_rows(spark, odd):
    pages = spark.read.parquet(f"{odd}/web_pages.parquet")
    rows = crawl.detail_page_rows(pages)
    rejects = crawl.rejects(rows).count()
    usable = rows.where(
        (F.col("http_status") == 200) & F.col("has_html") & F.col("has_container") & F.col("complete")
    ).count()
    assert rejects + usable == pages.where(F.col("kind") == "detail").count()


@pytest.mark.parametrize("job", [market.market_summary_by_fsa, amenities.zone_profile, market.demand_ranking,
                                 crawl.dedupe_cards], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(rows_of(job(spark, odd).toPandas()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
