"""Listings over time: the change set of each crawl, every version of a listing, and prices by date.

Crawls are applied one after the other to one store. Its listing dimension and the history
rows that refreshes append are one append-only table of sparse events; each published batch
also keeps the listing table as it was then.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow.functions.text import match_key
from immoflow.operators.publish import VersionedStore
from immoflow.plans import warehouse
from immoflow.plans.changes import LISTING_NAMES, crawl_batch_ts, run_refresh, run_refresh_from_dir
from immoflow.plans.crawl import SOURCE_A, SOURCE_B, cards, dedupe
from immoflow.plans.listings import load_listings
from immoflow.session import fresh_path
from immoflow.sources.tables import read_table

# The second crawl of the archive of later crawls; the one after it was cut short.
NEXT_CRAWL = "2026-11-09"


def apply_crawls(spark: SparkSession, data_dir: str, store_root: str, crawl: str = NEXT_CRAWL) -> VersionedStore:
    """Refresh the stored listings with the first crawl, then that table with a later ``crawl``.

    The batches are called ``first`` and by the crawl's name. Published ones are skipped.
    """
    run_refresh_from_dir(spark, data_dir, store_root, batch_id="first")
    own = lambda name: read_table(spark, data_dir, name).where(F.col("crawl") == crawl).drop("crawl")
    return run_refresh(spark, store_root, own("later_pages"), own("later_replies"), read_table(spark, data_dir, "listings"), batch_id=crawl)


def change_set(store: VersionedStore, batch_id: str) -> DataFrame:
    """What one batch changed: a row for each history row it appended, with the price before."""
    read = lambda name: store.spark.read.parquet(store.batch_path(name, batch_id))
    applied = read("history").select("url", F.col("state").alias("action"))
    return read("changes").join(applied, ["url", "action"], "left_semi").select("url", "source", "price", "old_price", "action")


def refresh_delta(spark: SparkSession, data_dir: str, store_root: str | None = None, crawl: str = NEXT_CRAWL) -> DataFrame:
    """The change set of a second crawl, applied on top of the first."""
    return change_set(apply_crawls(spark, data_dir, store_root or fresh_path(spark, "crawls"), crawl), crawl)


def cross_listed(cards: DataFrame) -> DataFrame:
    """Addresses with cards on both sites: their URLs, cards of each site, and lowest and highest price.

    ``cards`` has one row per URL. Addresses match by ``match_key``; one without letters and digits matches nothing.
    """
    keyed = cards.select(match_key("address").alias("address_key"), "url", "source", "price").where("address_key is not null")
    return keyed.groupBy("address_key").agg(
        F.array_sort(F.collect_list("url")).alias("urls"), F.count_if(F.col("source") == SOURCE_A).alias("cards_a"),
        F.count_if(F.col("source") == SOURCE_B).alias("cards_b"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    ).where("cards_a > 0 and cards_b > 0")


def cross_listed_homes(spark: SparkSession, data_dir: str, crawl: str = NEXT_CRAWL) -> DataFrame:
    """Homes that a later crawl found advertised on both sites."""
    pages = read_table(spark, data_dir, "later_pages").where(F.col("crawl") == crawl)
    return cross_listed(dedupe(cards(pages)))


def versions(events: DataFrame) -> DataFrame:
    """Full versions of every listing, each with the period in which it held.

    ``events`` are rows of the listing dimension and its history. A ``new`` event starts a
    version of its own columns; a ``price_change`` repeats the version before it at the new
    price; a ``sold`` event only ends one. So a listing that comes back after a sale has a
    gap. A price change of a listing never seen in full has no other attributes.
    """
    order = Window.partitionBy("url").orderBy("update_date", "dw_id")
    carried = [c for c in LISTING_NAMES if c not in ("url", "price")]
    full = F.last(F.when(F.col("state") == "new", F.struct(*carried)), ignorenulls=True).over(order)
    told = events.select("url", "price", "state", "update_date", full.alias("full"), F.lead("update_date").over(order).alias("valid_to"))
    return told.where(F.col("state").isin("new", "price_change")).select(
        *[F.col(c) if c in ("url", "price") else F.col(f"full.{c}") for c in LISTING_NAMES],
        "state", F.col("update_date").alias("valid_from"), "valid_to")


def listing_versions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every version of the stored listings over two crawls, with validity periods."""
    root = store_root or fresh_path(spark, "crawls")
    warehouse.load(spark, data_dir, root)
    return versions(apply_crawls(spark, data_dir, root).log("dim_listings", "history"))


def appreciation(days: list[tuple[dt.date, DataFrame]]) -> DataFrame:
    """Mean price by postal code in each day's listing table, and its ratio to the table before.

    A ratio is null on the first day, without a mean on either day, or over a mean of 0.
    """
    dated = reduce(DataFrame.unionByName, [
        df.where(F.col("postal_code").isNotNull()).select("postal_code", "price", F.lit(i).alias("day")) for i, (_, df) in enumerate(days)])
    means = dated.groupBy("postal_code", "day").agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price").alias("mean_price"))
    # A postal code missing from the day before has nothing to compare with.
    before = F.lag(F.struct("day", "mean_price")).over(Window.partitionBy("postal_code").orderBy("day"))
    ratio = F.when(F.col("before.day") == F.col("day") - 1, F.try_divide("mean_price", F.col("before.mean_price")))
    return means.withColumn("before", before).select(
        "postal_code", F.get(F.array(*[F.lit(d) for d, _ in days]), F.col("day")).alias("as_of"), "listing_count", "mean_price", ratio.alias("price_ratio"))


def price_appreciation(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """How the mean price of each postal code moved from the stored listings over two crawls."""
    store = apply_crawls(spark, data_dir, store_root or fresh_path(spark, "crawls"))
    days = [(warehouse.STORED_ON.date(), load_listings(spark, data_dir))]
    later = read_table(spark, data_dir, "later_pages").where(F.col("crawl") == NEXT_CRAWL)
    for batch, pages in (("first", read_table(spark, data_dir, "web_pages")), (NEXT_CRAWL, later)):
        days.append((crawl_batch_ts(pages).date(), spark.read.parquet(store.batch_path("state", batch))))
    return appreciation(days)
