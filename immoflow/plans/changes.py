"""Crawl snapshot vs stored listings: change set, new rows, refresh and history.

One refresh is one plan: cards are extracted and deduplicated, diffed against the stored
listings with a full outer join on URL, guarded by crawl completeness, enriched with
detail pages and geocoder replies, and applied with joins. The next state, the history
rows and the lists of pages and addresses still to fetch are written under a new
version and published together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.functions.fmt import ntz_literal
from immoflow.operators.joins import broadcast_if_small, is_small
from immoflow.operators.keys import highest
from immoflow.operators.publish import VersionedStore
from immoflow.plans import crawl
from immoflow.plans.geocode import flatten, pending_lookups
from immoflow.plans.listings import load_listings, normalize
from immoflow.schemas import LISTING_COLUMNS
from immoflow.session import fresh_path
from immoflow.sources.tables import read_table

LISTING_NAMES = [name for name, _ in LISTING_COLUMNS]
MONEY = "decimal(18,2)"


def crawl_batch_ts(pages: DataFrame) -> dt.datetime:
    """A crawl's default batch timestamp: midnight after the day its last pages may arrive, one
    day after its first result page."""
    first = pages.where(F.col("kind") == "search").agg(F.min("fetched_at")).first()[0]
    if first is None:
        raise ValueError("the crawl holds no result page; pass a batch timestamp")
    return dt.datetime.combine(first.date() + dt.timedelta(days=2), dt.time())


def source_of(url_col) -> F.Column:
    """``A`` for a URL of the first site (it contains ``duproprio``), else ``B``."""
    return F.when(F.col(url_col).contains(crawl.SOURCE_A_URL_MARK), F.lit(crawl.SOURCE_A)).otherwise(F.lit(crawl.SOURCE_B))


def diff(snapshot: DataFrame, stored: DataFrame, by_presence: bool = False) -> DataFrame:
    """Changed URLs between the snapshot and the stored listings.

    A full outer join on URL; a URL is dropped only when both prices are known and equal
    (two nulls count as different). ``sold`` when the snapshot price is null, else ``new``
    when the stored price is null, else ``price_change``. So a listing whose card price
    does not parse counts as sold, and a stored listing without a price as new.

    With ``by_presence`` the action follows presence instead: ``sold`` only when the URL
    is missing from the snapshot, ``new`` only when it is not stored, ``price_change``
    otherwise (an unparsed price then never removes a listing).
    """
    snap = snapshot.select("url", F.col("price").alias("price"), F.lit(True).alias("_in_snap"))
    old = stored.select("url", F.col("price").alias("old_price"), F.lit(True).alias("_stored"))
    j = snap.join(old, "url", "full_outer")
    same = F.col("price").isNotNull() & F.col("old_price").isNotNull() & (F.col("price").cast("double") == F.col("old_price"))
    if by_presence:
        action = (
            F.when(F.col("_in_snap").isNull(), F.lit("sold"))
            .when(F.col("_stored").isNull(), F.lit("new"))
            .otherwise(F.lit("price_change"))
        )
    else:
        action = (
            F.when(F.col("price").isNull(), F.lit("sold"))
            .when(F.col("old_price").isNull(), F.lit("new"))
            .otherwise(F.lit("price_change"))
        )
    return j.where(~same).select("url", source_of("url").alias("source"), "price", "old_price", action.alias("action"))


class CrawlInputs:
    """The parsed crawl of one archive, computed once and shared by every output."""

    def __init__(self, pages: DataFrame, replies: DataFrame, stored: DataFrame, by_presence: bool = False):
        self.replies = replies
        self.stored = stored
        search_rows = crawl.latest_search_rows(pages)
        card_rows = crawl.cards_from_rows(search_rows)
        self.cards = crawl.dedupe(card_rows).checkpoint(eager=True)
        self.cards_without_url = crawl.cards_without_url(card_rows)
        self.completeness = crawl.completeness(search_rows).checkpoint(eager=True)
        # Only detail pages of URLs new to the crawl are parsed: the semi-join runs before
        # the Python parser, which Catalyst cannot push a filter through.
        # Beyond the broadcast bound every page is parsed where it lies and the narrow parsed
        # rows are semi-joined instead, so page markup is never shuffled.
        self.diff = diff(self.cards, stored, by_presence).checkpoint(eager=True)
        wanted = self.diff.where(F.col("action") == "new").select("url").distinct()
        detail_pages = pages.where(F.col("kind") == "detail")
        few = is_small(wanted)
        if few:
            detail_pages = detail_pages.join(F.broadcast(wanted), "url", "left_semi")
        detail_rows = crawl.detail_page_rows(detail_pages)
        if not few:
            detail_rows = detail_rows.join(wanted, "url", "left_semi")
        detail_rows = detail_rows.checkpoint(eager=True)
        latest = crawl.latest_usable_details(detail_pages, detail_rows).checkpoint(eager=True)
        self.details = crawl.all_details(latest).checkpoint(eager=True)
        self.detail_rows = detail_rows
        self.geo = flatten(self.replies)

    def changes(self) -> DataFrame:
        return self.diff

    def incomplete_sources(self) -> DataFrame:
        return self.completeness.where(~F.col("complete")).select("source").distinct()

    def applied_changes(self) -> DataFrame:
        """The diff with the completeness guard: sales of a source with an incomplete search are ignored."""
        ch = self.changes()
        blocked = self.incomplete_sources().withColumn("_blocked", F.lit(True))
        return (
            ch.join(broadcast_if_small(blocked), "source", "left")
            .where(~((F.col("action") == "sold") & F.coalesce(F.col("_blocked"), F.lit(False))))
            .drop("_blocked")
        )

    def details_for(self, urls: DataFrame) -> DataFrame:
        """One detail row per URL of ``urls`` (with its diff ``source``) from either site's
        pages; a page of the URL's own site is preferred."""
        joined = urls.select("url", F.col("source").alias("_want")).join(self.details, "url")
        attrs = [c for c in crawl.DETAIL_COLUMNS if c != "url"]
        best = joined.groupBy("url").agg(
            F.min_by(F.struct(*attrs), F.struct((F.col("source") != F.col("_want")).alias("other"), "source")).alias("d")
        )
        return best.select("url", *[F.col(f"d.{c}").alias(c) for c in attrs])

    def new_rows(self, changes: DataFrame, only_absent: bool = True) -> DataFrame:
        """Full listing rows for ``new`` URLs that have a usable detail page."""
        new = changes.where(F.col("action") == "new").select("url", "source")
        if only_absent:
            new = new.join(self.stored.select("url"), "url", "left_anti")
        card = self.cards.select("url", F.col("price").cast("double").alias("price"), "address")
        rows = self.details_for(new).join(card, "url", "left")
        geo = self.geo.select("address", "latitude", "longitude", "postal_code", "fsa")
        rows = rows.join(geo, "address", "left")
        return rows.select(*LISTING_NAMES)

    def pending_detail_fetches(self, changes: DataFrame) -> DataFrame:
        new = changes.where(F.col("action") == "new").select("url", "source")
        missing = new.join(self.details.select("url", "source"), ["url", "source"], "left_anti")
        # Latest archived detail row per URL; among rows fetched at the same time the
        # smallest status wins, hence the negated status inside the max.
        last = self.detail_rows.groupBy("url").agg(
            F.max(F.struct(F.col("fetched_at"), (-F.col("http_status")).alias("neg"))).alias("_x")
        ).select("url", (-F.col("_x.neg")).cast("int").alias("last_status"))
        return missing.join(last, "url", "left").select("url", "source", "last_status")

    def pending_geocodes(self, changes: DataFrame) -> DataFrame:
        new = changes.where(F.col("action") == "new").select("url")
        with_page = new.join(self.details.select("url"), "url", "left_semi")
        addresses = with_page.join(self.cards.select("url", "address"), "url")
        return pending_lookups(addresses, self.replies)


def crawl_inputs(spark: SparkSession, data_dir: str) -> CrawlInputs:
    return CrawlInputs(
        read_table(spark, data_dir, "web_pages"),
        read_table(spark, data_dir, "geocode_replies"),
        load_listings(spark, data_dir),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed URLs between the crawl snapshot and the stored listings, classified."""
    cards = crawl.dedupe(crawl.extract_cards(spark, data_dir))
    return diff(cards, load_listings(spark, data_dir))


def pending_detail_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs of new listings whose detail page is still missing or unusable."""
    inputs = crawl_inputs(spark, data_dir)
    return inputs.pending_detail_fetches(inputs.changes())


def pending_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of new listings still needing a geocoder lookup, with the encoded query."""
    inputs = crawl_inputs(spark, data_dir)
    return inputs.pending_geocodes(inputs.changes())


def new_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rows of listings new to the crawl, ready to insert."""
    inputs = crawl_inputs(spark, data_dir)
    return inputs.new_rows(inputs.changes())


def next_state(stored: DataFrame, applied: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows minus sales, with changed prices, plus new rows for URLs not stored."""
    acts = applied.where(F.col("action").isin("sold", "price_change")).select(
        "url", "action", F.col("price").cast("double").alias("_new_price")
    )
    kept = stored.join(acts, "url", "left").where(F.coalesce(F.col("action"), F.lit("")) != "sold")
    updated = kept.select(
        *[
            (F.when((F.col("action") == "price_change") & F.col("_new_price").isNotNull(), F.col("_new_price"))
             .otherwise(F.col("price")).alias("price"))
            if c == "price" else F.col(c)
            for c in LISTING_NAMES
        ]
    )
    added = new_rows.join(stored.select("url"), "url", "left_anti").select(*LISTING_NAMES)
    return updated.unionByName(added)


def history_rows(applied: DataFrame, full_new_rows: DataFrame, batch_ts: dt.datetime, base_id: int) -> DataFrame:
    """History rows of one refresh: full rows for new listings, sparse rows for the rest."""
    new = full_new_rows.select(*LISTING_NAMES, F.lit("new").alias("state"))
    sparse = applied.where(F.col("action").isin("price_change", "sold")).select(
        "url",
        F.when(F.col("action") == "price_change", F.col("price").cast("double")).alias("price"),
        F.col("action").alias("state"),
    )
    for c in LISTING_NAMES:
        if c not in ("url", "price"):
            sparse = sparse.withColumn(c, F.lit(None).cast(dict(LISTING_COLUMNS)[c]))
    rows = new.unionByName(sparse.select(*LISTING_NAMES, "state"))
    return rows.select(
        *[F.col(c).cast(MONEY).alias(c) if c in ("price", "municipal_valuation") else F.col(c) for c in LISTING_NAMES],
        "state",
        ntz_literal(batch_ts).alias("update_date"),
        (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("dw_id"),
    )


def run_refresh(
    spark: SparkSession,
    store_root: str,
    pages: DataFrame,
    replies: DataFrame,
    listings: DataFrame,
    batch_ts: dt.datetime | None = None,
    batch_id: str | None = None,
    by_presence: bool = False,
    more: Callable[[VersionedStore, dict[str, str]], tuple[dict[str, str], dict[str, int]]] | None = None,
) -> VersionedStore:
    """Apply one archived crawl (``pages`` and ``replies``) to the current state in
    ``store_root`` and publish the result.

    The starting state is the latest published ``state`` of the store, or ``listings`` for
    a new store. A batch already published is skipped, so a restart never appends history
    twice. Without ``batch_ts`` the batch is dated by its crawl. ``by_presence`` classifies changes by presence (see ``diff``).
    ``more`` may write further tables from the written ones; it returns their paths and the
    highest ids it gave out, and they are published with the rest.
    """
    store = VersionedStore(spark, store_root)
    batch_ts = batch_ts or crawl_batch_ts(pages)
    batch_id = batch_id or batch_ts.isoformat()
    if store.is_published(batch_id):
        return store
    current = store.current("state")
    stored = normalize(current if current is not None else listings)
    inputs = CrawlInputs(pages, replies, stored, by_presence)
    changes = inputs.changes()
    applied = inputs.applied_changes().checkpoint(eager=True)
    new_rows = inputs.new_rows(applied, only_absent=False).checkpoint(eager=True)
    # History rows continue the ids of the listing dimension, which may share this store.
    history = store.write("history", history_rows(applied, new_rows, batch_ts, store.last_id("dw_id")), batch_id)
    last_ids = {"dw_id": highest(spark.read.parquet(history), "dw_id", store.last_id("dw_id"))}
    tables = {
        "state": store.write("state", next_state(stored, applied, new_rows), batch_id),
        "history": history,
        "changes": store.write("changes", changes, batch_id),
        "pending_detail_fetches": store.write("pending_detail_fetches", inputs.pending_detail_fetches(changes), batch_id),
        "pending_geocodes": store.write("pending_geocodes", inputs.pending_geocodes(changes), batch_id),
        "cards_without_url": store.write("cards_without_url", inputs.cards_without_url, batch_id),
    }
    if more:
        further, ids = more(store, tables)
        tables, last_ids = tables | further, last_ids | ids
    store.publish(batch_id, tables, last_ids)
    return store


def run_refresh_from_dir(spark: SparkSession, data_dir: str, store_root: str,
                         batch_ts: dt.datetime | None = None, batch_id: str | None = None, more=None) -> VersionedStore:
    return run_refresh(
        spark, store_root,
        read_table(spark, data_dir, "web_pages"),
        read_table(spark, data_dir, "geocode_replies"),
        read_table(spark, data_dir, "listings"),
        batch_ts, batch_id, more=more,
    )


def refresh(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None, store_root: str | None = None) -> DataFrame:
    """The next current table after applying the archived crawl to the stored listings."""
    root = store_root or fresh_path(spark, "refresh")
    store = run_refresh_from_dir(spark, data_dir, root, batch_ts)
    return store.current("state").select(*LISTING_NAMES)


def refresh_history(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None,
                    store_root: str | None = None) -> DataFrame:
    """The history rows one refresh appends: full rows for new listings, sparse for the rest."""
    root = store_root or fresh_path(spark, "refresh")
    batch_ts = batch_ts or crawl_batch_ts(read_table(spark, data_dir, "web_pages"))
    batch_id = batch_ts.isoformat()
    store = run_refresh_from_dir(spark, data_dir, root, batch_ts, batch_id)
    return spark.read.parquet(store.batch_path("history", batch_id))


def market_changes_by_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per FSA, what one crawl changes: new listings, price changes and sales (completeness
    guard applied), and the mean relative price change in percent.

    New listings are those whose URL is not stored; their FSA comes from the geocoded card
    address, so they count before their detail page is fetched. Stored listings give the FSA
    of the rest. Changes whose FSA is unknown are left out.
    """
    inputs = crawl_inputs(spark, data_dir)
    applied = inputs.applied_changes()
    stored_fsa = inputs.stored.select("url", "fsa")
    old = applied.where(F.col("action").isin("price_change", "sold")).join(stored_fsa, "url")
    new = (inputs.cards.select("url", "address").join(stored_fsa.select("url"), "url", "left_anti")
           .join(inputs.geo.select("address", "fsa"), "address").select("url", "fsa").withColumn("action", F.lit("new")))
    change_pct = F.when(
        F.col("action") == "price_change",
        F.try_divide(F.col("price").cast("double") - F.col("old_price"), F.col("old_price")) * 100,
    )
    rows = old.select("fsa", "action", change_pct.alias("pct")).unionByName(
        new.select("fsa", "action", F.lit(None).cast("double").alias("pct"))
    )
    return rows.where(F.col("fsa").isNotNull()).groupBy("fsa").agg(
        F.count(F.when(F.col("action") == "new", 1)).alias("new_listings"),
        F.count(F.when(F.col("action") == "price_change", 1)).alias("price_changes"),
        F.count(F.when(F.col("action") == "sold", 1)).alias("sales"),
        F.avg("pct").alias("mean_price_change_pct"),
    )
