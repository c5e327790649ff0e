"""Continuous card extraction from the page archive.

Each micro-batch of appended ``web_pages`` rows is merged into two versioned state
tables: the winning copy of every result page (latest ``fetched_at``, ties: greatest
markup) and the parsed rows of those copies. The state is split into hash buckets of the
page key; a batch reads and rewrites only the buckets its pages fall in, compares only
the pages it touches and re-parses only pages whose winning copy changed, so a later
copy of a page replaces that page's cards. A batch is published with one marker named
after its epoch, so a replayed epoch is skipped and a restart never adds a card twice.
Progress is checkpointed by the streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.operators.latest import join_null_safe
from immoflow.operators.publish import VersionedStore
from immoflow.plans.crawl import PAGE_KEY, SEARCH_ROWS_SCHEMA, cards_from_rows, parse_search_copies, search_page_copies
from immoflow.session import fresh_path
from immoflow.streaming.sources import read_table_stream

STATE_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in PAGE_KEY]), F.lit(buckets)).cast("int")


def _read_buckets(store: VersionedStore, table: str, buckets: list[int], count: int) -> DataFrame | None:
    """The current state of the given buckets (the bucket column is derived again, as each
    bucket folder is read on its own)."""
    paths = store.current_paths(f"{table}#")
    wanted = [paths[f"{table}#{b}"] for b in buckets if f"{table}#{b}" in paths]
    if not wanted:
        return None
    return store.spark.read.parquet(*wanted).withColumn("_b", _bucket(count))


def apply_page_batch(store: VersionedStore, batch: DataFrame, epoch_id: int, buckets: int = STATE_BUCKETS) -> None:
    """Merge one micro-batch of archived pages into the page and card state."""
    marker = f"pages-epoch-{epoch_id}"
    if store.is_published(marker):
        return
    new = search_page_copies(batch).withColumn("_b", _bucket(buckets)).checkpoint(eager=True)
    touched = sorted(r["_b"] for r in new.select("_b").distinct().collect())
    if not touched:
        return
    prev_pages = _read_buckets(store, "pages", touched, buckets)
    prev_rows = _read_buckets(store, "card_rows", touched, buckets)
    cand = new
    if prev_pages is not None:
        keys = new.select(*PAGE_KEY).distinct()
        cand = join_null_safe(prev_pages, keys, PAGE_KEY, "left_semi").select(*new.columns).unionByName(new)
    winners = cand.groupBy(*PAGE_KEY).agg(
        F.max(F.struct("fetched_at", "html", "_h", "_copy", "_b")).alias("w")
    ).select(*PAGE_KEY, "w.fetched_at", "w._h", "w._copy", "w.html", "w._b")
    if prev_pages is not None:
        old = prev_pages.select(*PAGE_KEY, F.col("fetched_at").alias("_pf"), F.col("_h").alias("_ph"))
        winners = join_null_safe(winners, old, PAGE_KEY, "left").where(
            F.col("_pf").isNull() | (F.col("_pf") != F.col("fetched_at")) | (F.col("_ph") != F.col("_h"))
        ).drop("_pf", "_ph")
    changed = winners.checkpoint(eager=True)
    parsed = parse_search_copies(changed).withColumn("_b", _bucket(buckets))
    if prev_pages is None:
        pages_next, rows_next = changed, parsed
    else:
        keys = changed.select(*PAGE_KEY)
        pages_next = join_null_safe(prev_pages, keys, PAGE_KEY, "left_anti").unionByName(changed)
        rows_next = join_null_safe(prev_rows, keys, PAGE_KEY, "left_anti").unionByName(parsed)
    tables = {}
    for table, df in (("pages", pages_next), ("card_rows", rows_next)):
        base = store.write_partitioned(table, df, marker, "_b")
        tables.update({f"{table}#{b}": f"{base}/_b={b}" for b in touched})
    store.publish(marker, tables)


def current_card_rows(store: VersionedStore) -> DataFrame | None:
    paths = list(store.current_paths("card_rows#").values())
    return store.spark.read.parquet(*paths) if paths else None


def start_page_extraction_stream(spark: SparkSession, data_dir: str, root: str, every: str | None = None,
                                 max_files_per_trigger: int | None = None):
    """Start the extraction stream and return ``(store, query)``.

    With ``every`` (e.g. ``"5 minutes"``) the query keeps running and picks up new page
    files at that interval; without it, it processes what has landed (``availableNow``)
    and stops. Progress lives under ``root/checkpoints``, the state under ``root/state``.
    """
    store = VersionedStore(spark, f"{root}/state")
    stream = read_table_stream(spark, data_dir, "web_pages", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: apply_page_batch(store, df, epoch)).option(
        "checkpointLocation", f"{root}/checkpoints/web_pages"
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return store, writer.start()


def run_page_extraction_stream(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> VersionedStore:
    """Process every page appended so far (``availableNow``) and stop; call again to resume."""
    store, query = start_page_extraction_stream(spark, data_dir, root, None, max_files_per_trigger)
    query.awaitTermination()
    return store


def page_extraction_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cards extracted by the streaming job once the whole page table has been read."""
    store = run_page_extraction_stream(spark, data_dir, root or fresh_path(spark, "page-stream"))
    rows = current_card_rows(store)
    if rows is None:
        rows = spark.createDataFrame([], SEARCH_ROWS_SCHEMA)
    return cards_from_rows(rows)
