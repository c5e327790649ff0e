"""Continuous refresh: archive crawl pages and geocoder replies as they land, then apply
each complete crawl once.

All tables are read as streams; every micro-batch is appended to a versioned archive under a
marker named after the stream and epoch, so replays are skipped. The crawl log says which
crawls are complete: their row lands after all their pages and replies. Each complete crawl is
applied in order, to the table the one before left, under a batch named after it. A refresh
publishes state and history with one marker and is skipped if published, so a restart at
any point reaches the same table without repeating history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.operators.publish import VersionedStore
from immoflow.plans.changes import LISTING_NAMES, run_refresh
from immoflow.schemas import TABLE_SCHEMAS
from immoflow.session import fresh_path
from immoflow.sources.tables import read_table
from immoflow.streaming.sources import read_table_stream

# The log comes first: once it names a crawl as complete, all pages of that crawl have landed.
STREAMED_TABLES = ("crawls", "web_pages", "geocode_replies", "later_pages", "later_replies")


def _archive_batch(archive: VersionedStore, name: str, batch: DataFrame, epoch_id: int) -> None:
    marker = f"{name}-epoch-{epoch_id}"
    if archive.is_published(marker):
        return
    archive.publish(marker, {name: archive.write(name, batch, marker)})


def archive_streams(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> VersionedStore:
    """Append every row that has landed in the streamed tables to the archive."""
    archive = VersionedStore(spark, f"{root}/archive")
    for name in STREAMED_TABLES:
        stream = read_table_stream(spark, data_dir, name, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(lambda df, epoch, n=name: _archive_batch(archive, n, df, epoch))
            .option("checkpointLocation", f"{root}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return archive


def archived(spark: SparkSession, archive: VersionedStore, name: str) -> DataFrame:
    df = archive.all_versions(name)
    return df if df is not None else spark.createDataFrame([], TABLE_SCHEMAS[name])


def first_crawl(pages: DataFrame) -> str | None:
    """The crawl that pages without a crawl name belong to: the day of their first result page."""
    first = pages.where(F.col("kind") == "search").agg(F.min("fetched_at")).first()[0]
    return None if first is None else first.date().isoformat()


def run_refresh_stream(spark: SparkSession, data_dir: str, root: str) -> VersionedStore:
    """Archive what has landed, then apply every complete crawl not yet applied; returns the state store."""
    archive = archive_streams(spark, data_dir, root)
    store = VersionedStore(spark, f"{root}/warehouse")
    log = archived(spark, archive, "crawls").where(F.col("finished_at").isNotNull())
    done = log.groupBy("crawl").agg(F.min("finished_at").alias("at")).orderBy("crawl").collect()  # one row for each crawl
    waiting = [c for c in done if not store.is_published(f"crawl-{c.crawl}")]
    first = first_crawl(archived(spark, archive, "web_pages")) if waiting else None
    for crawl in waiting:
        own = lambda early, later: (archived(spark, archive, early) if crawl.crawl == first else
                                    archived(spark, archive, later).where(F.col("crawl") == crawl.crawl).drop("crawl"))
        run_refresh(spark, store.root, own("web_pages", "later_pages"), own("geocode_replies", "later_replies"),
                    read_table(spark, data_dir, "listings"), crawl.at, f"crawl-{crawl.crawl}")
        store.refresh_markers()
    return store


def refresh_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current table after the last complete crawl that the streams have delivered."""
    store = run_refresh_stream(spark, data_dir, root or fresh_path(spark, "refresh-stream"))
    state = store.current("state")
    if state is None:
        from immoflow.plans.listings import load_listings

        return load_listings(spark, data_dir)
    return state.select(*LISTING_NAMES)
