"""The star schema: five dimensions and the listing fact, versioned and rebuilt as a whole.

Dimensions are written first and the fact is built from the written dimensions, so every
fact key exists in its dimension. The amenity dimensions are small and broadcast (after
a size check) into the fact joins: the hot postal code of a condo tower multiplies
its listings by the amenities there, but map-side joins have no key-skewed shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.functions.fmt import ntz_literal
from immoflow.operators.joins import broadcast_if_small
from immoflow.operators.keys import highest, key_violations, surrogate_ids
from immoflow.operators.publish import VersionedStore
from immoflow.plans.changes import LISTING_NAMES, MONEY, run_refresh_from_dir
from immoflow.plans.listings import load_listings
from immoflow.schemas import CHARGER_COLUMNS, LINE_COLUMNS, PARKING_COLUMNS, STOP_COLUMNS, TABLE_KEYS
from immoflow.session import fresh_path
from immoflow.sources.tables import read_table

# The day the stored listings were taken, before any crawl: the default date of a build.
STORED_ON = dt.datetime(2026, 11, 1)
DIMENSIONS = ["dim_listings", "dim_lines", "dim_stops", "dim_chargers", "dim_parking"]

# Neighbouring fact rows differ by one id and one amenity, so encoding differences leaves little to store.
FACT_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}

# Dimensions with surrogate keys.
SURROGATES = {"dim_listings": "dw_id", "dim_lines": "dw_ligne_id", "dim_stops": "dw_arrets_id"}


def listing_dimension(listings: DataFrame, batch_ts: dt.datetime, after_id: int) -> DataFrame:
    """Listings with surrogate ``dw_id``, money as DECIMAL(18,2), ``update_date`` and state ``new``."""
    return listings.select(
        surrogate_ids(after_id).alias("dw_id"),
        *[F.col(c).cast(MONEY).alias(c) if c in ("price", "municipal_valuation") else F.col(c) for c in LISTING_NAMES],
        ntz_literal(batch_ts).alias("update_date"),
        F.lit("new").alias("state"),
    )


def amenity_dimensions(spark: SparkSession, data_dir: str, batch_ts: dt.datetime, after: dict[str, int]) -> dict[str, DataFrame]:
    ts = ntz_literal(batch_ts).alias("update_date")
    lines = read_table(spark, data_dir, "metro_lines")
    stops = read_table(spark, data_dir, "metro_stops")
    chargers = read_table(spark, data_dir, "ev_chargers")
    parking = read_table(spark, data_dir, "snow_parking")
    return {
        "dim_lines": lines.select(surrogate_ids(after.get("dim_lines", 0)).alias("dw_ligne_id"),
                                  *[c for c, _ in LINE_COLUMNS], ts),
        "dim_stops": stops.select(surrogate_ids(after.get("dim_stops", 0)).alias("dw_arrets_id"),
                                  *[c for c, _ in STOP_COLUMNS], ts),
        "dim_chargers": chargers.select(*[c for c, _ in CHARGER_COLUMNS]),
        "dim_parking": parking.select(*[c for c, _ in PARKING_COLUMNS], ts),
    }


def write_dimensions(spark: SparkSession, data_dir: str, store: VersionedStore, batch_ts: dt.datetime,
                     batch_id: str) -> tuple[dict[str, str], dict[str, int]]:
    """Write the five dimensions as new versions; returns their paths and the highest ids given out.

    Ids continue after those of all earlier versions, and after those of history rows that
    refreshes in the same store appended.
    """
    after = {name: store.last_id(key) for name, key in SURROGATES.items()}
    dims = {"dim_listings": listing_dimension(load_listings(spark, data_dir), batch_ts, after["dim_listings"])}
    dims.update(amenity_dimensions(spark, data_dir, batch_ts, after))
    tables = {name: store.write(name, df, batch_id) for name, df in dims.items()}
    return tables, {key: highest(spark.read.parquet(tables[name]), key, after[name]) for name, key in SURROGATES.items()}


def fact_table(dims: dict[str, DataFrame], batch_ts: dt.datetime, after_id: int = 0) -> DataFrame:
    """Each listing left-joined to lines, chargers and parking on the exact postal code and
    to stops on exactly equal coordinates; one row per combination."""
    lst = dims["dim_listings"].select("url", "dw_id", "postal_code", "latitude", "longitude")
    lines = broadcast_if_small(
        dims["dim_lines"].where(F.col("postal_code").isNotNull()).select(
            F.col("postal_code"), F.col("dw_ligne_id").alias("metro_ligne_id"))
    )
    stops = broadcast_if_small(
        dims["dim_stops"].where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            "latitude", "longitude", F.col("dw_arrets_id").alias("metro_arret_id"))
    )
    chargers = broadcast_if_small(
        dims["dim_chargers"].where(F.col("postal_code").isNotNull()).select(
            "postal_code", F.col("nom_borne_recharge").alias("borne_id"))
    )
    parking = broadcast_if_small(
        dims["dim_parking"].where(F.col("postal_code").isNotNull()).select(
            "postal_code", F.col("id_sta").cast("long").alias("stationnement_id"))
    )
    f = (
        lst.join(lines, "postal_code", "left")
        .join(stops, ["latitude", "longitude"], "left")
        .join(chargers, "postal_code", "left")
        .join(parking, "postal_code", "left")
    )
    return f.select(
        surrogate_ids(after_id).alias("fact_id"),
        "url",
        F.col("dw_id").alias("logement_id"),
        "metro_ligne_id",
        "metro_arret_id",
        "borne_id",
        "stationnement_id",
        ntz_literal(batch_ts).alias("created_at"),
    )


# Key column of the fact -> its dimension and that dimension's key.
FACT_KEYS = {
    "logement_id": ("dim_listings", "dw_id"),
    "metro_ligne_id": ("dim_lines", "dw_ligne_id"),
    "metro_arret_id": ("dim_stops", "dw_arrets_id"),
    "borne_id": ("dim_chargers", "nom_borne_recharge"),
    "stationnement_id": ("dim_parking", "id_sta"),
}


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per key column of the fact: distinct keys without a dimension row, and fact rows that hold one.

    One scan turns the keys of a fact row into rows. They are counted before they are joined,
    so a key with very many fact rows costs one row.
    """
    keys = lambda df, columns: df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("key_column"), F.col(c).cast("string").alias("key")) for name, c in columns.items()])).alias("k")).select("k.*")
    used = keys(fact, {c: c for c in FACT_KEYS}).where("key is not null").groupBy("key_column", "key").count()
    known = reduce(DataFrame.unionByName, [keys(dims[name], {column: key}) for column, (name, key) in FACT_KEYS.items()])
    lost = used.join(known, ["key_column", "key"], "left_anti").select("key_column", F.lit(1).alias("keys"), "count")
    # Every column has a row, also without an orphan.
    none = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FACT_KEYS))).alias("key_column"), F.lit(0).alias("keys"), F.lit(0).cast("long").alias("count"))
    return lost.unionByName(none).groupBy("key_column").agg(F.sum("keys").alias("orphan_keys"), F.sum("count").alias("orphan_rows"))


def write_fact(store: VersionedStore, fact: DataFrame, dims: dict[str, DataFrame], batch_id: str) -> str:
    """Write a version of the fact; raises if it holds a key that no dimension row has."""
    path = store.write("fact_listings", fact, batch_id, FACT_FORMAT)
    orphans = orphan_keys(store.spark.read.parquet(path), dims).where("orphan_keys > 0").collect()
    if orphans:
        raise ValueError(f"fact keys without a dimension row: {orphans}")
    return path


def next_batch(store: VersionedStore, batch_ts: dt.datetime) -> str:
    return f"warehouse-{batch_ts.isoformat()}-{len(store.markers()) + 1}"


def build(spark: SparkSession, data_dir: str, store_root: str, batch_ts: dt.datetime = STORED_ON) -> VersionedStore:
    """Write dimensions, then the fact from the written dimensions, and publish them together.

    A fact with keys that no dimension row has is not published. A rebuild publishes a
    complete new version, which replaces the previous one for readers.
    """
    store = VersionedStore(spark, store_root)
    batch_id = next_batch(store, batch_ts)
    tables, last_ids = write_dimensions(spark, data_dir, store, batch_ts, batch_id)
    dims = {name: spark.read.parquet(path) for name, path in tables.items()}
    after = store.last_id("fact_id")
    tables["fact_listings"] = write_fact(store, fact_table(dims, batch_ts, after), dims, batch_id)
    last_ids["fact_id"] = highest(spark.read.parquet(tables["fact_listings"]), "fact_id", after)
    store.publish(batch_id, tables, last_ids)
    return store


def load(spark: SparkSession, data_dir: str, store_root: str, batch_ts: dt.datetime = STORED_ON) -> VersionedStore:
    """Write and publish the five dimensions.

    Where the store already has a fact, it is built anew too: it would point to rows that are gone.
    """
    store = VersionedStore(spark, store_root)
    if store.current_path("fact_listings"):
        return build(spark, data_dir, store_root, batch_ts)
    batch_id = next_batch(store, batch_ts)
    store.publish(batch_id, *write_dimensions(spark, data_dir, store, batch_ts, batch_id))
    return store


def load_dimensions(spark: SparkSession, data_dir: str, batch_ts: dt.datetime = STORED_ON,
                    store_root: str | None = None) -> DataFrame:
    """Write the listing and amenity dimensions; return the listing dimension."""
    return load(spark, data_dir, store_root or fresh_path(spark, "dimensions"), batch_ts).current("dim_listings")


def build_warehouse(spark: SparkSession, data_dir: str, batch_ts: dt.datetime = STORED_ON,
                    store_root: str | None = None) -> DataFrame:
    """Build the star schema and return the published fact table."""
    store = build(spark, data_dir, store_root or fresh_path(spark, "warehouse"), batch_ts)
    return store.current("fact_listings")


def kept_facts(fact: DataFrame, urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``fact`` whose listing is still ``listed``; ``urls`` are the distinct URLs of the fact.

    A listing has a fact row for each combination of amenities, so only URLs are shuffled. Few
    listings are gone after a crawl; they are sent to where the facts are.
    """
    gone = urls.join(listed, "url", "left_anti").checkpoint(eager=True)
    return fact.where("url is not null").join(broadcast_if_small(gone), "url", "left_anti")


def follow_refresh(store: VersionedStore, tables: dict[str, str]) -> tuple[dict[str, str], dict[str, int]]:
    """Bring the fact up to date with the listing table and history that a refresh has written.

    Facts of listings that stay are taken over as they are, those of removed ones are left out.
    Only listings new to the table are joined to the amenities; their keys are the ids of
    their history rows, which extend the listing dimension.
    """
    read = store.spark.read.parquet
    old, history = store.current("fact_listings"), read(tables["history"])
    listed = read(tables["state"]).select("url")
    urls = old.select("url").distinct().checkpoint(eager=True)
    added = history.where("state = 'new'").join(listed, "url", "left_semi").join(urls, "url", "left_anti")
    dims = {name: store.current(name) for name in DIMENSIONS}
    after, batch_id = store.last_id("fact_id"), tables["history"].rsplit("/", 1)[1]
    dated = fact_table(dims | {"dim_listings": added}, STORED_ON, after).drop("created_at").join(
        added.select("url", F.col("update_date").alias("created_at")), "url")
    fact = kept_facts(old, urls, listed).unionByName(dated).select(old.columns)
    every = store.log("dim_listings", "history").select("dw_id").unionByName(history.select("dw_id"))
    path = write_fact(store, fact, dims | {"dim_listings": every}, batch_id)
    return {"fact_listings": path}, {"fact_id": highest(read(path), "fact_id", after)}


def refresh_warehouse(spark: SparkSession, data_dir: str, store_root: str, batch_ts: dt.datetime | None = None) -> VersionedStore:
    """Apply the archived crawl to a built warehouse: listings, history and fact in one version.

    The same crawl again changes nothing.
    """
    return run_refresh_from_dir(spark, data_dir, store_root, batch_ts, more=follow_refresh)


def warehouse_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the warehouse from the stored tables, bring it up to date with the crawl, and return the fact."""
    root = store_root or fresh_path(spark, "warehouse")
    build(spark, data_dir, root)
    return refresh_warehouse(spark, data_dir, root).current("fact_listings")


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and duplicate primary keys of listings, chargers and parking lots."""
    out = None
    for table, key in TABLE_KEYS.items():
        part = key_violations(read_table(spark, data_dir, table), table, key)
        out = part if out is None else out.unionByName(part)
    return out


CHECK_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, NULL::VARCHAR AS key_value, 'null_key' AS violation, count(*) AS rows
FROM {t} WHERE {k} IS NULL HAVING count(*) > 0
UNION ALL SELECT '{t}', CAST({k} AS VARCHAR), 'duplicate_key', count(*) FROM {t} WHERE {k} IS NOT NULL
GROUP BY {k} HAVING count(*) >= 2"""
    for t, k in TABLE_KEYS.items()
)
