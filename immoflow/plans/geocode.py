"""Stored geocoder replies -> coordinates, postal code and FSA per looked-up address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.functions.text import fsa_of, percent_encode
from immoflow.sources.tables import read_table

# Shape of a successful reply body: a JSON array of hits with string coordinates and an
# optional address object holding the postcode.
REPLY_SCHEMA = "array<struct<lat:string,lon:string,address:struct<postcode:string>>>"


def _finite_double(c):
    d = c.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def flatten(replies: DataFrame) -> DataFrame:
    """One row per distinct address from its deciding reply.

    The deciding reply is the latest one; ties go to status 200, then to the greatest
    body. ``max`` over a struct is a partial aggregate, so an address with many retries
    is reduced on each partition before the shuffle.
    """
    best = replies.groupBy("address").agg(
        F.max(
            F.struct(
                F.col("fetched_at").alias("t"),
                (F.col("http_status") == 200).alias("ok"),
                F.col("body").alias("body"),
                F.col("http_status").alias("status"),
            )
        ).alias("r")
    )
    first_hit = F.get(F.from_json(F.col("r.body"), REPLY_SCHEMA), 0)
    # A single JSON object is read by Spark as a one-element array; only a real array counts.
    is_array = F.ltrim(F.regexp_replace(F.col("r.body"), r"^[\s\x{FEFF}]+", "")).startswith("[")
    ok = (F.col("r.status") == 200) & is_array & F.col("hit").isNotNull()
    parsed = best.select("address", "r", first_hit.alias("hit"))
    postal = F.when(ok, F.col("hit.address.postcode"))
    return parsed.select(
        "address",
        F.when(ok, _finite_double(F.col("hit.lat"))).alias("latitude"),
        F.when(ok, _finite_double(F.col("hit.lon"))).alias("longitude"),
        postal.alias("postal_code"),
        fsa_of(postal).alias("fsa"),
        F.coalesce(ok, F.lit(False)).alias("resolved"),
    )


def geocode_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate and postal-code row per looked-up address."""
    return flatten(read_table(spark, data_dir, "geocode_replies"))


def enrich(cards: DataFrame, geo: DataFrame) -> DataFrame:
    """Cards with the four geo columns of their exact address; null when unresolved."""
    g = geo.select("address", "latitude", "longitude", "postal_code", "fsa")
    return cards.select("url", "address").join(g, "address", "left").select(
        "url", "address", "latitude", "longitude", "postal_code", "fsa"
    )


def geocode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot card with coordinates, postal code and FSA from the stored replies."""
    from immoflow.plans.crawl import dedupe_cards

    return enrich(dedupe_cards(spark, data_dir), geocode_flatten(spark, data_dir))


def pending_lookups(addresses: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct non-null addresses with no status-200 reply, with the encoded query text."""
    answered = replies.where(F.col("http_status") == 200).select("address").distinct()
    todo = addresses.where(F.col("address").isNotNull()).select("address").distinct()
    return todo.join(answered, "address", "left_anti").select("address", percent_encode("address").alias("query"))


GEOCODE_FLATTEN_SQL = """
WITH r AS (
  SELECT address, arg_max(struct_pack(body := body, status := http_status),
                          struct_pack(t := fetched_at, ok := http_status = 200, b := body)) AS best
  FROM geocode_replies GROUP BY address),
p AS (SELECT address, best.status AS status,
             try_cast(best.body AS JSON) AS j FROM r),
h AS (SELECT address, status,
             CASE WHEN status = 200 AND json_type(j) = 'ARRAY' AND json_type(j -> 0) = 'OBJECT' THEN j -> 0 END AS hit
      FROM p)
SELECT address,
  CASE WHEN hit IS NOT NULL THEN try_cast(hit ->> 'lat' AS DOUBLE) END AS latitude,
  CASE WHEN hit IS NOT NULL THEN try_cast(hit ->> 'lon' AS DOUBLE) END AS longitude,
  hit -> 'address' ->> 'postcode' AS postal_code,
  CASE WHEN length(hit -> 'address' ->> 'postcode') > 3 THEN substr(hit -> 'address' ->> 'postcode', 1, 3) END AS fsa,
  hit IS NOT NULL AS resolved
FROM h
"""
