"""Stored listings: normalisation, search, first results, display texts and map positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immoflow.functions.fmt import format_cad
from immoflow.functions.text import blank_to_null, nan_to_null
from immoflow.schemas import LISTING_COLUMNS
from immoflow.sources.tables import read_table

SEARCH_DEFAULTS = {"min_price": 0.0, "max_price": 2_000_000.0, "min_parking": 0, "min_bedrooms": 0}


def normalize(df: DataFrame) -> DataFrame:
    """Exactly empty strings and NaN doubles become null; everything else is kept as is.

    A pure projection: it fuses into the scan's code-generated stage and is idempotent.
    """
    cols = []
    for name, dtype in LISTING_COLUMNS:
        if isinstance(dtype, T.StringType):
            cols.append(blank_to_null(name).alias(name))
        elif isinstance(dtype, T.DoubleType):
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def load_listings(spark: SparkSession, data_dir: str, require: tuple[str, ...] = ()) -> DataFrame:
    """The normalized listings every downstream job reads.

    ``require`` names columns that must be present (non-null after normalisation). Their
    test is stated on the raw columns as well (not null, not empty, not NaN), which the
    Parquet reader receives as pushed filters; normalisation alone would hide it.
    """
    raw = read_table(spark, data_dir, "listings")
    types = dict(LISTING_COLUMNS)
    for name in require:
        cond = F.col(name).isNotNull()
        if isinstance(types[name], T.StringType):
            cond = cond & (F.col(name) != F.lit(""))
        elif isinstance(types[name], T.DoubleType):
            cond = cond & ~F.isnan(F.col(name))
        raw = raw.where(cond)
    return normalize(raw)


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored listings: empty text and NaN become null, types conformed."""
    return load_listings(spark, data_dir)


def search_filter(
    df: DataFrame,
    min_price: float = SEARCH_DEFAULTS["min_price"],
    max_price: float = SEARCH_DEFAULTS["max_price"],
    min_parking: int = SEARCH_DEFAULTS["min_parking"],
    min_bedrooms: int = SEARCH_DEFAULTS["min_bedrooms"],
) -> DataFrame:
    """Rows with ``min_price <= price <= max_price``, enough parking and bedrooms.

    A null price, parking count or bedroom count excludes the row even for a zero minimum.
    The comparisons are plain column predicates, so Parquet receives them as pushed filters.
    """
    return df.where(
        F.col("price").isNotNull()
        & (F.col("price") >= F.lit(float(min_price)))
        & (F.col("price") <= F.lit(float(max_price)))
        & (F.col("parking_spaces") >= F.lit(int(min_parking)))
        & (F.col("bedrooms") >= F.lit(int(min_bedrooms)))
    )


def _raw_search_prefilter(raw: DataFrame, min_price, max_price, min_parking, min_bedrooms) -> DataFrame:
    # The same predicates on the raw columns, before normalisation, so the Parquet reader
    # can skip row groups. NaN compares above every number, so ``price <= max`` already
    # drops it; the exact filter on normalized values follows.
    return raw.where(
        (F.col("price") >= F.lit(float(min_price)))
        & (F.col("price") <= F.lit(float(max_price)))
        & (F.col("parking_spaces") >= F.lit(int(min_parking)))
        & (F.col("bedrooms") >= F.lit(int(min_bedrooms)))
    )


def search(
    spark: SparkSession,
    data_dir: str,
    min_price: float = SEARCH_DEFAULTS["min_price"],
    max_price: float = SEARCH_DEFAULTS["max_price"],
    min_parking: int = SEARCH_DEFAULTS["min_parking"],
    min_bedrooms: int = SEARCH_DEFAULTS["min_bedrooms"],
) -> DataFrame:
    raw = _raw_search_prefilter(read_table(spark, data_dir, "listings"), min_price, max_price, min_parking, min_bedrooms)
    return search_filter(normalize(raw), min_price, max_price, min_parking, min_bedrooms)


def search_listings(
    spark: SparkSession,
    data_dir: str,
    min_price: float = SEARCH_DEFAULTS["min_price"],
    max_price: float = SEARCH_DEFAULTS["max_price"],
    min_parking: int = SEARCH_DEFAULTS["min_parking"],
    min_bedrooms: int = SEARCH_DEFAULTS["min_bedrooms"],
) -> DataFrame:
    """Listings within a price range with at least the given parking spaces and bedrooms."""
    return search(spark, data_dir, min_price, max_price, min_parking, min_bedrooms)


def first_listings(spark: SparkSession, data_dir: str, limit: int = 10, **search_params) -> DataFrame:
    """The first ``limit`` search results in URL order (binary), numbered from 1.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (TakeOrderedAndProject); the
    numbering window then runs over at most ``limit`` rows.
    """
    top = (
        search(spark, data_dir, **search_params)
        .select("url", "price", "address", "bedrooms", "bathrooms", "parking_spaces", "living_area")
        .orderBy("url")
        .limit(limit)
    )
    return top.select(
        F.row_number().over(Window.orderBy("url")).cast("int").alias("rank"),
        "url", "price", "address", "bedrooms", "bathrooms", "parking_spaces", "living_area",
    )


def listing_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and municipal valuation of every listing as French-Canadian whole dollars."""
    df = load_listings(spark, data_dir)
    return df.select(
        "url",
        format_cad("price").alias("price_text"),
        format_cad("municipal_valuation").alias("valuation_text"),
    )


def mappable(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("address").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("url", "address", "latitude", "longitude")


def mappable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with an address and both coordinates, which can be placed on a map."""
    return mappable(load_listings(spark, data_dir, require=("address", "latitude", "longitude")))


def locate(df: DataFrame) -> DataFrame:
    """One map position per distinct address: that of its row with the smallest URL.

    ``min_by`` is a partial aggregate, so a frequent address is reduced on each
    partition before the shuffle.
    """
    m = mappable(df)
    return m.groupBy("address").agg(
        F.min_by(F.struct("latitude", "longitude"), F.col("url")).alias("p"),
        F.count(F.lit(1)).alias("listing_count"),
    ).select("address", "p.latitude", "p.longitude", "listing_count")


def locate_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed address to one map position."""
    return locate(load_listings(spark, data_dir, require=("address", "latitude", "longitude")))


NORMALIZED_LISTINGS_SQL = """
SELECT url,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
  nullif(address, '') AS address, bedrooms, bathrooms, powder_rooms, stories, construction_year,
  nullif(property_style, '') AS property_style, floors,
  CASE WHEN isnan(municipal_valuation) THEN NULL ELSE municipal_valuation END AS municipal_valuation,
  parking_spaces,
  CASE WHEN isnan(living_area) THEN NULL ELSE living_area END AS living_area,
  CASE WHEN isnan(land_area) THEN NULL ELSE land_area END AS land_area,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  nullif(postal_code, '') AS postal_code, nullif(fsa, '') AS fsa
FROM listings
"""

SEARCH_LISTINGS_SQL = f"""
WITH nl AS ({NORMALIZED_LISTINGS_SQL})
SELECT * FROM nl
WHERE price BETWEEN 0 AND 2000000 AND parking_spaces >= 0 AND bedrooms >= 0
"""

FIRST_LISTINGS_SQL = f"""
WITH s AS ({SEARCH_LISTINGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY url) AS INTEGER) AS rank,
  url, price, address, bedrooms, bathrooms, parking_spaces, living_area
FROM s ORDER BY url LIMIT 10
"""

MAPPABLE_LISTINGS_SQL = f"""
WITH nl AS ({NORMALIZED_LISTINGS_SQL})
SELECT url, address, latitude, longitude FROM nl
WHERE address IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LOCATE_ADDRESS_SQL = f"""
WITH m AS ({MAPPABLE_LISTINGS_SQL})
SELECT address, arg_min(latitude, url) AS latitude, arg_min(longitude, url) AS longitude,
  count(*) AS listing_count
FROM m GROUP BY address
"""

LISTING_DISPLAY_SQL = f"""WITH nl AS ({NORMALIZED_LISTINGS_SQL})
SELECT url,
  replace(format('{{:,.0f}}', price), ',', chr(160)) || chr(160) || '$' AS price_text,
  replace(format('{{:,.0f}}', municipal_valuation), ',', chr(160)) || chr(160) || '$' AS valuation_text
FROM nl"""
