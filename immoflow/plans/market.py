"""Market statistics: zone prices and counts, headline figures, ratios, histograms and densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.functions.fmt import format_grouped_2, format_plain_2
from immoflow.operators.histogram import equal_width_histogram, gaussian_density, value_stats
from immoflow.operators.joins import broadcast_if_small
from immoflow.operators.ranking import exact_median, ordered_positions
from immoflow.plans.listings import NORMALIZED_LISTINGS_SQL, load_listings, search


def _zone_avg(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg("price").alias("avg_price"))


def avg_price_by_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing price for each FSA (null when no price is known there)."""
    return _zone_avg(load_listings(spark, data_dir, require=("fsa",)), "fsa")


def avg_price_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing price for each exact postal code."""
    return _zone_avg(load_listings(spark, data_dir, require=("postal_code",)), "postal_code")


def count_by_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listings in each FSA."""
    df = load_listings(spark, data_dir, require=("fsa",))
    return df.where(F.col("fsa").isNotNull()).groupBy("fsa").agg(F.count(F.lit(1)).alias("listing_count"))


def demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes ranked by listing count (most first, ties by code), ranks from 1.

    The global rank uses ``ordered_positions`` instead of an unpartitioned window, so the
    ranking never funnels every postal code through one task.
    """
    df = load_listings(spark, data_dir, require=("postal_code",))
    counts = df.where(F.col("postal_code").isNotNull()).groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("listing_count")
    )
    ranked = ordered_positions(counts, [F.desc("listing_count"), F.asc("postal_code")])
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "postal_code", "listing_count")


def with_zone_price(df: DataFrame, zone_avg: DataFrame) -> DataFrame:
    """Adds ``zone_avg_price``: the FSA mean joined on the (non-null) FSA.

    The zone table has one row per FSA, so the join never multiplies listings, and listings
    are not shuffled by FSA, where one zone may hold a large share of them.
    """
    return df.join(broadcast_if_small(zone_avg.withColumnRenamed("avg_price", "zone_avg_price")), "fsa", "left")


def price_vs_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's price beside the mean price of its FSA, and the gap between them."""
    df = load_listings(spark, data_dir)
    zone = _zone_avg(load_listings(spark, data_dir, require=("fsa",)), "fsa")
    return with_zone_price(df.select("url", "fsa", "price"), zone).select(
        "url", "fsa", "price", "zone_avg_price", (F.col("price") - F.col("zone_avg_price")).alias("price_gap")
    )


def search_with_zone_price(
    spark: SparkSession,
    data_dir: str,
    min_price: float = 0.0,
    max_price: float = 2_000_000.0,
    min_parking: int = 0,
    min_bedrooms: int = 0,
) -> DataFrame:
    """Listings within a budget and minimum parking and bedrooms, each beside the mean price
    of its FSA computed over all listings before filtering."""
    zone = _zone_avg(load_listings(spark, data_dir, require=("fsa",)).select("fsa", "price"), "fsa")
    hits = search(spark, data_dir, min_price, max_price, min_parking, min_bedrooms).select(
        "url", "price", "bedrooms", "parking_spaces", "address", "fsa"
    )
    return with_zone_price(hits, zone).select(
        "url", "price", "bedrooms", "parking_spaces", "address", "fsa", "zone_avg_price"
    )


SUMMARY_COLUMNS = ["mean_price", "median_price", "min_price", "max_price", "listing_count", "mean_bedrooms", "mean_parking"]


def summary_figures(df: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Mean, exact median, minimum and maximum price, row count, mean bedrooms and parking.

    The plain statistics are one partial/final aggregation; the median comes from the
    distributed exact median and is joined on the group keys.
    """
    group_cols = list(group_cols)
    base = df.groupBy(*group_cols).agg(
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("bedrooms").alias("mean_bedrooms"),
        F.avg("parking_spaces").alias("mean_parking"),
    )
    med = exact_median(df.select(*group_cols, "price"), "price", group_cols).withColumnRenamed("median", "median_price")
    if group_cols:
        out = base.join(med, group_cols, "left")
    else:
        # A global median is one scalar; it is fetched and attached as a literal.
        row = med.first()
        out = base.withColumn("median_price", F.lit(row["median_price"] if row else None).cast("double"))
    return out.select(*group_cols, *SUMMARY_COLUMNS)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all stored listings, unfiltered."""
    return summary_figures(load_listings(spark, data_dir).select("price", "bedrooms", "parking_spaces"))


def market_summary_by_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures for every FSA."""
    df = load_listings(spark, data_dir, require=("fsa",)).select("fsa", "price", "bedrooms", "parking_spaces")
    return summary_figures(df, ["fsa"])


def market_summary_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures as the dashboard's texts (``1,353,566.90 CAD``)."""
    s = market_summary(spark, data_dir)
    return s.select(
        format_grouped_2("mean_price", " CAD").alias("mean_price_text"),
        format_grouped_2("median_price", " CAD").alias("median_price_text"),
        format_grouped_2("min_price", " CAD").alias("min_price_text"),
        format_grouped_2("max_price", " CAD").alias("max_price_text"),
        F.col("listing_count").cast("string").alias("listing_count_text"),
        format_plain_2("mean_bedrooms").alias("bedrooms_text"),
        format_plain_2("mean_parking").alias("parking_text"),
    )


def ratio_frame(df: DataFrame) -> DataFrame:
    """Price per unit of living area and the nature index (living over land area, in %).

    ``try_divide`` keeps ANSI mode from raising on a zero area; a zero denominator gives
    null, never an infinity.
    """
    ppa = F.when(F.col("living_area") != 0, F.try_divide(F.col("price"), F.col("living_area")))
    nat = F.when(F.col("land_area") != 0, F.try_divide(F.col("living_area"), F.col("land_area")) * 100)
    return df.select("url", ppa.alias("price_per_area"), nat.alias("nature_index"))


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per unit of living area of every listing (area units as stored)."""
    return ratio_frame(load_listings(spark, data_dir)).select("url", "price_per_area")


def nature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Living area as a percentage of land area, for every listing."""
    return ratio_frame(load_listings(spark, data_dir)).select("url", "nature_index")


def price_per_area_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """The non-null price-per-area values over 30 equal-width bins from minimum to maximum."""
    return equal_width_histogram(price_per_area(spark, data_dir), "price_per_area", bins)


def nature_index_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """The non-null nature-index values over 30 equal-width bins from minimum to maximum."""
    return equal_width_histogram(nature_index(spark, data_dir), "nature_index", bins)


def price_per_area_density(spark: SparkSession, data_dir: str, bins: int = 30, points: int = 200) -> DataFrame:
    """Gaussian density curve of price per area, scaled to the 30-bin histogram."""
    return gaussian_density(price_per_area(spark, data_dir), "price_per_area", bins, points)


def nature_index_density(spark: SparkSession, data_dir: str, bins: int = 30, points: int = 200) -> DataFrame:
    """Gaussian density curve of the nature index, scaled to the 30-bin histogram."""
    return gaussian_density(nature_index(spark, data_dir), "nature_index", bins, points)


def statistics_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the statistics page in one long table.

    ``figure`` names the chart; ``label`` is a postal code or FSA where the figure has one;
    ``position`` is a rank, bin or curve point; ``x`` a bin's lower edge or a curve
    abscissa; ``value`` the plotted number. The two ratios are computed once and reused.
    """
    df = load_listings(spark, data_dir).select(
        "url", "price", "postal_code", "fsa", "living_area", "land_area"
    )
    ratios = ratio_frame(df)
    parts = []
    by_pc = _zone_avg(df, "postal_code")
    parts.append(by_pc.select(F.lit("avg_price_by_postal_code").alias("figure"), F.col("postal_code").alias("label"),
                              F.lit(None).cast("int").alias("position"), F.lit(None).cast("double").alias("x"),
                              F.col("avg_price").alias("value")))
    by_fsa = df.where(F.col("fsa").isNotNull()).groupBy("fsa").count()
    parts.append(by_fsa.select(F.lit("count_by_fsa").alias("figure"), F.col("fsa").alias("label"),
                               F.lit(None).cast("int").alias("position"), F.lit(None).cast("double").alias("x"),
                               F.col("count").cast("double").alias("value")))
    demand = df.where(F.col("postal_code").isNotNull()).groupBy("postal_code").agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_positions(demand, [F.desc("n"), F.asc("postal_code")])
    parts.append(ranked.select(F.lit("demand_ranking").alias("figure"), F.col("postal_code").alias("label"),
                               (F.col("_pos") + 1).cast("int").alias("position"), F.lit(None).cast("double").alias("x"),
                               F.col("n").cast("double").alias("value")))
    stats = value_stats(ratios, ["price_per_area", "nature_index"])
    for col in ("price_per_area", "nature_index"):
        h = equal_width_histogram(ratios, col, 30, stats[col])
        parts.append(h.select(F.lit(f"{col}_histogram").alias("figure"), F.lit(None).cast("string").alias("label"),
                              F.col("bin").alias("position"), F.col("lower").alias("x"),
                              F.col("value_count").cast("double").alias("value")))
        d = gaussian_density(ratios, col, 30, 200, stats[col])
        parts.append(d.select(F.lit(f"{col}_density").alias("figure"), F.lit(None).cast("string").alias("label"),
                              F.col("point").alias("position"), F.col("x"), F.col("density").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_NL = f"WITH nl AS ({NORMALIZED_LISTINGS_SQL})"

AVG_PRICE_BY_FSA_SQL = f"{_NL} SELECT fsa, avg(price) AS avg_price FROM nl WHERE fsa IS NOT NULL GROUP BY fsa"

AVG_PRICE_BY_POSTAL_CODE_SQL = (
    f"{_NL} SELECT postal_code, avg(price) AS avg_price FROM nl WHERE postal_code IS NOT NULL GROUP BY postal_code"
)

COUNT_BY_FSA_SQL = f"{_NL} SELECT fsa, count(*) AS listing_count FROM nl WHERE fsa IS NOT NULL GROUP BY fsa"

DEMAND_RANKING_SQL = f"""{_NL}, c AS (
  SELECT postal_code, count(*) AS listing_count FROM nl WHERE postal_code IS NOT NULL GROUP BY postal_code)
SELECT CAST(row_number() OVER (ORDER BY listing_count DESC, postal_code) AS INTEGER) AS rank,
  postal_code, listing_count FROM c"""

PRICE_VS_ZONE_SQL = f"""{_NL}, z AS (SELECT fsa, avg(price) AS a FROM nl WHERE fsa IS NOT NULL GROUP BY fsa)
SELECT nl.url, nl.fsa, nl.price, z.a AS zone_avg_price, nl.price - z.a AS price_gap
FROM nl LEFT JOIN z ON nl.fsa = z.fsa"""

SEARCH_WITH_ZONE_PRICE_SQL = f"""{_NL}, z AS (SELECT fsa, avg(price) AS a FROM nl WHERE fsa IS NOT NULL GROUP BY fsa)
SELECT nl.url, nl.price, nl.bedrooms, nl.parking_spaces, nl.address, nl.fsa, z.a AS zone_avg_price
FROM nl LEFT JOIN z ON nl.fsa = z.fsa
WHERE nl.price BETWEEN 0 AND 2000000 AND nl.parking_spaces >= 0 AND nl.bedrooms >= 0"""

MARKET_SUMMARY_SQL = f"""{_NL}
SELECT avg(price) AS mean_price, median(price) AS median_price, min(price) AS min_price,
  max(price) AS max_price, count(*) AS listing_count, avg(bedrooms) AS mean_bedrooms,
  avg(parking_spaces) AS mean_parking
FROM nl"""

MARKET_SUMMARY_BY_FSA_SQL = f"""{_NL}
SELECT fsa, avg(price) AS mean_price, median(price) AS median_price, min(price) AS min_price,
  max(price) AS max_price, count(*) AS listing_count, avg(bedrooms) AS mean_bedrooms,
  avg(parking_spaces) AS mean_parking
FROM nl WHERE fsa IS NOT NULL GROUP BY fsa"""

PRICE_PER_AREA_SQL = f"""{_NL}
SELECT url, CASE WHEN living_area <> 0 THEN price / living_area END AS price_per_area FROM nl"""

NATURE_INDEX_SQL = f"""{_NL}
SELECT url, CASE WHEN land_area <> 0 THEN living_area / land_area * 100 END AS nature_index FROM nl"""


def _histogram_sql(values_sql: str, col: str) -> str:
    return f"""WITH v AS (SELECT {col} AS x FROM ({values_sql}) t WHERE {col} IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v),
w AS (SELECT lo, (hi - lo) / 30 AS w, n FROM s WHERE n > 0),
b AS (SELECT CAST(least(floor((x - lo) / w), 29) AS INTEGER) AS bin FROM v, w),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) r(i))
SELECT g.bin, w.lo + g.bin * w.w AS lower, w.lo + (g.bin + 1) * w.w AS upper,
  (SELECT count(*) FROM b WHERE b.bin = g.bin) AS value_count
FROM g, w"""


PRICE_PER_AREA_HISTOGRAM_SQL = _histogram_sql(PRICE_PER_AREA_SQL, "price_per_area")
NATURE_INDEX_HISTOGRAM_SQL = _histogram_sql(NATURE_INDEX_SQL, "nature_index")

MARKET_SUMMARY_DISPLAY_SQL = f"""WITH s AS ({MARKET_SUMMARY_SQL})
SELECT format('{{:,.2f}}', mean_price) || ' CAD' AS mean_price_text,
  format('{{:,.2f}}', median_price) || ' CAD' AS median_price_text,
  format('{{:,.2f}}', min_price) || ' CAD' AS min_price_text,
  format('{{:,.2f}}', max_price) || ' CAD' AS max_price_text,
  CAST(listing_count AS VARCHAR) AS listing_count_text,
  format('{{:.2f}}', mean_bedrooms) AS bedrooms_text,
  format('{{:.2f}}', mean_parking) AS parking_text
FROM s"""


def _density_sql(values_sql: str, col: str) -> str:
    return f"""WITH v AS (SELECT {col} AS x FROM ({values_sql}) t WHERE {col} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd FROM v),
k AS (SELECT lo, hi, (CASE WHEN lo = hi THEN 1.0 ELSE hi - lo END) / 30 AS w, sd * pow(n, -0.2) AS h
      FROM s WHERE n >= 2 AND sd > 0),
p AS (SELECT CAST(i AS INTEGER) AS point FROM range(200) r(i))
SELECT p.point, k.lo + p.point * (k.hi - k.lo) / 199 AS x,
  k.w / k.h * sum(exp(-0.5 * pow((k.lo + p.point * (k.hi - k.lo) / 199 - v.x) / k.h, 2)) / sqrt(2 * pi())) AS density
FROM p, k, v GROUP BY p.point, k.lo, k.hi, k.w, k.h"""


PRICE_PER_AREA_DENSITY_SQL = _density_sql(PRICE_PER_AREA_SQL, "price_per_area")
NATURE_INDEX_DENSITY_SQL = _density_sql(NATURE_INDEX_SQL, "nature_index")
