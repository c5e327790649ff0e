"""City amenities around listings: zone lookups, counts, samples, summaries and postal-code links.

The four amenity tables (metro line points, metro stops, EV chargers, snow-removal
parking lots) are small city tables that do not grow with the listings. They are
aggregated to one row per key before any join with listings, so a join never multiplies
listing rows except where the result itself does (map layers, stop links), and their
broadcast is size-checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow.operators.joins import broadcast_if_small
from immoflow.operators.ranking import exact_median
from immoflow.plans.listings import NORMALIZED_LISTINGS_SQL, load_listings
from immoflow.sources.tables import read_table

# Layer labels of the four amenity tables, as the zone details view names them.
TYPE_PARKING = "Stationnements"
TYPE_CHARGERS = "Bornes de recharge"
TYPE_STOPS = "Arrêts de métro"
TYPE_LINES = "Lignes de métro"

# Stored table -> layer label, in display order.
AMENITY_TABLES = [
    ("snow_parking", TYPE_PARKING),
    ("ev_chargers", TYPE_CHARGERS),
    ("metro_stops", TYPE_STOPS),
    ("metro_lines", TYPE_LINES),
]

# Map layer colours (RGB) of the listing itself and of each amenity layer.
LAYER_COLOURS = {
    "Logement": [0, 0, 0],
    TYPE_PARKING: [255, 0, 0],
    TYPE_CHARGERS: [0, 255, 0],
    TYPE_STOPS: [0, 0, 255],
    TYPE_LINES: [255, 255, 0],
}

# Columns shown for each amenity table in the zone details view, in display order.
DISPLAYED_COLUMNS = {
    "snow_parking": ["arrondissement", "nbr_pla", "juridiction", "emplacement", "heures", "note_fr", "postal_code"],
    "ev_chargers": ["nom_borne_recharge", "adresse", "ville", "niveau_recharge", "mode_tarification", "type_emplacement", "postal_code"],
    "metro_stops": ["stop_name", "postal_code"],
    "metro_lines": ["route_name", "headsign", "postal_code"],
}

# Count column names of amenity_counts / listing_details_view, per layer.
COUNT_COLUMNS = {
    TYPE_PARKING: "stationnements",
    TYPE_CHARGERS: "bornes_recharge",
    TYPE_STOPS: "arrets_metro",
    TYPE_LINES: "lignes_metro",
}


def amenity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the four amenity tables as ``(type, fsa, postal_code, latitude, longitude)``."""
    out = None
    for table, label in AMENITY_TABLES:
        part = read_table(spark, data_dir, table).select(
            F.lit(label).alias("type"), "fsa", "postal_code", "latitude", "longitude"
        )
        out = part if out is None else out.unionByName(part)
    return out


def amenities_by_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amenity point with a non-null FSA, labelled by type."""
    return amenity_points(spark, data_dir).where(F.col("fsa").isNotNull()).select("type", "fsa", "latitude", "longitude")


def amenity_counts_by_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per amenity FSA with the four row counts (one pivoted aggregation)."""
    pts = amenity_points(spark, data_dir).where(F.col("fsa").isNotNull())
    labels = [label for _, label in AMENITY_TABLES]
    piv = pts.groupBy("fsa").pivot("type", labels).agg(F.count(F.lit(1)))
    return piv.select(
        "fsa", *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(COUNT_COLUMNS[label]) for label in labels]
    )


def _with_zone_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    out = df.join(broadcast_if_small(counts), "fsa", "left")
    for label in COUNT_COLUMNS.values():
        out = out.withColumn(label, F.coalesce(F.col(label), F.lit(0)).cast("long"))
    return out


def amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each amenity type recorded in each listing FSA (0 when none)."""
    zones = load_listings(spark, data_dir, require=("fsa",)).select("fsa").distinct()
    return _with_zone_counts(zones, amenity_counts_by_fsa(spark, data_dir)).select("fsa", *COUNT_COLUMNS.values())


def sample_rows(spark: SparkSession, data_dir: str, table: str, per_zone: int = 2) -> DataFrame:
    """The first ``per_zone`` rows of an amenity table in each FSA, ordered by its displayed
    columns (ascending, nulls first, binary text order), with their ``rank``.

    ``row_number() <= k`` over a window lets Spark plan a per-partition group limit before
    the shuffle, so only k rows per FSA and task move.
    """
    cols = DISPLAYED_COLUMNS[table]
    df = read_table(spark, data_dir, table).where(F.col("fsa").isNotNull())
    w = Window.partitionBy("fsa").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return (
        df.select("fsa", *cols)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_zone)
    )


def amenity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sample rows of each amenity table per FSA, as display-name -> text maps."""
    out = None
    for table, label in AMENITY_TABLES:
        cols = DISPLAYED_COLUMNS[table]
        fields = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
        part = sample_rows(spark, data_dir, table).select(
            F.lit(label).alias("type"), "fsa", "rank", fields.alias("fields")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _joined(col: str) -> F.Column:
    """The group's non-null values in rank order joined by `` et ``; null when none is set."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(col).alias("v")))), lambda x: x["v"])
    present = F.filter(ordered, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(present, " et "))


def _describe(spark: SparkSession, data_dir: str, table: str, key: str, outputs: list[tuple[str, str]]) -> DataFrame:
    rows = sample_rows(spark, data_dir, table).where(F.col(key).isNotNull())
    if table == "snow_parking":
        rows = rows.withColumn("nbr_pla", F.col("nbr_pla").cast("string"))
    return rows.groupBy("fsa", key).agg(*[_joined(src).alias(dst) for dst, src in outputs])


def describe_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled snow-removal parking lots of each FSA summarised per borough."""
    return _describe(spark, data_dir, "snow_parking", "arrondissement", [
        ("n_places", "nbr_pla"), ("emplacements", "emplacement"), ("heures", "heures"), ("notes", "note_fr"),
    ])


def describe_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled charging stations of each FSA summarised per station name."""
    return _describe(spark, data_dir, "ev_chargers", "nom_borne_recharge", [
        ("adresses", "adresse"), ("villes", "ville"), ("niveaux", "niveau_recharge"), ("tarifications", "mode_tarification"),
    ])


def describe_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled metro stops of each FSA summarised per stop name."""
    return _describe(spark, data_dir, "metro_stops", "stop_name", [("postcodes", "postal_code")])


def describe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled metro line points of each FSA summarised per line name."""
    return _describe(spark, data_dir, "metro_lines", "route_name", [("directions", "headsign"), ("postcodes", "postal_code")])


def _sentence(*parts) -> F.Column:
    pieces = [F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("")) for p in parts]
    return F.trim(F.concat(*pieces))


def amenity_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One French sentence per amenity summary group, as the zone details view writes them."""
    c = F.col
    parking = describe_parking(spark, data_dir).select(
        F.lit(TYPE_PARKING).alias("type"), "fsa", c("arrondissement").alias("group_key"),
        _sentence("Dans l'arrondissement ", c("arrondissement"), ", il y a ", c("n_places"),
                  " places de stationnement situées à ", c("emplacements"), ". Les heures d'accès sont de ",
                  c("heures"), ". Note: ", c("notes")).alias("sentence"),
    )
    chargers = describe_chargers(spark, data_dir).select(
        F.lit(TYPE_CHARGERS).alias("type"), "fsa", c("nom_borne_recharge").alias("group_key"),
        _sentence("Une borne de recharge appelée ", c("nom_borne_recharge"), " est située à ", c("adresses"),
                  " (", c("villes"), "). C'est une borne de niveau ", c("niveaux"),
                  ", avec un mode de tarification ", c("tarifications"), ".").alias("sentence"),
    )
    stops = describe_stops(spark, data_dir).select(
        F.lit(TYPE_STOPS).alias("type"), "fsa", c("stop_name").alias("group_key"),
        _sentence("L'arrêt de métro ", c("stop_name"), " se trouve à proximité de cette propriété (Codes Postaux: ",
                  c("postcodes"), ").").alias("sentence"),
    )
    lines = describe_lines(spark, data_dir).select(
        F.lit(TYPE_LINES).alias("type"), "fsa", c("route_name").alias("group_key"),
        _sentence("La ligne de métro ", c("route_name"), " passe dans cette zone et dessert les directions ",
                  c("directions"), " (Codes Postaux: ", c("postcodes"), ").").alias("sentence"),
    )
    return parking.unionByName(chargers).unionByName(stops).unionByName(lines)


def _colour(layer_col: F.Column) -> F.Column:
    expr = None
    for label, rgb in LAYER_COLOURS.items():
        arr = F.array(*[F.lit(v).cast("int") for v in rgb])
        expr = F.when(layer_col == label, arr) if expr is None else expr.when(layer_col == label, arr)
    return expr


def zone_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every placed listing, its own point and every amenity point of its FSA, with colours.

    The amenity points are gathered into one array per FSA (the amenity tables are small
    and do not grow with the listings) and broadcast; each listing then emits its own point
    followed by its zone's points in a single pass over the listings.
    """
    homes = load_listings(spark, data_dir, require=("fsa", "latitude", "longitude")).select(
        "url", "fsa", "latitude", "longitude"
    )
    pts = amenities_by_fsa(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    point = "struct<layer:string,latitude:double,longitude:double>"
    per_zone = pts.groupBy("fsa").agg(
        F.collect_list(F.struct(F.col("type").alias("layer"), "latitude", "longitude")).alias("pts")
    )
    joined = homes.join(broadcast_if_small(per_zone), "fsa", "left")
    own = F.struct(F.lit("Logement").alias("layer"), F.col("latitude"), F.col("longitude"))
    layers = F.concat(F.array(own), F.coalesce(F.col("pts"), F.array().cast(f"array<{point}>")))
    out = joined.select("url", F.inline(layers))
    return out.select("url", "layer", "latitude", "longitude", _colour(F.col("layer")).alias("color"))


def _zone_avg(df: DataFrame) -> DataFrame:
    return df.where(F.col("fsa").isNotNull()).groupBy("fsa").agg(F.avg("price").alias("zone_avg_price"))


def listing_details_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's price beside its FSA mean, with the amenity counts of its FSA."""
    df = load_listings(spark, data_dir).select("url", "fsa", "price")
    with_avg = df.join(broadcast_if_small(_zone_avg(df)), "fsa", "left")
    out = _with_zone_counts(with_avg, amenity_counts_by_fsa(spark, data_dir))
    return out.select("url", "fsa", "price", "zone_avg_price", *COUNT_COLUMNS.values())


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing FSA: listing count, mean and exact median price, amenity row counts."""
    df = load_listings(spark, data_dir, require=("fsa",)).select("fsa", "price")
    base = df.groupBy("fsa").agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price").alias("avg_price"))
    med = exact_median(df, "price", ["fsa"]).withColumnRenamed("median", "median_price")
    counts = amenity_counts_by_fsa(spark, data_dir)
    out = _with_zone_counts(base.join(med, "fsa", "left"), counts)
    return out.select(
        "fsa", "listing_count", "avg_price", "median_price",
        F.col("lignes_metro").alias("line_points"), F.col("arrets_metro").alias("stop_rows"),
        F.col("bornes_recharge").alias("chargers"), F.col("stationnements").alias("parking_lots"),
    )


def _counts_by_postal_code(spark: SparkSession, data_dir: str, table: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, table).where(F.col("postal_code").isNotNull())
    return df.groupBy("postal_code").agg(F.count(F.lit(1)).alias(name))


def postal_code_matches(spark: SparkSession, data_dir: str, listings: DataFrame | None = None) -> DataFrame:
    """Per listing: rows of lines, chargers and parking sharing its exact postal code.

    Each amenity table is first reduced to one count per postal code, so the hot postal
    code of a condo tower costs one lookup per listing instead of a fan-out. Columns of
    ``listings`` (by default url and postal_code of the stored ones) are kept.
    """
    out = listings if listings is not None else load_listings(spark, data_dir).select("url", "postal_code")
    for table, name in (("metro_lines", "line_matches"), ("ev_chargers", "charger_matches"), ("snow_parking", "parking_matches")):
        counts = broadcast_if_small(_counts_by_postal_code(spark, data_dir, table, name))
        out = out.join(counts, "postal_code", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out


def listing_amenities_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for every listing, the line points, chargers and parking lots in its postal code."""
    return postal_code_matches(spark, data_dir).select("url", "line_matches", "charger_matches", "parking_matches")


def listings_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a listing and a metro stop row at exactly the same coordinates."""
    homes = load_listings(spark, data_dir, require=("latitude", "longitude"))
    stops = read_table(spark, data_dir, "metro_stops").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    stops = broadcast_if_small(stops.select("latitude", "longitude", "stop_id", "route_id", "stop_name"))
    return homes.select("url", "latitude", "longitude").join(stops, ["latitude", "longitude"]).select(
        "url", "stop_id", "route_id", "stop_name"
    )


def fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows the warehouse build will produce per listing, found before the build.

    The product of ``max(1, matches)`` over lines, stops, chargers and parking exposes the
    postal codes whose fan-out would dominate the fact table.
    """
    homes = load_listings(spark, data_dir).select("url", "postal_code", "latitude", "longitude")
    stops = read_table(spark, data_dir, "metro_stops").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    stop_counts = broadcast_if_small(stops.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("stop_matches")))
    matched = postal_code_matches(spark, data_dir, homes).join(stop_counts, ["latitude", "longitude"], "left")
    one = F.lit(1)
    rows = (
        F.greatest(one, F.col("line_matches")) * F.greatest(one, F.coalesce("stop_matches", F.lit(0)))
        * F.greatest(one, F.col("charger_matches")) * F.greatest(one, F.col("parking_matches"))
    )
    return matched.select("url", "postal_code", rows.cast("long").alias("fact_rows"))


_NL = f"WITH nl AS ({NORMALIZED_LISTINGS_SQL})"

AMENITIES_BY_FSA_SQL = """
SELECT 'Stationnements' AS type, fsa, latitude, longitude FROM snow_parking WHERE fsa IS NOT NULL
UNION ALL SELECT 'Bornes de recharge', fsa, latitude, longitude FROM ev_chargers WHERE fsa IS NOT NULL
UNION ALL SELECT 'Arrêts de métro', fsa, latitude, longitude FROM metro_stops WHERE fsa IS NOT NULL
UNION ALL SELECT 'Lignes de métro', fsa, latitude, longitude FROM metro_lines WHERE fsa IS NOT NULL
"""

_ZONE_COUNTS_SQL = """
zc AS (
  SELECT fsa,
    count(*) FILTER (WHERE type = 'Stationnements') AS stationnements,
    count(*) FILTER (WHERE type = 'Bornes de recharge') AS bornes_recharge,
    count(*) FILTER (WHERE type = 'Arrêts de métro') AS arrets_metro,
    count(*) FILTER (WHERE type = 'Lignes de métro') AS lignes_metro
  FROM (""" + AMENITIES_BY_FSA_SQL + """) a GROUP BY fsa)"""

AMENITY_COUNTS_SQL = f"""{_NL}, {_ZONE_COUNTS_SQL}
SELECT z.fsa, coalesce(stationnements, 0) AS stationnements, coalesce(bornes_recharge, 0) AS bornes_recharge,
  coalesce(arrets_metro, 0) AS arrets_metro, coalesce(lignes_metro, 0) AS lignes_metro
FROM (SELECT DISTINCT fsa FROM nl WHERE fsa IS NOT NULL) z LEFT JOIN zc ON z.fsa = zc.fsa"""

LISTING_DETAILS_VIEW_SQL = f"""{_NL}, {_ZONE_COUNTS_SQL},
za AS (SELECT fsa, avg(price) AS a FROM nl WHERE fsa IS NOT NULL GROUP BY fsa)
SELECT nl.url, nl.fsa, nl.price, za.a AS zone_avg_price,
  coalesce(stationnements, 0) AS stationnements, coalesce(bornes_recharge, 0) AS bornes_recharge,
  coalesce(arrets_metro, 0) AS arrets_metro, coalesce(lignes_metro, 0) AS lignes_metro
FROM nl LEFT JOIN za ON nl.fsa = za.fsa LEFT JOIN zc ON nl.fsa = zc.fsa"""

ZONE_PROFILE_SQL = f"""{_NL}, {_ZONE_COUNTS_SQL}
SELECT g.fsa, g.listing_count, g.avg_price, g.median_price,
  coalesce(lignes_metro, 0) AS line_points, coalesce(arrets_metro, 0) AS stop_rows,
  coalesce(bornes_recharge, 0) AS chargers, coalesce(stationnements, 0) AS parking_lots
FROM (SELECT fsa, count(*) AS listing_count, avg(price) AS avg_price, median(price) AS median_price
      FROM nl WHERE fsa IS NOT NULL GROUP BY fsa) g LEFT JOIN zc ON g.fsa = zc.fsa"""

LISTING_AMENITIES_BY_POSTAL_CODE_SQL = f"""{_NL}
SELECT nl.url,
  coalesce((SELECT count(*) FROM metro_lines m WHERE m.postal_code = nl.postal_code), 0) AS line_matches,
  coalesce((SELECT count(*) FROM ev_chargers c WHERE c.postal_code = nl.postal_code), 0) AS charger_matches,
  coalesce((SELECT count(*) FROM snow_parking p WHERE p.postal_code = nl.postal_code), 0) AS parking_matches
FROM nl"""

LISTINGS_AT_STOPS_SQL = f"""{_NL}
SELECT nl.url, s.stop_id, s.route_id, s.stop_name
FROM nl JOIN metro_stops s ON nl.latitude = s.latitude AND nl.longitude = s.longitude"""

FACT_FANOUT_SQL = f"""{_NL}
SELECT nl.url, nl.postal_code,
  greatest(1, (SELECT count(*) FROM metro_lines m WHERE m.postal_code = nl.postal_code))
  * greatest(1, (SELECT count(*) FROM metro_stops s WHERE s.latitude = nl.latitude AND s.longitude = nl.longitude))
  * greatest(1, (SELECT count(*) FROM ev_chargers c WHERE c.postal_code = nl.postal_code))
  * greatest(1, (SELECT count(*) FROM snow_parking p WHERE p.postal_code = nl.postal_code)) AS fact_rows
FROM nl"""

ZONE_MAP_POINTS_SQL = f"""{_NL}, h AS (SELECT url, fsa, latitude, longitude FROM nl
  WHERE fsa IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT url, 'Logement' AS layer, latitude, longitude, [0, 0, 0] AS color FROM h
UNION ALL
SELECT h.url, a.type, a.latitude, a.longitude,
  CASE a.type WHEN 'Stationnements' THEN [255, 0, 0] WHEN 'Bornes de recharge' THEN [0, 255, 0]
    WHEN 'Arrêts de métro' THEN [0, 0, 255] ELSE [255, 255, 0] END
FROM h JOIN ({AMENITIES_BY_FSA_SQL}) a ON h.fsa = a.fsa
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL"""


def _sample_sql(table: str) -> str:
    cols = DISPLAYED_COLUMNS[table]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (
        f"SELECT fsa, {', '.join(cols)}, CAST(row_number() OVER (PARTITION BY fsa ORDER BY {order}) AS INTEGER) AS rank "
        f"FROM {table} WHERE fsa IS NOT NULL QUALIFY rank <= 2"
    )


def _describe_sql(table: str, key: str, outputs: list[tuple[str, str]]) -> str:
    aggs = ", ".join(f"string_agg(CAST({src} AS VARCHAR), ' et ' ORDER BY rank) AS {dst}" for dst, src in outputs)
    return f"SELECT fsa, {key}, {aggs} FROM ({_sample_sql(table)}) s WHERE {key} IS NOT NULL GROUP BY fsa, {key}"


DESCRIBE_PARKING_SQL = _describe_sql("snow_parking", "arrondissement", [
    ("n_places", "nbr_pla"), ("emplacements", "emplacement"), ("heures", "heures"), ("notes", "note_fr")])
DESCRIBE_CHARGERS_SQL = _describe_sql("ev_chargers", "nom_borne_recharge", [
    ("adresses", "adresse"), ("villes", "ville"), ("niveaux", "niveau_recharge"), ("tarifications", "mode_tarification")])
DESCRIBE_STOPS_SQL = _describe_sql("metro_stops", "stop_name", [("postcodes", "postal_code")])
DESCRIBE_LINES_SQL = _describe_sql("metro_lines", "route_name", [("directions", "headsign"), ("postcodes", "postal_code")])

AMENITY_SENTENCES_SQL = f"""
SELECT 'Stationnements' AS type, fsa, arrondissement AS group_key,
  trim(concat('Dans l''arrondissement ', coalesce(arrondissement, ''), ', il y a ', coalesce(n_places, ''),
    ' places de stationnement situées à ', coalesce(emplacements, ''), '. Les heures d''accès sont de ',
    coalesce(heures, ''), '. Note: ', coalesce(notes, ''))) AS sentence
FROM ({DESCRIBE_PARKING_SQL}) p
UNION ALL
SELECT 'Bornes de recharge', fsa, nom_borne_recharge,
  trim(concat('Une borne de recharge appelée ', coalesce(nom_borne_recharge, ''), ' est située à ',
    coalesce(adresses, ''), ' (', coalesce(villes, ''), '). C''est une borne de niveau ', coalesce(niveaux, ''),
    ', avec un mode de tarification ', coalesce(tarifications, ''), '.'))
FROM ({DESCRIBE_CHARGERS_SQL}) c
UNION ALL
SELECT 'Arrêts de métro', fsa, stop_name,
  trim(concat('L''arrêt de métro ', coalesce(stop_name, ''),
    ' se trouve à proximité de cette propriété (Codes Postaux: ', coalesce(postcodes, ''), ').'))
FROM ({DESCRIBE_STOPS_SQL}) s
UNION ALL
SELECT 'Lignes de métro', fsa, route_name,
  trim(concat('La ligne de métro ', coalesce(route_name, ''), ' passe dans cette zone et dessert les directions ',
    coalesce(directions, ''), ' (Codes Postaux: ', coalesce(postcodes, ''), ').'))
FROM ({DESCRIBE_LINES_SQL}) l
"""


def _sample_map_sql(table: str, label: str) -> str:
    cols = DISPLAYED_COLUMNS[table]
    keys = ", ".join(f"'{c}'" for c in cols)
    values = ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return f"SELECT '{label}' AS type, fsa, rank, MAP([{keys}], [{values}]) AS fields FROM ({_sample_sql(table)}) s"


AMENITY_SAMPLE_SQL = " UNION ALL ".join(_sample_map_sql(t, label) for t, label in AMENITY_TABLES)
