"""Fixed schemas of the stored tables, in snake_case, and the source spellings of their columns."""

from __future__ import annotations

from pyspark.sql import types as T

LISTING_COLUMNS = [
    ("url", T.StringType()),
    ("price", T.DoubleType()),
    ("address", T.StringType()),
    ("bedrooms", T.IntegerType()),
    ("bathrooms", T.IntegerType()),
    ("powder_rooms", T.IntegerType()),
    ("stories", T.IntegerType()),
    ("construction_year", T.IntegerType()),
    ("property_style", T.StringType()),
    ("floors", T.IntegerType()),
    ("municipal_valuation", T.DoubleType()),
    ("parking_spaces", T.IntegerType()),
    ("living_area", T.DoubleType()),
    ("land_area", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("postal_code", T.StringType()),
    ("fsa", T.StringType()),
]

LINE_COLUMNS = [
    ("route_id", T.StringType()),
    ("route_name", T.StringType()),
    ("headsign", T.StringType()),
    ("shape_id", T.StringType()),
    ("service_id", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("postal_code", T.StringType()),
    ("fsa", T.StringType()),
]

STOP_COLUMNS = [
    ("stop_id", T.StringType()),
    ("stop_code", T.IntegerType()),
    ("stop_name", T.StringType()),
    ("stop_url", T.StringType()),
    ("wheelchair", T.IntegerType()),
    ("route_id", T.StringType()),
    ("loc_type", T.IntegerType()),
    ("service_id", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("postal_code", T.StringType()),
    ("fsa", T.StringType()),
]

CHARGER_COLUMNS = [
    ("nom_borne_recharge", T.StringType()),
    ("nom_parc", T.StringType()),
    ("adresse", T.StringType()),
    ("ville", T.StringType()),
    ("niveau_recharge", T.StringType()),
    ("mode_tarification", T.StringType()),
    ("type_emplacement", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("postal_code", T.StringType()),
    ("fsa", T.StringType()),
]

PARKING_COLUMNS = [
    ("id_sta", T.LongType()),
    ("arrondissement", T.StringType()),
    ("nbr_pla", T.IntegerType()),
    ("juridiction", T.StringType()),
    ("emplacement", T.StringType()),
    ("heures", T.StringType()),
    ("hours", T.StringType()),
    ("note_fr", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("postal_code", T.StringType()),
    ("fsa", T.StringType()),
]

WEB_PAGE_COLUMNS = [
    ("url", T.StringType()),
    ("source", T.StringType()),
    ("kind", T.StringType()),
    ("search_key", T.StringType()),
    ("page_no", T.IntegerType()),
    ("http_status", T.IntegerType()),
    ("fetched_at", T.TimestampNTZType()),
    ("html", T.StringType()),
]

GEOCODE_REPLY_COLUMNS = [
    ("address", T.StringType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
    ("fetched_at", T.TimestampNTZType()),
]

# Pages and replies of the crawls after the first one name their crawl, the day it began.
CRAWL_COLUMNS = [
    ("crawl", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("finished_at", T.TimestampNTZType()),
]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


LISTINGS = struct_of(LISTING_COLUMNS)
LINES = struct_of(LINE_COLUMNS)
STOPS = struct_of(STOP_COLUMNS)
CHARGERS = struct_of(CHARGER_COLUMNS)
PARKING = struct_of(PARKING_COLUMNS)
WEB_PAGES = struct_of(WEB_PAGE_COLUMNS)
GEOCODE_REPLIES = struct_of(GEOCODE_REPLY_COLUMNS)

# Stored table name -> schema.
TABLE_SCHEMAS = {
    "listings": LISTINGS,
    "metro_lines": LINES,
    "metro_stops": STOPS,
    "ev_chargers": CHARGERS,
    "snow_parking": PARKING,
    "web_pages": WEB_PAGES,
    "geocode_replies": GEOCODE_REPLIES,
    "later_pages": struct_of([*WEB_PAGE_COLUMNS, ("crawl", T.StringType())]),
    "later_replies": struct_of([*GEOCODE_REPLY_COLUMNS, ("crawl", T.StringType())]),
    "crawls": struct_of(CRAWL_COLUMNS),
}

# Primary keys of the keyed source tables.
TABLE_KEYS = {
    "listings": "url",
    "ev_chargers": "nom_borne_recharge",
    "snow_parking": "id_sta",
}

# Landing-file stem (the source system's table name) -> loaded table name and stored table.
SOURCE_STEMS = {
    "Logements": ("listings", "listings"),
    "ligne_metro": ("lines", "metro_lines"),
    "arrets_metro": ("stops", "metro_stops"),
    "bornes-recharge-publiques-a-jour": ("chargers", "ev_chargers"),
    "stationnements-h-2023-2024": ("parking", "snow_parking"),
}

# Column spellings used by the source files, per stored table: source spelling -> snake_case.
SOURCE_SPELLINGS = {
    "listings": {name: name for name, _ in LISTING_COLUMNS},
    "metro_lines": {
        "route_id": "route_id", "route_name": "route_name", "headsign": "headsign",
        "shape_id": "shape_id", "service_id": "service_id", "Latitude": "latitude",
        "Longitude": "longitude", "Postal Code": "postal_code", "FSA": "fsa",
    },
    "metro_stops": {
        "stop_id": "stop_id", "stop_code": "stop_code", "stop_name": "stop_name",
        "stop_url": "stop_url", "wheelchair": "wheelchair", "route_id": "route_id",
        "loc_type": "loc_type", "service_id": "service_id", "Latitude": "latitude",
        "Longitude": "longitude", "Postal Code": "postal_code", "FSA": "fsa",
    },
    "ev_chargers": {
        "NOM_BORNE_RECHARGE": "nom_borne_recharge", "NOM_PARC": "nom_parc", "ADRESSE": "adresse",
        "VILLE": "ville", "NIVEAU_RECHARGE": "niveau_recharge", "MODE_TARIFICATION": "mode_tarification",
        "TYPE_EMPLACEMENT": "type_emplacement", "Longitude": "longitude", "Latitude": "latitude",
        "Postal Code": "postal_code", "FSA": "fsa",
    },
    "snow_parking": {
        "ID_STA": "id_sta", "ARRONDISSEMENT": "arrondissement", "NBR_PLA": "nbr_pla",
        "JURIDICTION": "juridiction", "EMPLACEMENT": "emplacement", "HEURES": "heures",
        "HOURS": "hours", "NOTE_FR": "note_fr", "Latitude": "latitude", "Longitude": "longitude",
        "Postal Code": "postal_code", "FSA": "fsa",
    },
}
