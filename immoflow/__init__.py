"""Spark-native analytics for property listings and the city amenities around them.

The package turns stored listings, archived listing-site pages, geocoder replies and
four amenity tables into typed tables, change sets, a star schema and the figures a
market dashboard shows. Every job is a function from DataFrames (or a folder of
tables) to a DataFrame, so Catalyst plans the whole pipeline and nothing but small
scalars ever reaches the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
