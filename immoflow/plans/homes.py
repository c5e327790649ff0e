"""Asking prices of homes over time, whichever adverts and sites they appear in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow.functions.text import match_key
from immoflow.operators.intervals import blocks_at, blocks_of, levels_for
from immoflow.operators.joins import broadcast_if_small
from immoflow.plans.history import listing_versions


def home_prices(adverts: DataFrame) -> DataFrame:
    """Periods in which a home's number of open adverts and its lowest asking price stay the same.

    ``adverts`` has address, price, valid_from and valid_to (null while open). Adverts whose
    addresses give one ``match_key`` belong to one home; those without a key are left out. A
    time without open adverts leaves a gap.
    """
    adverts = adverts.select(match_key("address").alias("address_key"), "price", "valid_from", "valid_to").where(
        "address_key is not null and (valid_to is null or valid_from < valid_to)").checkpoint(eager=True)
    # Adverts open and close when a crawl is applied, so there are only as many moments as crawls.
    moments = adverts.select(F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at is not null").distinct()
    moments = moments.select("at", (F.row_number().over(Window.orderBy("at")) - 1).cast("long").alias("i")).checkpoint(eager=True)
    end = moments.count()
    levels = levels_for(end)

    def numbered(at: str, name: str) -> DataFrame:
        return broadcast_if_small(moments.select(F.col("at").alias(at), F.col("i").alias(name)))

    spans = adverts.join(numbered("valid_from", "first"), "valid_from").join(numbered("valid_to", "last"), "valid_to", "left").select(
        "address_key", "price", "first", F.coalesce("last", F.lit(end)).alias("last"))
    held = spans.select("address_key", "price", F.inline(blocks_of(F.col("first"), F.col("last"), levels))).groupBy("address_key", "level", "block").agg(
        F.count(F.lit(1)).alias("adverts"), F.min("price").alias("price"))
    turns = spans.select("address_key", F.explode(F.array("first", "last")).alias("i")).where(F.col("i") < end).distinct()
    figures = turns.select("address_key", "i", F.inline(blocks_at(F.col("i"), levels))).join(held, ["address_key", "level", "block"], "left").groupBy(
        "address_key", "i").agg(F.coalesce(F.sum("adverts"), F.lit(0)).alias("adverts"), F.min("price").alias("asking_price"))

    home = Window.partitionBy("address_key").orderBy("i")
    now = F.struct("adverts", "asking_price")
    changed = figures.withColumn("before", F.lag(now).over(home)).where(~now.eqNullSafe(F.col("before")))
    periods = changed.withColumn("next", F.lead("i").over(home)).where("adverts > 0")
    return periods.join(numbered("valid_from", "i"), "i").join(numbered("valid_to", "next"), "next", "left").select(
        "address_key", "valid_from", "valid_to", "adverts", "asking_price")


def home_price_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Each home's asking price over two crawls, across both sites and changing adverts."""
    return home_prices(listing_versions(spark, data_dir, store_root))
