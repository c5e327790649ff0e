"""How well the attributes of listings can be read from each crawl's pages.

A site that changes its layout does not make a crawl fail: attributes just come out empty.
The share of records with a value, followed from crawl to crawl, shows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immoflow.plans.crawl import SOURCE_A, SOURCE_B, cards, details_a, details_b, latest_usable_details
from immoflow.sources.tables import read_table

# The crawl that the main page archive holds; the archive of later crawls names its own.
FIRST_CRAWL = "2026-11-02"


def filled(records: DataFrame, attributes: list[str]) -> DataFrame:
    """Per source and attribute: records, those with a value, and those whose value is the number 0."""
    def counts(name: str):
        zeros = F.count_if(F.col(name) == 0) if isinstance(records.schema[name].dataType, T.NumericType) else F.lit(0).cast("long")
        return F.struct(F.lit(name).alias("attribute"), F.count(name).alias("filled"), zeros.alias("zeros"))

    sums = records.groupBy("source").agg(F.count(F.lit(1)).alias("records"), F.array(*map(counts, attributes)).alias("counts"))
    return sums.select("source", "records", F.inline("counts"))


def crawl_attributes(pages: DataFrame) -> DataFrame:
    """The counts of ``filled`` for the cards (kind ``search``) and detail pages (``detail``) of one crawl."""
    parts = [filled(cards(pages), ["url", "mls", "price", "address"]).withColumn("kind", F.lit("search"))]
    latest = latest_usable_details(pages).checkpoint(eager=True)
    for source, details in ((SOURCE_A, details_a(latest)), (SOURCE_B, details_b(latest))):
        attributes = [c for c in details.columns if c != "url"]
        parts.append(filled(details.withColumn("source", F.lit(source)), attributes).withColumn("kind", F.lit("detail")))
    return reduce(DataFrame.unionByName, parts)


def shares(counts: DataFrame) -> DataFrame:
    """Adds the share of filled records, and its change since the latest earlier crawl that has the attribute."""
    before = F.lag("filled_share").over(Window.partitionBy("source", "kind", "attribute").orderBy("crawl"))
    return counts.withColumn("filled_share", F.col("filled") / F.col("records")).select(
        "crawl", "source", "kind", "attribute", "records", "filled", "zeros", "filled_share", (F.col("filled_share") - before).alias("share_change"))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, site and attribute: how many records have a value, and how that share changed."""
    later = read_table(spark, data_dir, "later_pages")
    crawls = {FIRST_CRAWL: read_table(spark, data_dir, "web_pages")}
    for row in later.select("crawl").distinct().orderBy("crawl").collect():  # one name for each crawl
        crawls[row.crawl] = later.where(F.col("crawl") == row.crawl).drop("crawl")
    return shares(reduce(DataFrame.unionByName, [crawl_attributes(pages).withColumn("crawl", F.lit(name)) for name, pages in crawls.items()]))
