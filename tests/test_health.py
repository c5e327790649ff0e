"""How often attributes have a value, and how that changes between crawls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immoflow.plans import crawl, health
from immoflow.sources.tables import read_table


def test_filled_counts_values_and_zeros(spark):
    rows = [("A", "u1", 0, None), ("A", "u2", None, None), ("A", "0", 7, None), ("B", None, 0, None)]
    records = spark.createDataFrame(rows, "source string, url string, price int, area double")
    got = {(r.source, r.attribute): (r.records, r.filled, r.zeros) for r in health.filled(records, ["url", "price", "area"]).collect()}
    assert got == {("A", "url"): (3, 3, 0), ("A", "price"): (3, 2, 1), ("A", "area"): (3, 0, 0),
                   ("B", "url"): (1, 0, 0), ("B", "price"): (1, 1, 1), ("B", "area"): (1, 0, 0)}
    assert health.filled(records.where("false"), ["url"]).isEmpty()


def test_shares_change_since_the_last_crawl_with_the_attribute(spark):
    rows = [("1", "A", "search", "url", 4, 4, 0), ("3", "A", "search", "url", 4, 1, 0), ("2", "B", "search", "url", 2, 1, 0)]
    counts = spark.createDataFrame(rows, "crawl string, source string, kind string, attribute string, records long, filled long, zeros long")
    got = {(r.crawl, r.source): (r.filled_share, r.share_change) for r in health.shares(counts).collect()}
    assert got == {("1", "A"): (1.0, None), ("3", "A"): (0.25, -0.75), ("2", "B"): (0.5, None)}


def test_counts_follow_the_extracted_records(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = health.crawl_attributes(read_table(spark, folder, "web_pages")).collect()
    found = {(r.source, r.kind, r.attribute): (r.records, r.filled) for r in rows}
    assert len(found) == len(rows)
    for source, records in (("A", crawl.details_source_a(spark, folder)), ("B", crawl.details_source_b(spark, folder))):
        names = [c for c in records.columns if c != "url"]
        total, *counts = records.agg(F.count(F.lit(1)), *[F.count(c) for c in names]).first()
        assert {(a, *found[s, k, a]) for s, k, a in found if (s, k) == (source, "detail")} == {(n, total, c) for n, c in zip(names, counts)}


@pytest.mark.parametrize("kind", ["search", "detail"])
def test_a_crawl_without_pages_of_a_kind_has_no_such_rows(spark, data_root, kind):
    pages = read_table(spark, f"{data_root}/sf0.001", "web_pages").where(F.col("kind") == kind)
    assert {r.kind for r in health.crawl_attributes(pages).select("kind").collect()} == {kind}
