"""Column expressions on small hand-written values, odd ones included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from immoflow.functions.fmt import format_cad, format_grouped_2, format_plain_2
from immoflow.functions.text import (
    collapse_ws,
    fold_accents,
    fsa_of,
    mls_id,
    parse_area,
    parse_money,
    percent_encode,
    strict_int,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("549 000 $", 549000),
        ("549 000 $", 549000),
        ("549 000 $", 549000),
        ("\n  356 000 $\n", 356000),
        ("549 000 $ +tx", None),
        ("Prix sur demande", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_money(spark, text, expected):
    assert one(spark, parse_money, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1 200 pi²", 1200.0), ("111,5", 1115.0), ("25 x 100", 25100.0), ("n/d", None), ("1.2.3", None), ("12.5 m²", 12.5)],
)
def test_parse_area(spark, text, expected):
    assert one(spark, parse_area, text) == expected


@pytest.mark.parametrize("text,expected", [("12", 12), ("-3", -3), ("+4", 4), ("3.0", None), ("deux", None), (" 5", None)])
def test_strict_int(spark, text, expected):
    assert one(spark, strict_int, text) == expected


def test_fsa_and_mls(spark):
    assert one(spark, fsa_of, "H2G 1A1") == "H2G"
    assert one(spark, fsa_of, "H2G") is None
    assert one(spark, mls_id, "https://courtier.example/a/mls20001234") == "20001234"
    assert one(spark, mls_id, "https://duproprio.example/a/100") is None


def test_fold_accents_keeps_superscript(spark):
    assert one(spark, fold_accents, "Bâti en : Évaluation œuvre 1 200 pi²") == "Bati en : Evaluation oeuvre 1 200 pi²"


def test_collapse_ws(spark):
    assert one(spark, collapse_ws, "\n  9187 avenue de  la Briqueterie, Montréal  \n") == "9187 avenue de la Briqueterie, Montréal"


def test_percent_encode(spark):
    assert one(spark, percent_encode, "10 rue Émile/Nord~x*y+z") == "10%20rue%20%C3%89mile/Nord~x%2Ay%2Bz"


def test_money_display(spark):
    assert one(spark, format_cad, 549000.5, "double") == "549 000 $"
    assert one(spark, format_cad, 1234.0, "double") == "1 234 $"
    assert one(spark, format_cad, 999.0, "double") == "999 $"
    assert one(spark, format_cad, -1234.0, "double") == "-1 234 $"
    assert one(spark, format_cad, None, "double") is None
    assert one(spark, lambda c: format_grouped_2(c, " CAD"), 1353566.9, "double") == "1,353,566.90 CAD"
    assert one(spark, format_plain_2, 0.125, "double") == "0.12"
    assert one(spark, format_plain_2, 1234.5, "double") == "1234.50"
