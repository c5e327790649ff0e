from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from immoflow.llm import mixing
from tests.llm.rows import corpus, prose, table

SIZES = {"a": 60_000, "b": 9_000, "c": 3_000, "d": 500}


def sizes(spark):
    return spark.createDataFrame(list(SIZES.items()), "source string, tokens long")


def entropy(a: float) -> float:
    w = [(v / sum(SIZES.values())) ** a for v in SIZES.values()]
    return -sum(x / sum(w) * math.log(x / sum(w)) for x in w) / math.log(len(w))


def test_exponent_meets_the_entropy_or_the_limit(spark):
    a = mixing.exponent_for(sizes(spark), mixing.Target(0.9, 1e9))
    assert entropy(a) == pytest.approx(0.9, abs=1e-4)
    a = mixing.exponent_for(sizes(spark), mixing.Target(0.9, 3.0))
    assert (60_000 / 500) ** (1 - a) == pytest.approx(3, abs=1e-3) and (60_000 / 500) ** (1 - a) <= 3
    assert mixing.exponent_for(sizes(spark), mixing.Target(0.1, 3.0)) == 1.0


def test_mixture_spends_each_budget(spark):
    rows = [(i, prose(i, 20 + i % 50)) for i in range(1500)]
    docs = table(spark, rows, "pass").withColumn("source", F.when(F.col("doc_id") % 10 < 7, "big").when(F.col("doc_id") % 10 < 9, "mid"))
    target = mixing.Target(0.97, 10)
    words = {i: len(t.split()) for i, t in rows}
    total = Counter()
    for i in words:
        total["big" if i % 10 < 7 else "mid" if i % 10 < 9 else None] += words[i]
    a = mixing.exponent_for(spark.createDataFrame([(str(k), v) for k, v in total.items()], "source string, tokens long"), target)
    mixed = mixing.mix(docs, mixing.mixing_plan(docs, target)).collect()
    uses, passes = Counter(), defaultdict(set)
    for r in mixed:
        uses[r.row.source] += words[r.row.doc_id]
        assert r["pass"] not in passes[r.row.doc_id]
        passes[r.row.doc_id].add(r["pass"])
    assert set(passes) == set(words)
    for source, tokens in total.items():
        want = tokens * (total["big"] / tokens) ** (1 - a)
        assert want - 70 <= uses[source] <= want
    out = mixing.mixed_documents(docs, target)
    assert out.schema.names == docs.schema.names and out.count() == len(mixed)


def test_odd_rows(spark):
    docs = table(spark, corpus() + [(1, "again"), (None, "no id")], "block").withColumn("source", F.when(F.col("doc_id") > 9, F.col("source")))
    assert mixing.mixed_documents(docs).count() >= docs.count()
    assert mixing.mixed_documents(docs.where(F.lit(False))).count() == 0
    assert mixing.mixed_documents(docs.where("text is null")).count() == docs.where("text is null").count()
