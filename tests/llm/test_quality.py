from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immoflow.llm import quality
from tests.llm.rows import corpus, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    covered = {k for i, r in enumerate(runs) if count[r] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(lines), sum("A" <= c <= "Z" for c in text))


@pytest.mark.parametrize("seed", [1, 2])
def test_measures_match_a_plain_count(spark, seed):
    rows = corpus(seed)
    got = {r[0]: tuple(r)[1:8] for r in quality.quality_ledger(table(spark, rows)).collect()}
    assert got == {i: expected(t) for i, t in rows}


def test_policies_and_ablation_come_from_the_bits(spark):
    ledger = quality.quality_ledger(table(spark, corpus())).cache()
    rows = ledger.collect()
    for policy in quality.POLICIES:
        mask = quality.mask_of(policy)
        assert quality.apply_policy(ledger, policy).where("kept").count() == sum(r.failed & mask == 0 for r in rows)
        for r in quality.ablation(ledger, policy).collect():
            bit = quality.BITS[r.rule]
            assert r.failing == sum(bool(x.failed & bit) for x in rows)
            assert r.removed_by_it_alone == sum(x.failed & mask == bit for x in rows)


def test_filter_keeps_columns_and_agrees_with_the_ledger(spark):
    docs = table(spark, corpus())
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    want = quality.apply_policy(quality.quality_ledger(docs), "web-1").where("kept")
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in want.select("doc_id").collect())


def test_empty_table(spark):
    docs = table(spark, corpus()).where(F.lit(False))
    assert quality.quality_ledger(docs).count() == 0 and quality.keep_good(docs).count() == 0
