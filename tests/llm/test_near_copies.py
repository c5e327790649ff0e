from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from immoflow.llm import near_copies, wordhash
from immoflow.llm.common import broadcast_below, stored
from immoflow.llm.components import components
from tests.llm.rows import corpus, edited, prose, table


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def roots(nodes, edges) -> dict:
    up = {n: n for n in nodes}

    def find(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected(rows) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = roots(ids, links)
    return {i: (len(sets[i]), root[i]) for i in ids}


@pytest.mark.parametrize("blocks,frequent", [(400, 0.004), (7, 0.004), (400, 0.2)])
def test_groups_equal_a_full_comparison(spark, monkeypatch, blocks, frequent):
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", blocks)
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    base = prose(7, 60)
    rows = corpus(3) + [(5000 + i, edited(base, i, 0.02)) for i in range(60)] + [(6000 + i, prose(i, 4 + i % 9, 2)) for i in range(60)]
    docs = table(spark, rows, "component_id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == expected(rows)


def test_shingles_of_many_texts_need_little_memory(monkeypatch):
    for table_of in ("_powers", "_inverses"):
        monkeypatch.setattr(wordhash, table_of, np.ones(1, np.uint64))
    texts = [prose(i, 3000).encode() for i in range(40)] * 8
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    tracemalloc.start()
    sets = wordhash.shingle_sets(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(s.nbytes for s in sets) + 100 * wordhash.RUN_BYTES < 10 * len(data)
    for text, found in zip(texts[:40], sets):
        assert (found == wordhash.shingle_sets(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]).all()


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for trial in range(3000):
        n = int(rng.integers(1, 200))
        pool = np.sort(rng.integers(0, 2**63, 3 * n + 5).astype(np.uint64))
        frequent = pool[rng.random(len(pool)) < rng.random()]
        a = rng.permutation(pool)[:n]
        lost = int(rng.integers(0, n // 5 + 1))
        more = np.setdiff1d(pool, a)[: int(rng.integers(0, n // 4 + 1))]
        b = np.concatenate((a[lost:], more))
        if len(b) and 100 * (n - lost) >= 80 * (n + len(more)):
            (x, least_x), (y, least_y) = (near_copies.signatures(np.sort(s), frequent) for s in (a, b))
            assert len(np.intersect1d(x, y)) >= max(least_x, least_y), trial


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 30)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    edges = [(a, b) for a, b in edges if a != b]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == roots({x for e in edges for x in e}, edges)


def test_one_of_each_group_stays(spark):
    rows = corpus()
    docs = table(spark, rows, "root")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, root) in expected(rows).items() if i == root}
    assert near_copies.drop_near_copies(docs.where(F.lit(False))).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    a, b = prose(1, 80), prose(2, 80)
    rows = [(7, a), (7, b), (9, b + " end"), (3, a + " end"), (None, b), (None, prose(3, 50)), (8, None), (8, None), (5, "x y"), (5, "x y")]
    groups = near_copies.near_copy_groups(table(spark, rows, "node"))
    found = sorted(((r.doc_id, r.component_id) for r in groups.collect()), key=str)
    assert found == sorted([(7, 3), (7, 7), (9, 7), (3, 3), (None, 7), (None, None), (8, 8), (8, 8), (5, 5), (5, 5)], key=str)
    kept = near_copies.drop_near_copies(table(spark, rows, "node"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(7, b), rows[3], rows[5], (8, None), (8, None), (5, "x y")], key=str)


def test_only_small_tables_are_broadcast(spark):
    """A stored table of few bytes may have very many rows; the driver must not collect them."""
    rows = stored(spark.range(100_000).select(F.col("id").alias("node")), "many-nodes")

    def plan(limit: int) -> str:
        return spark.range(10).withColumnRenamed("id", "node").join(broadcast_below(rows, 16, limit), "node", "left_semi")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(1_600_000)
    assert "SortMergeJoin" in plan(1_599_999) and "Broadcast" not in plan(1_599_999)
