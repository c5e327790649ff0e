from __future__ import annotations

import math
import random

import pytest

from immoflow.llm import top_k


def expected(rows, k, every):
    ok = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in ok:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q)[:k]
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)}
    return out


@pytest.mark.parametrize("n,size,scale", [(900, 16, 1.0), (12, 3, 1.0), (300, 8, 1e5)])
def test_equals_a_full_search(spark, monkeypatch, n, size, scale):
    monkeypatch.setattr(top_k, "DATA_BLOCK", 200)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 40)
    rng = random.Random(n)
    same = [rng.gauss(0, 0.3) for _ in range(size)]
    rows = [(i, same if i % 3 == 0 else [scale * rng.gauss(0, 0.3) for _ in range(size)]) for i in range(n)]
    rows += [(n, None), (n + 1, [None] * size), (n + 2, [float("nan")] * size), (n + 3, [float("inf")] * size), (n + 4, same[:2]), (n + 5, [])]
    rows = [(i, v and [x if x is None else float(f"{x:.3f}") for x in v]) for i, v in rows]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    found = top_k.top_k(vectors, vectors.where("vec_id % 5 = 0"))
    assert {tuple(r) for r in found.collect()} == expected(rows, 20, 5)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.top_k(vectors, vectors).count() == 0


def test_vectors_that_share_an_id_count_once(spark):
    rows = [(i % 30, [float(i % 30), 1.0]) for i in range(60)] + [(0, [-5.0, 1.0]), (None, [99.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(vectors, vectors.where("vec_id % 10 = 0"))
    assert {tuple(r) for r in found.collect()} == expected([(i, [float(i), 1.0]) for i in range(30)], 20, 10)
    assert found.count() == 60
