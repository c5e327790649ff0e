from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immoflow.llm.fingerprints import compare_texts, differences, passages
from tests.llm.rows import ODD_TEXTS, edited, prose

SETS = st.lists(st.sets(st.integers(0, 300)), min_size=1, max_size=8)


@settings(max_examples=100, deadline=None)
@given(SETS, st.randoms())
def test_peeling_recovers_the_difference(sets, rng):
    others = [{x for x in s if rng.random() < 0.8} | {rng.randrange(1000) for _ in range(rng.randrange(4))} for s in sets]
    flat = lambda many: (np.array([x for s in many for x in sorted(s)], np.uint64), np.repeat(np.arange(len(many)), [len(s) for s in many]))
    digests, owner, sign = differences(flat(sets), flat(others), len(sets))
    for i, (a, b) in enumerate(zip(sets, others)):
        assert set(digests[(owner == i) & (sign == 1)].tolist()) == a - b
        assert set(digests[(owner == i) & (sign == -1)].tolist()) == b - a


def test_an_edit_changes_the_passages_it_touches():
    text = prose(1, 600)
    a, b = (set(passages(pa.array([t]))[0].tolist()) for t in (text, text.replace("w7", "other", 1)))
    assert len(a) > 60 and 1 <= len(a - b) <= 2 and 1 <= len(b - a) <= 3
    assert len(passages(pa.array(["same line\n" * 9]))[0]) == len(set(passages(pa.array(["same line\n" * 9]))[0].tolist())) >= 9


def likeness(a, b):
    """Share of equal passages, by counting them."""
    a, b = (Counter(passages(pa.array([t or ""]))[0].tolist()) for t in (a, b))
    total = sum(a.values()) + sum(b.values())
    return 1 - ((a - b) + (b - a)).total() / total if total else 1.0


def test_compares_any_texts(spark):
    texts = ODD_TEXTS + [prose(i, 300) for i in range(6)]
    rows = [(None if i == 3 else i, t, edited(t or "", i, 0.03), texts[i - 1], "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[-1:], "id long, text string, new string, other string, fingerprint string")
    got = compare_texts(frame, ["id"], "text", "new", "other").collect()
    assert len(got) == len(rows) + 1
    by_id = {r.id: r for r in got}
    for i, text, new, other, _ in rows:
        assert abs(by_id[i].new.likeness - likeness(text, new)) < 1e-9
        assert abs(by_id[i].other.likeness - likeness(text, other)) < 1e-9
        assert (by_id[i].fingerprint == by_id[i].new.fingerprint) == (by_id[i].new.likeness == 1)
    assert by_id[len(rows) - 1].new.likeness > 0.6 > by_id[len(rows) - 1].other.likeness
    assert compare_texts(frame.where(F.lit(False)), ["id"], "text", "new").count() == 0
