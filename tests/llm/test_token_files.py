from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immoflow.llm import simple8b, token_files
from tests.llm.rows import corpus, table

WIDTHS = st.integers(0, 64).flatmap(lambda w: st.integers(0, max(0, (1 << w) - 1)))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(WIDTHS, st.integers(1, 90)), max_size=120))
def test_any_values_come_back(runs):
    values = np.array([v for v, n in runs for _ in range(n)], np.uint64)
    words, offsets, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, escapes) == values).all()
    a, b = len(values) // 3, len(values) - len(values) // 4
    assert (simple8b.decode_range(words, offsets, escapes, a, b) == values[a:b]).all()


def test_packs_as_many_as_fit():
    assert len(simple8b.encode(np.ones(600, np.uint64))[0]) == 10
    assert len(simple8b.encode(np.full(1000, 40_000, np.uint64))[0]) == 334


@pytest.fixture(scope="module")
def model() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_files_give_back_the_ids_in_order(spark, model, tmp_path):
    rows = corpus() + [(10**6, "a  b <|endoftext|>\n c"), (10**6 + 1, "x\x00 y  ")]
    token_files.write_tokens(table(spark, rows, "start"), str(tmp_path / "t"), model)
    library = Tokenizer.from_str(model)
    library.encode_special_tokens = True
    start = 0
    got = {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "t")).collect()}
    sums = {r.doc_id: r for r in token_files.token_checksums(spark, str(tmp_path / "t")).collect()}
    for i, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, model, tmp_path):
    token_files.write_tokens(table(spark, corpus()).where(F.lit(False)), str(tmp_path / "t"), model)
    assert token_files.read_tokens(spark, str(tmp_path / "t")).count() == 0
