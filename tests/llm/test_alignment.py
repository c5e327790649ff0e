from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from immoflow.llm.alignment import align_tokens, group_ends
from tests.llm.rows import corpus, table

ODD = ["<s> a</s> <unk>x", "<0x41> <|endoftext|> end", "a ▁ b", " lead", "trail ", "a   b \n c  ", "é́ 日本 ① ﬁ x", "tab\t x", "it's don't  I'll 12345 ...!?", "  x \x85 y", "   "]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        return f.read(), g.read()


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_groups_end_where_both_end(a, b):
    a, b = np.array(sorted(a | {61})), np.array(sorted(b | {61}))
    last_a, last_b = group_ends(a, b)
    common = np.intersect1d(a, b)
    assert (b[last_a] == common[np.searchsorted(common, a)]).all()
    assert (b[last_b] == common[np.searchsorted(common, b)]).all()


def plain(rows, models):
    """The same, one text at a time over its whole token sequences."""
    byte_level, pieces = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    byte_level.encode_special_tokens = True
    letter = {}
    for text in [chr(i) for i in range(128)] + [chr(i) for i in range(128, 2048)] + [chr(i) for i in range(2048, 0x110000, 4096) if not 0xD800 <= i < 0xE000]:
        for c, byte in zip(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0], text.encode()):
            letter[c] = byte
    aligned, pairs = {}, Counter()
    for i, text in rows:
        if not text:
            continue
        a = [(t, bytes(letter[c] for c in byte_level.id_to_token(t))) for t in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(pieces.id_to_piece(t)[3:5], 16)]) if pieces.is_byte(t) else pieces.id_to_piece(t).replace("▁", " ").encode()) for t in pieces.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            continue
        owner_a, owner_b = ([k for k, (_, x) in enumerate(s) for _ in x] for s in (a, b))
        links = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        groups, x, y = [], 0, 0
        for at in range(1, len(owner_a) + 1):
            if at == len(owner_a) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                ends = owner_a[at - 1] + 1, owner_b[at - 1] + 1
                groups.append(",".join(str(t) for t, _ in a[x:ends[0]]) + "|" + ",".join(str(t) for t, _ in b[y:ends[1]]))
                x, y = ends
        aligned[i] = len(a), len(b), groups, links
        pairs.update(links)
    most = defaultdict(int)
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    return {i: (0,) * 6 + ("",) if i not in aligned else (
        aligned[i][0], aligned[i][1], len(aligned[i][2]), len(aligned[i][3]), sum(pairs[x] == most[x[1]] for x in aligned[i][3]),
        sum(pairs[x] for x in aligned[i][3]), hashlib.sha256(";".join(aligned[i][2]).encode()).hexdigest()) for i, _ in rows}


def test_equals_plain_alignment(spark, models):
    rows = corpus() + [(10**6 + i, t) for i, t in enumerate(ODD)]
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(table(spark, rows, "n_a").repartition(3), *models).collect()}
    expected = plain(rows, models)
    assert expected[10**6 + 2][0] == 0
    assert {i: (g, expected[i]) for i, g in got.items() if g != expected[i]} == {} and len(got) == len(rows)


def test_empty_table_and_repeated_rows(spark, models):
    assert align_tokens(table(spark, corpus()).where(F.lit(False)), *models).count() == 0
    rows = [tuple(r) for r in align_tokens(table(spark, [(1, "one two"), (1, "one two"), (None, "one"), (2, None)]), *models).orderBy("doc_id").collect()]
    assert rows[1] == rows[2] and rows[0][0] is None and rows[0][1] > 0 and rows[3][1:] == (0, 0, 0, 0, 0, 0, "")
