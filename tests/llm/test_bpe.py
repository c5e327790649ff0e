from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc

import pytest
import tiktoken
from pyspark.sql import functions as F

from immoflow.llm import bpe
from tests.llm.rows import corpus, table

LONG = ["ab" * 3000, "é" * 700 + "x" * 900, " " * 400 + "a" + "\n" * 300, "=" * 1000, "".join(random.Random(5).choices("aeinorst", k=4000))]
SPACES = ["a b  c", "a\x1c b\x1fc \x85d", "a  b   c ", " x\n y\n\n z", "it's we'll I'M 'tis", "x\x00 y\x00z", "１２ ½ ² x٣", "᠎ a​ b"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.rank_file()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    rng = random.Random(3)
    noise = ["".join(rng.choices("ab '\n\t.,1 2éß漢😀st", k=rng.randrange(60))) for _ in range(2000)]
    for text in LONG + SPACES + noise + [t for _, t in corpus() if t]:
        assert bpe.encode_text(text, ranks) == library.encode_ordinary(text), text[:80]


def test_documents_round_trip(spark, ranks, library):
    rows = corpus() + [(10**6 + i, t) for i, t in enumerate(LONG + SPACES)]
    docs = table(spark, rows, "ids")
    for r in bpe.encode_documents(docs, ranks).collect():
        assert r.text == (dict(rows)[r.doc_id] or "") and r.ids == library.encode_ordinary(r.text)
    for r in bpe.encoding_digests(docs, ranks).collect():
        text = dict(rows)[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids) and r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.encode_documents(docs.where(F.lit(False)), ranks).count() == 0


def test_a_remembered_chunk_takes_little_memory(ranks):
    texts = [" ".join(f"w{i}x{part}" for i in range(50_000)) for part in range(2)]
    bpe.encode_text(texts[0], ranks)
    tracemalloc.start()
    bpe.encode_text(texts[1], ranks)
    taken, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert taken < 220 * 50_000
