from __future__ import annotations

import corpus_pipeline
from immoflow.llm import bpe, quality
from tests.llm.rows import corpus, prose, table


def test_stages_take_effect(spark, tmp_path):
    rows = corpus() + [(9000 + i, prose(i + 50, 80)) for i in range(40)]
    docs = table(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns, name
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == sorted(r.doc_id for r in at.select("doc_id").collect())
    good = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {i for i, _ in rows if i >= 9000} <= {r.doc_id for r in out} <= good
    text, ranks = dict(rows), bpe.rank_file()
    assert all(r.ids == bpe.encode_text(text[r.doc_id], ranks) for r in out if r.doc_id >= 9000)
