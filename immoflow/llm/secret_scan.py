"""Secret scan with corpus-wide ownership.

A credential that many owners hold is a documentation example; one that stays with one
owner may be live. Candidates are found text by text, then their digests are counted over
the whole corpus by distinct repositories and owners. Values themselves are never stored.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm.common import broadcast_below, documents, map_slices, stored

# Kind -> pattern, shortest value, group that holds the value. Matches with shorter values drop out.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
BASE = {
    "assign": (_ASSIGN, 12, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18, 0),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16, 0),
}
# Further shapes that count only where their owner alone has them.
MORE = {
    "forge": (re.compile(r"\b(?:gh[opsru]_|glpat-)[A-Za-z0-9_-]+"), 24, 0),
    "jwt": (re.compile(r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 40, 0),
    "url": (re.compile(r"://[^\s:/@]*:([^\s:/@]{8,})@"), 8, 1),
}
KINDS = {**BASE, **MORE}
ORDER = {kind: i for i, kind in enumerate(KINDS)}
# From this many distinct owners on, a value is a widely copied example.
EXAMPLE_OWNERS = 3

_SPAN = "struct<kind:string,start:int,end:int,value_start:int,value_end:int,digest:string>"


def find_spans(text: str) -> list[tuple]:
    """(kind, start, end, value start, value end, value digest) by start, then kind."""
    found = []
    for kind, (pattern, least, group) in KINDS.items():
        for m in pattern.finditer(text):
            a, b = m.span(group)
            if b - a >= least:
                digest = hashlib.sha256(text[a:b].encode("utf-8", "replace")).hexdigest()[:32]
                found.append((kind, m.start(), m.end(), a, b, digest))
    return sorted(found, key=lambda s: (s[1], ORDER[s[0]]))


def span_text(spans: list[tuple]) -> str:
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans)


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per input row with its candidate spans; a null text has none.

    ``text_key`` identifies the text, so rows that repeat or share a doc_id do no harm.
    """
    names = ["kind", "start", "end", "value_start", "value_end", "digest"]

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [find_spans(t or "") for t in batch.column("text").to_pylist()]
        base = [[s for s in x if s[0] in BASE] for x in spans]
        counts = [pa.array([sum(s[0] == k for s in x) for x in base], pa.int64()) for k in BASE]
        digests = pa.array([hashlib.sha256(span_text(x).encode()).hexdigest() for x in base])
        kind = pa.list_(pa.struct([(n, pa.string() if n in ("kind", "digest") else pa.int32()) for n in names]))
        rows = pa.array([[dict(zip(names, s)) for s in x] for x in spans], kind)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "repository", "owner", "text_key")), *counts, digests, rows],
            ["doc_id", "repository", "owner", "text_key", "n_assign", "n_access", "n_hex", "base_sha256", "found"])

    narrow = docs.select("doc_id", F.col(repository).cast("string").alias("repository"),
                         F.col(owner).cast("string").alias("owner"), F.xxhash64("text").alias("text_key"), "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return map_slices(narrow, search, f"doc_id {kind}, repository string, owner string, text_key long, n_assign long, "
                                      f"n_access long, n_hex long, base_sha256 string, found array<{_SPAN}>")


def ownership(scanned: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """For every candidate digest: its repositories, owners, and whether it is an example.

    Counts are taken in two steps, by (digest, owner) and by digest, each combined before
    it is shuffled, so a value in every document costs one row per task. A row without an
    owner counts as an owner of its own name, null.
    """
    one = scanned.select("repository", "owner", F.explode(F.array_distinct(F.expr("transform(found, s -> s.digest)"))).alias("digest"))
    by_repository = one.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = by_repository.groupBy("digest", "owner").agg(F.count("one").alias("repositories"))
    return by_owner.groupBy("digest").agg(
        F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"),
    ).withColumn("example", F.col("owners") >= example_owners)


def judged(scanned: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Candidate spans by text: ``spans``, each with ``example`` from the corpus-wide counts."""
    ledger = stored(ownership(scanned, example_owners), "secret-owners")
    spans = scanned.where(F.size("found") > 0).dropDuplicates(["text_key"]).select("text_key", F.explode("found").alias("s"))
    # A digest held by very many texts is a plain lookup in this join, never a group.
    return (spans.withColumn("digest", F.col("s.digest"))
            .join(broadcast_below(ledger.select("digest", "example"), 64), "digest")
            .groupBy("text_key").agg(F.collect_list(F.struct("s.*", "example")).alias("spans")))


def mask_live(docs: DataFrame, mask: str = "<secret>", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` with every owner-specific credential value replaced; widely copied ones stay.

    All columns and rows stay; ``n_chars``, where there is one, follows the new text.
    """
    scanned = stored(scan(docs), "secret-spans")
    live = judged(scanned, example_owners).select("text_key", F.expr("filter(spans, s -> not s.example)").alias("live"))
    live = stored(live.where(F.size("live") > 0).select("text_key", F.expr("transform(live, s -> struct(s.value_start, s.value_end))").alias("live")), "secret-live")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    joined = keyed.join(broadcast_below(live, 200), "text_key", "left")
    # Cut from right to left: pieces between values, joined by the mask. Overlaps count once.
    pieces = F.expr("""
        aggregate(array_sort(live), struct(0 as at, cast(array() as array<string>) as parts),
            (a, s) -> if(s.value_start < a.at, struct(greatest(a.at, s.value_end) as at, a.parts as parts),
                struct(s.value_end as at, array_append(a.parts, substring(row.text, a.at + 1, s.value_start - a.at)) as parts)),
            a -> array_append(a.parts, substring(row.text, a.at + 1)))""")
    text = F.when(F.col("live").isNull(), F.col("row.text")).otherwise(F.array_join(pieces, mask))
    changed = joined.select("row", text.alias("masked"), F.col("live").isNull().alias("same"))
    return changed.select(*[
        F.col("masked").alias(c) if c == "text"
        else F.when(F.col("same"), F.col("row.n_chars")).otherwise(F.length("masked").cast(docs.schema[c].dataType)).alias(c) if c == "n_chars"
        else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document: the base kinds, and others that look live."""
    scanned = stored(scan(documents(spark, data_dir)), "secret-spans")
    verdict = judged(scanned)
    rank = "case s.kind " + " ".join(f"when '{k}' then {i}" for k, i in ORDER.items()) + " end"
    base = ", ".join(f"'{k}'" for k in BASE)
    spans = F.expr(f"""array_join(transform(array_sort(transform(
        filter(spans, s -> s.kind in ({base}) or not s.example), s -> struct(s.start as start, {rank} as rank, s.kind as kind, s.end as end))),
        s -> concat(s.kind, ':', s.start, ':', s.end)), ',')""")
    live = F.expr("size(filter(spans, s -> not s.example))")
    shown = verdict.select("text_key", spans.alias("spans"), live.cast("long").alias("n_live"))
    return scanned.drop("found", "repository", "owner").join(shown, "text_key", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"))
