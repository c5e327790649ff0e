"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
for each failed rule, so a policy is just a mask: changing which rules count, or asking
what one rule alone removes, never reads the texts again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm.common import documents, map_slices, text_bytes
from immoflow.llm.wordhash import RUN_BYTES, SPACE, Spans, windows, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

# Rule -> does a document with these measurements fail? The position is the rule's bit.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 100 * m["n_symbols"] > 50 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"]),
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}

# Versioned policies: the rules that remove a document. Published versions never change.
POLICIES = {
    "base-1": ["few_words", "repeated_windows"],
    "web-1": list(RULES),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LEADING = (np.arange(256) & 0xC0) != 0x80
WINDOW = 8


def _counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True values of ``mask`` between neighbouring offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of every text: one array of counts for each name in ``MEASURES``."""
    data, offsets = text_bytes(column)
    starts, ends, first = words(data, offsets)
    spans = Spans(data)
    solid = ~SPACE[data]
    out = {
        "n_words": np.diff(first),
        "word_chars": _counts(_LEADING[data] & solid, offsets),
        "n_symbols": _counts(_SYMBOL[data], offsets),
        "n_capitals": _counts(_CAPITAL[data], offsets),
    }
    # Lines: from each text's start or line feed to the next line feed or the text's end.
    feeds = np.flatnonzero(data == 10)
    a, b = np.sort(np.concatenate((offsets[:-1], feeds + 1))), np.sort(np.concatenate((feeds, offsets[1:])))
    inside = np.flatnonzero(solid)
    full = np.searchsorted(inside, b) > np.searchsorted(inside, a)
    a, b = a[full], b[full]
    owner = np.searchsorted(offsets, a, side="right") - 1
    out["n_lines"] = np.bincount(owner, minlength=len(column))
    keys = _owned(spans.hashes(a, b), owner)
    _, once = np.unique(keys, return_index=True)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(owner[once], minlength=len(column))
    # Words inside windows that occur twice or more in their text.
    runs = windows(spans.hashes(starts, ends), WINDOW)
    owner = np.searchsorted(first, np.arange(len(runs)), side="right") - 1
    whole = np.flatnonzero(np.arange(len(runs)) + WINDOW <= first[owner + 1]) if len(runs) else np.zeros(0, np.int64)
    _, at, count = np.unique(_owned(runs[whole], owner[whole]), return_inverse=True, return_counts=True)
    again = whole[count[at] > 1] if len(whole) else whole
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    out["n_repeat_words"] = _counts(np.cumsum(cover[:-1]) > 0, first)
    return out


def _owned(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def failed_bits(measures: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.bitwise_or, (np.where(rule(measures), BITS[name], 0) for name, rule in RULES.items()))


def mask_of(policy: str) -> int:
    return sum(BITS[name] for name in POLICIES[policy])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, every measurement, and ``failed``, the failure bits.

    Only doc_id and text are read, so other columns may have any name. A null or empty text
    has no words and fails the first rule. Repeated rows stay; an empty table gives none.
    """
    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch.column("text"))
        columns = [pa.array(found[m], pa.int64()) for m in MEASURES] + [pa.array(failed_bits(found), pa.int64())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *MEASURES, "failed"])

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return map_slices(narrow, rate, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in [*MEASURES, "failed"]), size=RUN_BYTES)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: whether the policy's rules all pass."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask_of(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes."""
    bits = F.col("bits")
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return patterns.withColumn("r", rules).groupBy("r.rule").agg(
        F.sum(F.when(bits.bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(bits == F.col("r.bit"), F.col("count")).otherwise(0)).alias("removed_by_it_alone"),
    )


def keep_good(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the policy.

    Rows are filtered where they are read; nothing is shuffled or joined.
    """
    mask = mask_of(policy)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(failed_bits(measure(batch.column("text"))) & mask == 0))

    return map_slices(docs, keep, docs.schema, size=RUN_BYTES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    base = F.col("failed").bitwiseAND(F.lit(mask_of("base-1"))) != 0
    return apply_policy(quality_ledger(documents(spark, data_dir)), "web-1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed")
