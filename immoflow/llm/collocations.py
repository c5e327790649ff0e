"""Phrase collocations: which words occur together far more often than alone.

Mining is relational. A stored relation holds, for blocks of texts, the frequent group that
starts at every word position. Merged with itself at the next position it gives all
occurrences of groups one word longer; these are counted over the corpus, and only frequent
ones enter the next relation. Occurrences never leave their block: what is shuffled are the
distinct groups of each block with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow.llm.common import broadcast_below, documents, slices, stored

BLOCK_BYTES = 4 * 1024 * 1024
_SPACE, _BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
_KIND = np.array([1 if c in _SPACE else 2 if c in _BREAK else 0 for c in range(256)], np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_sequence(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, how often each occurs, and their numbers (from 1) in order, 0 between pieces."""
    data = np.frombuffer("\n".join([t or "" for t in texts]).encode(), np.uint8)
    kind = _KIND[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = kind == 0
    starts = np.flatnonzero(solid[1:-1] & ~solid[:-2])
    lengths = np.flatnonzero(solid[1:-1] & ~solid[2:]) + 1 - starts
    piece = np.cumsum(kind == 2)[starts]
    letters = _LOWER[data[solid[1:-1]]]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    number = found.indices.to_numpy()
    sequence = np.zeros(len(starts) + int(piece[-1] - piece[0] if len(piece) else 0), np.int32)
    sequence[np.arange(len(starts)) + piece - (piece[0] if len(piece) else 0)] = number + 1
    return found.dictionary.cast(pa.string()), np.bincount(number, minlength=len(found.dictionary)), sequence


def _packed(sequence: np.ndarray) -> bytes:
    return len(sequence).to_bytes(8, "little") + pa.compress(sequence.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], 4 * int.from_bytes(packed[:8], "little"), "zstd"), np.int32)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Added to a block's number, the places of its groups of any length are unique among all groups as long.
    block = TaskContext.get().partitionId() << 40
    for batch in slices(batches, size=BLOCK_BYTES):
        langs = batch.column("lang").fill_null("und").to_numpy(zero_copy_only=False)
        for lang in sorted(set(langs)):
            words, counts, sequence = word_sequence(batch.column("text").filter(pa.array(langs == lang)).to_pylist())
            if len(words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([lang]), pa.array([int(counts.sum())]),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                     pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([_packed(sequence)])],
                    ["block", "lang", "n", "words", "counts", "sequence"])
                block += len(sequence)


def _adjacent(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups start at neighbouring positions, and the two as one number."""
    at = np.flatnonzero((sequence[:-1] > 0) & (sequence[1:] > 0))
    return at, sequence[at].astype(np.int64) << 32 | sequence[at + 1]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of neighbouring groups in every block, with their counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            groups = np.frombuffer(batch.column("groups")[row].as_py(), np.int64)
            pairs, counts = np.unique(_adjacent(_unpacked(batch.column("sequence")[row].as_py()))[1], return_counts=True)
            own = np.full(len(pairs), batch.column("block")[row].as_py())
            for a in range(0, len(pairs), 100_000):
                part = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[part]), pa.array(np.arange(len(pairs), dtype=np.int32)[part]), pa.array(counts[part]),
                     pa.array(groups[(pairs[part] >> 32) - 1]), pa.array(groups[(pairs[part] & 0xFFFFFFFF) - 1])],
                    ["block", "place", "count", "a", "b"])


def _frequent(entries: DataFrame, key: list[str], least: int) -> DataFrame:
    """Entries of groups with at least ``least`` occurrences: block, place and ``group``, the smallest id of an entry.

    ``new`` holds the group's key and its frequency, in that entry only.
    """
    same = Window.partitionBy(*key)
    entry = F.col("block") + F.col("place")
    counted = entries.withColumn("f", F.sum("count").over(same)).withColumn("group", F.min(entry).over(same)).where(F.col("f") >= least)
    return counted.select("block", "place", "group", F.when(entry == F.col("group"), F.struct(*key, "f")).alias("new"))


def _narrowed(relation: DataFrame, frequent: DataFrame, pairs: bool) -> DataFrame:
    """The relation of the frequent groups: block, groups and sequence."""
    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sequence = _unpacked(batch.column("sequence")[row].as_py())
                kept = batch.column("kept")[row].values
                places, groups = kept.field("place").to_numpy(), kept.field("group").to_numpy()
                if pairs:
                    at, found = _adjacent(sequence)
                    distinct, number = np.unique(found, return_inverse=True)
                    new = np.zeros(len(distinct), np.int32)
                    new[places] = np.arange(1, len(places) + 1)
                    sequence = np.zeros(len(sequence), np.int32)
                    sequence[at] = new[number]
                else:
                    new = np.zeros(max(int(sequence.max()), int(places.max()) + 1) + 1, np.int32)
                    new[places + 1] = np.arange(1, len(places) + 1)
                    sequence = new[sequence]
                yield pa.RecordBatch.from_arrays([batch.column("block").slice(row, 1), pa.array([groups.tobytes()]), pa.array([_packed(sequence)])],
                                                 ["block", "groups", "sequence"])

    # A block's list is no longer than its texts.
    kept = frequent.groupBy("block").agg(F.collect_list(F.struct("place", "group")).alias("kept"))
    return relation.select(*[c for c in ("block", "groups", "sequence") if c in relation.columns]).join(kept, "block").mapInArrow(
        renumber, "block long, groups binary, sequence binary")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``least`` occurrences in their language, and word counts.

    The first table has id (unique among phrases of as many words), lang, phrase, words, f, and for longer phrases the ids a and b of
    the phrase without its last and without its first word. The second has lang and n.
    """
    relation = stored(docs.select("lang", "text").mapInArrow(
        _word_blocks, "block long, lang string, n long, words array<string>, counts array<long>, sequence binary"), "phrases-blocks")
    entries = relation.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "e")).select(
        "block", "place", "lang", F.col("e.words").alias("phrase"), F.col("e.counts").alias("count"))
    frequent = stored(_frequent(entries, ["lang", "phrase"], least), "phrases-1")
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.lit(None).cast("long")
    found = [frequent.where("new is not null").select(F.col("group").alias("id"), "new.lang", "new.phrase", F.lit(1).alias("words"), "new.f", none.alias("a"), none.alias("b"))]
    for size in range(2, longest + 1):
        relation = stored(_narrowed(relation, frequent, size > 2), f"phrases-relation-{size - 1}")
        entries = relation.mapInArrow(_pairs, "block long, place int, count long, a long, b long")
        frequent = stored(_frequent(entries, ["a", "b"], least), f"phrases-{size}")
        shorter = found[-1]
        last = shorter.select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("last"))
        found.append(stored(frequent.where("new is not null").select(F.col("group").alias("id"), "new.*")
                            .join(shorter.select(F.col("id").alias("a"), "lang", "phrase"), "a").join(last, "b")
                            .select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.lit(size).alias("words"), "f", "a", "b"), f"phrases-found-{size}"))
    return stored(reduce(DataFrame.unionByName, found), "phrases"), totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase of 2 to ``longest`` words that occurs a times, ``least`` or more, is cut in two; with
    l and r occurrences of the parts among n words, the score is floor(1000 a n / (l r)) of its weakest
    cut. A phrase is left out if a longer one holds it in at least ``share`` percent of its
    occurrences. Only lang and text are read. A null text has no words, a null lang counts as
    ``und``; repeated rows count each; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    # What a longer phrase covers, one of just one more word covers too.
    longer = phrases.where("words > 2").select((F.col("words") - 1).alias("words"), F.explode(F.array("a", "b")).alias("id"), F.col("f").alias("longer"))
    longer = longer.groupBy("words", "id").agg(F.max("longer").alias("longer"))
    kept = phrases.where("words > 1").join(longer, ["words", "id"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("f"), F.lit(True)))
    part = lambda a, b: F.array_join(F.slice(F.split("phrase", " "), a, b), " ")
    cuts = kept.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    times = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    scored = (cuts.join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"])
              .join(broadcast_below(stored(totals, "phrases-totals"), 64), "lang")
              .withColumn("score", F.expr("(cast(1000 as decimal(4)) * cast(a as decimal(16)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("w")).select("lang", "phrase", "w.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each part of a language ranks its own first, so one task sees few of them.
    near = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = weakest.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= best)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(documents(spark, data_dir))
