"""Temperature mixing: weights between a corpus's own source shares and equal shares.

Source shares are raised to an exponent between 1 (as they are) and 0 (all equal). The
exponent is bisected to reach a target entropy, unless that would repeat a small source too
often. The weights are then realised as whole passes over each source and one partial pass
over blocks in a permuted order, up to the source's token budget.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow.llm.common import broadcast_below, documents, stored

# The corpus is dealt into about this many blocks in all, however large it is.
BLOCKS = 20_000
_STEPS = 15  # exponents tried in one pass over the sources: four bisections at once


@dataclass(frozen=True)
class Target:
    """Entropy as a share of the highest possible one, and the most passes over any source."""

    entropy: float = 0.95
    repeats: float = 4.0


def word_count(text: Column) -> Column:
    """Words of a text, the unit of token budgets; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _tried(sizes: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy share and most passes for each exponent, in one aggregation over the sources."""
    total, most, least, n = sizes.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count(F.lit(1))).first()
    p = F.col("tokens") / F.lit(float(total))
    weights = [F.pow(p, F.lit(a)) for a in exponents]
    sums = sizes.agg(*[F.sum(w) for w in weights], *[F.sum(w * F.log(p)) for w in weights]).first()
    entropy = [math.log(z) - a * s / z for a, z, s in zip(exponents, sums, sums[len(exponents):])]
    return [(h / math.log(n) if n > 1 else 1.0, (most / least) ** (1 - a)) for a, h in zip(exponents, entropy)]


def exponent_for(sizes: DataFrame, target: Target) -> float:
    """The largest exponent that reaches the entropy, or the smallest within the repeat limit.

    Both entropy and repeats grow as the exponent falls; the limit wins where both cannot hold.
    ``sizes`` has a row with positive ``tokens`` for each source and stays distributed.
    """
    enough = lambda tried: [h >= target.entropy or repeats > target.repeats for h, repeats in tried]
    if sizes.isEmpty() or enough(_tried(sizes, [1.0]))[0]:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(5):
        steps = [low + (high - low) * i / (_STEPS + 1) for i in range(_STEPS + 2)]
        met = sum(enough(_tried(sizes, steps[1:-1])))
        low, high = steps[met], steps[met + 1]
    return high if _tried(sizes, [low])[0][1] > target.repeats else low


def _source(source: str) -> Column:
    return F.coalesce(F.col(source).cast("string"), F.lit(""))


def _order(seed: int, *columns) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def mixing_plan(docs: DataFrame, target: Target = Target(), seed: int = 1, source: str = "source") -> DataFrame:
    """How often each block of each source is used.

    Returns source, ``blocks`` (of that source), block, ``passes``, and ``cut``: documents of
    the block whose order is at most ``cut`` get one more pass. The largest source is used
    exactly once and every other at least once, so no document is lost. Null and empty
    source names are one source; sources without words are used once.
    """
    sized = stored(docs.select("doc_id", _source(source).alias("source"), word_count(F.col("text")).alias("tokens")), "mix-tokens")
    every = stored(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    sizes = every.where("tokens > 0")
    exponent = exponent_for(sizes, target)
    total, most = sizes.agg(F.sum("tokens"), F.max("tokens")).first()
    uses = F.when(F.col("tokens") > 0, F.pow(F.lit(float(most or 1)) / F.col("tokens"), F.lit(1 - exponent))).otherwise(F.lit(1.0))
    quotas = every.select(
        "source", F.greatest(F.lit(1), F.round(F.col("tokens") * BLOCKS / (total or 1))).cast("int").alias("blocks"),
        F.floor(uses).cast("int").alias("passes"), F.floor((uses - F.floor(uses)) * F.col("tokens")).alias("rest"))
    dealt = (sized.join(broadcast_below(quotas.select("source", "blocks"), 100), "source")
             .withColumn("block", F.pmod(_order(seed, "doc_id"), F.col("blocks")).cast("int")))
    # The partial pass takes blocks in permuted order until the source's rest is spent.
    running = Window.partitionBy("source").orderBy(_order(seed, "source", "block"), "block")
    blocks = (dealt.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).join(quotas, "source")
              .withColumn("left", F.col("rest") - F.sum("tokens").over(running) + F.col("tokens")))
    blocks = stored(blocks.withColumn("full", (F.col("left") >= F.col("tokens")) & (F.col("rest") > 0)), "mix-blocks")
    # One block of a source may fit in part: up to which document?
    edge = blocks.where("not full and left > 0").select("source", "block", "left")
    within = Window.partitionBy("source", "block").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (dealt.join(broadcast_below(edge, 100), ["source", "block"]).withColumn("order", _order(seed + 1, "doc_id"))
            .withColumn("spent", F.sum("tokens").over(within)).where("spent <= left").groupBy("source", "block").agg(F.max("order").alias("cut")))
    return stored(blocks.join(cuts, ["source", "block"], "left").select(
        "source", "blocks", "block", (F.col("passes") + F.col("full").cast("int")).alias("passes"), "cut"), "mix-plan")


def mix(docs: DataFrame, plan: DataFrame, seed: int = 1, source: str = "source") -> DataFrame:
    """``row`` (all columns of a document), ``pass`` from 1, and ``place`` for every use of a document.

    Sorting by pass and place gives the training order: blocks of all sources in a new
    permutation on every pass. Texts are not shuffled while the plan fits a broadcast.
    """
    sources = plan.groupBy("source").agg(F.max("blocks").alias("blocks"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _source(source).alias("source"), F.col("doc_id").alias("id"))
    return (rows.join(broadcast_below(sources, 100), "source")
            .withColumn("block", F.pmod(_order(seed, "id"), F.col("blocks")).cast("int"))
            .join(broadcast_below(plan.select("source", "block", "passes", "cut"), 100), ["source", "block"])
            .withColumn("uses", F.col("passes") + F.coalesce(_order(seed + 1, "id") <= F.col("cut"), F.lit(False)).cast("int"))
            .select("row", "source", "block", F.explode(F.sequence(F.lit(1), F.col("uses"))).alias("pass"))
            .select("row", "pass", _order(seed, "source", "block", "pass").alias("place")))


def mixed_documents(docs: DataFrame, target: Target = Target(), source: str = "source") -> DataFrame:
    """The mixture itself: every document as often as its source's weight asks, same columns."""
    return mix(docs, mixing_plan(docs, target, source=source), source=source).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents each pass over the mixed corpus reads, and in which order."""
    docs = documents(spark, data_dir)
    return mix(docs.select("doc_id", "source"), mixing_plan(docs)).select("row.doc_id", "row.source", "pass", "place")
