"""From raw documents to token ids, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes each
result as a table and hands it to the next stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immoflow.llm import bpe, mixing, near_copies, quality, secret_scan
from immoflow.llm.common import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Credentials that only one owner holds are masked."""
    return secret_scan.mask_live(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Small sources are repeated, up to twice, towards equal weights; none is cut."""
    return mixing.mixed_documents(docs, mixing.Target(entropy=0.95, repeats=2.0))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document."""
    return bpe.encode_documents(docs, bpe.rank_file()).select("doc_id", "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("secret scan", without_secrets),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
