"""Near copies: an exact Jaccard join of the documents' word shingles.

Each set is put into an order in which rare shingles come first. Two sets that are similar
enough must share a signature from the beginning of that order: a single rare shingle, or
two frequent shingles of one class together. Pairs of frequent shingles are far more
selective than one, so passages that very many documents share make no large groups.
Documents with a common signature form clusters, and within them exact similarities decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow.llm.common import broadcast_below, documents, map_slices, numbered, stored, text_bytes
from immoflow.llm.components import components
from immoflow.llm.wordhash import mix, shingle_sets

PERCENT = 80  # least intersection in percent of the union
SHINGLE = 5
# Shingles of about this share of all documents are frequent. It bounds how many there are:
# their number is at most the mean number of shingles over half the share.
FREQUENT = 0.004
# Signatures of a set beyond those needed, in percent of its size. So similar sets must share
# several, and a passage that unlike documents have in common is rarely enough.
EXTRA = 10
# Most shingles and documents of one block in the exact comparison. A text is sent once for each
# block it is compared with, so larger blocks send less; a task holds two of them.
BLOCK_SHINGLES, BLOCK_DOCS = 600_000, 800
# Sizes of sets are told apart by so many bands for each step of the greatest ratio that similar sets can have.
BANDS = 2
# Shingles of at most so many documents in a block pair are counted pair by pair, others by matrix products.
FEW = 8


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return shingle_sets(*text_bytes(batch.column("text")), SHINGLE)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of at least about the share ``FREQUENT`` of all documents, sorted.

    Each slice of documents reports those that are frequent within it; the reports are added
    up. Which shingles are found only affects speed.
    """
    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, count = np.unique(np.concatenate(_sets(batch)), return_counts=True)
        often = count >= max(3, FREQUENT * batch.num_rows)
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(count[often].astype(np.int64))], ["shingle", "docs"])

    least = max(3.0, FREQUENT * docs.count() / 2)
    counts = map_slices(docs.select("text"), report, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    return np.sort(np.array([r[0] for r in counts.where(F.col("docs") >= least).select("shingle").collect()], np.int64).view(np.uint64))


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of a set, and how many of them any set of at least ``PERCENT`` similarity shares.

    A similar set lacks fewer than ``need`` of these shingles. So both share a rare one of the
    first ``need``, and one more for each further rare shingle taken. Where frequent ones are
    needed too, they share two of one class, because taking x shingles of a class while
    sharing at most one accounts for x - 1 missing. The number of classes follows the size of
    the set, in steps that similar sets have in common.
    """
    n = len(shingles)
    need = n - -(-PERCENT * n // 100) + 1
    if not n:
        return shingles, 1
    place = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    common = frequent[place] == shingles if len(frequent) else np.zeros(n, bool)
    rare, often = shingles[~common], shingles[common]
    extra = EXTRA * n // 100
    if len(rare) >= need + extra:  # a similar set may be smaller, and have fewer to spare
        return rare[: need + extra], EXTRA * -(-PERCENT * n // 100) // 100 + 1
    if len(rare) >= need:
        return rare, 1
    need -= len(rare)
    out = [rare]
    for band in {n.bit_length(), (n * 100 // PERCENT).bit_length()}:
        salt = np.uint64(band)
        classes = 2 ** (band - 1) // 4
        if classes < 2:  # of so few shingles each one counts
            out.append(mix(often[:need] + salt))
            continue
        kind = mix(often) % np.uint64(classes)
        order = np.argsort(kind, kind="stable")
        kind, taken = kind[order], often[order]
        missing = np.cumsum(np.concatenate(([False], kind[1:] == kind[:-1])))
        end = int(np.searchsorted(missing, need)) + 1
        kind, taken = kind[:end], taken[:end]
        for apart in range(1, end):
            same = kind[apart:] == kind[:-apart]
            if not same.any():
                break
            out.append(mix(mix(taken[:-apart][same] + salt) + taken[apart:][same]))
    return np.unique(np.concatenate(out)), 1


def _digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a digest of the whole set for every document."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sets(batch)
        digests = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())],
                                          ["doc_id", "n_shingles", "digest"])

    return map_slices(docs, digest, "doc_id long, n_shingles long, digest binary")


def _keys(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """node, least and signature: a row for each signature of every document."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [signatures(s, frequent) for s in _sets(batch)]
        sizes = [len(k) for k, _ in keys]
        nodes = batch.column("doc_id").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(nodes, sizes)), pa.array(np.repeat(np.array([least for _, least in keys], np.int32), sizes)),
             pa.array(np.concatenate([k for k, _ in keys]).view(np.int64))], ["node", "least", "signature"])

    return map_slices(docs, sign, "node long, least int, signature long")


def _shared(keys: DataFrame) -> DataFrame:
    """Rows whose signature several nodes have, with ``first``, the smallest of these nodes."""
    same = Window.partitionBy("signature")
    return (keys.withColumn("first", F.min("node").over(same)).withColumn("last", F.max("node").over(same))
            .where("first <> last").drop("last"))


def _mostly_own(docs: DataFrame) -> DataFrame:
    """``node`` of the documents with so many shingles that no other has, that none can be similar."""
    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sets(batch)
        sizes = np.array([len(s) for s in sets], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(sets).view(np.int64)), pa.array(np.repeat(batch.column("doc_id").to_numpy(), sizes)),
             pa.array(np.repeat(sizes - -(-PERCENT * sizes // 100), sizes).astype(np.int32))], ["shingle", "node", "spare"])

    held = map_slices(docs, spread, "shingle long, node long, spare int").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last"), F.min("spare").alias("spare"))
    return held.where("node = last").groupBy("node").agg((F.count(F.lit(1)) > F.min("spare")).alias("own")).where("own").select("node")


def _candidates(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges a, b that connect nodes which may be similar.

    A node that shares fewer signatures than a similar one would need leaves, which may take
    others below their least number in turn. Of those that remain, whole sets are looked at:
    documents that merely quote the same passages would otherwise chain up into one cluster.
    """
    shared = _shared(keys)
    for _ in range(2):
        enough = F.count(F.lit(1)).over(Window.partitionBy("node")) >= F.col("least")
        shared = _shared(shared.drop("first").withColumn("enough", enough).where("enough").drop("enough"))
    shared = stored(shared.select("node", "signature"), "copies-shared")
    nodes = stored(shared.select(F.col("node").alias("doc_id")).distinct(), "copies-nodes")
    own = stored(_mostly_own(docs.join(broadcast_below(nodes, 16), "doc_id", "left_semi")), "copies-own")
    shared = _shared(shared.join(broadcast_below(own, 16), "node", "left_anti"))
    return shared.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))


def _near_pivot(members: DataFrame) -> DataFrame:
    """Every document compared with one pivot of its cluster: cluster, node, pivot, n (its shingles) and part.

    ``part`` is near for similar documents. The distance 1 - similarity obeys the triangle
    inequality, so those at over twice the allowed distance, far, are similar to no near one.
    Others are between.
    Texts are joined, not their sets: they compress, and a set is made where it is used.
    """
    pivots = members.groupBy("cluster").agg(F.min(F.struct(F.xxhash64("node").alias("o"), "node")).alias("p")).select("cluster", F.col("p.node").alias("pivot"))
    pivots = pivots.join(members.select(F.col("node").alias("pivot"), F.col("text").alias("other")), "pivot")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, last, sizes, part = _sets(batch), None, [], []
        pivots = batch.column("pivot").to_pylist()
        for i, (a, pivot) in enumerate(zip(own, pivots)):
            if pivot != last:  # rows of a cluster follow each other
                last, (b,) = pivot, shingle_sets(*text_bytes(batch.column("other").slice(i, 1)), SHINGLE)
            place = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int((b[place] == a).sum())
            sizes.append(len(a))
            union = len(a) + len(b) - shared
            part.append("near" if 100 * shared >= PERCENT * union else "between" if 100 * shared >= (2 * PERCENT - 100) * union else "far")
        return pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("cluster", "node", "pivot")], pa.array(sizes, pa.int64()), pa.array(part)],
                                          ["cluster", "node", "pivot", "n", "part"])

    return map_slices(members.join(pivots, "cluster"), compare, "cluster long, node long, pivot long, n long, part string")


def _cells(dealt: DataFrame) -> DataFrame:
    """The documents of a cluster by part and band of size: where a cell starts among the cluster's
    blocks, the share of blocks it fills, and its partners, all blocks it is compared with.

    Cells lie side by side in the order of part and size. Similar sets differ in size by at most
    ``BANDS`` bands, so a cell needs only the blocks of cells near its own size.
    """
    share = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCS)
    cells = dealt.groupBy("cluster", "part", "band").agg(share.alias("share"))
    before = F.sum("share").over(Window.partitionBy("cluster").orderBy("part", "band")) - F.col("share")
    cells = cells.withColumn("start", before).withColumn("blocks", F.sequence(F.floor("start"), F.floor(F.col("start") + F.col("share"))))
    # A cluster has few cells: three parts, and bands that grow with the logarithm of the longest text.
    every = F.collect_list(F.struct("part", "band", "blocks")).over(Window.partitionBy("cluster"))

    def meets(other: Column) -> Column:
        parts = (F.col("part") == "between") | (other["part"] == "between") | ((F.col("part") == "far") & (other["part"] == "far"))
        return parts & (F.abs(other["band"] - F.col("band")) <= BANDS)

    return cells.withColumn("every", every).select(
        "cluster", "part", "band", "start", "share", F.array_distinct(F.flatten(F.transform(F.filter("every", meets), lambda c: c["blocks"]))).alias("partners"))


def _links(members: DataFrame) -> DataFrame:
    """Edges a, b that connect all documents of a cluster which similar pairs connect.

    ``members`` has cluster, node and text. First every document is compared with one
    pivot of its cluster; those that are similar to it need no comparison among themselves.
    The others are compared with all that they may be similar to, in blocks of bounded
    size that hold documents of about one length. A block pair returns at most one edge for a document.
    """
    compared = stored(_near_pivot(members), "copies-compared")
    near = F.col("part") == "near"
    # Near documents take part only where some are between; one that is far alone has no partner.
    busy = compared.groupBy("cluster").agg(F.count_if(F.col("part") == "between").alias("between"), F.count_if(~near).alias("others"))
    busy = stored(busy.where("between > 0 or others > 1").drop("others"), "copies-busy")
    dealt = compared.join(broadcast_below(busy, 16), "cluster").where(~near | (F.col("between") > 0)).select(
        "cluster", "node", "n", "part", F.floor(F.log("n") / (math.log(100 / PERCENT) / BANDS)).alias("band"))
    cells = stored(_cells(dealt), "copies-cells")
    dealt = dealt.join(broadcast_below(cells, 256), ["cluster", "part", "band"]).select(
        "node", F.floor(F.col("start") + F.col("share") * F.pmod(F.xxhash64("node"), F.lit(4096)) / 4096).alias("own"), F.explode("partners").alias("with"))
    dealt = stored(dealt.select("node", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y")), "copies-dealt")
    paired = members.join(broadcast_below(dealt, 24), "node")

    def compare(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip("ab", linked(table["node"].to_numpy(), _lists(shingle_sets(*text_bytes(table["text"].cast(pa.large_string()).combine_chunks()), SHINGLE))))))

    found = paired.groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long")
    return compared.where(near & (F.col("node") != F.col("pivot"))).select(F.col("node").alias("a"), F.col("pivot").alias("b")).unionByName(found)


def linked(nodes: np.ndarray, shingles: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """For every document connected with an earlier one by similar pairs: it, and the first of them."""
    sizes = shingles.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(nodes)), sizes)
    _, column, count = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = count[column] > 1
    rows, column = rows[several], column[several]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((len(nodes), len(nodes)), np.float32)
    few = count[column] <= FEW
    r, c = rows[few], column[few]
    for apart in range(1, FEW):
        same = c[apart:] == c[:-apart]
        shared += np.bincount(r[:-apart][same] * len(nodes) + r[apart:][same], minlength=shared.size).reshape(shared.shape)
    shared += shared.T
    rows, column = rows[~few], (np.cumsum(count > FEW) - 1)[column[~few]]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(nodes), min(4096, int(column[-1]) + 1 - start)), np.float32)
        has[rows[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    near = 100 * shared >= PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    first = np.arange(len(nodes))
    while True:
        reach = np.minimum(first, np.where(near, first[None, :], len(nodes)).min(axis=1))
        reach = reach[reach]
        if (reach == first).all():
            break
        first = reach
    more = first != np.arange(len(nodes))
    return nodes[more], nodes[first[more]]


def _groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of documents that each have their own doc_id."""
    sets = stored(_digests(docs), "copies-digests")
    # Equal sets are one node, their smallest doc_id.
    equal = stored(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "copies-equal")
    nodes = docs.join(broadcast_below(equal.select(F.col("node").alias("doc_id")), 16), "doc_id", "left_semi")
    keys = _keys(nodes, frequent_shingles(docs))
    clusters = stored(components(_candidates(keys, nodes)).select("node", F.col("root").alias("cluster")), "copies-clusters")

    members = docs.join(broadcast_below(clusters.withColumnRenamed("node", "doc_id"), 32), "doc_id").select("cluster", F.col("doc_id").alias("node"), "text")
    members = stored(members.dropDuplicates(["node"]), "copies-members")
    roots = stored(components(_links(members)), "copies-roots")
    named = equal.join(broadcast_below(roots, 32), "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    return sets.join(broadcast_below(named, 48), "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that a chain of similar documents leads to. A null or
    empty text, or one of white space only, has no shingles and stays alone. Rows that share
    a doc_id, or have none, are documents of their own. component_id is null only where no
    document of the group has a doc_id. Only doc_id and text are read.
    """
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    ids = rows.select("node", "row.doc_id")
    groups = _groups(rows.select(F.col("node").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "node")
    if ids.where("not node <=> doc_id").isEmpty():
        return groups.withColumnRenamed("node", "doc_id")
    first = ids.select(F.col("node").alias("component_id"), F.col("doc_id").alias("first"))
    return groups.join(ids, "node").join(first, "component_id").select("doc_id", "n_shingles", F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    Rows that share a doc_id are judged one by one; of equal rows one stays, unless they have no words.
    """
    rows = numbered(docs)
    groups = _groups(rows.select(F.col("node").alias("doc_id"), "row.text"))
    dropped = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("node")), "copies-dropped")
    return rows.join(broadcast_below(dropped, 16), "node", "left_anti").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(documents(spark, data_dir))
