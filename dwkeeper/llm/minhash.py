"""Near-duplicate documents by one-permutation MinHash.

The range of a hash is cut into bins and each bin keeps the smallest shingle hash that falls
into it, so one pass over a document's shingles gives the whole signature. An empty bin
borrows from the first filled bin in a random order of its own (optimal densification).
Documents that agree on a whole band of bins meet in a bucket. Each bucket first compares its
members with two hubs, which joins most groups at a cost that grows with the bucket's size. Where
members are still apart afterwards, all of them are compared with each other in blocks of bounded
size, so every two documents that meet are linked if they should be. All comparisons are made on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.llm.components import connected_components
from dwkeeper.llm.embeddings import _forest
from dwkeeper.llm.words import by_size, mix, shingle_sets
from dwkeeper.sources.scratch import materialize

#: A pair right at the threshold shares no band once in this many times.
MISSED_ONCE_IN = 26_000
#: Tasks that the rows of one key are dealt to when they look up what is known of the key.
SPREAD = 16
#: Sets, and shingles in them, of one block; a task compares two blocks at a time.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
#: Shingles in more sets than this are counted by matrix products, others pair by pair.
FEW_SETS = 32


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, and bins in each, find pairs at a similarity of ``percent``.

    A band agrees for about a quarter of such pairs; there are as many bands as ``MISSED_ONCE_IN`` asks for.
    """
    similarity = min(max(percent, 1), 99) / 100
    rows = min(8, max(2, int(log(0.26) / log(similarity))))
    return ceil(-log(MISSED_ONCE_IN) / log1p(-similarity ** rows)), rows


@lru_cache(maxsize=8)
def _bins(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each bin begins, and for each bin all bins in the order in which it borrows from them."""
    edges = np.arange(count, dtype=np.uint64) * np.uint64(2**64 // count)
    return edges, np.random.default_rng(7).permuted(np.tile(np.arange(count), (count, 1)), axis=1)


def signature(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest hash of each of ``count`` bins, for a non-empty sorted set of shingle hashes."""
    edges, donors = _bins(count)
    first = np.searchsorted(shingles, edges)
    filled = first < np.append(first[1:], len(shingles))
    if not filled.all():
        chosen = donors[np.arange(count), filled[donors].argmax(axis=1)]
        first = first[np.where(filled, np.arange(count), chosen)]
    return shingles[first]


def band_keys(shingles: np.ndarray, bands: int, bins: int) -> np.ndarray:
    """One bucket key per band of ``bins`` bins."""
    rows = signature(shingles, bands * bins).reshape(bands, bins)
    key = np.arange(bands, dtype=np.uint64)
    for k in range(bins):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sign(width: int, percent: int):
    shape = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets, at = shingle_sets(batch["text"], width)
            each = [sets[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(at)), pa.array([_set_id(s) if len(s) else None for s in each], pa.binary()),
                pa.array([band_keys(s, *shape) if len(s) else None for s in each], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "buckets"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets, at = shingle_sets(batch["text"], width)
            each = [sets[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in each], pa.binary()),
                                              pa.array([s.tobytes() for s in each], pa.binary())],
                                             ["set_id", "shingles"])
    return run


def _confirm(percent: int):
    def similar(a: bytes, b: bytes) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate([a, b]))
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= percent * (len(a) + len(b) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar(a.as_py(), b.as_py()) for a, b in zip(batch["left"], batch["right"])]
            yield batch.select(["u", "v"]).filter(pa.array(good, pa.bool_()))
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values sets ``i < j`` have in common, at ``[i, j]``."""
    n, sizes = len(sets), [len(s) for s in sets]
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    count = np.diff(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])))
    often = np.repeat(count > FEW_SETS, count)
    shared = np.zeros((n, n))
    rare, rare_owner = values[~often], owner[~often]
    for lag in range(1, FEW_SETS):
        same = rare[lag:] == rare[:-lag]
        if not same.any():
            break
        shared += np.bincount(rare_owner[:-lag][same] * n + rare_owner[lag:][same], minlength=n * n).reshape(n, n)
    count, owner = count[count > FEW_SETS], owner[often]
    ends = np.concatenate([[0], np.cumsum(count)])
    for k in range(0, len(count), 2048):
        part = count[k:k + 2048]
        holds = np.zeros((n, len(part)), np.float32)
        holds[owner[ends[k]:ends[k + len(part)]], np.repeat(np.arange(len(part)), part)] = 1
        shared += holds @ holds.T
    return np.triu(shared, 1)


def _compare(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        nodes, sets = rows["set_id"].to_pylist(), [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        shared, sizes = shared_counts(sets), np.array([len(s) for s in sets])
        linked = (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes - shared))
        root = _forest(linked | linked.T)
        found = np.flatnonzero((root >= 0) & (root != np.arange(len(root))))
        return pa.table([pa.array([nodes[i] for i in found], pa.binary()),
                         pa.array([nodes[root[i]] for i in found], pa.binary())], ["u", "v"])
    return run


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets (set_id, bucket)`` that meet others, with the bucket's two hubs.

    The hubs are ``centre``, the member that meets most others over all its buckets, which in a
    group of edited copies is the text they were edited from, and ``other``, one drawn at random,
    which joins members that resemble each other more than that centre.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(buckets.join(sizes, "bucket"), "buckets")
    met = shared.groupBy("set_id").agg(F.sum("size").alias("met"))
    hubs = materialize(shared.join(met, "set_id").groupBy("bucket").agg(
        F.max(F.struct("met", "set_id"))["set_id"].alias("centre"),
        F.max(F.struct(F.xxhash64("set_id", "bucket"), "set_id"))["set_id"].alias("other")), "hubs")
    return shared.select("bucket", "set_id").join(hubs, "bucket")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``(u, v)`` of each member of a bucket and its hubs."""
    return (shared.select("set_id", F.explode(F.array("centre", "other")).alias("hub")).where("set_id <> hub")
            .select(F.least("set_id", "hub").alias("u"), F.greatest("set_id", "hub").alias("v")).distinct())


def _parts() -> Column:
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))


def _look_up(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``known``, one row per key, to ``rows``; the rows of one key are dealt to several tasks."""
    copies = known.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("spread", F.pmod(F.hash("set_id"), F.lit(SPREAD))).join(copies, [*keys, "spread"]).drop("spread")


def remaining_links(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(u, v)`` that join members of a bucket which comparing with its hubs left apart.

    Buckets with common members form a cluster. A large family meets again and again in different
    buckets, so the cluster is compared as a whole where that moves less data than doing it bucket
    by bucket. Of the links within two blocks a spanning forest is returned.
    """
    members = shared.where("set_id <> centre and set_id <> other").select("bucket", "set_id")
    apart = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")).groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("set_id").alias("first")).where("low < high")
    left = materialize(members.join(apart.select("bucket", "first"), "bucket"), "apart")
    if left.isEmpty():
        return left.select(F.col("set_id").alias("u"), F.col("first").alias("v"))

    clusters = connected_components(left.select(F.col("set_id").alias("u"), F.col("first").alias("v")))
    rows = materialize(left.select("bucket", "set_id").join(clusters.select(
        F.col("node").alias("set_id"), F.col("component").alias("cluster")), "set_id").join(
        sets.select("set_id", (F.octet_length("shingles") / 8).alias("n_shingles")), "set_id"), "clusters")
    moved = (_parts() * F.sum("n_shingles")).alias("moved")
    single = rows.groupBy("cluster", "bucket").agg(moved).groupBy("cluster").agg(F.sum("moved").alias("single"))
    whole = rows.drop("bucket").distinct().groupBy("cluster").agg(moved)
    chosen = single.join(whole, "cluster").select("cluster", (F.col("moved") <= F.col("single")).alias("whole"))
    placed = materialize(_look_up(rows, chosen, ["cluster"]).withColumn(
        "bucket", F.when(~F.col("whole"), F.col("bucket")).otherwise(0)).drop("whole").distinct(), "placed")

    parts = placed.groupBy("cluster", "bucket").agg(_parts().alias("parts"))
    cells = _look_up(placed, parts, ["cluster", "bucket"]).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part <> with").select(
        "cluster", "bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "set_id")
    return cells.join(sets, "set_id").groupBy("cluster", "bucket", "low", "high").applyInArrow(
        _compare(percent), "u binary, v binary")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents (doc_id, text)``.

    Two documents are linked when their sets of ``width``-word shingles, A-Z read as a-z, have
    ``100 * intersection >= percent * union``. ``component_id`` is the smallest ``doc_id`` that
    links reach, ``kept`` tells whether it is the row's own. A text with fewer words is one
    shingle; an empty or null text has none, links with nothing and stays its own component.
    Repeated rows come back as often as they are given. A row whose ``doc_id`` is null takes the
    component of what it is linked with, or else null, and is kept only without a component.
    ``doc_id`` may be of any type that sorts.
    """
    documents = documents.select("doc_id", "text")
    signatures = T.StructType.fromDDL("n_shingles long, set_id binary, buckets array<long>")
    signed = materialize(documents.mapInArrow(
        _sign(width, percent), T.StructType([documents.schema["doc_id"], *signatures.fields])), "signatures")
    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets"))
    shared = shared_buckets(classes.select("set_id", F.explode("buckets").alias("bucket")))
    pairs = materialize(hub_pairs(shared), "pairs")

    wanted = pairs.select(F.explode(F.array("u", "v")).alias("set_id")).distinct()
    owners = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(
        wanted, "set_id", "left_semi").select(F.col("doc_id").alias("owner")).distinct()
    texts = documents.join(owners, documents.doc_id.eqNullSafe(owners.owner), "left_semi").select("text")
    sets = materialize(texts.mapInArrow(_sets(width), "set_id binary, shingles binary")
                       .dropDuplicates(["set_id"]), "sets")
    links = (pairs.join(sets.select(F.col("set_id").alias("u"), F.col("shingles").alias("left")), "u")
             .join(sets.select(F.col("set_id").alias("v"), F.col("shingles").alias("right")), "v")
             .mapInArrow(_confirm(percent), "u binary, v binary"))

    groups = materialize(connected_components(links), "groups")
    more = materialize(remaining_links(shared, groups, sets, percent), "more-links")
    if not more.isEmpty():
        groups = materialize(connected_components(
            groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more)), "groups")
    first = signed.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    grouped = groups.join(first, groups.node == first.set_id).select("component", "set_id", "first")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("linked_first"))
    reached = first.where("set_id is not null").join(
        grouped.select("set_id", "component").join(smallest, "component").drop("component"), "set_id", "left").select(
        "set_id", F.least("first", "linked_first").alias("reached"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("reached"))
    return signed.select("doc_id", "n_shingles", "set_id").join(reached, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
