"""Hard negatives by lists that a cluster of anchors shares.

Anchors are searched for in batches of bounded size, each against all rows. Anchors of a batch
that point the same way form a cluster. A row's angle to the cluster's centre, less the widest
angle of a member, bounds its inner product with every member, so each task sorts its rows by
that bound once a cluster, and every member walks the list until the bound falls below the
score it still needs. A first walk over a few of the rows tells what that score is at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.llm.whole_vectors import whole_vectors
from dwkeeper.session import new_work_dir
from dwkeeper.sources.scratch import materialize

#: Searches that the driver holds and sends to all tasks at a time.
BATCH = 20_000
#: One row in so many is walked first.
PREVIEW = 16
_STEP = 1024
_FOUND = "want int, vec_id long, score long"


class Cluster(NamedTuple):
    centre: np.ndarray
    spread: float
    members: np.ndarray


class Wants(NamedTuple):
    """What is searched for: rows of one label or all others, with scores from ``low`` to ``high``."""

    vectors: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _padded(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, longer ones cut to ``width`` and shorter ones filled with zeros."""
    sizes = rows.value_lengths().to_numpy()
    flat, starts = rows.flatten().to_numpy().astype(np.float64), np.cumsum(sizes) - sizes
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out, column = np.zeros((len(sizes), width)), np.arange(width)
    there = column < sizes[:, None]
    out[there] = flat[(starts[:, None] + column)[there]]
    return out


def anchor_clusters(vectors: np.ndarray) -> list[Cluster]:
    """Groups of vectors that point the same way, about as many as the root of their number."""
    units = _units(vectors)
    centres = units[np.random.default_rng(17).permutation(len(units))[:int(len(units) ** 0.5 / 2) + 1]]
    for _ in range(5):
        at = (units @ centres.T).argmax(1)
        centres = _units(np.stack([units[at == c].sum(0) for c in np.unique(at)]))
    at = (units @ centres.T).argmax(1)
    return [Cluster(centres[c], np.arccos(np.clip(units[at == c] @ centres[c], -1, 1)).max(), np.flatnonzero(at == c))
            for c in np.unique(at)]


def best(want: np.ndarray, vec_id: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The first ``most`` rows of each want by score, ties by id, with their places from 0."""
    order = np.lexsort((vec_id, -score, want))
    want, vec_id, score = want[order], vec_id[order], score[order]
    begins = np.r_[True, want[1:] != want[:-1]] if len(want) else np.zeros(0, bool)
    place = np.arange(len(want)) - np.maximum.accumulate(np.where(begins, np.arange(len(want)), 0))
    return tuple(x[place < most] for x in (want, vec_id, score, place))


def _walk(wants: Wants, clusters: list[Cluster], most: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        need, lengths = wants.low.copy(), np.linalg.norm(wants.vectors, axis=1)
        found = [(np.zeros(0, np.int64),) * 3 for _ in clusters]
        for batch in filter(len, batches):
            rows, ids, labels = _padded(batch["whole"], wants.vectors.shape[1]), batch["vec_id"].to_numpy(), batch["group"].to_numpy()
            units, sizes = _units(rows), np.linalg.norm(rows, axis=1)
            for c, (centre, spread, members) in enumerate(clusters):
                apart = np.maximum(np.arccos(np.clip(units @ centre, -1, 1)) - spread, 0)
                bound = sizes * (np.cos(apart) + 1e-6)
                shared = np.argsort(-bound)
                for start in range(0, len(shared), _STEP):
                    walking = members[lengths[members] * bound[shared[start]] >= need[members]]
                    if not len(walking):
                        break
                    at = shared[start:start + _STEP]
                    scores = wants.vectors[walking] @ rows[at].T
                    hit = (scores >= need[walking, None]) & (scores <= wants.high[walking, None])
                    hit &= (labels[at] == wants.label[walking, None]) == same_label
                    i, j = np.nonzero(hit)
                    if len(i):
                        new = walking[i], ids[at[j]], scores[i, j].astype(np.int64)
                        *found[c], place = best(*map(np.concatenate, zip(found[c], new)), most)
                        last = place == most - 1
                        need[found[c][0][last]] = found[c][2][last]
        columns = [np.concatenate(x) for x in zip(*found)]
        yield pa.record_batch([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["want", "vec_id", "score"])
    return run


def _search(rows: DataFrame, searches: DataFrame, most: int, same_label: bool, percent: tuple[int, int]) -> DataFrame:
    """``(query, limit, vec_id, score, place)``: the best ``most`` rows for each of ``searches (query, group, whole, limit)``.

    With a ``limit``, only scores between the two ``percent`` of it count.
    """
    spark, schema = rows.sparkSession, "vec_id long, score long, place int, query string, limit long"
    searches = materialize(searches.select("query", "group", "whole", F.col("limit").cast("long").alias("limit")), "searches")
    parts = -(-searches.count() // BATCH)
    if not parts:
        return spark.createDataFrame([], schema)
    folder = new_work_dir(spark, "found")
    in_order = Window.partitionBy("want").orderBy(F.desc("score"), "vec_id")
    for part in range(parts):
        batch = searches.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not len(batch):
            continue
        whole, limit = batch["whole"].combine_chunks(), batch["limit"].to_pylist()
        wants = Wants(_padded(whole, max(whole.value_lengths().to_pylist())), batch["group"].to_numpy(),
                      np.array([-np.inf if x is None else -(-percent[0] * x // 100) for x in limit], float),
                      np.array([np.inf if x is None else percent[1] * x // 100 for x in limit], float))
        clusters = anchor_clusters(wants.vectors)

        def found(of: DataFrame) -> DataFrame:
            return of.mapInArrow(_walk(wants, clusters, most, same_label), _FOUND).withColumn(
                "place", F.row_number().over(in_order)).where(F.col("place") <= most)

        for r in found(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(PREVIEW)) == 0)).where(F.col("place") == most).collect():
            wants.low[r["want"]] = r["score"]
        names = spark.createDataFrame([(i, *x) for i, x in enumerate(zip(batch["query"].to_pylist(), limit))],
                                      "want int, query string, limit long")
        found(rows).join(F.broadcast(names), "want").drop("want").write.parquet(f"{folder}/part-{part}")
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, factor: int = 256,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vectors (vec_id, embedding, label)``.

    Anchors are the rows whose id is divisible by ``every``. A score is the inner product with the
    anchor, in whole numbers: each component counts ``factor`` times its value, rounded down. An
    anchor's positives are the ``positives`` best other rows of its label. The negatives of each
    are the ``negatives`` best rows of other labels that score between the two ``percent`` of it,
    ranked from 1; a positive without any has no rows. Ties go to the smaller id.

    Rows without an id or label and null, empty, non-finite or very large vectors take no part.
    Shorter vectors count as if filled with zeros. Equal vectors of one label are searched for
    once, however many they are. Repeated rows count once, and other rows that share an id are
    never each other's positives.
    """
    rows = whole_vectors(vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.xxhash64("label").alias("group")), factor).drop("embedding")
    rows = materialize(rows.withColumn("query", F.sha2(F.concat_ws(",", "group", F.col("whole").cast("array<string>")), 256)), "rows")
    # Of equal vectors only those with the smallest ids can be among the best.
    equal = Window.partitionBy("query").orderBy("vec_id")
    others = materialize(rows.withColumn("copy", F.dense_rank().over(equal)).where(
        F.col("copy") <= max(positives + 1, negatives)).dropDuplicates(["query", "vec_id"]).drop("copy", "query"), "others")
    anchors = rows.where(F.col("vec_id") % every == 0)
    queries = materialize(anchors.dropDuplicates(["query"]).drop("vec_id"), "queries")

    near = _search(others, queries.withColumn("limit", F.lit(None)), positives + 1, True, percent)
    in_order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    pairs = materialize(anchors.select(F.col("vec_id").alias("anchor_id"), "query").distinct().join(
        near.select("query", "vec_id", "score"), "query").where("vec_id <> anchor_id").withColumn(
        "place", F.row_number().over(in_order)).where(F.col("place") <= positives).select(
        "anchor_id", "query", F.col("vec_id").alias("positive_id"), F.col("score").alias("limit")), "positives")
    hard = _search(others, pairs.select("query", "limit").distinct().join(queries, "query"), negatives, False, percent)
    return pairs.join(hard, ["query", "limit"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
