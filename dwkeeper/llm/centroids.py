"""K-means in whole numbers, with a zone map that spares most comparisons.

Vectors are ordered along a Hilbert curve and cut into small blocks, each with the smallest and
largest value of every component. The distances from that box to the centroids bound those of all
its vectors, so only centroids that can be the nearest of one of them are compared, exactly. A block
that only one centroid can win is assigned as a whole, by its stored sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.llm.packing import hilbert_key
from dwkeeper.llm.whole_vectors import whole_vectors
from dwkeeper.sources.scratch import materialize

AXES, BITS = 4, 12
BLOCK_ROWS = 64
#: Blocks that a task compares at a time.
_STEP = 128
_BLOCKS = "ids array<long>, rows binary, low binary, high binary, total binary"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(factor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = _matrix(batch["whole"])
            axes = np.random.default_rng(13).standard_normal((rows.shape[1], AXES))
            spread = np.arctan(rows @ axes / factor) / np.pi + 0.5
            keys = hilbert_key((spread * ((1 << BITS) - 1)).astype(np.int64), BITS)
            yield pa.record_batch({"vec_id": batch["vec_id"], "whole": batch["whole"], "position": pa.array(keys)})
    return run


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows, cuts = _matrix(batch["whole"]), [*range(0, len(batch), BLOCK_ROWS), len(batch)]
        parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
        ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch["vec_id"])
        columns = [[p.tobytes() for p in parts], [p.min(0).tobytes() for p in parts], [p.max(0).tobytes() for p in parts],
                   [p.sum(0, dtype=np.int64).tobytes() for p in parts]]
        yield pa.record_batch([ids, *(pa.array(c, pa.binary()) for c in columns)], ["ids", "rows", "low", "high", "total"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) can be the nearest of a vector in each box (rows)."""
    near, far = (np.empty((len(low), len(centroids)), np.int64) for _ in range(2))
    for k, c in enumerate(centroids):
        below, above = low - c, c - high
        near[:, k] = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
        far[:, k] = (np.maximum(-below, -above) ** 2).sum(1)
    return near <= far.min(1, keepdims=True)


def nearest(rows: np.ndarray, possible: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid among its possible ones; ties go to the smaller number."""
    best, at = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int32)
    for k, c in enumerate(centroids):
        own = np.flatnonzero(possible[:, k])
        squares = ((rows[own] - c) ** 2).sum(1)
        closer = squares < best[own]
        best[own[closer]], at[own[closer]] = squares[closer], k
    return at, best


def _steps(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Blocks a few at a time, with their sizes and the centroids that each can belong to."""
    def joined(column: pa.Array, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, centroids.shape[1]).astype(np.int64)

    for batch in batches:
        for start in range(0, len(batch), _STEP):
            part = batch.slice(start, _STEP)
            sizes = part["ids"].value_lengths().to_numpy()
            possible = candidates(joined(part["low"], np.int32), joined(part["high"], np.int32), centroids)
            yield part, sizes, possible, joined


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for part, sizes, possible, joined in _steps(batches, centroids):
            whole = possible.sum(1) == 1
            owner, totals = possible.argmax(1), joined(part["total"], np.int64)
            np.add.at(sums, owner[whole], totals[whole])
            np.add.at(counts, owner[whole], sizes[whole])
            if not whole.all():
                rest = joined(part["rows"].filter(pa.array(~whole)), np.int32)
                at, _ = nearest(rest, np.repeat(possible[~whole], sizes[~whole], axis=0), centroids)
                for c in np.unique(at):
                    sums[c] += rest[at == c].sum(0)
                    counts[c] += (at == c).sum()
        cluster, axis = (x.ravel() for x in np.indices(sums.shape))
        yield pa.record_batch({"cluster": pa.array(cluster, pa.int32()), "axis": pa.array(axis, pa.int32()),
                               "total": pa.array(sums.ravel()), "n": pa.array(np.repeat(counts, width))})
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, possible, joined in _steps(batches, centroids):
            at, squares = nearest(joined(part["rows"], np.int32), np.repeat(possible, sizes, axis=0), centroids)
            yield pa.record_batch({"vec_id": part["ids"].flatten(), "cluster": pa.array(at), "distance": pa.array(squares)})
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, factor: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``(vec_id, cluster, distance)`` of ``vectors (vec_id, embedding)``, and the centroids.

    Vectors are those of ``width`` components; null vectors, other widths and null, non-finite or
    very large components leave a row out. Components count in whole numbers, ``factor`` times
    their value, so results don't depend on how the rows are partitioned. The first centroids are
    the vectors whose ids, hashed with ``seed``, come first (rows without an id last, equal ids by
    vector); with fewer vectors than ``clusters`` there are fewer centroids, without any the result
    is empty. A centroid that no vector is nearest to stays where it is. ``distance`` is squared.
    Repeated rows are vectors of their own.
    """
    rows = whole_vectors(vectors.select("vec_id", "embedding"), factor).where(F.size("whole") == width).drop("embedding")
    order = ["position", F.xxhash64("vec_id")]
    blocks = materialize(rows.mapInArrow(_place(factor), "vec_id long, whole array<int>, position long")
                         .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_block, _BLOCKS), "blocks")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "whole").limit(clusters).collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        moved = blocks.mapInArrow(_sums(centroids), "cluster int, axis int, total long, n long").groupBy("cluster", "axis").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0")
        centroids = centroids.copy()
        for r in moved.collect():
            centroids[r["cluster"], r["axis"]] = int(r["total"]) // r["n"]
    return blocks.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), centroids.tolist()
