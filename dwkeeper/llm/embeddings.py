"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors at a cosine of c are at a squared distance of 2 - 2c. After a rotation that spreads
the variance, the coordinates are split into blocks; if two vectors are within that distance, then
in at least one block they are within the block's share of it. Each block is joined on a grid of
its first coordinates. Only the block's own coordinates, rounded, go there; whole vectors follow
for those alone that have a neighbour in it, and are checked exactly. A link is counted in the
first block that can propose it, so nothing is counted twice, and a cell reports sums and a
spanning forest instead of pairs: its result grows with its rows, not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.llm.components import connected_components
from dwkeeper.sources.scratch import materialize

BLOCKS, GRID = 8, 2
#: Rows of a cell that one task compares with each other at a time.
PART_ROWS = 2048
_SLACK = 1e-9
#: Coordinates are sent to the grid as whole multiples of 1 / STEPS.
STEPS = 32767


@lru_cache(maxsize=8)
def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).standard_normal((width, width)))[0]


@lru_cache(maxsize=8)
def _blocks(width: int) -> list[np.ndarray]:
    return np.array_split(np.arange(width), min(BLOCKS, width))


def _units(embeddings: pa.Array) -> list[np.ndarray | None]:
    """The vectors at length one in double precision; null where one has no direction."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    values = embeddings.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends, units = embeddings.offsets.to_numpy(), []
    for begin, end, known in zip(ends[:-1], ends[1:], embeddings.is_valid().to_pylist()):
        x = values[begin:end]
        if not known or not np.isfinite(x).all() or not x.any():
            units.append(None)
            continue
        x = x / np.abs(x).max()
        units.append(x / np.linalg.norm(x))
    return units


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a digest of direction and label, which is null where a row links with nothing."""
    for batch in batches:
        keys = [None if unit is None or label is None else blake2b(unit.tobytes() + label.encode(), digest_size=16).digest()
                for unit, label in zip(_units(batch["embedding"]), batch["label"].to_pylist())]
        yield batch.append_column("digest", pa.array(keys, pa.binary()))


_CELLS = "label string, width int, block int, x int, y int, home boolean, node long, near binary"


def _cells(budget: float):
    def place(units: np.ndarray, labels: pa.Array, nodes: pa.Array) -> Iterator[pa.RecordBatch]:
        width = units.shape[1]
        rotated = units @ _rotation(width)
        for b, dims in enumerate(_blocks(width)):
            reach = np.sqrt(budget * len(dims) / width)
            at = rotated[:, dims[:GRID]] if len(dims) > 1 else np.column_stack([rotated[:, dims], np.zeros(len(units))])
            low, own, high = (np.floor((at + d) / (2 * reach)).astype(np.int32) for d in (-reach, 0, reach))
            near = pa.array([row.tobytes() for row in np.rint(rotated[:, dims] * STEPS).astype(np.int16)], pa.binary())
            for step in np.ndindex(3, 3):
                cell = low + np.array(step, np.int32)
                later = (cell[:, 0] > own[:, 0]) | ((cell[:, 0] == own[:, 0]) & (cell[:, 1] >= own[:, 1]))
                rows = np.flatnonzero((cell <= high).all(axis=1) & later)
                yield pa.record_batch([
                    labels.take(rows), pa.array(np.full(len(rows), width, np.int32)), pa.array(np.full(len(rows), b, np.int32)),
                    pa.array(cell[rows, 0]), pa.array(cell[rows, 1]), pa.array((cell[rows] == own[rows]).all(axis=1)),
                    nodes.take(rows), near.take(rows)], [column.split()[0] for column in _CELLS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch["embedding"])
            widths = np.array([len(u) for u in units])
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                yield from place(np.stack([units[i] for i in rows]), batch["label"].take(rows), batch["node"].take(rows))
    return run


def _with_neighbours(budget: float):
    """The rows of a cell that have another row near them in the cell's block."""
    def run(rows: pa.Table) -> pa.Table:
        width, home, part = rows["width"][0].as_py(), rows["home"].to_numpy(), rows["part"].to_numpy()
        near = np.frombuffer(b"".join(rows["near"].to_pylist()), np.int16).reshape(len(home), -1).astype(np.float32) / STEPS
        squares, dims = (near * near).sum(1), near.shape[1]
        # Room for the rounded coordinates and for single precision.
        share = (np.sqrt(budget * dims / width) + np.sqrt(dims) / STEPS) ** 2 + 1e-5
        one_part, found = rows["low"][0].as_py() == rows["high"][0].as_py(), np.zeros(len(home), bool)
        for begin in range(0, len(home), 512):
            stripe = slice(begin, begin + 512)
            close = squares[stripe, None] + squares - 2 * (near[stripe] @ near.T) <= share
            close &= home[stripe, None] | home
            if one_part:
                own = np.arange(begin, min(begin + 512, len(home)))
                close[own - begin, own] = False
            else:
                close &= part[stripe, None] != part
            found[stripe] = close.any(axis=1)
        return rows.drop_columns(["near"]).filter(pa.array(found))
    return run


def _links(rows: pa.Table, least: float, budget: float) -> np.ndarray:
    """Which rows of a cell are linked, as a matrix, where this block is the first to bring them together."""
    block, width = rows["block"][0].as_py(), rows["width"][0].as_py()
    unit = np.stack(_units(rows["embedding"]))
    home, part = rows["home"].to_numpy(), rows["part"].to_numpy()
    rotated, blocks = unit @ _rotation(width), _blocks(width)
    linked = np.zeros((len(unit), len(unit)), bool)
    one_part = rows["low"][0].as_py() == rows["high"][0].as_py()

    def within(b: int, stripe: slice) -> np.ndarray:
        x, share = rotated[:, blocks[b]], budget * len(blocks[b]) / width
        squares = (x * x).sum(1)
        return squares[stripe, None] + squares - 2 * (x[stripe] @ x.T) <= share + _SLACK

    for begin in range(0, len(unit), 512):
        stripe = slice(begin, begin + 512)
        near = within(block, stripe) & (home[stripe, None] | home)
        if not one_part:
            near &= part[stripe, None] != part
        if near.any():
            near &= unit[stripe] @ unit.T >= least
            for b in range(block):
                near &= ~within(b, stripe)
        linked[stripe] = near
    np.fill_diagonal(linked, False)
    return linked | linked.T


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row the first row that links lead to."""
    root = np.full(len(linked), -1)
    for start in np.flatnonzero(linked.any(1)):
        front = np.array([start]) if root[start] < 0 else []
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(0) & (root < 0))
    return root


def _compare(least: float, budget: float):
    def run(rows: pa.Table) -> pa.Table:
        linked = _links(rows, least, budget)
        found = np.flatnonzero(linked.any(1))
        nodes, sizes = rows["node"].to_pylist(), rows["size"].to_numpy()
        root = _forest(linked)
        return pa.table([pa.array([nodes[i] for i in found], pa.int64()), pa.array(linked[found] @ sizes, pa.int64()),
                         pa.array([nodes[root[i]] for i in found], pa.int64())], ["node", "links", "root"])
    return run


def similar_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors (vec_id, embedding, label)``.

    Rows are linked when their labels are equal and the cosine, in double precision, is at least
    ``least``. Rows without a label and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and neither do vectors of different lengths.
    Repeated rows are vectors of their own and linked with each other. ``component_id`` is the
    smallest ``vec_id`` that links reach. A row whose ``vec_id`` is null takes the component of
    what it is linked with, or else null, and is kept only without a component. ``vec_id`` and
    ``label`` may be of any type that sorts; other columns are left out.
    """
    budget = 2 - 2 * least
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    rows = vectors.mapInArrow(_identify, T.StructType([*vectors.schema.fields, T.StructField("digest", T.BinaryType())]))
    classes = materialize(rows.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("size"), F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding")).withColumn("node", F.monotonically_increasing_id()), "classes")
    cell, pair = ["label", "width", "block", "x", "y"], ["low", "high"]
    cells = classes.select("label", "node", "embedding").mapInArrow(_cells(budget), _CELLS)
    crowded = materialize(cells.groupBy(cell).agg(F.count("*").alias("n")).where("n > 1").select(
        *cell, F.ceil(F.col("n") / PART_ROWS).alias("parts")), "crowded")
    parted = cells.join(crowded, cell).withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = parted.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")
    # Dealt by parts too, or a crowded cell would stay in the one task that looked up its number of parts.
    near = materialize(met.repartition(*cell, *pair).groupBy(*cell, *pair).applyInArrow(
        _with_neighbours(budget), met.drop("near").schema), "neighbours")
    links = materialize(near.join(classes.select("node", "size", "embedding"), "node").groupBy(*cell, *pair).applyInArrow(
        _compare(least, budget), "node long, links long, root long"), "links")

    groups = connected_components(links.select(F.col("node").alias("u"), F.col("root").alias("v")))
    reached = groups.join(classes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("reached"))
    linked = groups.join(reached, "component").select("node", "reached").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    known = classes.select("digest", "node", "first", "size").join(linked, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("reached", "first").alias("reached"))
    component = F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("reached"))
    return rows.select("vec_id", "digest").join(known, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
