"""Fixed-length training sequences in which neighbouring documents resemble each other.

Word counts are hashed into a short vector per document and projected to three dimensions. The
position along a Hilbert curve through them is the sort key: documents close on the curve are
close in content. Each range of the curve is then cut into sequences as one running text.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.llm.tokens import encoder
from dwkeeper.llm.words import by_size, word_hashes
from dwkeeper.sources.scratch import materialize

FEATURES, AXES, BITS = 256, 3, 16
_PROJECTION = np.random.default_rng(11).standard_normal((FEATURES, AXES))
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
           "sequence_length long")


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of integer points (n, axes) with ``bits`` bits an axis."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(axes):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_positions(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text's hashed word counts; texts without words share one."""
    words, bounds = word_hashes(texts, lower=True)
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(owner * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64),
                         minlength=n * FEATURES).reshape(n, FEATURES)
    vectors = np.log1p(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    spread = np.clip((vectors @ _PROJECTION) / 6 + 0.5, 0, 1)
    return hilbert_key((spread * ((1 << BITS) - 1)).astype(np.int64))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions on the curve, and for a row that repeats the one before it the next lap along it."""
    last, lap = None, 0
    for batch in by_size(batches):
        laps = []
        for row in zip(batch["doc_id"].to_pylist(), (hash(t.as_py()) for t in batch["text"])):
            last, lap = row, lap + 1 if row == last else 0
            laps.append(lap)
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": batch["text"], "lap": pa.array(laps, pa.int32()),
                               "position": pa.array(curve_positions(batch["text"]), pa.int64())})


class _Sequences:
    """Cuts running ids into sequences; ``done`` holds the pieces of full ones."""

    def __init__(self, number: int, length: int):
        self.number, self.lengths = number, repeat(length)
        self.length, self.filled, self.open, self.done = length, 0, [], []

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        at = 0
        while at < len(ids):
            part = ids[at:at + 4 * (self.length - self.filled)]
            self.open.append((doc_id, start + at // 4, len(part) // 4, part, total, self.number, self.filled, self.length))
            at, self.filled = at + len(part), self.filled + len(part) // 4
            if self.filled == self.length:
                self.done += self.open
                self.number, self.length, self.filled, self.open = self.number + 1, next(self.lengths), 0, []

    def close(self) -> None:
        """Cut the last, unfilled sequence anew into lengths that are powers of two."""
        left, rest = self.filled, self.open
        sizes = [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
        self.lengths = iter([*sizes, 0])
        self.length, self.filled, self.open = next(self.lengths), 0, []
        for doc_id, start, _, part, total, *_ in rest:
            self.add(doc_id, start, part, total)

    def take(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        columns = zip(*done) if done else [()] * 8
        names = [c.split()[0] for c in _PIECES.split(", ")]
        return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                for n, c in zip(names, columns)], names)


def _cut(tokenizer: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, struct.pack("<I", end_id)
        sequences = _Sequences(TaskContext.get().partitionId() << 33, length)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                sequences.add(doc_id, 0, ids, len(ids) // 4)
                if len(sequences.done) > 4096:
                    yield sequences.take()
        sequences.close()
        yield sequences.take()
    return run


def pack(documents: DataFrame, tokenizer: str, end_id: int, length: int = 1024) -> DataFrame:
    """Pieces of ``documents (doc_id, text)`` placed in sequences of ``length`` tokens.

    Each document's ids are closed by ``end_id``; an empty or null text is that id alone. A row
    is one piece: ids ``start`` to ``start + length`` of its document, at ``offset`` of
    ``sequence_id``. Every sequence is full; what is left at the end of a range of the curve
    makes a few shorter ones whose lengths are powers of two. Repeated rows are packed as often
    as they are given, far apart where they follow each other in ``documents``, and very many equal texts are spread over ranges by ``doc_id``.
    """
    placed = materialize(documents.select("doc_id", "text").mapInArrow(
        _place, "doc_id long, text string, lap int, position long"), "placed")
    order = ["lap", "position", F.xxhash64("doc_id")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order, "doc_id").mapInArrow(
        _cut(tokenizer, end_id, length), _PIECES)
