"""Token ids of a corpus in compressed files that can be decoded in parallel.

A file holds, in this order: the magic bytes; the frequency table shared by all its blocks;
the blocks; an index with one checkpoint per block (position, sizes and checksum); the lengths
of index and table; the magic bytes again. A block holds whole documents and can be read with
nothing but the table. Tables and indexes are Arrow streams.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.llm.files import create, open_file
from dwkeeper.llm.rans import Table, decode, encode
from dwkeeper.llm.tokens import encoder
from dwkeeper.sources.scratch import materialize

MAGIC = b"TOKRANS1"
BLOCK_IDS = 1 << 18
FILE_IDS = 1 << 25
#: Words whose ids a worker remembers, at about 250 bytes each.
REMEMBERED = 1_200_000
_TAIL = struct.Struct("<QQ8s")
_MANIFEST = ("path string, part int, number int, block int, position long, bytes long, documents long, "
             "ids long, before long, checksum long")


def _stream(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def _write_file(folder: str, part: int, number: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    """Write one file and return its index."""
    ids = [np.frombuffer(t, "<u4") for t in texts]
    table = Table.of_counts(np.bincount(np.concatenate(ids)))
    path, out = create(folder, ".tokens")
    index, before, first, size = [], 0, 0, 0
    with out:
        head = _stream(pa.record_batch({"frequency": table.frequencies}))
        out.write(MAGIC + head)
        position = len(MAGIC) + len(head)
        for k, own in enumerate(ids):
            size += len(own)
            if size < BLOCK_IDS and k + 1 < len(ids):
                continue
            names = _stream(pa.record_batch({"doc_id": pa.array(doc_ids[first:k + 1], pa.int64()),
                                             "ids": pa.array([len(x) for x in ids[first:k + 1]], pa.int64())}))
            block = struct.pack("<Q", len(names)) + names + encode(np.concatenate(ids[first:k + 1]), table)
            out.write(block)
            index.append((path, part, number, len(index), position, len(block), k + 1 - first, size, before,
                          zlib.crc32(block)))
            position, before, first, size = position + len(block), before + size, k + 1, 0
        columns = [c.split()[0] for c in _MANIFEST.split(", ")]
        kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
        rows = pa.record_batch([pa.array(x, kinds[c.split()[1]]) for x, c in zip(zip(*index), _MANIFEST.split(", "))],
                               columns)
        foot = _stream(rows)
        out.write(foot + _TAIL.pack(len(foot), len(head), MAGIC))
    return rows


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``documents (doc_id, text)`` into files under ``folder``; returns their block index.

    Files and blocks follow ascending ``doc_id``, null first; rows that share one keep together
    in no set order. ``end_id`` closes each document, also an empty or null text. The index is
    written beside the files, so that reading it again writes nothing anew.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size, doc_ids, texts = TaskContext.get().partitionId(), 0, 0, [], []
        encode_text, end = encoder(tokenizer, REMEMBERED).encode, struct.pack("<I", end_id)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(encode_text(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= FILE_IDS:
                    yield _write_file(folder, part, number, doc_ids, texts)
                    number, size, doc_ids, texts = number + 1, 0, [], []
        if texts:
            yield _write_file(folder, part, number, doc_ids, texts)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, _MANIFEST), "token-index")


@lru_cache(maxsize=4)
def _table(path: str) -> Table:
    with open_file(path) as file:
        file.seek(file.size() - _TAIL.size)
        _, head, magic = _TAIL.unpack(file.read())
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        file.seek(len(MAGIC))
        return Table(pa.ipc.open_stream(file.read(head)).read_all()["frequency"].to_numpy())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["path"]) as file:
                file.seek(row["position"])
                block = file.read(row["bytes"])
            if zlib.crc32(block) != row["checksum"]:
                raise ValueError(f"block {row['block']} of {row['path']} is damaged")
            names = struct.unpack_from("<Q", block)[0]
            documents = pa.ipc.open_stream(block[8:8 + names]).read_all()
            ids = decode(block[8 + names:], row["ids"], _table(row["path"])).astype("<u4").tobytes()
            ends = np.cumsum(documents["ids"].to_numpy())
            starts = ends - documents["ids"].to_numpy()
            yield pa.record_batch({
                "doc_id": documents["doc_id"].combine_chunks(), "start": pa.array(starts + row["start"], pa.int64()),
                "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files of a block index.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` counts the ids of all
    documents before. Blocks are read in parallel, each from its checkpoint.
    """
    files = index.groupBy("part", "number").agg(F.sum("ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part", "number")) - F.col("size")  # one row per file
    blocks = index.join(files.select("part", "number", before.alias("files_before")), ["part", "number"]).withColumn(
        "start", F.col("before") + F.col("files_before"))
    return blocks.repartition(max(1, index.count() // 4)).mapInArrow(_read, "doc_id long, start long, ids binary")
