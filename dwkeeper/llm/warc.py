"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a seek table in a skippable frame
at the end of each bundle lists the frames, so any Zstandard tool can still read the whole file.
The index tells for each record in which frame it lies and where in it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.llm.files import create, open_file
from dwkeeper.sources.scratch import materialize

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30
LEAST_REVISIT = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, path string, frame long, frame_bytes long, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    return None if name in (None, "<urn:page:none>") else int(name[10:-1])


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC/1.1 record around an HTTP response; a revisit holds the HTTP header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
             f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        escaped = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {escaped}")
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_name(refers_to)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """``(headers, HTTP header, payload)`` of each record from ``at`` on."""
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(headers["Content-Length"])
        http, _, payload = data[end + 4:at].partition(b"\r\n\r\n")
        yield headers, http, payload
        at += 4


class _Bundle:
    """Collects records into frames; ``index`` gets a row for each record."""

    def __init__(self, folder: str):
        self.path, self.out = create(folder, ".warc.zst")
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frames, self.index, self.records, self.size, self.position = [], [], [], 0, 0

    def add(self, page_id: int | None, data: bytes) -> None:
        self.records.append((page_id, data))
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.records:
            frame, offset = self.compress(b"".join([d for _, d in self.records])), 0
            for page_id, data in self.records:
                self.index.append((page_id, self.path, self.position, len(frame), offset, len(data)))
                offset += len(data)
            self.out.write(frame)
            self.frames.append((len(frame), self.size))
            self.position, self.records, self.size = self.position + len(frame), [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table +
                       struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()
        columns = [c.split() for c in _INDEX.split(", ")]
        return pa.record_batch([pa.array(x, pa.string() if kind == "string" else pa.int64())
                                for x, (_, kind) in zip(zip(*self.index), columns)], [n for n, _ in columns])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)``; returns the index of records.

    Among rows with the same payload of at least ``LEAST_REVISIT`` bytes, those with the smallest
    ``page_id`` are responses and the others revisits that refer to it; shorter payloads are
    always responses. A null html is an empty payload, a null url leaves its header out. Rows
    with a null ``page_id`` come last. The index is written beside the bundles, so reading it
    again writes nothing anew.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = pages.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n")
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    rows = pages.join(first, "digest", "left").select(
        "page_id", "url", "digest", "refers_to", revisit.alias("revisit"),
        "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, digest, refers_to, again, payload in zip(*(
                    batch[n] for n in ("page_id", "url", "digest", "refers_to", "revisit", "payload"))):
                bundle = bundle or _Bundle(folder)
                page_id = page_id.as_py()
                bundle.add(page_id, record(page_id, url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(),
                                           again.as_py(), date))
                if bundle.position >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return materialize(rows.mapInArrow(run, _INDEX), "warc-index")


def _parsed(headers: dict[str, str], http: bytes, payload: bytes) -> tuple:
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return (_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
            _page(headers.get("WARC-Refers-To")), size, digest, None if revisit else payload)


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles in an index, frames in parallel; ``payloads`` false leaves them null.

    Responses are checked against their digest. A revisit has the size and digest of the full
    payload and a null ``payload``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [c.split() for c in _RECORD.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        for batch in batches:
            for frame in batch.to_pylist():
                with open_file(frame["path"]) as file:
                    file.seek(frame["frame"])
                    data = zstandard.ZstdDecompressor().decompress(file.read(frame["frame_bytes"]))
                rows = [_parsed(*r) for r in parse(data)]
                rows = rows if payloads else [(*r[:-1], None) for r in rows]
                yield pa.record_batch([pa.array(x, kinds[kind]) for x, (_, kind) in zip(zip(*rows), columns)],
                                      [n for n, _ in columns])

    frames = index.select("path", "frame", "frame_bytes").distinct()
    return frames.repartition(max(1, frames.count() // 16)).mapInArrow(run, _RECORD)


def read_record(entry: dict) -> tuple:
    """One record by its index row, decompressing its frame alone."""
    with open_file(entry["path"]) as file:
        file.seek(entry["frame"])
        data = zstandard.ZstdDecompressor().decompress(file.read(entry["frame_bytes"]))
    return _parsed(*next(parse(data[entry["offset"]:entry["offset"] + entry["length"]])))
