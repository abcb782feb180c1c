"""Words and word windows of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes that holds no space, tab, line feed, vertical tab, form feed or
carriage return. Hashing works on the column's byte buffer in slices that stay in the
processor's cache, so memory does not depend on how long a text is, and no Python object
is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * SLICE_BYTES), _powers(_BASE_INVERSE, 2 * SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _is_space(data: np.ndarray) -> np.ndarray:
    return ((data - np.uint8(9)) < 5) | (data == 32)


def by_size(batches: Iterator[pa.RecordBatch], most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in pieces of about ``most`` bytes of ``text``, one row at least.

    Array work on a piece then needs a small multiple of that, or of one long text, in memory.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``lower`` reads A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    edges = np.unique(offsets)
    hashes, firsts, begin = [], [], 0
    while begin < len(data):
        end = _slice_end(data, edges, begin)
        part = data[begin:end]
        solid = ~_is_space(part)
        if lower:
            part = part + ((part - np.uint8(65)) < 26) * np.uint8(32)
        cut = np.zeros(len(part) + 1, bool)
        cut[edges[np.searchsorted(edges, begin):np.searchsorted(edges, end, "right")] - begin] = True
        cut[0] = cut[-1] = True
        before, after = cut[:-1].copy(), cut[1:].copy()
        before[1:] |= ~solid[:-1]
        after[:-1] |= ~solid[1:]
        start, stop = np.flatnonzero(solid & before), np.flatnonzero(solid & after) + 1
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (_powers(_BASE, len(part)),
                                                               _powers(_BASE_INVERSE, len(part)))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=total[1:])
        hashes.append(mix((total[stop] - total[start]) * down[start] + (stop - start).astype(np.uint64)))
        firsts.append(start + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def _slice_end(data: np.ndarray, edges: np.ndarray, begin: int) -> int:
    """The first word boundary at least ``SLICE_BYTES`` after ``begin``."""
    end = begin + SLICE_BYTES
    if end >= len(data):
        return len(data)
    edge = int(edges[np.searchsorted(edges, end)])
    while end < edge:
        space = np.flatnonzero(_is_space(data[end:min(end + 4096, edge)]))
        if len(space):
            return end + int(space[0])
        end += 4096
    return edge


def windows(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words within a text, in order, and the texts' bounds.

    A text with fewer words has one window, its whole sequence; one without words has none.
    """
    size = np.diff(bounds)
    count = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    out_bounds = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], count)
    length = np.repeat(np.minimum(size, width), count)
    out = length.astype(np.uint64)
    for k in range(width):
        word = words[np.minimum(first + k, len(words) - 1)] if len(words) else words
        out = np.where(k < length, mix(out + word) * np.uint64(_BASE), out)
    return out, out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the texts' new bounds."""
    values = values.copy()
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[begin:end].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words per text, A-Z read as a-z, as sorted hashes and bounds."""
    return distinct(*windows(*word_hashes(texts, lower=True), width))
