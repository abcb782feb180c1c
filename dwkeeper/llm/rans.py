"""Static range asymmetric numeral systems over token ids, many lanes at a time.

Lane ``j`` of a block codes ids ``j, j + lanes, j + 2 * lanes, ...``. All lanes share one
frequency table and one stream of 32-bit words, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

PRECISION = 20
LANES = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Table:
    """Frequencies of ids ``0..n-1`` that add up to ``2 ** PRECISION``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint32)
        self.width = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.width)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Table:
        """Scale counts; every id that occurs keeps a frequency of one at least."""
        used = counts > 0
        free = (1 << PRECISION) - int(used.sum())
        if free < 0:
            raise ValueError(f"more than {1 << PRECISION} different ids")
        scaled = used + (counts * (free / max(1, int(counts.sum())))).astype(np.int64)
        scaled[np.argmax(scaled)] += (1 << PRECISION) - int(scaled.sum())
        return cls(scaled)


def encode(ids: np.ndarray, table: Table, lanes: int = LANES) -> bytes:
    """The lanes' end states, then the words in the order in which decoding reads them."""
    lanes = max(1, min(lanes, len(ids)))
    state = np.full(lanes, _LOW, np.uint64)
    shift, limit = np.uint64(PRECISION), np.uint64(63 - PRECISION)
    words = []
    for begin in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
        row = ids[begin:begin + lanes]
        x, width = state[:len(row)], table.width[row]
        full = x >= (width << limit)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // width
        state[:len(row)] = (whole << shift) + (x - whole * width) + table.start[row]
    return state.astype("<u8").tobytes() + b"".join(w.astype("<u4").tobytes() for w in reversed(words))


def decode(data: bytes, count: int, table: Table, lanes: int = LANES) -> np.ndarray:
    """The ``count`` ids that :func:`encode` was given."""
    lanes = max(1, min(lanes, count))
    state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
    words, at = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64), 0
    out = np.empty(count, np.uint32)
    mask, shift = np.uint64((1 << PRECISION) - 1), np.uint64(PRECISION)
    for begin in range(0, count, lanes):
        x = state[:min(lanes, count - begin)]
        slot = x & mask
        row = table.symbol[slot]
        out[begin:begin + lanes] = row
        x = table.width[row] * (x >> shift) + slot - table.start[row]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | words[at:at + len(empty)]
        at += len(empty)
        state[:len(x)] = x
    return out
