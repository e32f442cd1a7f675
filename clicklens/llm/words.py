"""Words of many texts as flat numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All helpers take whole texts; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """`data` holds all texts end to end; text t has the bytes from offsets[t] and the words from first[t]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without gaps, and where each text starts (one entry more than texts)."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, between: np.ndarray = WHITE) -> Words:
    """Find the words of every text in a string column; `between` marks the bytes that belong to none."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ordered pair (a, b), element by element."""
    with np.errstate(over="ignore"):
        out = (a ^ (a >> np.uint64(29))) * _MIX + b
        out = (out ^ (out >> np.uint64(32))) * _STEP
        return out ^ (out >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes at a time."""
    eight = np.ndarray(len(data) + 1, np.uint64, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    out = mixed((ends - starts).astype(np.uint64), np.uint64(1))
    live, at = np.arange(len(starts)), starts
    while len(live):
        left = ends[live] - at
        out[live] = mixed(out[live], eight[at] & _LOW_BYTES[np.minimum(left, 8)])
        more = left > 8
        live, at = live[more], at[more] + 8
    return out


def runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ..., n-1 for each n in `lengths`, end to end."""
    lengths = np.asarray(lengths, np.int64)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about `limit` bytes of text, at least one row each."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1][1:]
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
