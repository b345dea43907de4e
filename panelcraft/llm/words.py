"""Finds and hashes the words of many texts at once with numpy.

A word is a run of bytes other than the separators, by default space and the controls
0x09 to 0x0D.  Those bytes never occur inside a multi-byte UTF-8 character, so the scan
works on the bytes of an Arrow string column without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text and number of texts handled together; bounds a task's memory.
PIECE_BYTES, PIECE_ROWS = 1 << 20, 4096

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_STEP = 4096  # powers are products of two small tables, so long texts need no large ones


class Words(NamedTuple):
    """The words of several texts.  ``first[i]`` is the index of the first word of
    text i, and ``first[-1]`` the number of words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with a bounded amount of text (one row at least)."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        to = min(to, at + PIECE_ROWS)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset of each text; null counts as empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_of(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


_LOW, _LOW_INVERSE = (_powers_of(b, _STEP) for b in (_BASE, pow(_BASE, -1, 2**64)))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
    n = len(data) // _STEP + 1
    high, high_inverse = (_powers_of(pow(_BASE, k, 2**64), n) for k in (_STEP, -_STEP))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * np.multiply.outer(high, _LOW).reshape(-1)[: len(data)], out=sums[1:])
    back = high_inverse[starts // _STEP] * _LOW_INVERSE[starts % _STEP]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def find_words(texts: pa.Array, lower: bool = True, separators: np.ndarray = SPACE) -> Words:
    """All words of ``texts`` with their hashes; ``lower`` ignores the case of A to Z."""
    data, offsets = text_bytes(texts)
    space = separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, first, span_hashes(data, starts, ends, _BYTE_LOWER if lower else _BYTE))
