"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as UTF-8 bytes with NumPy, so no Python string is made per
word. A word is a run of bytes other than space and the control characters
0x09-0x0D; every other character, whatever its script, belongs to a word.
Hashes are 64-bit and depend only on the word's bytes, so they agree between
tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about this many bytes, which bounds the
#: memory of a task whatever the size of an Arrow batch. One longer text is a
#: slice of its own.
SLICE_BYTES = 1_000_000

_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _power_tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) == 2 * SLICE_BYTES:  # the table for one very long text is not kept
            _power_tables[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first, end) row ranges of about ``limit`` text bytes each."""
    offsets = string_buffers(column)[1]
    first, n = 0, len(column)
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end
        first = end


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


class Words:
    """The words of consecutive texts.

    ``start`` and ``end`` are byte positions in ``data``; ``row`` numbers the
    texts from 0; ``first[r]`` is the index of text r's first word, with one
    more entry at the end.
    """

    def __init__(self, column: pa.Array):
        data, offsets = string_buffers(column)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        inside = ~_GAP[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        if len(inside):
            edge[0], edge[-1] = inside[0], inside[-1]
            np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
            # a text ends a word even if the next text begins with one
            cuts = self.offsets[1:-1]
            cuts = np.unique(cuts[(cuts > 0) & (cuts < len(inside))])
            glued = cuts[inside[cuts - 1] & inside[cuts]]
        else:
            glued = np.zeros(0, np.int64)
        at = np.flatnonzero(edge)
        if len(glued):
            at = np.sort(np.concatenate([at, glued, glued]))
        self.start, self.end = at[0::2], at[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self, lower_ascii: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower_ascii``, A-Z count as a-z."""
        data = self.data
        if lower_ascii:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=total[1:])
        shift = _powers(_BASE_INVERSE, len(data) + 1)[self.start]
        return mix((total[self.end] - total[self.start]) * shift + (self.end - self.start).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries, by first entry."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words) * _powers(_BASE, len(words)), out=total[1:])
    return mix((total[width:] - total[:n]) * _powers(_BASE_INVERSE, n) + np.uint64(width))
