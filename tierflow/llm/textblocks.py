"""Words, lines and shingles of whole text columns, found on the UTF-8 bytes.

An Arrow string column is cut into blocks of about a megabyte (a longer text
is a block of its own) and each block is handled with numpy as one byte array,
so no Python object is made per word.  A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; these bytes
never occur inside a multi-byte character.  Words and lines are identified by a
64-bit polynomial hash of their bytes.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base modulo 2^64, grown by doubling."""
    global _powers
    while len(_powers) < n:
        step = np.uint64(pow(_BASE, len(_powers), 1 << 64))
        _powers = np.concatenate([_powers, _powers * step])
    return _powers


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the row offsets into them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


class Block:
    """Some consecutive texts of a column: their bytes and what is found in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.rows = len(offsets) - 1

    def _segments(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes marked ``inside``, cut where a text ends: their first
        byte, length and hash."""
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[:-1]
        edges = edges[edges < len(inside)]
        begins[edges] = inside[edges]
        at = np.flatnonzero(inside)
        first = np.flatnonzero(begins[at])
        starts = at[first]
        lengths = np.diff(np.append(first, len(at)))
        if not len(starts):
            return starts, lengths, np.zeros(0, np.uint64)
        within = at - np.repeat(starts, lengths)
        values = _power_table(int(lengths.max()))[within]
        values *= self.data[at].astype(np.uint64) + np.uint64(1)
        return starts, lengths, mix64(np.add.reduceat(values, first))

    @cached_property
    def white(self) -> np.ndarray:
        return _WHITE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, byte length and hash of every word."""
        return self._segments(~self.white)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, byte length and hash of every line that is not empty."""
        return self._segments(self.data != 0x0A)

    def row_of(self, at: np.ndarray) -> np.ndarray:
        """The row that holds each byte position."""
        return np.searchsorted(self.offsets, at, side="right") - 1

    @cached_property
    def word_rows(self) -> np.ndarray:
        return self.row_of(self.words[0])

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each row has."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def per_row(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        found = np.bincount(rows, weights, minlength=self.rows)
        return found if weights is None else np.rint(found).astype(np.int64)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every run of ``n`` words within a text."""
        hashes, rows = self.words[2], self.word_rows
        count = len(hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total += hashes[k : k + count] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        whole = rows[:count] == rows[n - 1 :]
        return rows[:count][whole], mix64(total[whole])


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """The column as (first row, block) pairs; a text is never split."""
    data, offsets = text_buffers(texts)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = max(last, first + 1)
        part = offsets[first : last + 1]
        yield first, Block(data[part[0] : part[-1]], part - part[0])
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, np.unique(twice)) if len(twice) else np.zeros(len(keys), bool)
