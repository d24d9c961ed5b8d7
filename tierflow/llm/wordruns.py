"""Words of whole text columns as Arrow strings, cut at given separator bytes.

Texts are taken in blocks of a few megabytes (a longer text is a block of its
own), and ASCII capitals are lower-cased.  Separators are ASCII bytes, which
never occur inside a multi-byte character.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierflow.llm.textblocks import text_buffers

BLOCK_BYTES = 4 << 20


def byte_set(members: bytes) -> np.ndarray:
    """Which of the 256 byte values are members."""
    marks = np.zeros(256, bool)
    marks[list(members)] = True
    return marks


@dataclass
class WordRuns:
    """The words of some consecutive texts, in order."""

    first: int  #: number of the first text in the column
    texts: int  #: how many texts
    words: pa.LargeStringArray
    text_of: np.ndarray  #: for each word, its text's number within the block
    place: np.ndarray  #: rises by 1 from word to word, and by more where a piece ends


def word_runs(
    column: pa.Array, separators: np.ndarray, breaks: np.ndarray | None = None, block_bytes: int = BLOCK_BYTES
) -> Iterator[WordRuns]:
    """The words between ``separators``; ``breaks`` are those separators that also
    end a piece, as every text's end does."""
    data, offsets = text_buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = max(last, first + 1)
        yield _runs(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], separators, breaks)
        first = last


def _runs(first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, breaks: np.ndarray | None) -> WordRuns:
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    # Where two texts meet inside a run of letters, one word ends and the next begins.
    split = edges[inside[edges] & inside[edges - 1]]
    outer = [[0]] * (len(data) > 0 and bool(inside[0])) + [[len(data)]] * (len(data) > 0 and bool(inside[-1]))
    bounds = np.sort(np.concatenate([change, split, split, *outer]).astype(np.int64))
    count = len(bounds) // 2
    starts = bounds[0::2]
    # Every other string between the bounds is a word, the rest is what lies between words.
    strings = pa.LargeStringArray.from_buffers(
        max(2 * count - 1, 0), pa.py_buffer(bounds if count else np.zeros(1, np.int64)), pa.py_buffer(data)
    )
    words = strings.take(pa.array(np.arange(0, 2 * count, 2)))
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    place = np.arange(count) + text_of
    if breaks is not None:
        place = place + np.cumsum(breaks[data], dtype=np.int32)[starts]
    return WordRuns(first, len(offsets) - 1, words, text_of, place)
