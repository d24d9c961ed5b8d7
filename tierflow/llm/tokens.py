"""Token ids of whole text columns, by a public word BPE tokenizer.

The tokenizer drops white space and never joins characters across it, so a
text's ids are those of its words in a row.  Invented or rare words aside, a
column repeats its words often: each distinct one is encoded once per task.
Plain Latin words go to the tokenizer's model directly, in the form its
normaliser and byte-level step would give them; all others take the full way.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierflow.llm.textblocks import text_buffers

END_ID = 1
_SLICE_BYTES = 8 << 20
_MOST_KEPT = 1_000_000


def _byte_characters() -> dict[int, str]:
    """Characters that stand for the bytes 0 to 255 in byte-level vocabularies:
    printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}


#: Closes a word without joining its letters: any ASCII punctuation.
_TAIL = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Letters whose normal form is one letter; the dotted capital I has two.
_LATIN = "^[A-Za-zÀ-ÖØ-öø-įıĲ-ɏ]+$"


class WordEncoder:
    """Ids of distinct words, as little-endian 32-bit numbers, remembered."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        self.known: dict[str, bytes] = {}

    def full(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def letters(self, lower: str) -> bytes:
        found = self.known.get(lower)
        if found is None:
            if len(self.known) >= _MOST_KEPT:
                self.known.clear()
            form = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.characters)
            found = self.known[lower] = array("I", [t.id for t in self.model.tokenize(form)]).tobytes()
        return found

    def __call__(self, words: pa.StringArray) -> list[bytes]:
        cores = pc.utf8_rtrim(words, characters=_TAIL)
        plain = pc.and_(pc.match_substring_regex(cores, _LATIN), pc.utf8_is_alpha(cores))
        lower = pc.if_else(plain, pc.utf8_lower(cores), None).dictionary_encode()
        ids = [self.letters(w) for w in lower.dictionary.to_pylist()]
        tails: dict[str, bytes] = {"": b""}
        found = []
        columns = (words, pc.utf8_length(cores), lower.indices)
        for word, length, at in zip(*(c.to_pylist() for c in columns), strict=True):
            if at is None:
                found.append(self.full(word))
                continue
            tail = word[length:]
            if tail not in tails:
                tails[tail] = self.full(tail)
            found.append(ids[at] + tails[tail])
        return found


def encode_column(texts: pa.Array, encode: WordEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the column in turn: all ids, and where each text's begin.
    Every text ends with ``END_ID``; a null text has only that."""
    texts = texts.fill_null("")
    offsets = text_buffers(texts)[1]
    ending = array("I", [END_ID]).tobytes()
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = max(last, first + 1)
        split = pc.ascii_split_whitespace(texts.slice(first, last - first))
        words = split.flatten().dictionary_encode()
        parts = [*encode(words.dictionary), ending]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ids = np.frombuffer(b"".join(parts), np.uint32)
        begins = np.cumsum(sizes) - sizes
        # The words of each text and its ending, as indexes into parts.
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        order = np.full(int(ends[-1]), len(parts) - 1, np.int64)
        is_word = np.ones(len(order), bool)
        is_word[ends - 1] = False
        order[is_word] = words.indices.to_numpy()
        lengths = sizes[order]
        upto = np.cumsum(lengths)
        stream = ids[np.arange(int(upto[-1])) + np.repeat(begins[order] - upto + lengths, lengths)]
        yield stream, np.concatenate([[0], upto[ends - 1]])
        first = last
