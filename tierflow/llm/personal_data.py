"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact forms are found by pattern and always reported.  A character tagger
(bidirectional LSTM with CRF transitions) adds what the patterns miss, such as a
phone number without its plus sign.  It learns from the patterns' spans in at
most ``sample_rows`` documents, together with copies of them whose separators
are changed.

Every span of these kinds has a digit or ``@``, so the tagger reads the text
around each of these, in overlapping windows.  Each window is decoded, and a
character takes its tag from the window in whose middle it lies nearest; spans
are then read off the joined tags.  An added span must hold a plausible number
of digits and must not touch an exact one.

Whole texts are read.  A null text counts as empty and has no spans.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.char_tagger import PAD, CharTagger, symbols
from tierflow.llm.spans import Span, apart_from, digest, join_spans
from tierflow.llm.tables import map_batches, table

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 96, 48, 32
SAMPLE_ROWS = 3_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """The name before each ``@`` is read backwards, so that a long text without
    breaks takes no longer than others."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _NAME:
            start -= 1
        if start < m.start():
            found.append(Span("email", start, m.end()))
            free = m.end()
    return found


def exact_forms(text: str) -> list[Span]:
    """By kind, then start."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
            found.append(Span("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(Span("phone", m.start(), m.end()))
    return found


def regions(text: str) -> list[tuple[int, int]]:
    """The stretches around digits and ``@``, apart from each other."""
    found: list[tuple[int, int]] = []
    for m in _SEED.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def windows_of(values: np.ndarray) -> np.ndarray:
    """Overlapping windows over one region, the last one padded."""
    count = max(1, -(-(len(values) - WINDOW) // STRIDE) + 1)
    padded = np.full((count - 1) * STRIDE + WINDOW, PAD, values.dtype)
    padded[: len(values)] = values
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def join_windows(tags: np.ndarray, length: int) -> np.ndarray:
    """One tag per character, from the window whose middle is nearest."""
    at = np.arange(length)
    nearest = np.clip((at - (WINDOW - STRIDE) // 2) // STRIDE, 0, len(tags) - 1)
    return tags[nearest, at - nearest * STRIDE]


def read_spans(tags: np.ndarray, start: int) -> list[Span]:
    """Maximal runs of one kind; a first-character tag begins a new span."""
    found: list[Span] = []
    kind = np.where(tags > 0, (tags - 1) // 2, -1)
    begins = (kind >= 0) & ((tags % 2 == 1) | (np.append(-1, kind[:-1]) != kind))
    for at in np.flatnonzero(begins):
        end = at + 1
        while end < len(kind) and kind[end] == kind[at] and not begins[end]:
            end += 1
        found.append(Span(KINDS[kind[at]], start + int(at), start + int(end)))
    return found


def _plausible(text: str, span: Span) -> bool:
    part = text[span.start : span.end]
    digits = _NOT_DIGIT.sub("", part)
    if span.kind == "email":
        return "@" in part and "." in part.partition("@")[2]
    if span.kind == "ip":
        groups = re.findall(r"[0-9]+", part)
        return len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    if span.kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and not re.search(r"[A-Za-z]", part)


def tag_texts(texts: list[str], tagger: CharTagger, batch: int = 512) -> list[list[Span]]:
    """The tagger's spans in each text."""
    places, parts = [], []
    for n, text in enumerate(texts):
        for start, end in regions(text):
            found = windows_of(symbols(text[start:end]))
            places.append((n, start, end - start, len(found)))
            parts.append(found)
    spans: list[list[Span]] = [[] for _ in texts]
    if not parts:
        return spans
    every = np.concatenate(parts)
    tags = np.concatenate([tagger.decode(every[i : i + batch]) for i in range(0, len(every), batch)])
    first = 0
    for n, start, length, count in places:
        joined = join_windows(tags[first : first + count], length)
        spans[n] += [s for s in read_spans(joined, start) if _plausible(texts[n], s)]
        first += count
    return spans


def _varied(text: str, span: Span) -> str | None:
    """The same datum written in a way that the patterns do not know."""
    part = text[span.start : span.end]
    if span.kind == "phone":
        return part.replace("+", "", 1)
    if span.kind == "card":
        return ".".join(re.findall(r"[0-9]{1,4}", _NOT_DIGIT.sub("", part)))
    if span.kind == "email":
        return part.replace("@", " @ ")
    return None


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows with their tags, from the exact spans and from varied copies."""
    windows, tags = [], []

    def add(text: str, spans: list[Span]) -> None:
        marks = np.zeros(len(text), np.int8)
        for s in spans:
            tag = 2 * KINDS.index(s.kind) + 1
            marks[s.start : s.end] = tag + 1
            marks[s.start] = tag
        kinds = symbols(text)
        for start, end in regions(text):
            windows.append(windows_of(kinds[start:end]))
            tags.append(windows_of(marks[start:end]))

    for text in texts:
        spans = exact_forms(text)
        # Where kinds overlap, the later one in KINDS is learned.
        add(text, spans)
        for s in spans:
            if varied := _varied(text, s):
                before, after = text[max(0, s.start - MARGIN) : s.start], text[s.end : s.end + MARGIN]
                if not _SEED.search(before + after):
                    add(before + varied + after, [Span(s.kind, len(before), len(before) + len(varied))])
    if not windows:
        return np.zeros((0, WINDOW), np.int8), np.zeros((0, WINDOW), np.int8)
    return np.concatenate(windows), np.concatenate(tags)


def fit_tagger(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CharTagger | None:
    """A tagger trained on sampled documents; None if none has a digit or ``@``."""
    worth = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    chosen = worth.select(F.xxhash64("doc_id", "text").alias("order")).orderBy("order").limit(sample_rows)
    last = chosen.agg(F.max("order")).first()[0]
    if last is None:
        return None

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, tags = training_windows(batch.column("text").to_pylist())
        return pa.RecordBatch.from_arrays(
            [pa.array([w.astype(np.int8).tobytes() for w in x], pa.binary()) for x in (windows, tags)], names=["windows", "tags"]
        )

    sample = worth.where(F.xxhash64("doc_id", "text") <= last)
    rows = map_batches(sample, work, "windows binary, tags binary").orderBy("windows", "tags").toArrow()
    windows, tags = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int8).reshape(-1, WINDOW) for c in ("windows", "tags"))
    tagger = CharTagger(tags=1 + 2 * len(KINDS))
    tagger.fit(windows.astype(np.int64), tags.astype(np.int64))
    return tagger


def scan_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Per document: counts of each exact form, their digest, and all spans."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("text")
        worth = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)
        at = np.flatnonzero(worth.to_numpy(zero_copy_only=False))
        texts = column.take(pa.array(at)).to_pylist()
        exact: list[list[Span]] = [[] for _ in range(len(column))]
        every = list(exact)
        tagged = tag_texts(texts, tagger) if tagger else [[] for _ in texts]
        for row, text, added in zip(at, texts, tagged, strict=True):
            exact[row] = exact_forms(text)
            spans = exact[row] + apart_from(added, exact[row])
            every[row] = sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))
        counts = [pa.array([sum(s.kind == kind for s in spans) for spans in exact], pa.int64()) for kind in KINDS]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *counts,
                pa.array([digest(join_spans(spans)) for spans in exact], pa.string()),
                pa.array([join_spans(spans) for spans in every], pa.string()),
            ],
            names=["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(
        docs.select("doc_id", "text"), work, f"doc_id {kind}, {counts}, base_sha256 string, spans string"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    docs = table(spark, folder, "documents")
    return scan_personal_data(docs, fit_tagger(docs))
