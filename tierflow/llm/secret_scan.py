"""Secrets in texts: known forms, and strings of high sliding-window entropy.

Three known forms are found by pattern: assignments to names such as
``password``, access keys, and long hexadecimal strings.  Other candidates are
runs of 20 or more key characters.  A window of 20 characters
moves over each candidate; its Shannon entropy is kept up to date from the
counts of the character that enters and the one that leaves.  Windows above the
limit of the candidate's character class are joined into a span of kind
``entropy``, unless the allow-list names the candidate's form (numbers, UUIDs, and
names and paths made of words) or the span touches a known form.

Whole texts are scanned.  A null text counts as empty and has no spans.  Rows
that repeat others are scanned like them.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tierflow.llm.spans import Span, apart_from, digest, join_spans
from tierflow.llm.tables import map_batches, table

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Texts without a match here have no span of any kind.
_WORTH_READING = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{20}"

WINDOW = 20
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Least entropy in bits per character of a window, by the candidate's characters.
CLASSES = (
    ("hexadecimal", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("letters", re.compile(r"[A-Za-z]+"), 3.7),
    ("letters and digits", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)
#: Forms that look random but are no secrets.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r"[0-9+-]+"),  # numbers, dates, phone numbers
)
_SEPARATORS = re.compile(r"[+/_=-]+")
_NAME = re.compile(r"([A-Za-z]*)([0-9]*)")
_HUMP = re.compile(r"[A-Z]?[a-z]+|[A-Z]{3,}|[A-Z]")
_WEIGHT = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def is_name(part: str) -> bool:
    """A number, or words written together as in ``httpServerError404``: one word, or
    several of 3.7 letters or more on average, then at most four digits."""
    form = _NAME.fullmatch(part)
    if not form or not form[1]:
        return form is not None
    words = len(_HUMP.findall(form[1]))
    return len(form[2]) <= 4 and (words == 1 or len(form[1]) <= 2 or len(form[1]) >= 3.7 * words)


def is_allowed(candidate: str) -> bool:
    """Whether the allow-list names the form of ``candidate``, in linear time."""
    return any(form.fullmatch(candidate) for form in ALLOWED) or all(map(is_name, _SEPARATORS.split(candidate)))


def dense_parts(candidate: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches covered by windows whose entropy is at least ``limit``."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the window's characters
    parts: list[tuple[int, int]] = []
    for end, entering in enumerate(candidate, 1):
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n]
        start = end - window
        if start < 0:
            continue
        if math.log2(window) - total / window >= limit:
            if parts and parts[-1][1] >= start:
                parts[-1] = (parts[-1][0], end)
            else:
                parts.append((start, end))
        leaving = candidate[start]
        n = counts[leaving]
        counts[leaving] = n - 1
        total += _WEIGHT[n - 1] - _WEIGHT[n]
    return parts


def known_forms(text: str) -> list[Span]:
    found = [Span("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [Span("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=_place)


def random_strings(text: str) -> list[Span]:
    found = []
    for m in _CANDIDATE.finditer(text):
        candidate = m[0]
        if is_allowed(candidate):
            continue
        limit = next(least for _, kind, least in CLASSES if kind.fullmatch(candidate))
        found += [Span("entropy", m.start() + a, m.start() + b) for a, b in dense_parts(candidate, limit)]
    return found


def _place(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans of the known forms, and all spans, by start and then by kind."""
    base = known_forms(text or "")
    return base, sorted(base + apart_from(random_strings(text or ""), base), key=_place)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts of each known form, their digest, and all spans."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        worth = pc.fill_null(pc.match_substring_regex(texts, _WORTH_READING), False)
        found = [
            find_secrets(text.as_py()) if read else ([], [])
            for text, read in zip(texts, worth.to_pylist(), strict=True)
        ]
        counts = [
            pa.array([sum(s.kind == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS[:3]
        ]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *counts,
                pa.array([digest(join_spans(base)) for base, _ in found], pa.string()),
                pa.array([join_spans(spans) for _, spans in found], pa.string()),
            ],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", "text"),
        work,
        f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    return scan_secrets(table(spark, folder, "documents"))
