"""Marked spans of a text, and how they are written down."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    """A kind and the code points it covers, end exclusive."""

    kind: str
    start: int
    end: int


def join_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def apart_from(spans: Iterable[Span], others: Iterable[Span]) -> list[Span]:
    """Those of ``spans`` that touch none of ``others``."""
    taken = list(others)
    return [s for s in spans if all(s.end <= t.start or s.start >= t.end for t in taken)]
