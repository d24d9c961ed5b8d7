"""Normalised keys used to compare or link records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as in the (?U) flag of Java regular expressions.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def canonical_text(col: Column | str) -> Column:
    """Trimmed, then lower-cased by Unicode rules."""
    return F.lower(strip_space(col))


def name_key(col: Column | str) -> Column:
    """Lower-cased, trimmed, inner white-space runs folded to one space."""
    return F.regexp_replace(strip_space(F.lower(_c(col))), _INNER_SPACE, " ")


def phone_key(col: Column | str, min_digits: int = 7) -> Column:
    """The digits of a phone number, or null when fewer than ``min_digits``."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def host_key(col: Column | str) -> Column:
    """Host of a URL: lower-cased, without scheme, user, port, path or a leading www."""
    url = F.lower(strip_space(col))
    host = F.regexp_extract(
        url, r"^(?:[a-z][a-z0-9+.\-]*://)?(?:[^@/?#]*@)?([^/?#:]*)", 1
    )
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(F.length(host) > 0, host)
