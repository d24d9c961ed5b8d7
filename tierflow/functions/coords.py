"""Lenient text-to-float casting of coordinates.

Text is trimmed of white space and read as a decimal or exponent number, or
as the words NaN or Infinity with an optional sign in any case.  The nearest
32-bit float is taken (Spark's string-to-float cast rounds once, directly to
float), a value beyond the float range becomes infinity of its sign, and
anything else -- empty text, comma decimals, other words, null -- is null.
There is no range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.keys import strip_space

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN = r"^(?i)[+-]?nan$"
_POS_INF = r"^(?i)\+?infinity$"
_NEG_INF = r"^(?i)-infinity$"


def lenient_float(col: Column | str) -> Column:
    text = strip_space(F.col(col) if isinstance(col, str) else col)
    return (
        F.when(text.rlike(_NUMBER), text.try_cast("float"))
        .when(text.rlike(_NAN), F.lit(float("nan")).cast("float"))
        .when(text.rlike(_POS_INF), F.lit(float("inf")).cast("float"))
        .when(text.rlike(_NEG_INF), F.lit(float("-inf")).cast("float"))
    )


def coordinate_class(lat_text: Column, lon_text: Column) -> Column:
    """One quality class per record, checked in order: missing, unparseable,
    non_finite, out_of_range, ok."""
    lat, lon = lenient_float(lat_text), lenient_float(lon_text)

    def non_finite(x: Column) -> Column:
        return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))

    return (
        F.when(lat_text.isNull() | lon_text.isNull(), "missing")
        .when(lat.isNull() | lon.isNull(), "unparseable")
        .when(non_finite(lat) | non_finite(lon), "non_finite")
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), "out_of_range")
        .otherwise("ok")
    )
