"""Which paths and value types the records of a page hold."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql.functions import udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_FOUND = ArrayType(StructType([
    StructField("path", StringType()), StructField("json_type", StringType()), StructField("records", LongType()),
]))


class _Object(list):
    """The (key, value) pairs of a JSON object, a repeated key included."""


def _json_type(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, _Object):
        return "object"
    return "array" if isinstance(value, list) else "number"


def record_paths(record: _Object) -> set[tuple[str, str]]:
    """(path, type) of every value inside ``record``: keys joined by full stops, with []
    for each step into an array."""
    found = set()
    open_values = [(key, value) for key, value in record]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _json_type(value)))
        if isinstance(value, _Object):
            open_values += [(f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def page_paths(body: str) -> list[tuple[str, str, int]]:
    """(path, type, number of records with it) over the objects in a JSON array."""
    try:
        elements = json.loads(body, object_pairs_hook=_Object, strict=False)
    except ValueError:
        return []
    if isinstance(elements, _Object) or not isinstance(elements, list):
        return []
    counts = Counter()
    for element in elements:
        if isinstance(element, _Object):
            counts.update(record_paths(element))
    return [(path, json_type, n) for (path, json_type), n in counts.items()]


@udf(returnType=_FOUND, useArrow=False)
def paths_in_page(body: str | None) -> list[tuple[str, str, int]]:
    """``page_paths`` of a column.  Bodies are long, so they come by the hundred and not in
    Arrow batches of ten thousand."""
    return page_paths(body or "")
