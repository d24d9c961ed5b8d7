import datetime as dt
import json
from collections import defaultdict

from tests import brute
from tierflow.functions.json_paths import page_paths
from tierflow.jobs.schema_discovery import field_types
from tierflow.queries import landing_reports

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array",
         type(None): "null"}


def _walk(value, path, found):
    if path:
        found.add((path, TYPES[type(value)]))
    if isinstance(value, dict):
        for key, inner in value.items():
            _walk(inner, f"{path}.{key}" if path else key, found)
    elif isinstance(value, list):
        for inner in value:
            _walk(inner, f"{path}[]", found)


def test_fields_of_landed_records(spark, odd):
    seen = defaultdict(list)
    for row in brute.distinct_fetches(brute.rows(odd, "page_fetches")):
        for element in brute.parsed(row) or []:
            if isinstance(element, dict):
                found = set()
                _walk(element, "", found)
                for key in found:
                    seen[key].append(row["fetch_date"])
    want = {key: (len(dates), min(dates), max(dates)) for key, dates in seen.items()}
    got = landing_reports.raw_schema_discovery_job(spark, odd).collect()
    assert {(r.path, r.json_type): (r.records, r.first_seen, r.last_seen) for r in got} == want
    assert len(got) == len(want)


def test_paths_of_nested_values():
    """Made-up page: nested and repeated keys, empty arrays, elements that are no records."""
    body = json.dumps([{"a": [{"b": 1}, {"b": True}, []], "a[]": "x", "": None}, 7, [{"c": 1}], {}, {"a": []}])
    assert sorted(page_paths(body)) == [
        ("", "null", 1), ("a", "array", 2), ("a[]", "array", 1), ("a[]", "object", 1), ("a[]", "string", 1),
        ("a[].b", "boolean", 1), ("a[].b", "number", 1),
    ]
    assert sorted(page_paths('[{"k": 1, "k": "1"}]')) == [("k", "number", 1), ("k", "string", 1)]
    assert page_paths('{"k": 1}') == page_paths("[") == page_paths("") == []


def test_conflicting_types_are_named(spark):
    day = dt.date(2024, 1, 1)
    rows = [("x", "string", 5, day, day), ("x", "number", 9, day, day), ("y", "string", 1, day, day),
            ("y", "null", 3, day, day)]
    fields = spark.createDataFrame(rows, "path string, json_type string, records long, first date, last date")
    assert {r.path: (r.types, r.conflict) for r in field_types(fields).collect()} == {
        "x": (["number", "string"], True), "y": (["null", "string"], False)
    }
