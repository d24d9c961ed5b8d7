import math
from collections import Counter

import pytest

from tests import brute
from tierflow import storage
from tierflow.jobs.expectations import check_tables
from tierflow.operators.expectations import Rule, broken_rules, check_columns
from tierflow.queries import stored_reports


def _value(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _columns(rows, names):
    return {n: [_value(r[n]) for r in rows] for n in names}


def _report(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r["country"], r["brewery_type"]), set()).add(r["id"])
    return [{"Location": c, "Type": t, "Total Breweries": len(i - {None})} for (c, t), i in groups.items()]


def test_tables_by_name_and_their_dictionary(spark, odd):
    stored = brute.rows(odd, "brewery_current")
    for r in stored:
        r.update({c: r[c] or None for c in ("country", "state", "city")})
    want = {}
    for table, rows in (("breweries", stored), ("breweries_location", _report(stored))):
        for name, values in _columns(rows, rows[0]).items():
            known = [v for v in values if v is not None]
            want[(table, name)] = (len(values), len(values) - len(known), len(set(known)))
    for _ in range(2):  # the second run replaces both tables
        got = stored_reports.warehouse_tables_job(spark, odd).collect()
        assert {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in got} == want
    assert len(got) == 20 and all(r.comment for r in got)
    assert {r.column_name for r in got if r.is_partition} == {"country", "state", "city"}
    assert {r.data_type for r in got} == {"string", "float", "timestamp", "bigint"}
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE breweries_location").collect()}
    assert described["Type"] == "Type/size of the brewery"
    assert spark.sql("SELECT * FROM breweries").count() == len(stored)


def test_rules_on_the_stored_table(spark, odd):
    stored = brute.rows(odd, "brewery_current")
    want = {}
    for c in ("id", "country", "state", "city"):
        want[("breweries", "not_null", c)] = (len(stored), sum(r[c] is None for r in stored))
    ids = Counter(r["id"] for r in stored if r["id"] is not None)
    want[("breweries", "unique", "id")] = (sum(ids.values()), sum(n for n in ids.values() if n > 1))
    for c, most in (("latitude", 90), ("longitude", 180)):
        known = [r[c] for r in stored if r[c] is not None]
        want[("breweries", "in_range", c)] = (len(known), sum(not -most <= v <= most for v in known))
    report = _report(stored)
    for c in ("Location", "Type"):
        want[("breweries_location", "not_null", c)] = (len(report), sum(r[c] is None for r in report))
    empty = sum(r["Total Breweries"] < 1 for r in report)
    want[("breweries_location", "in_range", "Total_Breweries")] = (len(report), empty)
    got = stored_reports.table_expectations_job(spark, odd).collect()
    assert {(r.table_name, r.rule, r.column_name): (r.checked, r.failed) for r in got} == want
    assert all(r.passed == (r.failed == 0) for r in got)


def test_failing_rows_are_set_aside_with_their_rules(spark, odd):
    folder = storage.fresh_dir(spark, "quarantine-test")
    rows = spark.createDataFrame(
        [("a", 91.0), ("a", 90.0), (None, float("nan")), ("b", None), ("c", float("-inf"))], "id string, latitude double"
    )
    rules = [Rule("not_null", "id", "string"), Rule("unique", "id", "string"),
             Rule("in_range", "latitude", "double", -90, 90)]
    broken = Counter((r.id, tuple(r.broken)) for r in broken_rules(rows, rules).collect())
    assert broken == Counter([
        ("a", ("unique:id", "in_range:latitude")), ("a", ("unique:id",)),
        (None, ("not_null:id", "in_range:latitude")), ("b", ()), ("c", ("in_range:latitude",)),
    ])
    with pytest.raises(ValueError):
        check_columns(rows, [Rule("not_null", "latitude", "float")])
    results = check_tables(spark, stored_reports._stored(spark, odd), folder)
    worst = max(r.failed for r in results.collect() if r.table_name == "breweries")
    assert spark.read.parquet(f"{folder}/breweries").count() >= worst
