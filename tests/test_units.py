"""Edge cases of the building blocks, on small rows built here."""

import datetime as dt
import math
from collections import Counter

import pytest

from tierflow.functions.coords import lenient_float
from tierflow.functions.keys import host_key, name_key, phone_key
from tierflow.operators.upsert import newest_per_key, upsert
from tierflow.specs import REQUEST_SCHEMA


def test_lenient_float_cases(spark):
    texts = [" 1.5 ", "", "abc", "1,5", "NaN", "1e50", "-1e50", "95", "-Infinity", "infinity",
             "+nan", None, "35.25738891", ".5", "1.", "inf", "1.5f", "0x10", "1_0"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(lenient_float("t")).collect()]
    want = [1.5, None, None, None, "nan", math.inf, -math.inf, 95.0, -math.inf, math.inf,
            "nan", None, 35.257389068603516, 0.5, 1.0, None, None, None, None]
    for g, w in zip(got, want):
        if w == "nan":
            assert math.isnan(g)
        else:
            assert g == w


def test_keys(spark):
    df = spark.createDataFrame(
        [("(303) 555-0100", "https://www.Example.com:8080/path?q=1", "  Foo   Bar\tBrewery "),
         ("12-34", "example.org", None), (None, "http://user@WWW.host.example/", "ÄLE  Haus")],
        "phone string, url string, name string")
    got = df.select(phone_key("phone"), host_key("url"), name_key("name")).collect()
    assert [tuple(r) for r in got] == [
        ("3035550100", "example.com", "foo bar brewery"),
        (None, "example.org", None),
        (None, "host.example", "äle haus"),
    ]


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


RAW = "id string, city string, phone string, seq int"


def test_upsert_replaces_whole_rows_and_keeps_null_keys(spark):
    stored = spark.createDataFrame([("a", "X", "1", 0), ("b", "X", "2", 0), (None, "X", "3", 0)], RAW)
    batch = spark.createDataFrame([("a", "Y", None, 1), (None, "Z", "4", 1), ("c", "Z", "5", 1)], RAW)
    got = sorted((tuple(r) for r in upsert(stored, batch, ["id"]).collect()),
                 key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert got == [("a", "Y", None, 1), ("b", "X", "2", 0), ("c", "Z", "5", 1),
                   (None, "X", "3", 0), (None, "Z", "4", 1)]


def test_upsert_composite_keys(spark):
    s = "k1 string, k2 int, v string"
    stored = spark.createDataFrame([("a", 1, "old"), ("a", 2, "keep"), ("b", None, "nullkey")], s)
    batch = spark.createDataFrame([("a", 1, "new"), ("b", None, "nullkey2")], s)
    got = sorted(tuple(r) for r in upsert(stored, batch, ["k1", "k2"]).fillna(-1).collect())
    assert got == [("a", 1, "new"), ("a", 2, "keep"), ("b", -1, "nullkey"), ("b", -1, "nullkey2")]


def test_newest_per_key_orders_or_refuses(spark):
    recs = spark.createDataFrame([("a", "X", "1", 1), ("a", "Y", "2", 2), (None, "Z", "3", 3), (None, "Z", "3", 4)], RAW)
    got = sorted(tuple(r) for r in newest_per_key(recs, ["id"], ["seq"]).fillna("-").collect())
    assert got == [("-", "Z", "3", 3), ("-", "Z", "3", 4), ("a", "Y", "2", 2)]
    with pytest.raises(ValueError):
        newest_per_key(recs, ["id"], None)


def test_newest_per_key_in_one_pass_keeps_rows_without_a_key(spark):
    rows = [("a", 1, "old", 1), ("a", 2, "new", 2), (None, 3, "same", 3), (None, 3, "same", 4), ("b", 1, None, 5)]
    recs = spark.createDataFrame(rows, "id string, seq int, v string, place int")
    got = newest_per_key(recs, ["id"], ["seq"], row_id="place")
    assert got.columns == ["id", "seq", "v"]
    assert Counter(map(tuple, got.collect())) == Counter(
        [("a", 2, "new"), ("b", 1, None), (None, 3, "same"), (None, 3, "same")]
    )


def test_with_previous_splits_a_hot_key(spark):
    from tierflow.operators.sequence import with_previous

    # One key holds most rows; it is spread over many sorted partitions.
    rows = [("hot", i, f"v{i // 3}") for i in range(500)] + [(f"k{i}", 0, "x") for i in range(50)]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(9)
    got = {(r["k"], r["t"]): (r["has_prev"], r["prev_v"]) for r in with_previous(df, "k", ["t"], ["v"]).collect()}
    assert got[("hot", 0)] == (False, None)
    assert all(got[("hot", i)] == (True, f"v{(i - 1) // 3}") for i in range(1, 500))
    assert all(got[(f"k{i}", 0)][0] is False for i in range(50))
