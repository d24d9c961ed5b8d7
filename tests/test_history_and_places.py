import datetime as dt
import json
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import broadcasts_fail
from tierflow.jobs.history import brewery_states, update_states
from tierflow.operators.nearest import nearest_other
from tierflow.queries.history_reports import brewery_history_table
from tierflow.specs import LANDING_SCHEMA, RAW_FIELDS


def _states(landing):
    """Plain-Python periods: id -> [(fields, from, to)]."""
    seen = {}
    for r in brute.distinct_fetches(landing):
        for place, record in enumerate(brute.records(r)):
            if record["id"] is not None:
                key = (record["id"], brute.utc(r["fetched_at"]) if r["fetched_at"].tzinfo else r["fetched_at"])
                at = (r["fetch_id"], place)
                if key not in seen or seen[key][0] < at:
                    seen[key] = (at, tuple(record[f] for f in RAW_FIELDS))
    periods = defaultdict(list)
    for (key, at), (_, fields) in sorted(seen.items()):
        if not periods[key] or periods[key][-1][0] != fields:
            if periods[key]:
                periods[key][-1] = (*periods[key][-1][:2], at)
            periods[key].append((fields, at, None))
    return {(*p,) for own in periods.values() for p in own}


def _got(df):
    utc = lambda t: t and brute.utc(t)
    return {(tuple(r[f] for f in RAW_FIELDS), utc(r["valid_from"]), utc(r["valid_to"])) for r in df.collect()}


def test_history_of_landed_pages(spark, odd):
    history = brewery_history_table(spark, odd)
    want = _states(brute.rows(odd, "page_fetches"))
    assert history.count() == len(want) and _got(history) == want


def test_late_pages_split_periods(spark):
    """Landed pages made up for the test: name A, then B; later a C from in between arrives."""
    def page(n, minute, *names):
        at = dt.datetime(2024, 8, 1, 0, minute, tzinfo=dt.timezone.utc)
        body = json.dumps([{"id": i, "name": name} for i, name in names])
        return (n, 1, 1, 10, "u", 200, 1, None, body, at, at.date(), at)

    early = [page(1, 1, ("x", "A"), ("y", "Y")), page(2, 3, ("x", "A")), page(3, 5, ("x", "B"), (None, "none"))]
    late = [page(4, 2, ("x", "C"))]
    make = lambda rows: spark.createDataFrame(rows, LANDING_SCHEMA)
    history = brewery_states(make(early)).checkpoint()
    updated = update_states(history, make(early + late), make(late))
    names = [(r["name"], r["valid_from"].minute, r["valid_to"] and r["valid_to"].minute) for r in updated.where("id = 'x'").orderBy("valid_from").collect()]
    assert names == [("A", 1, 2), ("C", 2, 3), ("A", 3, 5), ("B", 5, None)]
    assert _got(updated) == _got(brewery_states(make(early + late)))


def _distance(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_equals_comparing_all(spark):
    rng = random.Random(3)
    rows = [(f"c{i % 170}", 48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for i in range(200)]
    rows += [(f"w{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(80)]
    rows += [("n1", 90.0, 5.0), ("n2", 89.9, -170.0), ("n3", 90.0, -60.0), ("e1", 0.1, 180.0), ("e2", 0.1, -180.0), ("e3", 0.1, -179.5)]
    rows += [("same1", 1.0, 2.0), ("same2", 1.0, 2.0), ("same1", 1.0, 2.0)] + [("many", -40.0 + i / 1e4, 70.0) for i in range(50)]
    odd = [(None, 1.0, 2.0), ("null", None, 2.0), ("nan", float("nan"), 1.0), ("far", 91.0, 0.0), ("inf", 0.0, float("inf"))]
    places = spark.createDataFrame(rows + odd, "id string, lat double, lon double")
    by_id = defaultdict(list)
    for i, *at in rows:
        by_id[i].append(tuple(at))
    apart = lambda a, b: min(_distance(x, y) for x in by_id[a] for y in by_id[b])
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_other(places, "id", "lat", "lon").collect()}
    assert got.keys() == by_id.keys()
    for i, (other, km) in got.items():
        assert km == pytest.approx(min(apart(i, j) for j in by_id if j != i), abs=1e-6)
        assert other != i and apart(i, other) == pytest.approx(km, abs=1e-6)
    assert nearest_other(places.where(F.col("id") == "many"), "id", "lat", "lon").count() == 0


def test_nearest_collects_no_table(spark):
    places = spark.range(60).selectExpr("id", "id / 7 as lat", "id * id / 90 as lon")
    with broadcasts_fail(spark):
        assert nearest_other(places, "id", "lat", "lon").count() == 60
