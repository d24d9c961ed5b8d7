import datetime as dt
import json
from collections import Counter, defaultdict

from tests import brute
from tests.helpers import bag, bag_of
from tierflow.queries import history_reports as hr
from tierflow.specs import LANDING_SCHEMA


def test_record_change_history(spark, odd):
    landing = brute.rows(odd, "page_fetches")
    want = []
    for i, ss in brute.by_id(brute.sightings(landing)).items():
        keys = [brute.key16(s) for s in ss]
        want.append({"id": i, "occurrences": len(ss), "versions": len(set(keys)),
                     "changes": sum(1 for a, b in zip(keys, keys[1:]) if a != b),
                     "first_seen": ss[0]["fetched_at"], "last_seen": max(s["fetched_at"] for s in ss)})
    cols = list(want[0])
    assert bag(hr.record_change_history(spark, odd), cols) == bag_of(want, cols)


def test_type_transitions_and_openings(spark, odd):
    landing = brute.rows(odd, "page_fetches")
    trans, ids = Counter(), defaultdict(set)
    months = defaultdict(lambda: [0, 0])
    for i, ss in brute.by_id(brute.sightings(landing)).items():
        types = [s["brewery_type"] for s in ss]
        for a, b in zip(types, types[1:]):
            if a != b:
                trans[(a, b)] += 1
                ids[(a, b)].add(i)
        first = brute.utc(ss[0]["fetched_at"]).date().replace(day=1)
        months[first][0] += 1
        seen_open = False
        for s in ss:
            t = s["brewery_type"]
            if t == "closed" and seen_open:
                months[brute.utc(s["fetched_at"]).date().replace(day=1)][1] += 1
                break
            if t is not None and t != "closed":
                seen_open = True
    for s in brute.sightings(landing):
        months[brute.utc(s["fetched_at"]).date().replace(day=1)]
    assert bag(hr.brewery_type_transitions(spark, odd)) == Counter(
        (a, b, n, len(ids[(a, b)])) for (a, b), n in trans.items())
    assert bag(hr.monthly_openings_closings(spark, odd)) == Counter(
        (m, v[0], v[1]) for m, v in months.items())


def test_openings_and_closings_read_the_landed_pages_once(spark, tmp_path):
    """Made-up sightings: closed before and after being open, a month without news, a
    landed copy, and ids whose first sighting or first closing has no time."""
    seen = [(1, (1, 5), "a", "closed"), (2, (1, 6), "a", "micro"), (3, (1, 7), "b", "micro"), (3, (1, 7), "b", "micro"),
            (4, (1, 8), "b", "closed"), (5, (2, 1), "b", "closed"), (6, (3, 1), "a", "closed"), (7, (4, 1), "c", "closed"),
            (8, (5, 1), "c", None), (9, (5, 2), "c", "closed"), (10, None, "d", "micro"), (11, (4, 2), "d", "closed"),
            (12, None, "e", "micro"), (13, None, "e", "closed"), (14, (4, 3), "e", "closed"), (15, (4, 4), None, "micro")]
    rows = []
    for fetch_id, day, key, kind in seen:
        at = day and dt.datetime(2024, *day, 9, tzinfo=dt.timezone.utc)
        body = json.dumps([{"id": key, "brewery_type": kind}])
        row = {"fetch_id": fetch_id, "status": 200, "body": body, "fetched_at": at}
        rows.append(tuple(row.get(f.name) for f in LANDING_SCHEMA))
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(f"{tmp_path}/page_fetches.parquet")
    report = hr.monthly_openings_closings(spark, str(tmp_path))
    month = lambda n: dt.date(2024, n, 1)
    assert bag(report) == Counter(
        [(month(1), 2, 1), (month(2), 0, 0), (month(3), 0, 1), (month(4), 1, 1), (month(5), 0, 0), (None, 0, 0)]
    )
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1


def test_unseen_stored_ids(spark, odd):
    seen = {s["id"] for s in brute.sightings(brute.rows(odd, "page_fetches"), ("id",))}
    groups = defaultdict(list)
    for r in brute.rows(odd, "brewery_current"):
        if r["id"] is not None and r["id"] not in seen:
            groups[r["id"]].append(r["ingest_timestamp"])
    want = Counter((i, len(t), brute.utc(max(t))) for i, t in groups.items())
    assert bag(hr.unseen_stored_ids(spark, odd)) == want
