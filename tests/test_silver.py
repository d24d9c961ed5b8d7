import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.helpers import bag, bag_of
from tierflow.queries import silver_reports as sr
from tierflow.queries import stored_reports as st

STORED16 = list(brute.RAW_FIELDS)


@pytest.fixture(scope="module")
def tables(odd):
    return brute.rows(odd, "page_fetches"), brute.rows(odd, "brewery_current")


def test_silver_load_job_matches_python(spark, odd, tables):
    landing, stored = tables
    want = brute.merged(stored, brute.silver_batch(landing))
    got = sr.silver_load_job(spark, odd)
    assert got.columns == [*brute.RAW_FIELDS, "ingest_timestamp"]
    assert bag(got, STORED16) == bag_of(want, STORED16)
    # Untouched stored rows keep their load time; batch rows share one.
    batch_ids = {r["id"] for r in brute.silver_batch(landing) if r["id"] is not None}
    kept = Counter(brute.utc(r["ingest_timestamp"]) for r in stored if r["id"] is None or r["id"] not in batch_ids)
    times = Counter(r["ingest_timestamp"] for r in got.collect())
    assert all(times[t] >= n for t, n in kept.items())


def test_initial_load_and_rebuild(spark, odd, tables):
    landing, stored = tables
    assert bag(sr.silver_initial_load(spark, odd), STORED16) == bag_of(brute.silver_batch(landing), STORED16)
    assert len({r["ingest_timestamp"] for r in sr.silver_initial_load(spark, odd).collect()}) == 1
    cutoff = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    want = brute.merged(stored, brute.silver_batch(landing, before=cutoff))
    assert bag(sr.rebuild_as_of(spark, odd), STORED16) == bag_of(want, STORED16)


def test_refresh_report(spark, odd, tables):
    landing, stored = tables
    groups = defaultdict(set)
    for r in brute.merged(stored, brute.silver_batch(landing)):
        g = groups[(r["country"], r["brewery_type"])]
        if r["id"] is not None:
            g.add(r["id"])
    want = Counter((c, t, len(i)) for (c, t), i in groups.items())
    got = sr.refresh_report_job(spark, odd)
    assert bag(got) == want
    assert spark.sql("SELECT * FROM global_temp.breweries_location").columns == ["Location", "Type", "Total Breweries"]


def test_change_summary_moves_and_emptied(spark, odd, tables):
    landing, stored = tables
    batch = brute.silver_batch(landing)
    per_id = defaultdict(list)
    for s in stored:
        if s["id"] is not None:
            per_id[s["id"]].append(brute.key16(s))
    kinds = Counter()
    for b in batch:
        rows = per_id.get(b["id"]) if b["id"] is not None else None
        if not rows:
            kinds["insert"] += 1
        elif all(r == brute.key16(b) for r in rows):
            kinds["unchanged"] += 1
        else:
            kinds["update"] += 1
    ids = {b["id"] for b in batch if b["id"] is not None}
    kinds["kept"] = sum(1 for s in stored if s["id"] is None or s["id"] not in ids)
    got = {r["change"]: r["records"] for r in sr.silver_change_summary(spark, odd).collect()}
    assert got == {k: v for k, v in kinds.items() if v}

    loc = ("country", "state", "city")
    new = {b["id"]: tuple(b[c] for c in loc) for b in batch if b["id"] is not None}
    moves = {(s["id"], *[s[c] for c in loc], *new[s["id"]]) for s in stored
             if s["id"] in new and tuple(s[c] for c in loc) != new[s["id"]]}
    assert set(bag(sr.partition_moves(spark, odd))) == moves

    before = Counter(tuple(s[c] for c in loc) for s in stored)
    after = {tuple(r[c] for c in loc) for r in brute.merged(stored, batch)}
    want = Counter((*k, n) for k, n in before.items() if k not in after)
    assert bag(sr.emptied_partitions(spark, odd)) == want


def test_report_change_after_load(spark, odd, tables):
    landing, stored = tables

    def counts(rows):
        g = defaultdict(set)
        for r in rows:
            s = g[(r["country"], r["brewery_type"])]
            if r["id"] is not None:
                s.add(r["id"])
        return {k: len(v) for k, v in g.items()}

    b, a = counts(stored), counts(brute.merged(stored, brute.silver_batch(landing)))
    want = Counter((*k, b.get(k, 0), a.get(k, 0), a.get(k, 0) - b.get(k, 0)) for k in set(b) | set(a))
    assert bag(sr.report_change_after_load(spark, odd)) == want


def test_partitioned_round_trip_keeps_text(spark, odd):
    got = st.partitioned_round_trip(spark, odd)
    stored = brute.rows(odd, "brewery_current")
    fix = [{**r, **{c: (None if r[c] == "" else r[c]) for c in ("country", "state", "city")}} for r in stored]
    cols = [*brute.RAW_FIELDS, "ingest_timestamp"]
    assert got.columns == cols
    assert bag(got, cols) == bag_of(fix, cols)
