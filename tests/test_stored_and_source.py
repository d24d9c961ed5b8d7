import math
import re
from collections import Counter, defaultdict

from tests import brute
from tests.helpers import bag, bag_of, broadcasts_fail, norm
from tierflow.queries import source_reports as so
from tierflow.queries import stored_reports as st


def test_stored_key_check(spark, odd):
    stored = brute.rows(odd, "brewery_current")
    groups = defaultdict(list)
    for r in stored:
        if r["id"] is not None:
            groups[r["id"]].append(tuple(norm(r[c]) for c in r))
    nulls = sum(1 for r in stored if r["id"] is None)
    want = Counter((i, len(g), len(set(g)) == 1, nulls) for i, g in groups.items() if len(g) >= 2)
    assert bag(st.stored_key_check(spark, odd)) == want


def test_duplicate_name_city_candidates(spark, odd):
    groups = defaultdict(set)
    for r in brute.rows(odd, "brewery_current"):
        if r["id"] is not None and r["name"] is not None and r["city"] is not None:
            key = re.sub(r"\s+", " ", r["name"].lower().strip())
            groups[(key, r["city"])].add(r["id"])
    want = Counter((k, c, tuple(sorted(ids)), len(ids)) for (k, c), ids in groups.items() if len(ids) >= 2)
    assert bag(st.duplicate_name_city_candidates(spark, odd)) == want


def _host(url):
    if url is None:
        return None
    u = url.strip().lower()
    u = re.sub(r"^[a-z][a-z0-9+.\-]*://", "", u)
    u = re.split(r"[/?#]", u, maxsplit=1)[0]
    u = u.rsplit("@", 1)[-1].split(":", 1)[0]
    u = re.sub(r"^www\.", "", u)
    return u or None


def test_duplicate_brewery_clusters_union_find(spark, odd):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in brute.rows(odd, "brewery_current"):
        if r["id"] is None:
            continue
        parent.setdefault(r["id"], r["id"])
        digits = re.sub(r"[^0-9]", "", r["phone"] or "")
        keys = [("p", digits)] if len(digits) >= 7 else []
        h = _host(r["website_url"])
        if h:
            keys.append(("h", h))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r["id"]
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    want = Counter((n, min(m), len(m)) for m in comps.values() if len(m) >= 2 for n in m)
    assert bag(st.duplicate_brewery_clusters(spark, odd)) == want
    with broadcasts_fail(spark):
        assert bag(st.duplicate_brewery_clusters(spark, odd)) == want


def test_approx_distinct_by_country_type_bounds(spark, odd):
    exact = {(r["Location"], r["Type"]): r["Total_Breweries"]
             for r in so.report(st._stored(spark, odd), so.LOCATION_REPORT).collect()}
    got = {(r["Location"], r["Type"]): r["Total_Breweries"]
           for r in st.approx_distinct_ids_by_country_type(spark, odd).collect()}
    assert set(got) == set(exact)
    off = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert all(o <= 0.15 for o in off) and sum(o <= 0.05 for o in off) >= 0.95 * len(off)
    assert all(got[k] == 0 for k, v in exact.items() if v == 0)


def test_coordinate_cast_and_quality(spark, odd):
    cat = brute.rows(odd, "api_catalog")
    want = [{"id": r["id"], "latitude": brute.lenient_float(r["latitude"]),
             "longitude": brute.lenient_float(r["longitude"])} for r in cat]
    assert bag(so.coordinate_cast(spark, odd)) == bag_of(want, ["id", "latitude", "longitude"])
    classes = defaultdict(Counter)
    for r in cat:
        lat, lon = brute.lenient_float(r["latitude"]), brute.lenient_float(r["longitude"])
        if r["latitude"] is None or r["longitude"] is None:
            c = "missing"
        elif lat is None or lon is None:
            c = "unparseable"
        elif not (math.isfinite(lat) and math.isfinite(lon)):
            c = "non_finite"
        elif abs(lat) > 90 or abs(lon) > 180:
            c = "out_of_range"
        else:
            c = "ok"
        classes[r["country"]][c] += 1
    names = ["missing", "unparseable", "non_finite", "out_of_range", "ok"]
    want = Counter((k, sum(v.values()), *[v[n] for n in names]) for k, v in classes.items())
    assert bag(so.coordinate_quality_report(spark, odd)) == want


def test_catalog_table_reconciliation(spark, odd):
    src = {r["id"]: brute.conform(r) for r in brute.rows(odd, "api_catalog")}
    cur = defaultdict(list)
    for r in brute.rows(odd, "brewery_current"):
        if r["id"] is not None:
            cur[r["id"]].append(r)
    want = {}
    for i in set(src) | set(cur):
        if i not in cur:
            want[i] = ("only_source", ())
        elif i not in src:
            want[i] = ("only_table", ())
        elif len(cur[i]) >= 2:
            want[i] = ("duplicated", ())
        else:
            diff = tuple(sorted(f for f in brute.RAW_FIELDS[1:]
                                if norm(src[i][f]) != norm(cur[i][0][f])))
            want[i] = ("differs", diff) if diff else ("same", ())
    got = {r["id"]: (r["status"], tuple(r["differing_columns"]))
           for r in so.catalog_table_reconciliation(spark, odd).collect()}
    assert got == want


def test_approx_top_cities_bounds(spark, sf001):
    cat = brute.rows(sf001, "api_catalog")
    n = len(cat)
    exact = Counter((r["country"], r["city"]) for r in cat)
    got = {(r["country"], r["city"]): r["approx_records"] for r in so.approx_top_cities(spark, sf001).collect()}
    assert len(got) <= 20
    assert all(abs(v - exact[k]) <= 0.005 * n for k, v in got.items())
    assert all(k in got for k, v in exact.items() if v > 0.05 * n)
    assert all(exact[k] >= 0.005 * n for k in got)
