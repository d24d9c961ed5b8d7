"""Fetching from transports made up for the tests."""

import json
from urllib.parse import parse_qs, urlsplit

import pytest
from tierflow import storage
from tierflow.jobs.refresh import full_refresh

SOURCE = [{"id": f"b{i:02d}", "name": f"n{i}", "state": ["A b*~", "Ö&x"][i % 3 == 0], "city": ""} for i in range(23)]
REQUESTS = "run_id long, extract_all boolean, pages array<int>, per_page int, meta_total string"


class Source:
    """Serves SOURCE by page, size and state; some pages fail always, some once."""

    def __init__(self, broken=(), flaky=(), total=None):
        self.broken, self.flaky, self.total = broken, flaky, total

    def __call__(self, row, attempt):
        url = urlsplit(row["url"])
        query = {k: v[0] for k, v in parse_qs(url.query).items()}
        rows = [r for r in SOURCE if query.get("state") in (None, r["state"])]
        if url.path.endswith("meta"):
            return 200, json.dumps({"total": len(rows) if self.total is None else self.total})
        page, size = int(query["page"]), int(query["per_page"])
        if page in self.broken or (page in self.flaky and attempt == 1):
            return 500, None
        return 200, json.dumps(rows[(page - 1) * size : page * size])


def _outcomes(result):
    return {(r["run_id"], r["page"]): (r["status"], r["attempts"], r["record_count"], r["first_id"], r["last_id"])
            for r in result.outcomes.collect()}


def test_refresh_marks_gone_breweries_only_after_a_complete_scan(spark, tmp_path):
    stored = spark.createDataFrame([("b00", "old"), ("gone", "g"), (None, "x")], "id string, name string")
    from tierflow.jobs.silver import project

    run = lambda source: full_refresh(spark, source, "http://s.example/list", "http://s.example/meta", str(tmp_path),
                                      project(stored), per_page=10, delay_seconds=0)
    marks = lambda r: {x["id"]: x["in_source"] for x in r.table.collect() if x["id"] not in {s["id"] for s in SOURCE[1:]}}
    first = run(Source(broken=[2]))
    assert (first.complete, first.table.count(), marks(first)) == (False, 15, {"b00": True, "gone": None, None: None})
    second = run(Source(flaky=[2]))
    assert (second.complete, second.table.count(), marks(second)) == (True, 25, {"b00": True, "gone": False, None: None})
    third = run(Source(total="none"))
    assert (third.complete, third.version, marks(third)) == (False, 2, marks(second))
    assert storage.latest_version(spark, f"{tmp_path}/table") == 2
