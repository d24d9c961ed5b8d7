"""Plain-Python versions of the reports, for checking the Spark plans.

They read the Parquet tables with pyarrow and walk rows one by one; they are
slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

RAW_FIELDS = (
    "id", "brewery_type", "name", "country", "state", "state_province", "city",
    "latitude", "longitude", "postal_code", "street", "address_1", "address_2",
    "address_3", "phone", "website_url",
)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def distinct_fetches(landing: list[dict]) -> list[dict]:
    seen = {}
    for r in landing:
        seen.setdefault(r["fetch_id"], r)
    return list(seen.values())


def parsed(r: dict):
    if r["status"] != 200 or r["body"] is None:
        return None
    try:
        v = json.loads(r["body"])
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def records(r: dict, fields=RAW_FIELDS) -> list[dict]:
    arr = parsed(r)
    out = []
    for i, e in enumerate(arr or []):
        if isinstance(e, dict):
            rec = {f: text(e.get(f)) for f in fields}
            rec["position"] = i + 1
            out.append(rec)
    return out


_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def lenient_float(t):
    if t is None:
        return None
    s = t.strip()
    if _NUMBER.match(s):
        with np.errstate(over="ignore"):
            return float(np.float32(float(s)))
    low = s.lower()
    if low in ("nan", "+nan", "-nan"):
        return float("nan")
    if low in ("infinity", "+infinity"):
        return float("inf")
    if low == "-infinity":
        return float("-inf")
    return None


def conform(rec: dict) -> dict:
    out = dict(rec)
    for c in ("latitude", "longitude"):
        out[c] = lenient_float(rec[c])
    for c in ("country", "state", "city"):
        if out[c] == "":
            out[c] = None
    return out


def silver_batch(landing: list[dict], before: dt.datetime | None = None) -> list[dict]:
    pages = {}
    for r in distinct_fetches(landing):
        if before is not None and r["fetched_at"] >= before:
            continue
        if parsed(r) is None:
            continue
        key = (r["fetch_date"], r["page"], r["per_page"])
        if key not in pages or (r["fetched_at"], r["fetch_id"]) > (pages[key]["fetched_at"], pages[key]["fetch_id"]):
            pages[key] = r
    newest, nulls = {}, []
    for r in pages.values():
        for rec in records(r):
            rec = conform(rec)
            order = (r["fetched_at"], r["fetch_id"], rec["position"])
            if rec["id"] is None:
                nulls.append(rec)
            elif rec["id"] not in newest or order > newest[rec["id"]][0]:
                newest[rec["id"]] = (order, rec)
    return [v[1] for v in newest.values()] + nulls


def merged(stored: list[dict], batch: list[dict]) -> list[dict]:
    ids = {b["id"] for b in batch if b["id"] is not None}
    kept = [s for s in stored if s["id"] is None or s["id"] not in ids]
    return kept + batch


def key16(r: dict) -> tuple:
    return tuple("NaN" if isinstance(r[f], float) and math.isnan(r[f]) else r[f] for f in RAW_FIELDS)


def sightings(landing: list[dict], fields=RAW_FIELDS) -> list[dict]:
    out = []
    for r in distinct_fetches(landing):
        for rec in records(r, fields):
            if rec["id"] is not None:
                rec.update(fetched_at=r["fetched_at"], fetch_id=r["fetch_id"], fetch_date=r["fetch_date"])
                out.append(rec)
    out.sort(key=lambda s: (s["fetched_at"], s["fetch_id"], s["position"]))
    return out


def by_id(items: list[dict]) -> dict[str, list[dict]]:
    g = defaultdict(list)
    for s in items:
        g[s["id"]].append(s)
    return g


def counter(items) -> Counter:
    return Counter(items)
