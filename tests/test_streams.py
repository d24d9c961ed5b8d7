import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.helpers import bag, bag_of
from tierflow import storage
from tierflow.queries import landing_reports as lr
from tierflow.sources import tables
from tierflow.streaming import landing_streams as ls
from tierflow.specs import LANDING_SCHEMA
from tierflow.streaming.silver_stream import DailySilverLoader, run_daily_loads

COLS12 = ["fetch_id", "run_id", "page", "per_page", "url", "status", "attempts", "error",
          "body", "fetched_at", "fetch_date", "landed_at"]


def _split_landing(src: str, folder, parts: int) -> list[str]:
    """Write the landing table as files of consecutive landed_at ranges."""
    t = pq.read_table(f"{src}/page_fetches.parquet").sort_by("landed_at")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(str(p))
    return paths


def test_dedupe_stream_restarts_without_reemitting(spark, odd, tmp_path):
    inbox = tmp_path / "landing"
    inbox.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    first, second, third = _split_landing(odd, staged, 3)
    paths = [third, first, second]  # older files come last
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    for p in paths:
        (inbox / p.split("/")[-1]).write_bytes(open(p, "rb").read())
        ls.dedupe_landings(spark, str(inbox), out, chk)
    got = spark.read.parquet(out)
    ids = [r[0] for r in got.select("fetch_id").collect()]
    assert len(ids) == len(set(ids))
    want = brute.distinct_fetches(brute.rows(odd, "page_fetches"))
    assert bag(got, COLS12) == bag_of(want, COLS12)


def _daily_brute(odd):
    landing = brute.rows(odd, "page_fetches")
    table = brute.rows(odd, "brewery_current")
    by_day = defaultdict(list)
    for r in landing:
        by_day[brute.utc(r["landed_at"]).date()].append(r)
    history = {}
    for d in sorted(by_day):
        table = brute.merged(table, brute.silver_batch(by_day[d]))
        history[d] = list(table)
    return table, history


def test_daily_loads_stop_and_restart(spark, odd, tmp_path):
    inbox = tmp_path / "landing"
    inbox.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    work = str(tmp_path / "work")
    base = tables.load(spark, odd, "brewery_current")
    for p in _split_landing(odd, staged, 4):
        (inbox / p.split("/")[-1]).write_bytes(open(p, "rb").read())
        run_daily_loads(spark, str(inbox), base, work)
    again = run_daily_loads(spark, str(inbox), base, work)
    final, _ = _daily_brute(odd)
    cols = list(brute.RAW_FIELDS)
    assert bag(again, cols) == bag_of(final, cols)


def test_daily_loads_do_not_depend_on_files(spark, odd, tmp_path):
    """A day that is split over two files, and an older file that comes last."""
    rows = pq.read_table(f"{odd}/page_fetches.parquet").sort_by("landed_at")
    days = np.array([brute.utc(t).date() for t in rows["landed_at"].to_pylist()])
    one, two, three = np.unique(days)[:3]
    middle = np.flatnonzero(days == two)
    half = middle[len(middle) // 2]
    files = [(days == one) | ((days == two) & (np.arange(len(days)) < half)), days == three,
             (days == two) & (np.arange(len(days)) >= half)]
    inbox = tmp_path / "landing"
    inbox.mkdir()
    base = tables.load(spark, odd, "brewery_current")
    for n, part in enumerate(files):
        pq.write_table(rows.filter(pa.array(part)), inbox / f"part-{n}.parquet")
        got = run_daily_loads(spark, str(inbox), base, str(tmp_path / "work"))
    want = brute.rows(odd, "brewery_current")
    for day in (one, two, three):
        landed = rows.filter(pa.array(days == day)).to_pylist()
        want = brute.merged(want, brute.silver_batch(landed))
    cols = list(brute.RAW_FIELDS)
    assert bag(got, cols) == bag_of(want, cols)


def test_daily_loads_skip_days_a_written_version_covers(spark, odd, tmp_path):
    """A run that wrote the table but stopped before its batch was committed:
    the rerun must not apply those days again (they would get a new load time)."""
    import shutil

    from pyspark.sql import functions as F

    inbox = tmp_path / "landing"
    inbox.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    for p in _split_landing(odd, staged, 2)[:1]:
        (inbox / p.split("/")[-1]).write_bytes(open(p, "rb").read())
    base = tables.load(spark, odd, "brewery_current")
    work = tmp_path / "work"
    first = run_daily_loads(spark, str(inbox), base, str(work))
    cols = list(brute.RAW_FIELDS) + ["ingest_timestamp"]
    before = bag(first.select(*cols), cols)
    # Same table, staged batches and loads, but no stream progress.
    stopped = tmp_path / "stopped"
    shutil.copytree(work / "table", stopped / "table")
    shutil.copytree(work / "staging", stopped / "staging")
    shutil.copytree(work / "loads", stopped / "loads")
    again = run_daily_loads(spark, str(inbox), base, str(stopped))
    assert bag(again.select(*cols), cols) == before
    assert again.where(F.col("ingest_timestamp").isNull()).count() == first.where(
        F.col("ingest_timestamp").isNull()).count()


def test_compaction_is_idempotent(spark, odd, tmp_path):
    once = lr.compact_landing(spark, tables.load(spark, odd, "page_fetches"), str(tmp_path / "a"))
    twice = lr.compact_landing(spark, once, str(tmp_path / "b"))
    assert bag(once, COLS12) == bag(twice, COLS12)
    assert once.count() == len(brute.distinct_fetches(brute.rows(odd, "page_fetches")))


def test_a_daily_load_takes_as_many_jobs_for_many_days(spark, tmp_path):
    def load(days):
        rows = []
        for n in range(days):  # made-up pages
            at = dt.datetime(2024, 1, 1 + n, 12, tzinfo=dt.timezone.utc)
            body = f'[{{"id": "a", "name": "day {n}"}}, {{"name": "no id {n}"}}]'
            rows.append({"fetch_id": n, "run_id": 1, "page": 1, "per_page": 2, "url": "u", "status": 200, "attempts": 1,
                         "error": None, "body": body, "fetched_at": at, "fetch_date": at.date(), "landed_at": at})
        names = [f.name for f in LANDING_SCHEMA.fields]
        batch = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], LANDING_SCHEMA)
        loader = DailySilverLoader(None, str(tmp_path / f"days-{days}"))
        spark.sparkContext.setJobGroup(f"days-{days}", "daily load")
        loader(batch, 0)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        got = Counter(r["name"] for r in loader.table(spark).collect())
        assert got == Counter([f"day {days - 1}", *[f"no id {n}" for n in range(days)]])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"days-{days}"))

    assert load(12) <= load(2) + 3
