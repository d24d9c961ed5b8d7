"""Page files made up for the tests, loaded from a folder and archived."""

import json
import os

import pytest

from tierflow import storage
from tierflow.jobs import page_files
from tierflow.jobs.page_files import load_page_files


def _name(day, page):
    return f"2024-08-{day:02d}_raw_breweries_page_{page:09d}.json"


def _write(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(records if isinstance(records, str) else json.dumps(records))


def _files(folder):
    return sorted(f for _, _, names in os.walk(folder) for f in names if f.endswith(".json"))


def _rows(table):
    return sorted((r["id"] or "", r["name"], r["city"]) for r in table.collect())


@pytest.fixture
def place(tmp_path):
    return {k: str(tmp_path / k) for k in ("inbox", "archive", "table", "failures")}


def _load(spark, place, stored=None):
    return load_page_files(spark, place["inbox"], place["archive"], place["table"], stored, place["failures"])


def test_the_last_record_of_an_id_wins_and_files_are_archived(spark, place):
    _write(place["inbox"], _name(2, 1), [{"id": "a", "name": "new", "city": ""}, 7, {"id": None, "name": "none"}])
    _write(place["inbox"], _name(1, 2), [{"id": "a", "name": "old"}, {"id": "b", "name": "b1"}])
    _write(place["inbox"], _name(1, 10), [{"id": "b", "name": "b2"}, {"id": "b", "name": "b3", "latitude": " 1.5 "}])
    _write(place["inbox"], _name(3, 1), '[{"id": "cut')
    _write(place["inbox"] + "/processed", "hidden.json", [{"id": "hidden"}])
    first = _load(spark, place)
    assert (first.version, _rows(first.table)) == (1, [("", "none", None), ("a", "new", None), ("b", "b3", None)])
    assert _files(place["inbox"]) == ["hidden.json"] and len(_files(place["archive"])) == 4
    failures = spark.read.parquet(storage.version_path(place["failures"], 1))
    assert [r["source_file"].endswith(_name(3, 1)) for r in failures.collect()] == [True]
    again = _load(spark, place)
    assert (again.loaded, _rows(again.table)) == (False, _rows(first.table))
    # The same file name comes again with other content.
    _write(place["inbox"], _name(1, 2), [{"id": "b", "name": "b4"}])
    assert ("b", "b4", None) in _rows(_load(spark, place).table)
    assert len(_files(place["archive"])) == 5


def test_files_that_arrive_during_a_load_wait_for_the_next(spark, place, monkeypatch):
    read = page_files.read_page_files

    def late(session, pattern):
        _write(place["inbox"], _name(5, 1), [{"id": "late"}])
        return read(session, pattern)

    monkeypatch.setattr(page_files, "read_page_files", late)
    _write(place["inbox"], _name(4, 1), [{"id": "early"}])
    assert [r[0] for r in _rows(_load(spark, place).table)] == ["early"]
    assert _files(place["inbox"]) == [_name(5, 1)]
    monkeypatch.undo()
    assert [r[0] for r in _rows(_load(spark, place).table)] == ["early", "late"]


def test_a_stopped_load_loses_and_repeats_nothing(spark, place, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    _write(place["inbox"], _name(1, 1), [{"id": None, "name": "once"}, {"id": "a"}])
    write = storage.write_version
    monkeypatch.setattr(page_files.storage, "write_version", lambda df, root, *a: stop() if root == place["table"] else write(df, root, *a))
    with pytest.raises(RuntimeError):
        _load(spark, place)
    monkeypatch.undo()
    monkeypatch.setattr(page_files, "archive_loaded", lambda s, archive, complete: complete(1) and complete(99) is False and stop())
    _write(place["inbox"], _name(1, 2), [{"id": "b"}])
    with pytest.raises(RuntimeError):
        _load(spark, place)
    monkeypatch.undo()
    last = _load(spark, place)
    assert (last.loaded, last.version) == (False, 1)
    assert _rows(last.table) == [("", "once", None), ("a", None, None), ("b", None, None)]
    assert len(_files(place["archive"] + "/loaded")) == 2 and not _files(place["archive"] + "/claimed")
