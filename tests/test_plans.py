"""Physical plans: pruned scans, no Python evaluation in silver and gold."""

import datetime as dt
import re

import pytest

from tierflow.jobs.schema_discovery import found_fields
from tierflow.jobs.silver import load_once
from tierflow.queries.landing_reports import record_shape_report
from tierflow.sources import tables
from tierflow.specs import LOCATION_REPORT
from tierflow.storage import by_partition


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_load_stays_in_the_jvm(spark, odd):
    merged = load_once(
        tables.load(spark, odd, "brewery_current"),
        tables.load(spark, odd, "page_fetches"),
        dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    )
    plan = _plan(merged)
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_landing_filter_is_pushed_down(spark, odd):
    from pyspark.sql import functions as F

    df = tables.load(spark, odd, "page_fetches").where(F.col("status") == 200).select("fetch_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in plan


def test_paths_are_found_without_large_batches_of_bodies(spark, odd):
    plan = _plan(found_fields(tables.load(spark, odd, "page_fetches")))
    assert "BatchEvalPython" in plan and "ArrowEval" not in plan


def test_record_shapes_are_counted_before_copies_are_removed(spark, odd):
    plan = _plan(record_shape_report(spark, odd))
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "body#" in line]


@pytest.mark.parametrize("rows_per_file", [100, 3])
def test_copies_are_removed_where_they_are_written(spark, rows_per_file):
    rows = [(n % 9, "x" * (n % 9), "a" if n % 9 < 7 else None) for n in range(30)]
    table = by_partition(spark.createDataFrame(rows, "id long, body string, part string"), ["part"], rows_per_file, "id")
    assert sorted(map(tuple, table.collect()), key=str) == sorted(set(rows), key=str)
    plan = _plan(table)
    assert "REPARTITION_BY_NUM" in plan and not re.search(r"hashpartitioning\([^)]*_row#", plan)
    assert "body#" not in "".join(line for line in plan.splitlines() if "Aggregate" in line)
