import json
import os

from pyspark.sql import functions as F
from tierflow import storage
from tierflow.functions.json_text import array_length
from tierflow.jobs.silver import project
from tierflow.queries import silver_reports as sr
from tierflow.sources import tables
from tierflow.sources.landing import page_records
from tierflow.specs import BREWERY_TABLE, LOCATION_REPORT


def test_report_preview_is_the_top_of_the_sorted_report(spark, odd):
    full = [tuple(r) for r in sr.gold_report_job(spark, odd).collect()]
    top = [tuple(r) for r in sr.report_preview(spark, odd).collect()]
    assert top == full[:20]


def test_report_columns_carry_descriptions(spark, odd):
    schema = sr.gold_report_job(spark, odd).schema
    assert {f.name: f.metadata.get("comment") for f in schema.fields} == LOCATION_REPORT.descriptions


def test_project_orders_and_fills_columns(spark):
    df = spark.createDataFrame([("x", "a", 1)], "extra string, id string, n int")
    out = project(df)
    assert out.columns == BREWERY_TABLE.columns
    assert out.first()["id"] == "a" and out.first()["latitude"] is None


#: A page made up for the tests: a repeated key, number text, nested values, and
#: a string that looks like an object.
ODD_PAGE = (
    '[{"id":"ok","latitude":35.0},{"id":"d","x":1,"x":2,"city":{"b":1,"a":[2]}},'
    '"{\\"id\\":\\"text\\"}",7,null,{}]'
)


def test_page_records_keep_odd_elements_apart(spark):
    pages = spark.createDataFrame([(1, ODD_PAGE)], "fetch_id long, body string")
    got = [(r["position"], r["id"], r["latitude"], r["city"]) for r in page_records(pages).orderBy("position").collect()]
    assert got == [(1, "ok", "35.0", None), (2, "d", None, '{"b":1,"a":[2]}'), (6, None, None, None)]


def test_text_after_the_array_makes_a_bad_body(spark):
    bodies = ["[1, 2]", " [] ", "[1] more", "[1],[2]", '{"id": 1}', "[1", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    assert [r[0] for r in df.orderBy("n").select(array_length("body")).collect()] == [2, 0] + [None] * 5


def test_table_write_takes_few_tasks_for_many_partitions(spark, tmp_path):
    df = spark.range(900).select(F.col("id"), (F.col("id") % 300).cast("string").alias("city"))
    path = storage.write_version(df, str(tmp_path / "few"), 1, ("city",))
    files = {f.split("part-")[1].split("-")[0] for f in spark.read.parquet(path).inputFiles()}
    assert len(files) <= spark.sparkContext.defaultParallelism
    path = storage.write_version(df.withColumn("city", F.lit("a")), str(tmp_path / "hot"), 1, ("city",), rows_per_file=100)
    back = spark.read.parquet(path)
    assert back.count() == 900 and len(back.inputFiles()) > 1
