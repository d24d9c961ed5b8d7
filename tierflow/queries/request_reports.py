"""Reports over extraction requests and what they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans.pages import plan_pages, planned_counts, request_problems
from tierflow.sources import tables
from tierflow.sources.landing import fetch_metrics


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "fetch_runs")


def page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every request turned into the pages it must fetch, at which size."""
    return plan_pages(_requests(spark, root))


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be planned as given, with their problems."""
    return request_problems(_requests(spark, root))


def _latest_landing_value(m: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
    order = F.struct("fetched_at", "fetch_id")
    return m.groupBy(*key).agg(F.max_by(F.col(value), order).alias(name))


def fetch_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request: pages planned, landed, usable and failed, records,
    attempts and the fetch time range."""
    m = fetch_metrics(tables.load(spark, root, "page_fetches"), objects=True)
    stats = m.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("usable").alias("usable"),
        F.sum(F.when(F.col("usable"), F.col("objects"))).cast("long").alias("records"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    zero = F.lit(0).cast("long")
    return planned_counts(_requests(spark, root)).join(stats, "run_id", "left").select(
        "run_id",
        "planned",
        F.coalesce("landed", zero).alias("landed"),
        F.coalesce("usable", zero).alias("usable"),
        (F.coalesce("landed", zero) - F.coalesce("usable", zero)).alias("failed"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("attempts", zero).alias("attempts"),
        "first_fetched_at",
        "last_fetched_at",
    )


def resume_missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Planned pages of each request with no usable landing yet, so that only
    they are requested again."""
    plan = plan_pages(_requests(spark, root))
    m = fetch_metrics(tables.load(spark, root, "page_fetches"))
    key = ["run_id", "page"]
    per_page = m.groupBy(*key).agg(
        F.count(F.lit(1)).alias("landings"),
        F.max("usable").alias("done"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    return (
        plan.join(per_page, key, "left")
        .where(~F.coalesce("done", F.lit(False)))
        .select(
            "run_id", "page", "per_page",
            F.coalesce("landings", F.lit(0).cast("long")).alias("landings"),
            "last_status",
        )
    )


def next_requests(missing: DataFrame) -> DataFrame:
    """Feed missing pages back as one list-mode request per run and size."""
    return missing.groupBy("run_id", "per_page").agg(
        F.lit(False).alias("extract_all"),
        F.array_sort(F.collect_set("page")).alias("pages"),
        F.lit(None).cast("string").alias("meta_total"),
    )


def runs_without_usable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Requests that planned pages but landed nothing usable."""
    planned = planned_counts(_requests(spark, root)).where("planned > 0")
    m = fetch_metrics(tables.load(spark, root, "page_fetches"))
    stats = m.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed"),
        F.max("usable").alias("any_usable"),
        F.max_by("error", F.struct("fetched_at", "fetch_id")).alias("last_error"),
    )
    return (
        planned.join(stats, "run_id", "left")
        .where(~F.coalesce("any_usable", F.lit(False)))
        .select(
            "run_id", "planned",
            F.coalesce("landed", F.lit(0).cast("long")).alias("landed"),
            "last_error",
        )
    )


# Reference SQL (DuckDB) for the plan: list pages, or 1..ceil(total / size).
PAGE_PLAN_SQL = """
WITH r AS (
  SELECT run_id, extract_all, pages, coalesce(per_page, 100) AS size,
         CASE WHEN regexp_matches(trim(meta_total, ' \t\n\r'), '^[+-]?[0-9]+$')
              THEN CAST(trim(meta_total, ' \t\n\r') AS BIGINT) END AS total
  FROM fetch_runs
)
SELECT DISTINCT run_id, CAST(p AS INTEGER) AS page, size AS per_page
FROM (SELECT run_id, size, unnest(pages) AS p FROM r WHERE NOT extract_all)
WHERE p >= 1
UNION ALL
SELECT run_id, CAST(p AS INTEGER) AS page, size AS per_page
FROM (SELECT run_id, size, unnest(range(1, CAST(ceil(total / size) AS BIGINT) + 1)) AS p
      FROM r WHERE extract_all AND total >= 1 AND size >= 1)
"""
