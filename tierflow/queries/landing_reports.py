"""Reports over the landing table: failures, refetches, volumes, records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.functions.json_text import array_length, object_elements
from tierflow.functions.naming import page_file_name
from tierflow.functions.time import utc_date
from tierflow.jobs.schema_discovery import discover_schema
from tierflow.sources import tables
from tierflow.sources.landing import (
    fetch_metrics,
    latest_per_page,
    usable_condition,
    usable_fetches,
    usable_records,
)
from tierflow.specs import RAW_FIELDS


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "page_fetches")


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every landed fetch that yielded no usable page, with the reason."""
    m = fetch_metrics(_landing(spark, root))
    return m.where(~F.col("usable")).select(
        "fetch_id", "run_id", "page", "per_page", "status", "attempts", "error",
        "reason", "fetched_at",
    )


def raw_schema_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    """The fields and value types that landed records hold, and since when."""
    return discover_schema(_landing(spark, root), storage.fresh_dir(spark, "found-schema"))


def latest_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch date, page and size, the last successful fetch, named like a
    raw page file."""
    usable = _landing(spark, root).where(usable_condition()).select(
        "fetch_id", "fetch_date", "page", "per_page", "fetched_at", array_length("body").alias("elements")
    ).distinct()
    latest = latest_per_page(usable, carry=("elements",))
    return latest.select(
        "fetch_date", "page", "per_page", "fetch_id", "fetched_at",
        F.col("elements").cast("int").alias("record_count"),
        "fetches",
        page_file_name("fetch_date", "page").alias("page_name"),
    )


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Every usable landed page expanded to one row per record."""
    return usable_records(_landing(spark, root), keep=("fetch_id",))


def landing_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch date, how late landed rows arrive after they were fetched."""
    m = fetch_metrics(_landing(spark, root))
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return m.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(delay > 3_600_000_000).alias("late"),
        F.max(F.floor(delay / 1_000_000)).cast("long").alias("max_delay_seconds"),
        F.count_if(utc_date("landed_at") > F.col("fetch_date")).alias("landed_after_next_day"),
    )


def daily_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch date: usable pages, records, body size and distinct ids."""
    landing = _landing(spark, root)
    m = fetch_metrics(landing, objects=True, chars=True).where("usable")
    volume = m.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("objects").cast("long").alias("records"),
        F.sum("body_chars").cast("long").alias("body_chars"),
    )
    ids = (
        usable_records(landing, keep=("fetch_date",), fields=("id",), deduplicate=False)
        .groupBy("fetch_date")
        .agg(F.count_distinct("id").alias("distinct_ids"))
    )
    return volume.join(ids, "fetch_date", "left").select(
        "fetch_date", "pages", "records", "body_chars",
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
    )


def top_refetched_pages(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The page and size combinations fetched most often (a top-k report)."""
    m = fetch_metrics(_landing(spark, root))
    counts = m.groupBy("page", "per_page").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("usable").alias("usable")
    )
    order = [F.col("fetches").desc(), F.col("page").asc(), F.col("per_page").asc()]
    best = counts.orderBy(*order).limit(top)
    # The ranking window runs over at most ``top`` rows.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("fetch_rank"),
        "page", "per_page", "fetches", "usable",
    )


def body_size_by_page_size(spark: SparkSession, root: str) -> DataFrame:
    """Per page size: pages, empty pages, record counts and body length."""
    m = fetch_metrics(_landing(spark, root), chars=True).where("usable")
    return m.groupBy("per_page").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("elements") == 0).alias("empty_pages"),
        F.min("elements").cast("int").alias("min_records"),
        F.max("elements").cast("int").alias("max_records"),
        F.avg("elements").alias("avg_records"),
        F.avg("body_chars").alias("avg_body_chars"),
    )


def approx_body_length_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50, p90 and p99 of usable body length per page size.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    m = fetch_metrics(_landing(spark, root), chars=True).where("usable")
    q = F.percentile_approx("body_chars", [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("per_page").agg(F.count(F.lit(1)).alias("pages"), q.alias("_q")).select(
        "per_page", "pages",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def same_day_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched more than once on a day at one size, and whether the
    payload changed between those fetches (bodies compared byte for byte)."""
    key = ["fetch_date", "page", "per_page"]
    m = fetch_metrics(_landing(spark, root)).where("usable")
    groups = (
        m.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where("fetches >= 2")
    )
    # Only bodies of refetched pages are compared, and only once per page.
    usable = usable_fetches(_landing(spark, root), ["fetch_id", *key, "status", "body"])
    bodies = (
        usable.join(groups.select(*key), key, "left_semi")
        .groupBy(*key)
        .agg(F.count_distinct("body").alias("distinct_bodies"))
    )
    return groups.join(bodies, key).select(
        *key, "fetches", "distinct_bodies", "first_fetched_at", "last_fetched_at",
        (F.col("distinct_bodies") > 1).alias("changed"),
    )


def duplicate_ids_in_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once inside one landed page, and whether those
    records are identical in all sixteen fields."""
    recs = usable_records(_landing(spark, root), keep=("fetch_id",))
    rec = F.struct(*[F.col(f) for f in RAW_FIELDS])
    return (
        recs.where(F.col("id").isNotNull())
        .groupBy("fetch_id", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min(rec).alias("_lo"), F.max(rec).alias("_hi"))
        .where("occurrences >= 2")
        .select("fetch_id", "id", "occurrences", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def null_id_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list: landed records whose id is null or absent."""
    recs = usable_records(
        _landing(spark, root), keep=("fetch_id", "fetch_date"), fields=("id", "name", "country"),
        deduplicate=False,
    )
    return recs.where(F.col("id").isNull()).select(
        "fetch_id", "position", "fetch_date", "name", "country"
    ).distinct()


def daily_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per country and type among records landed each fetch date."""
    recs = usable_records(
        _landing(spark, root), keep=("fetch_date",), fields=("id", "country", "brewery_type"),
        deduplicate=False,
    )
    return recs.groupBy("fetch_date", "country", "brewery_type").agg(
        F.count_distinct("id").alias("ids")
    )


_ISSUES = ("null_id", "missing_key", "unknown_key", "non_text_value", "bad_coordinate")
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def record_shape_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch date, records deviating from the declared raw schema, by issue."""
    from tierflow.functions.keys import strip_space

    # Each landed row is counted first, so that copies of a fetch are removed without
    # shuffling bodies.
    fetch = ["row", "fetch_id", "fetch_date", "content"]
    usable = _landing(spark, root).where(usable_condition()).withColumns(
        {"row": F.monotonically_increasing_id(), "content": F.xxhash64("body")})
    recs = object_elements(usable, keep=fetch, fields=("id", "latitude", "longitude"), with_variant=True)
    recs = recs.withColumn("_values", F.try_variant_get("_elem", "$", "map<string,variant>"))
    fields = F.array(*[F.lit(f) for f in RAW_FIELDS])
    keys = F.map_keys("_values")

    def not_text(entry):
        v = entry["value"]
        text_or_null = v.isNull() | F.is_variant_null(v) | (F.schema_of_variant(v) == "STRING")
        return entry["key"].isin(*RAW_FIELDS) & ~text_or_null

    def bad_coord(f: str):
        return F.col(f).isNotNull() & ~strip_space(f).rlike(_NUMBER_TEXT)

    flags = {
        "null_id": F.col("id").isNull(),
        "missing_key": F.size(F.array_except(fields, keys)) > 0,
        "unknown_key": F.size(F.array_except(keys, fields)) > 0,
        "non_text_value": F.exists(F.map_entries("_values"), not_text),
        "bad_coordinate": bad_coord("latitude") | bad_coord("longitude"),
    }
    counted = recs.groupBy(*fetch).agg(*[F.count_if(cond).alias(issue) for issue, cond in flags.items()])
    by_date = counted.drop("row").distinct().groupBy("fetch_date").agg(*[F.sum(issue).alias(issue) for issue in flags])
    return by_date.unpivot("fetch_date", list(flags), "issue", "records").where("records > 0")


def compact_landing(spark: SparkSession, landing: DataFrame, table_root: str) -> DataFrame:
    """Rewrite landed rows as a compact copy partitioned by fetch date, with
    replayed copies removed, as a new version of ``table_root``; the previous
    copy stays in force until the new one is complete."""
    from tierflow.specs import LANDING_SCHEMA

    version = (storage.latest_version(spark, table_root) or 0) + 1
    # A page is some 25 KB long, so a file has about 250 MB of them.
    storage.write_version(landing, table_root, version, ("fetch_date",), rows_per_file=10_000, distinct_by="fetch_id")
    return storage.read_version(spark, table_root, LANDING_SCHEMA, version)


def landing_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The landing table compacted into a fresh folder and read back."""
    return compact_landing(spark, _landing(spark, root), f"{storage.fresh_dir(spark, 'compact')}/landing")


# Reference SQL (DuckDB, tables as views under their names) for reports whose
# result SQL states exactly; tests compare the queries above with them.
USABLE_SQL = "status = 200 AND coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false)"

FAILED_FETCHES_SQL = f"""
SELECT DISTINCT fetch_id, run_id, page, per_page, status, attempts, error,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason,
       fetched_at
FROM page_fetches
WHERE NOT coalesce({USABLE_SQL}, false)
"""

LATENESS_PROFILE_SQL = """
SELECT fetch_date, count(*) AS fetches,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late,
       max(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000))::BIGINT AS max_delay_seconds,
       count(*) FILTER (WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) > fetch_date) AS landed_after_next_day
FROM (SELECT DISTINCT fetch_id, fetched_at, fetch_date, landed_at FROM page_fetches)
GROUP BY fetch_date
"""

LATEST_LANDED_PAGES_SQL = f"""
WITH u AS (
  SELECT DISTINCT fetch_id, fetch_date, page, per_page, fetched_at,
         CAST(json_array_length(body) AS INTEGER) AS record_count
  FROM page_fetches WHERE {USABLE_SQL}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_date, page, per_page
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY fetch_date, page, per_page) AS fetches
  FROM u
)
SELECT fetch_date, page, per_page, fetch_id, fetched_at, record_count, fetches,
       strftime(fetch_date, '%Y-%m-%d') || '_raw_breweries_page_' || printf('%09d', page) || '.json' AS page_name
FROM r WHERE rn = 1
"""

TOP_REFETCHED_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fetches DESC, page, per_page) AS INTEGER) AS fetch_rank,
       page, per_page, fetches, usable
FROM (SELECT page, per_page, count(*) AS fetches, count(*) FILTER (WHERE u) AS usable
      FROM (SELECT DISTINCT fetch_id, page, per_page, {USABLE_SQL} AS u FROM page_fetches)
      GROUP BY page, per_page)
ORDER BY fetch_rank LIMIT 10
"""

SAME_DAY_REFETCH_SQL = f"""
SELECT fetch_date, page, per_page, count(*) AS fetches, count(DISTINCT body) AS distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT body) > 1 AS changed
FROM (SELECT DISTINCT fetch_id, fetch_date, page, per_page, fetched_at, body
      FROM page_fetches WHERE {USABLE_SQL})
GROUP BY fetch_date, page, per_page HAVING count(*) >= 2
"""
