"""Silver loads and what they change, and the gold report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.jobs.gold import run_gold
from tierflow.jobs.silver import landed_batch, load_once, run_silver
from tierflow.operators.reports import distinct_counts
from tierflow.sources import tables
from tierflow.specs import LOCATION_FIELDS, RAW_FIELDS, STORED_SCHEMA


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "brewery_current")


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "page_fetches")


def gold_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries per country and type of the stored table, sorted,
    published as ``global_temp.breweries_location``; prints the first 20 rows."""
    return run_gold(spark, _stored(spark, root), show_rows=20)


def silver_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed page onto the stored table in one run; the result is
    written as a new partitioned version and read back."""
    target = storage.fresh_dir(spark, "silver")
    result = run_silver(
        spark, _landing(spark, root), f"{target}/table",
        stored=_stored(spark, root), failures_root=f"{target}/failures",
    )
    return result.table


def silver_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Create the keyed table from landed pages when none exists yet."""
    target = storage.fresh_dir(spark, "silver-initial")
    return run_silver(spark, _landing(spark, root), f"{target}/table").table


def refresh_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One-run silver load of all landed pages, then the gold report on it."""
    target = storage.fresh_dir(spark, "refresh")
    result = run_silver(
        spark, _landing(spark, root), f"{target}/table",
        stored=_stored(spark, root), failures_root=f"{target}/failures",
    )
    return run_gold(spark, result.table)


REBUILD_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def rebuild_as_of(spark: SparkSession, root: str, cutoff: dt.datetime = REBUILD_CUTOFF) -> DataFrame:
    """Backfill: the stored table as it would stand after loading only the
    pages fetched before ``cutoff``, written to a new table."""
    target = storage.fresh_dir(spark, "rebuild")
    landing = _landing(spark, root).where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))
    return run_silver(spark, landing, f"{target}/table", stored=_stored(spark, root)).table


def _batch(spark: SparkSession, root: str) -> DataFrame:
    return landed_batch(_landing(spark, root), dt.datetime.now(dt.timezone.utc))


def silver_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """What a one-run load would do: inserts, updates, unchanged and kept rows."""
    stored = _stored(spark, root)
    batch = _batch(spark, root)
    row = F.struct(*[F.col(c) for c in RAW_FIELDS])
    per_id = stored.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    b = batch.select("id", row.alias("_row"))
    changes = b.join(per_id, "id", "left").select(
        F.when(F.col("id").isNull() | F.col("_lo").isNull(), "insert")
        .when(F.col("_lo").eqNullSafe(F.col("_hi")) & F.col("_lo").eqNullSafe(F.col("_row")), "unchanged")
        .otherwise("update")
        .alias("change")
    )
    batch_ids = batch.where(F.col("id").isNotNull()).select("id").distinct()
    kept = stored.join(batch_ids, "id", "left_anti").select(F.lit("kept").alias("change"))
    return changes.unionByName(kept).groupBy("change").agg(F.count(F.lit(1)).alias("records"))


def _null_safe(a: DataFrame, b: DataFrame, cols) -> object:
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return cond


def partition_moves(spark: SparkSession, root: str) -> DataFrame:
    """Stored breweries that a one-run load moves to another storage partition."""
    old = _stored(spark, root).where(F.col("id").isNotNull()).select(
        "id", *[F.col(c).alias(f"old_{c}") for c in LOCATION_FIELDS]
    ).distinct()
    new = _batch(spark, root).where(F.col("id").isNotNull()).select(
        "id", *[F.col(c).alias(f"new_{c}") for c in LOCATION_FIELDS]
    )
    same = None
    for c in LOCATION_FIELDS:
        term = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = term if same is None else same & term
    return old.join(new, "id").where(~same)


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return load_once(_stored(spark, root), _landing(spark, root), dt.datetime.now(dt.timezone.utc))


def emptied_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Storage partitions holding rows before a one-run load and none after."""
    before = _stored(spark, root).groupBy(*LOCATION_FIELDS).agg(F.count(F.lit(1)).alias("rows_before"))
    after = _merged(spark, root).select(*LOCATION_FIELDS).distinct()
    return before.join(after, _null_safe(before, after, LOCATION_FIELDS), "left_anti")


def report_change_after_load(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts per country and type before and after a one-run load."""
    dims = ("country", "brewery_type")
    before = distinct_counts(_stored(spark, root), dims, "id", "count_before")
    after = distinct_counts(_merged(spark, root), dims, "id", "count_after").select(
        F.col("country").alias("a_country"), F.col("brewery_type").alias("a_type"), "count_after"
    )
    cond = before["country"].eqNullSafe(after["a_country"]) & before["brewery_type"].eqNullSafe(after["a_type"])
    j = before.join(after, cond, "full")
    zero = F.lit(0).cast("long")
    cb, ca = F.coalesce("count_before", zero), F.coalesce("count_after", zero)
    return j.select(
        F.when(F.col("count_before").isNotNull(), F.col("country")).otherwise(F.col("a_country")).alias("Location"),
        F.when(F.col("count_before").isNotNull(), F.col("brewery_type")).otherwise(F.col("a_type")).alias("Type"),
        cb.alias("count_before"), ca.alias("count_after"), (ca - cb).alias("delta"),
    )


# Reference SQL (DuckDB) for the gold report over the stored table.
GOLD_REPORT_SQL = """
SELECT country AS Location, brewery_type AS Type, count(DISTINCT id) AS Total_Breweries
FROM brewery_current GROUP BY country, brewery_type
ORDER BY Location NULLS FIRST, Type NULLS FIRST
"""


def report_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first rows of the published gold view, read back through SQL, in
    the view's order (the top of the sorted report)."""
    from tierflow.operators.reports import preview

    run_gold(spark, _stored(spark, root))
    return preview(spark, "global_temp.breweries_location", rows).withColumnRenamed(
        "Total Breweries", "Total_Breweries"
    )

