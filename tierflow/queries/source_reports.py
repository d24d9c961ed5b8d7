"""Reports over the source's current records (the catalog)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.coords import coordinate_class, lenient_float
from tierflow.functions.keys import canonical_text
from tierflow.jobs.silver import conform
from tierflow.operators.reports import report
from tierflow.operators.sketches import heavy_hitters
from tierflow.sources import tables
from tierflow.specs import LOCATION_REPORT, RAW_FIELDS


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "api_catalog")


def catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """The gold report computed straight from the source's records."""
    return report(_catalog(spark, root), LOCATION_REPORT)


def coordinate_cast(spark: SparkSession, root: str) -> DataFrame:
    """Raw coordinate text cast leniently to 32-bit floats, as stored."""
    return _catalog(spark, root).select(
        "id", lenient_float("latitude").alias("latitude"), lenient_float("longitude").alias("longitude")
    )


def coordinate_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per country, records with missing, unparseable, non-finite or
    out-of-range coordinates."""
    cls = coordinate_class(F.col("latitude"), F.col("longitude"))
    df = _catalog(spark, root).select("country", cls.alias("cls"))
    classes = ["missing", "unparseable", "non_finite", "out_of_range", "ok"]
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("cls") == c).alias(c) for c in classes],
    )


def country_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country values that differ only by case or surrounding white space."""
    df = _catalog(spark, root).where(F.col("country").isNotNull())
    return (
        df.groupBy(canonical_text("country").alias("canonical"))
        .agg(
            F.array_sort(F.collect_set("country")).alias("spellings"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.size("spellings") >= 2)
    )


def approx_top_cities(
    spark: SparkSession, root: str, top: int = 20, min_share: float = 0.005
) -> DataFrame:
    """The heaviest (country, city) locations by record count, from one
    bounded-memory pass."""
    found = heavy_hitters(_catalog(spark, root), ["country", "city"])
    return (
        found.where(F.col("approx_count") >= min_share * F.col("rows"))
        .orderBy(F.col("approx_count").desc(), F.col("country").asc_nulls_first(), F.col("city").asc_nulls_first())
        .limit(top)
        .select("country", "city", F.col("approx_count").alias("approx_records"))
    )


def catalog_table_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Source records against the stored table, id by id, naming the
    columns that differ."""
    source = conform(_catalog(spark, root)).where(F.col("id").isNotNull())
    stored = tables.load(spark, root, "brewery_current").where(F.col("id").isNotNull())
    others = [f for f in RAW_FIELDS if f != "id"]
    src = source.select("id", F.struct(*others).alias("s"))
    cur = stored.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(*others)).alias("c")
    )
    j = src.join(cur, "id", "full")
    differing = F.array_sort(
        F.array_compact(
            F.array(*[F.when(~F.col("s")[f].eqNullSafe(F.col("c")[f]), F.lit(f)) for f in others])
        )
    )
    status = (
        F.when(F.col("c").isNull(), "only_source")
        .when(F.col("s").isNull(), "only_table")
        .when(F.col("rows") >= 2, "duplicated")
        .when(F.size(differing) > 0, "differs")
        .otherwise("same")
    )
    empty = F.array().cast("array<string>")
    return j.select(
        "id",
        status.alias("status"),
        F.when(status == "differs", differing).otherwise(empty).alias("differing_columns"),
    )


# Reference SQL (DuckDB) for reports over the catalog.
CATALOG_REPORT_SQL = """
SELECT country AS Location, brewery_type AS Type, count(DISTINCT id) AS Total_Breweries
FROM api_catalog GROUP BY country, brewery_type
ORDER BY Location NULLS FIRST, Type NULLS FIRST
"""

COUNTRY_SPELLINGS_SQL = """
SELECT canonical, list_sort(list(DISTINCT country)) AS spellings, count(*) AS records
FROM (SELECT country, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS canonical
      FROM api_catalog WHERE country IS NOT NULL)
GROUP BY canonical HAVING count(DISTINCT country) >= 2
"""
