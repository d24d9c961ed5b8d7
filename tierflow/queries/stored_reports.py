"""Reports and checks over the stored keyed (silver) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.functions.keys import host_key, name_key, phone_key
from tierflow.jobs.expectations import check_tables
from tierflow.jobs.warehouse import save_tables
from tierflow.operators.components import connected_components
from tierflow.operators.nearest import nearest_other
from tierflow.operators.reports import distinct_counts, ordered, relabel
from tierflow.operators.sketches import approx_distinct
from tierflow.sources import tables
from tierflow.specs import BREWERY_TABLE, LOCATION_FIELDS, LOCATION_REPORT, STORED_SCHEMA


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "brewery_current")


def distinct_counts_by_state_city(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per country, state and city, sorted."""
    counts = distinct_counts(_stored(spark, root), LOCATION_FIELDS, "id", "total")
    return ordered(counts, LOCATION_FIELDS)


def type_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, distinct breweries of each type and their share."""
    df = _stored(spark, root)
    per_type = distinct_counts(df, ("country", "brewery_type"), "id", "ids")
    per_country = distinct_counts(df, ("country",), "id", "_country_ids")
    joined = per_type.join(
        per_country.withColumnRenamed("country", "_c"),
        per_type["country"].eqNullSafe(F.col("_c")),
    )
    share = F.when(F.col("_country_ids") > 0, F.col("ids") / F.col("_country_ids"))
    return joined.select("country", "brewery_type", "ids", share.alias("share"))


def partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and null-id rows per storage partition."""
    return _stored(spark, root).groupBy(*LOCATION_FIELDS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )


def stored_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by more than one stored row, and whether those rows are equal
    in every column (nulls equal nulls, NaN equals NaN)."""
    df = _stored(spark, root)
    row = F.struct(*[F.col(c) for c in df.columns])
    dup = (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where("row_count >= 2")
    )
    null_rows = df.where(F.col("id").isNull()).count()
    return dup.select(
        "id", "row_count",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        F.lit(null_rows).cast("long").alias("null_id_rows"),
    )


def duplicate_name_city_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Same normalised name in the same city under different ids."""
    df = _stored(spark, root).where(
        F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("city").isNotNull()
    )
    pairs = df.select(name_key("name").alias("name_key"), "city", "id").distinct()
    return (
        pairs.groupBy("name_key", "city")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("id_count"))
        .where("id_count >= 2")
    )


def duplicate_brewery_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Breweries linked through shared phone digits or website host, as
    connected components; one row per id of a component of two or more."""
    df = _stored(spark, root).where(F.col("id").isNotNull())
    edges = df.select(
        "id", F.concat(F.lit("phone:"), phone_key("phone")).alias("key")
    ).unionByName(
        df.select("id", F.concat(F.lit("host:"), host_key("website_url")).alias("key"))
    )
    comps = connected_components(edges, node="id", key="key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comps.join(sizes.where("cluster_size >= 2").hint("merge"), "component")
        .select("id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def approx_distinct_ids_by_country_type(spark: SparkSession, root: str) -> DataFrame:
    """The gold report with sketched distinct counts, for very large tables."""
    spec = LOCATION_REPORT
    counts = _stored(spark, root).groupBy(*spec.dimensions).agg(
        approx_distinct("id").alias(spec.count_name)
    )
    counts = relabel(counts, spec.renames)
    return ordered(counts, [spec.renames[d] for d in spec.dimensions])


def partitioned_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored table partitioned by country, state and city into a
    fresh folder and read it back with the declared schema."""
    target = storage.fresh_dir(spark, "round-trip")
    storage.write_version(_stored(spark, root), target, 1, BREWERY_TABLE.partitions)
    return storage.read_version(spark, target, STORED_SCHEMA)


# Reference SQL (DuckDB) for the exact grouped counts over the stored table.
STATE_CITY_COUNTS_SQL = """
SELECT country, state, city, count(DISTINCT id) AS total
FROM brewery_current GROUP BY country, state, city
ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST
"""

PARTITION_SIZES_SQL = """
SELECT country, state, city, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM brewery_current GROUP BY country, state, city
"""

TYPE_SHARE_SQL = """
WITH t AS (SELECT country, brewery_type, count(DISTINCT id) AS ids FROM brewery_current GROUP BY ALL),
     c AS (SELECT country, count(DISTINCT id) AS n FROM brewery_current GROUP BY ALL)
SELECT t.country, t.brewery_type, t.ids, CASE WHEN c.n > 0 THEN t.ids / c.n END AS share
FROM t JOIN c ON t.country IS NOT DISTINCT FROM c.country
"""


def nearest_brewery(spark: SparkSession, root: str) -> DataFrame:
    """For every stored brewery with coordinates the nearest other one, and how far it is."""
    return nearest_other(_stored(spark, root), "id", "latitude", "longitude")


def warehouse_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored table and its report saved under names; returns their data dictionary."""
    return save_tables(spark, _stored(spark, root), storage.fresh_dir(spark, "warehouse"))


def table_expectations_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored table and its report tested against the rules of the rules file."""
    return check_tables(spark, _stored(spark, root), storage.fresh_dir(spark, "quarantine"))
