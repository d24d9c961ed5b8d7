"""How records changed across sightings in landed pages.

A sighting is one object element of a distinct usable fetch (refetches are
not resolved here: every fetch is a sighting), ordered per id by
(fetched_at, fetch_id, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.functions.time import utc_month
from tierflow.jobs.history import brewery_states
from tierflow.operators.sequence import with_previous
from tierflow.sources import tables
from tierflow.sources.landing import usable_records
from tierflow.specs import RAW_FIELDS

ORDER = ("fetched_at", "fetch_id", "position")


def sightings(landing: DataFrame, fields=RAW_FIELDS, deduplicate: bool = True) -> DataFrame:
    recs = usable_records(landing, keep=("fetch_id", "fetched_at"), fields=fields, deduplicate=deduplicate)
    return recs.where(F.col("id").isNotNull())


def _sightings(spark: SparkSession, root: str, fields=RAW_FIELDS, deduplicate: bool = True) -> DataFrame:
    return sightings(tables.load(spark, root, "page_fetches"), fields, deduplicate)


def record_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per id: sightings, distinct versions, changes between consecutive
    sightings, and first and last time seen."""
    s = _sightings(spark, root).withColumn("_rec", F.struct(*[F.col(f) for f in RAW_FIELDS]))
    flagged = with_previous(s, "id", ORDER, ["_rec"])
    changed = F.col("has_prev") & ~F.col("prev__rec").eqNullSafe(F.col("_rec"))
    return flagged.groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("_rec").alias("versions"),
        F.count_if(changed).alias("changes"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def brewery_type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of type changes between consecutive sightings of an id."""
    # A replayed copy sits next to its original with the same type, so it
    # adds no transition; copies need not be removed first.
    s = _sightings(spark, root, fields=("id", "brewery_type"), deduplicate=False)
    t = with_previous(s, "id", ORDER, ["brewery_type"])
    moved = t.where(F.col("has_prev") & ~F.col("prev_brewery_type").eqNullSafe(F.col("brewery_type")))
    return moved.groupBy(
        F.col("prev_brewery_type").alias("from_type"), F.col("brewery_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("ids"))


def monthly_openings_closings(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: ids first seen, and ids first seen closed after having
    been seen open (with another non-null type)."""
    s = _sightings(spark, root, fields=("id", "brewery_type"), deduplicate=False)
    at, kind = F.struct(*ORDER), F.col("brewery_type")
    months = s.groupBy("id", utc_month("fetched_at").alias("month")).agg(
        F.min(at).alias("seen"),
        F.min(F.when(kind != "closed", at)).alias("open"),
        F.max(F.when(kind == "closed", at)).alias("closed"),
    )
    # An id has one row a month, so its window holds no more rows than there are months.
    # It closed in the first month whose last closed sighting follows its first open one.
    by_id = Window.partitionBy("id")
    months = months.withColumn("closed", F.when(F.col("closed") > F.min("open").over(by_id), F.col("closed")))
    dated = F.col("month").isNotNull()
    firsts = months.select(
        "month",
        (dated & (F.col("seen") == F.min("seen").over(by_id))).alias("new"),
        (dated & (F.col("closed") == F.min("closed").over(by_id))).alias("closed"),
    )
    return firsts.groupBy("month").agg(
        F.count_if("new").alias("new_ids"), F.count_if("closed").alias("closed_ids")
    )


def unseen_stored_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored ids that no usable landed page mentions."""
    seen = _sightings(spark, root, fields=("id",), deduplicate=False).select("id").distinct()
    stored = tables.load(spark, root, "brewery_current").where(F.col("id").isNotNull())
    return (
        stored.join(seen, "id", "left_anti")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("ingest_timestamp").alias("last_ingest"))
    )


def brewery_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Every state of every brewery with the period it held, as a stored table."""
    target = storage.fresh_dir(spark, "brewery-history")
    states = brewery_states(tables.load(spark, root, "page_fetches"))
    return spark.read.schema(states.schema).parquet(storage.write_version(states, target, 1))
