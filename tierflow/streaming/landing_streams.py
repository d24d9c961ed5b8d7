"""Streams over landed pages: de-duplication, monitors and running state.

Rows appended twice by a replay are identical.  Each micro-batch passes on the
fetches that no earlier batch has written, however late they land; copies share
their fetch date, so only the batch's dates of the output are looked at.  The
de-duplicated table feeds the monitors downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tierflow import storage
from tierflow.functions.json_text import array_length, object_count, object_elements
from tierflow.functions.time import utc_date
from tierflow.sources.landing import usable_condition
from tierflow.specs import LANDING_COLUMNS, LANDING_SCHEMA
from tierflow.streaming.runner import (
    changelog_to,
    landing_stream,
    read_changelog,
    read_snapshot,
    run_available_now,
    snapshot_to,
)


def dedupe_landings(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Pass on each landed fetch once; returns the de-duplicated table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.dropDuplicates(["fetch_id"])
        # A replayed batch is written again, so its own folder does not count.
        earlier = [f"{out}/{name}" for name in storage.list_dir(session, out) if name != f"batch={batch_id}"]
        if earlier:
            dates = [r[0] for r in batch.select("fetch_date").distinct().collect()]
            seen = session.read.schema(LANDING_SCHEMA).option("basePath", out).parquet(*earlier)
            seen = seen.where(F.col("fetch_date").isin(dates)).select("fetch_date", "fetch_id")
            new = new.join(seen, ["fetch_date", "fetch_id"], "left_anti")
        new.select(*LANDING_COLUMNS).write.mode("overwrite").partitionBy("fetch_date").parquet(f"{out}/batch={batch_id}")

    run_available_now(landing_stream(spark, source).writeStream.foreachBatch(write), checkpoint)
    if not storage.list_dir(spark, out):
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(out).select(*LANDING_COLUMNS)


HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("fetches", LongType()), StructField("failed", LongType()),
    StructField("bad_body", LongType()),
])


def hourly_failures(spark: SparkSession, deduped: str, out: str, checkpoint: str) -> DataFrame:
    """Fetches and failures per UTC clock hour of fetch time; no watermark on
    fetch time, so a late landing still counts in its hour."""
    s = landing_stream(spark, deduped)
    ok = F.col("status") == 200
    agg = s.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
        F.count_if(F.coalesce(ok, F.lit(False)) & array_length("body").isNull()).alias("bad_body"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "fetches", "failed", "bad_body")
    snapshot_to(agg, out, checkpoint)
    return read_snapshot(spark, out, HOURLY_SCHEMA)


SESSION_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()), StructField("fetches", LongType()),
])


def run_sessions(
    spark: SparkSession, deduped: str, out: str, checkpoint: str, gap: str = "600 seconds"
) -> DataFrame:
    """Per request, sessions of fetches separated by idle gaps longer than
    ``gap`` (a fetch exactly ``gap`` after the previous one still joins)."""
    s = landing_stream(spark, deduped)
    agg = s.groupBy("run_id", F.session_window("fetched_at", gap).alias("w")).agg(
        F.min("fetched_at").alias("session_start"),
        F.max("fetched_at").alias("session_end"),
        F.count(F.lit(1)).alias("fetches"),
    ).select("run_id", "session_start", "session_end", "fetches")
    snapshot_to(agg, out, checkpoint)
    return read_snapshot(spark, out, SESSION_SCHEMA)


DAILY_BATCH_SCHEMA = StructType([
    StructField("batch_date", DateType()), StructField("landed", LongType()),
    StructField("usable", LongType()), StructField("records", LongType()),
    StructField("late", LongType()),
])


def daily_batches(spark: SparkSession, deduped: str, out: str, checkpoint: str) -> DataFrame:
    """Per UTC landing day: fetches landed, usable, records, and late ones."""
    s = landing_stream(spark, deduped)
    usable = usable_condition()
    day = utc_date("landed_at")
    agg = s.groupBy(day.alias("batch_date")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(usable).alias("usable"),
        F.sum(F.when(usable, object_count("body")).otherwise(0)).cast("long").alias("records"),
        F.count_if(F.col("fetch_date") < day).alias("late"),
    )
    snapshot_to(agg, out, checkpoint)
    return read_snapshot(spark, out, DAILY_BATCH_SCHEMA)


PAGE_STATE_SCHEMA = StructType([
    StructField("page", IntegerType()), StructField("per_page", IntegerType()),
    StructField("fetch_id", LongType()), StructField("fetched_at", TimestampType()),
    StructField("record_count", IntegerType()),
])


def latest_page_state(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """The newest usable fetch of each page and size, whatever order rows
    land in; the state survives restarts through the checkpoint."""
    s = landing_stream(spark, source).where(usable_condition())
    value = F.struct("fetch_id", "fetched_at", array_length("body").cast("int").alias("record_count"))
    agg = s.groupBy("page", "per_page").agg(
        F.max_by(value, F.struct("fetched_at", "fetch_id")).alias("_v")
    ).select("page", "per_page", "_v.*")
    snapshot_to(agg, out, checkpoint)
    return read_snapshot(spark, out, PAGE_STATE_SCHEMA)


NEW_ID_SCHEMA = StructType([
    StructField("id", StringType()), StructField("first_fetch_id", LongType()),
    StructField("first_seen", TimestampType()),
])


def first_sightings(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Each id with the fetch where it was first seen (least fetched_at,
    fetch_id), even when that fetch landed after later ones.  Only changed
    ids are written per micro-batch."""
    s = landing_stream(spark, source).where(usable_condition())
    recs = object_elements(s, keep=("fetch_id", "fetched_at"), fields=("id",))
    agg = recs.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("_f")
    ).select("id", F.col("_f.fetch_id").alias("first_fetch_id"), F.col("_f.fetched_at").alias("first_seen"))
    changelog_to(agg, out, checkpoint)
    return read_changelog(spark, out, NEW_ID_SCHEMA, ["id"])


APPROX_DAILY_SCHEMA = StructType([
    StructField("fetch_date", DateType()), StructField("approx_ids", LongType()),
])


def approx_daily_ids(
    spark: SparkSession, source: str, out: str, checkpoint: str, lg_k: int = 12
) -> DataFrame:
    """Approximate distinct ids per fetch date, one HLL sketch of state per
    date (exact at small counts)."""
    s = landing_stream(spark, source).where(usable_condition())
    recs = object_elements(s, keep=("fetch_date",), fields=("id",))
    agg = recs.groupBy("fetch_date").agg(F.hll_sketch_agg("id", lg_k).alias("_s")).select(
        "fetch_date", F.hll_sketch_estimate("_s").alias("approx_ids")
    )
    snapshot_to(agg, out, checkpoint)
    return read_snapshot(spark, out, APPROX_DAILY_SCHEMA)
