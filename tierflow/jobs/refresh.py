"""Full refresh: scan the whole source, load it, and mark what it no longer lists."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tierflow import storage
from tierflow.jobs.bronze import BronzeResult, run_bronze
from tierflow.jobs.silver import landed_batch
from tierflow.operators.upsert import upsert
from tierflow.sources.fetch import Transport
from tierflow.sources.landing import usable_condition
from tierflow.specs import BREWERY_TABLE, DEFAULT_PAGE_SIZE, REQUEST_SCHEMA

IN_SOURCE = "in_source"
REFRESHED_SCHEMA = StructType([*BREWERY_TABLE.schema.fields, StructField(IN_SOURCE, BooleanType())])


@dataclass
class RefreshResult:
    table: DataFrame
    version: int | None
    complete: bool
    bronze: BronzeResult


def mark_listed(stored: DataFrame, batch: DataFrame, complete: bool) -> DataFrame:
    """``stored`` after an upsert of ``batch``, with ``in_source``: true for rows of the
    batch, and after a complete scan false for all others that have an id.  After an
    incomplete one the others keep the mark they had.  No row is deleted."""
    before = F.col(IN_SOURCE) if IN_SOURCE in stored.columns else F.lit(None).cast("boolean")
    mark = F.when(F.col("id").isNotNull(), F.lit(False)) if complete else before
    return upsert(stored.withColumn(IN_SOURCE, mark), batch.withColumn(IN_SOURCE, F.lit(True)), BREWERY_TABLE.keys)


def full_refresh(
    spark: SparkSession,
    transport: Transport,
    base_url: str,
    meta_url: str,
    root: str,
    stored: DataFrame | None = None,
    per_page: int = DEFAULT_PAGE_SIZE,
    as_of: dt.datetime | None = None,
    **fetching: object,
) -> RefreshResult:
    """Read the source's total, fetch and land all its pages, and upsert their records
    as a new version of the table under ``<root>/table``.

    ``stored`` is the table before its first version; ``fetching`` goes to
    ``run_bronze``.  Without any usable page the table stays as it is.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    run_id = int(as_of.timestamp() * 1000)
    request = spark.createDataFrame([(run_id, as_of, True, None, per_page, None)], REQUEST_SCHEMA)
    bronze = run_bronze(
        spark, request, transport, f"{root}/landing", f"{root}/failures", base_url, meta_url=meta_url, **fetching)
    usable = bronze.landed.where(usable_condition())
    complete = bronze.bad_totals.isEmpty() and usable.count() == bronze.planned.count()
    current = storage.latest_version(spark, f"{root}/table")
    if current is not None:
        stored = storage.read_version(spark, f"{root}/table", REFRESHED_SCHEMA, current)
    elif stored is None:
        stored = spark.createDataFrame([], REFRESHED_SCHEMA)
    if usable.isEmpty():
        return RefreshResult(stored, current, complete, bronze)
    batch = landed_batch(bronze.landed, as_of).checkpoint(eager=True)
    version = (current or 0) + 1
    storage.write_version(mark_listed(stored, batch, complete), f"{root}/table", version, BREWERY_TABLE.partitions)
    return RefreshResult(storage.read_version(spark, f"{root}/table", REFRESHED_SCHEMA, version), version, complete, bronze)
