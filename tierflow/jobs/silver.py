"""Silver: landed pages to the stored keyed table.

One load resolves refetches (per fetch date, page and size the last usable
fetch wins), expands page bodies into records, conforms them to the stored
schema, keeps the newest record per id (by fetch time, fetch id and position;
null-id records are all kept), and upserts the batch onto the stored table by
id.  The result is written as a new table version partitioned by location;
the previous version stays in force until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.functions.coords import lenient_float
from tierflow.sources.landing import (
    latest_per_page,
    page_records,
    usable_condition,
)
from tierflow.operators.upsert import newest_per_key, upsert
from tierflow.specs import (
    BREWERY_TABLE,
    COORDINATE_FIELDS,
    LOAD_TIME,
    LOCATION_FIELDS,
    STORED_SCHEMA,
    TableSpec,
)

RECORD_ORDER = ("fetched_at", "fetch_id", "position")


def conform(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Cast coordinates leniently to 32-bit floats and turn "" in a location
    column into null; with ``as_of``, stamp the load time and project to the
    stored schema (other columns are carried otherwise)."""
    out = records.withColumns(
        {c: lenient_float(c) for c in COORDINATE_FIELDS}
        | {c: F.when(F.col(c) != "", F.col(c)) for c in LOCATION_FIELDS}
    )
    if as_of is not None:
        out = out.withColumn(LOAD_TIME, F.lit(as_of).cast("timestamp"))
        out = out.select(*[f.name for f in STORED_SCHEMA.fields])
    return out


def project(df: DataFrame, spec: TableSpec = BREWERY_TABLE) -> DataFrame:
    """Keep the spec's columns in the spec's order; absent ones become typed nulls."""
    cols = []
    for f in spec.schema.fields:
        cols.append(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def landed_batch(
    landing: DataFrame, as_of: dt.datetime, before: dt.datetime | None = None
) -> DataFrame:
    """The rows one load adds: newest record per id from the resolved pages,
    plus every null-id record, in the stored schema."""
    if before is not None:
        landing = landing.where(F.col("fetched_at") < F.lit(before).cast("timestamp"))
    # Replayed copies of a fetch need no removal first: one fetch per page stays anyway.
    pages = latest_per_page(landing.where(usable_condition()), carry=("body",))
    records = page_records(pages, keep=("fetch_id", "fetched_at"))
    typed = conform(records).withColumn(LOAD_TIME, F.lit(as_of).cast("timestamp"))
    newest = newest_per_key(
        typed.select(*[f.name for f in STORED_SCHEMA.fields], *RECORD_ORDER),
        keys=("id",),
        order_by=RECORD_ORDER,
    )
    return newest.select(*[f.name for f in STORED_SCHEMA.fields])


def load_once(stored: DataFrame | None, landing: DataFrame, as_of: dt.datetime,
              before: dt.datetime | None = None) -> DataFrame:
    """The table after one load of ``landing`` onto ``stored`` (or alone).

    The batch is used twice by the upsert (its keys and its rows), so it is
    materialised once with a reliable checkpoint, which also cuts the lineage
    back to the landed pages.
    """
    batch = landed_batch(landing, as_of, before).checkpoint(eager=True)
    if stored is None:
        return batch
    return upsert(stored.select(*[f.name for f in STORED_SCHEMA.fields]), batch, BREWERY_TABLE.keys)


def bad_pages(landing: DataFrame) -> DataFrame:
    """Status-200 fetches whose body is not a JSON array: the failure table."""
    return landing.where((F.col("status") == 200) & ~usable_condition()).distinct()


@dataclass
class LoadResult:
    table: DataFrame
    version: int | None
    loaded: bool


def run_silver(
    spark: SparkSession,
    landing: DataFrame,
    table_root: str,
    stored: DataFrame | None = None,
    failures_root: str | None = None,
    as_of: dt.datetime | None = None,
    spec: TableSpec = BREWERY_TABLE,
) -> LoadResult:
    """Load every landed page onto the stored table and write a new version.

    ``stored`` is the current table; by default the latest complete version
    under ``table_root`` (none on a first load).  Pages that are not JSON
    arrays go to ``failures_root``.  Nothing to load leaves the table as is.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    current_version = storage.latest_version(spark, table_root)
    if stored is None and current_version is not None:
        stored = storage.read_version(spark, table_root, spec.schema, current_version)
    if failures_root:
        bad_pages(landing).write.mode("append").partitionBy("fetch_date").parquet(failures_root)
    if not landing.where(usable_condition()).limit(1).count():
        table = stored if stored is not None else spark.createDataFrame([], spec.schema)
        return LoadResult(table, current_version, False)
    merged = load_once(stored, landing, as_of)
    version = (current_version or 0) + 1
    storage.write_version(merged, table_root, version, spec.partitions)
    table = storage.read_version(spark, table_root, spec.schema, version)
    return LoadResult(table, version, True)
