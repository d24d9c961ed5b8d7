"""Raw JSON page files to the stored keyed table.

The files of an inbox are claimed, read with the declared schema and upserted by id
as one new table version, partitioned by location.  Of records with one id the last
counts, by file date, page and place in the page, as the file's name and array give
them.  The files go to the archive once the version is complete (see
``tierflow.sources.inbox``), so a stopped load loses none and loads none twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.functions.json_text import object_elements
from tierflow.jobs.silver import LoadResult, conform
from tierflow.operators.upsert import newest_per_key, upsert
from tierflow.sources.inbox import archive_loaded, claim_files, read_page_files, unreadable_files
from tierflow.specs import BREWERY_TABLE

#: File names begin with their date and end with their page number.
_DATE, _PAGE = r"^(\d{4}-\d{2}-\d{2})", r"(\d+)\.json$"
FILE_ORDER = ("file_date", "page", "file_time", "position")


def _named(pattern: str, kind: str) -> Column:
    return F.regexp_extract("file_name", pattern, 1).try_cast(kind)


def file_batch(files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows that one load of page files adds: the last record of each id, and
    every record without one."""
    dated = files.where(F.col("elements").isNotNull()).withColumns(
        {"file_date": _named(_DATE, "date"), "page": _named(_PAGE, "long")})
    records = conform(object_elements(dated, keep=("file_date", "page", "file_time")))
    stamped = records.withColumn("ingest_timestamp", F.lit(as_of).cast("timestamp"))
    newest = newest_per_key(stamped.select(*BREWERY_TABLE.columns, *FILE_ORDER), BREWERY_TABLE.keys, FILE_ORDER)
    return newest.select(*BREWERY_TABLE.columns)


def load_page_files(
    spark: SparkSession, inbox: str, archive: str, table_root: str, stored: DataFrame | None = None,
    failures_root: str | None = None, as_of: dt.datetime | None = None,
) -> LoadResult:
    """Upsert the files of ``inbox`` onto the table under ``table_root`` and archive
    them.  ``stored`` is the table before its first version.  Files that are no JSON
    arrays are archived too and listed under ``failures_root``.  An empty inbox leaves
    the table as it is."""
    archive_loaded(spark, archive, storage.complete_versions(spark, table_root).__contains__)
    current = storage.latest_version(spark, table_root)
    if current is not None:
        stored = storage.read_version(spark, table_root, BREWERY_TABLE.schema, current)
    version = (current or 0) + 1
    claimed = claim_files(spark, inbox, archive, version)
    if claimed is None:
        return LoadResult(stored if stored is not None else spark.createDataFrame([], BREWERY_TABLE.schema), current, False)
    files = read_page_files(spark, claimed)
    if failures_root:
        storage.write_version(unreadable_files(files), failures_root, version)
    batch = file_batch(files, as_of or dt.datetime.now(dt.timezone.utc)).checkpoint(eager=True)
    merged = batch if stored is None else upsert(stored.select(*BREWERY_TABLE.columns), batch, BREWERY_TABLE.keys)
    storage.write_version(merged, table_root, version, BREWERY_TABLE.partitions)
    archive_loaded(spark, archive, version.__eq__)
    return LoadResult(storage.read_version(spark, table_root, BREWERY_TABLE.schema, version), version, True)
