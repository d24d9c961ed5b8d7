"""The stored table and the report as named tables of Spark's catalog.

Each run writes the data to a folder of its own and then points the name at it, so a
query that reads the earlier data is not disturbed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.operators.reports import annotate, distinct_counts, relabel
from tierflow.specs import (
    BREWERY_TABLE,
    LOCATION_FIELDS,
    LOCATION_REPORT,
    PUBLISHED_COUNT_LABEL,
    STORED_DESCRIPTIONS,
)

_DICTIONARY = "table_name string, column_name string, data_type string, is_partition boolean, comment string"


def save_table(
    df: DataFrame, name: str, path: str, comments: Mapping[str, str], partitions: Sequence[str] = ()
) -> None:
    """Write ``df`` to the new folder ``path`` and register it as ``name``, replacing
    what the name stood for.  ``comments`` become the columns' comments."""
    if partitions:
        df = storage.by_partition(df, partitions)
    writer = annotate(df, comments).write.format("parquet").mode("overwrite").option("path", path)
    (writer.partitionBy(*partitions) if partitions else writer).saveAsTable(name)


def _as_text(column: str, data_type: str) -> Column:
    """Text that is equal for equal values only."""
    value = F.col(f"`{column}`")
    if data_type == "timestamp":
        value = F.unix_micros(value)
    elif data_type in ("float", "double"):
        value = value + F.lit(0).cast(data_type)  # -0.0 equals 0.0
    return value.cast("string")


def data_dictionary(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per column of the named tables: type, comment and counts.

    Equal values are joined within each task before the shuffle, and a column's values
    are spread over all tasks, so no column is counted in one place.
    """
    result = None
    for name in names:
        columns = spark.catalog.listColumns(name)
        about = spark.createDataFrame(
            [(name, c.name, c.dataType, c.isPartition, c.description) for c in columns], _DICTIONARY
        )
        cells = F.array(*[
            F.struct(F.lit(c.name).alias("column_name"), _as_text(c.name, c.dataType).alias("value")) for c in columns
        ])
        values = spark.table(name).select(F.inline(cells)).groupBy("column_name", "value").count()
        counts = values.groupBy("column_name").agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        rows = about.join(counts, "column_name", "left").select(
            *about.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
        )
        result = rows if result is None else result.unionByName(rows)
    return result


def save_tables(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """Save ``stored`` as ``breweries`` and its report as ``breweries_location``, with
    their data under the new ``folder``; returns their data dictionary."""
    rows = stored.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in LOCATION_FIELDS})
    save_table(rows, BREWERY_TABLE.name, f"{folder}/{BREWERY_TABLE.name}", STORED_DESCRIPTIONS, LOCATION_FIELDS)
    spec = LOCATION_REPORT
    labels = spec.renames | {spec.count_name: PUBLISHED_COUNT_LABEL}
    counts = distinct_counts(spark.table(BREWERY_TABLE.name), spec.dimensions, spec.counted, spec.count_name)
    comments = {labels.get(c, c): text for c, text in spec.descriptions.items()}
    save_table(relabel(counts, labels), spec.view, f"{folder}/{spec.view}", comments)
    return data_dictionary(spark, [BREWERY_TABLE.name, spec.view])
