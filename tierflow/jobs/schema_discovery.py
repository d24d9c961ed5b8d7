"""Find the fields and value types that landed records really hold, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.json_paths import paths_in_page
from tierflow.session import ship_by_value
from tierflow.sources.landing import usable_condition


def found_fields(landing: DataFrame) -> DataFrame:
    """One row per path and JSON type: how many records have it, and the first and last
    fetch date that does.

    Each body is read once, where it lies, and reduced to its paths; copies of a fetch
    are then joined by ``fetch_id``, so no body is shuffled.
    """
    ship_by_value()
    pages = landing.where(usable_condition()).select("fetch_id", "fetch_date", paths_in_page("body").alias("found"))
    once = (
        pages.select("fetch_id", "fetch_date", F.inline("found"))
        .groupBy("fetch_id", "path", "json_type")
        .agg(F.max("records").alias("records"), F.max("fetch_date").alias("fetch_date"))
    )
    return once.groupBy("path", "json_type").agg(
        F.sum("records").alias("records"), F.min("fetch_date").alias("first_seen"), F.max("fetch_date").alias("last_seen")
    )


def field_types(fields: DataFrame) -> DataFrame:
    """Per path its types, the most frequent first, and ``conflict``: whether values other
    than null have more than one type."""
    types = F.reverse(F.array_sort(F.collect_list(F.struct("records", "json_type"))))["json_type"]
    known = F.count_if(F.col("json_type") != "null")
    return fields.groupBy("path").agg(types.alias("types"), (known > 1).alias("conflict"))


def discover_schema(landing: DataFrame, specification: str) -> DataFrame:
    """The fields found, also written to the new folder ``specification`` as one JSON file
    with a line per path: its types and whether they conflict."""
    fields = found_fields(landing).checkpoint()
    field_types(fields).coalesce(1).sortWithinPartitions("path").write.json(specification)
    return fields
