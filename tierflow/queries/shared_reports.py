"""The grouped exact distinct count applied to a shared event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators.reports import distinct_counts, ordered
from tierflow.sources import tables


def distinct_users_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per event type, sorted with nulls first."""
    events = tables.load(spark, root, "events").select("event_type", "user_id")
    return ordered(distinct_counts(events, ("event_type",), "user_id", "users"), ["event_type"])


# Reference SQL (DuckDB) for the distinct users per event type.
DISTINCT_USERS_SQL = """
SELECT event_type, count(DISTINCT user_id) AS users
FROM events GROUP BY event_type ORDER BY event_type NULLS FIRST
"""
