"""Test the stored table and its report against the rules of a specification file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.expectations import broken_rules, read_rules, rule_results
from tierflow.operators.reports import report
from tierflow.specs import BREWERY_TABLE, LOCATION_REPORT

DEFAULT_RULES = (Path(__file__).parent / "brewery_rules.json").read_text()


def check_tables(spark: SparkSession, stored: DataFrame, quarantine: str, rules: str = DEFAULT_RULES) -> DataFrame:
    """One row per rule of the JSON text ``rules``.

    Rows that break a rule are written to ``quarantine``, a folder per table, with the
    labels of the rules in ``broken``.  The tested tables stay as they are.
    """
    tables = {BREWERY_TABLE.name: stored, LOCATION_REPORT.view: report(stored, LOCATION_REPORT)}
    result = None
    for name, table_rules in read_rules(rules).items():
        judged = broken_rules(tables[name], table_rules)
        judged.where(F.size("broken") > 0).write.mode("overwrite").parquet(f"{quarantine}/{name}")
        lines = rule_results(judged, name, table_rules)
        result = lines if result is None else result.unionByName(lines)
    return result
