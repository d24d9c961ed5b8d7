"""Rules that a table's rows must keep: not_null, unique and in_range.

A rule names its columns, the type they must have, and for in_range the bounds, which
belong to the range.  not_null tests every row, the others only rows with a value.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("not_null", "unique", "in_range")


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    type: str
    min: float | None = None
    max: float | None = None

    @property
    def label(self) -> str:
        return f"{self.rule}:{self.column}"


def read_rules(text: str) -> dict[str, list[Rule]]:
    """Rules by table from a JSON specification."""
    return {
        table: [Rule(r["rule"], c, r["type"], r.get("min"), r.get("max")) for r in rules for c in r["columns"]]
        for table, rules in json.loads(text).items()
    }


def check_columns(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``ValueError`` for an unknown rule, or a column that is absent or of another type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for r in rules:
        if r.rule not in RULES:
            raise ValueError(f"unknown rule {r.rule}")
        if types.get(r.column) != r.type:
            raise ValueError(f"{r.label} expects type {r.type}, the table has {types.get(r.column)}")


def _breaks(r: Rule) -> Column:
    value = F.col(r.column)
    if r.rule == "not_null":
        return value.isNull()
    if r.rule == "unique":
        return F.col(f"_repeated_{r.column}").isNotNull()
    number = value.cast("double")
    outside = F.isnan(number) | number.isin(float("inf"), float("-inf"))
    if r.min is not None:
        outside = outside | (value < r.min)
    if r.max is not None:
        outside = outside | (value > r.max)
    return value.isNotNull() & outside


def broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with ``broken``: the labels of the rules that each row breaks.

    Repeated values are counted map-side and joined back; only they are joined, so
    rows with unique values or none need no partner.
    """
    check_columns(df, rules)
    columns = df.columns
    for r in rules:
        if r.rule == "unique":
            repeated = df.where(F.col(r.column).isNotNull()).groupBy(r.column).count().where("count > 1")
            mark = repeated.select(F.col(r.column).alias(f"_repeated_{r.column}"))
            df = df.join(mark, F.col(r.column) == F.col(f"_repeated_{r.column}"), "left")
    labels = F.array(*[F.when(_breaks(r), F.lit(r.label)) for r in rules])
    return df.select(*columns, F.array_compact(labels).alias("broken"))


def rule_results(judged: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: how many rows of ``judged`` (see ``broken_rules``) it tested and
    how many break it.  All rules are counted in one pass."""
    counts = []
    for n, r in enumerate(rules):
        tested = F.lit(1) if r.rule == "not_null" else F.col(r.column)
        counts.append(F.count(tested).alias(f"checked_{n}"))
        counts.append(F.count_if(F.array_contains("broken", r.label)).alias(f"failed_{n}"))
    lines = F.array(*[
        F.struct(
            F.lit(table).alias("table_name"), F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
            F.col(f"checked_{n}").alias("checked"), F.col(f"failed_{n}").alias("failed"),
            (F.col(f"failed_{n}") == 0).alias("passed"),
        )
        for n, r in enumerate(rules)
    ])
    return judged.agg(*counts).select(F.inline(lines))
