"""Bounded-memory summaries: distinct-count sketches and heavy hitters.

Distinct counts use the HLL sketch aggregate, whose small-cardinality modes
count exactly and whose error is about 1.6% at ``lg_k`` 12.  Heavy hitters use
the frequent-items sketch behind ``approx_top_k``; both merge across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def approx_distinct(col: Column | str, lg_k: int = 12) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def heavy_hitters(df: DataFrame, keys: Sequence[str], top: int = 1000, tracked: int = 10_000) -> DataFrame:
    """Approximate row counts of the ``top`` heaviest key combinations, with the
    number of all rows: (keys..., approx_count, rows).  Null is a value of its own."""
    item = F.to_json(F.struct(*keys)).alias("item")
    found = df.select(item).agg(
        F.expr(f"approx_top_k(item, {top}, {tracked})").alias("found"), F.count(F.lit(1)).alias("rows")
    )
    key_type = StructType([df.schema[k] for k in keys])
    return found.select("rows", F.inline("found")).select(
        F.from_json("item", key_type).alias("key"), F.col("count").alias("approx_count"), "rows"
    ).select("key.*", "approx_count", "rows")
