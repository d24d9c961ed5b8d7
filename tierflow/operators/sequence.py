"""Each row's predecessor within its key, without a window per key.

A window partitioned by key orders all rows of a key inside one task, so a
key holding a large share of the rows stalls the job.  Here the rows are
sorted globally by (key, order...) -- range partitioning splits a hot key
across partitions -- and materialised once.  Inside each partition ``lag``
gives the predecessor of every row but the first; the first row of each
partition takes the last row of the preceding non-empty partition.  That
boundary table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<c>`` for ``key`` and each value column, and ``has_prev``:
    whether the row has a predecessor with the same key in ``order``."""
    carried = [key, *values]
    cols = list(dict.fromkeys([key, *order, *values]))
    sort = [F.col(c).asc_nulls_first() for c in [key, *order]]
    tagged = (
        df.select(*cols)
        .orderBy(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_part").orderBy("_mid")
    local = tagged.select(
        *cols, "_part",
        (F.row_number().over(w) == 1).alias("_first"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carried],
    )
    lasts = tagged.groupBy("_part").agg(F.max_by(F.struct(*carried), F.col("_mid")).alias("_last"))
    boundary = lasts.select(
        F.lead("_part").over(Window.orderBy("_part")).alias("_part"),
        *[F.col("_last")[c].alias(f"_edge_{c}") for c in carried],
    ).where(F.col("_part").isNotNull())
    joined = local.join(F.broadcast(boundary), "_part", "left")
    prev = {
        c: F.when(F.col("_first"), F.col(f"_edge_{c}")).otherwise(F.col(f"_lag_{c}"))
        for c in carried
    }
    return joined.select(
        *cols,
        *[prev[c].alias(f"{prefix}{c}") for c in carried],
        F.coalesce(prev[key] == F.col(key), F.lit(False)).alias("has_prev"),
    )
