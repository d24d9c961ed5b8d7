"""Reading the corpus tables, intermediate tables, and numbering rows in groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.session import ship_by_value
from tierflow.storage import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, so
    that a lost executor costs no earlier work."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """A 64-bit key for a document, the same for rows that repeat doc_id and text."""
    return F.xxhash64("doc_id", "text")


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """``work`` on every Arrow batch of ``df``."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps within each ``group``.

    Rows are taken in the order of a hash of ``order``, so numbers do not depend on
    how many tasks do the work.  A group of any size is dealt into ranges of that hash
    of about ``rows_per_task`` rows, which are numbered apart and raised by the sizes of
    the group's earlier ranges.  ``df`` is read three times, so pass a stored table.
    Rows equal in ``order`` share a range and are numbered in any order.
    """
    place = F.shiftrightunsigned(F.xxhash64(*order), 33)  # 0 to 2^31 - 1
    ranges = df.count() // rows_per_task + 1
    dealt = df.withColumn("_bucket", F.shiftright(place * F.lit(ranges), 31))
    sizes = dealt.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("_bucket").alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*[f"_g_{c}" for c in group]).orderBy("_b")
    sizes = sizes.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    inside = Window.partitionBy(*group, "_bucket").orderBy(place, *order)
    number = F.row_number().over(inside).cast("long") - 1
    if ranges == 1:  # nothing comes before the only range
        return df.withColumn("_bucket", F.lit(0)).withColumn(name, number).drop("_bucket")
    same: Column = F.col("_bucket") == F.col("_b")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return dealt.withColumn("_rank", number).join(sizes, same).select(
        *df.columns, (F.col("_before") + F.col("_rank")).alias(name)
    )
