"""Sharding a corpus with a K-d tree over document metadata.

A node of the tree holds documents and the number of shards they are to fill.
In each round every open node is split at a weighted median along its widest
dimension, so that both halves get bytes in proportion to their shards; the
rounds end when each node is one shard of the target size.  Medians come from
histograms summed by all tasks: one over the dimension's 1,024 steps, then a
finer one that splits the rows sharing the median's step by size and hash.  So
a source that holds a third of all rows is split like any other.

Dimensions are numbers (placed by their logarithm) or texts (placed by a hash,
so that equal values lie together).  A null value has a place of its own, a
null text has no bytes.  Only DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierflow.llm.tables import number_within, stored, table

ROW_BYTES = 16
SHARDS = 40
DIMENSIONS = ("lang", "source", "n_chars")
_STEPS = 1024
_HASHES = 1024


def _place(docs: DataFrame, name: str) -> Column:
    """The step, from 1 (0: null), at which a value lies."""
    if isinstance(docs.schema[name].dataType, StringType):
        step = F.floor(F.crc32(name) * ((_STEPS - 1) / 2.0**32))
    else:
        size = F.log2(F.abs(F.col(name).cast("double")) + 1)
        step = F.least(F.floor(size * ((_STEPS - 1) / 40.0)), F.lit(_STEPS - 2))
    return F.coalesce(step.cast("int") + 1, F.lit(0))


def kd_shards(docs: DataFrame, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Per document: doc_id, size, text_crc32, and shard from 0 to ``shards`` - 1."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    # Rows at one step are ordered by size, then by hash.
    order = F.floor(F.log2(size)) * _HASHES + F.pmod(F.xxhash64("doc_id", text), F.lit(_HASHES))
    rows = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.array(*[_place(docs, d) for d in dimensions]).alias("place"),
        order.cast("int").alias("order"),
        F.lit(0).alias("shard"),
        F.lit(shards).alias("span"),
    )
    rows = stored(rows, "shard-rows")
    extent = None
    for _ in range(math.ceil(math.log2(max(shards, 1)))):
        if extent is None:
            extent = _extent(rows, len(dimensions))
        rows = stored(_split(rows, extent), "shard-rows")
    return rows.select("doc_id", "size", "text_crc32", "shard")


def _extent(rows: DataFrame, dimensions: int) -> list[int]:
    """How many steps the whole table spans along each dimension."""
    spans = [F.max(F.col("place")[d]) - F.min(F.col("place")[d]) for d in range(dimensions)]
    return [max(1, s or 1) for s in rows.agg(*spans).first()]


def _split(rows: DataFrame, extent: list[int]) -> DataFrame:
    """Each node of more than one shard split in two at its weighted median.

    The tables of cuts have one row per node, so at most one per shard.
    """
    node = Window.partitionBy("shard")
    steps = (
        rows.where("span > 1")
        .select("shard", "span", "size", F.posexplode("place").alias("axis", "step"))
        .groupBy("shard", "span", "axis", "step")
        .agg(F.sum("size").alias("bytes"))
    )
    width = (F.max("step") - F.min("step")) / F.array(*map(F.lit, extent))[F.col("axis")]
    widest = steps.groupBy("shard", "axis").agg(width.alias("width")).groupBy("shard").agg(
        F.max_by("axis", F.struct("width", -F.col("axis"))).alias("axis")
    )
    share = F.floor(F.col("span") / 2) / F.col("span")
    along = steps.join(F.broadcast(widest), ["shard", "axis"])
    upto = F.sum("bytes").over(node.orderBy("step"))
    median = (
        along.withColumn("upto", upto)
        .withColumn("wanted", F.sum("bytes").over(node) * share)
        .where("upto >= wanted")
        .groupBy("shard")
        .agg(F.min(F.struct("step", "axis", "wanted", F.expr("upto - bytes").alias("before"))).alias("cut"))
        .select("shard", "cut.*")
    )
    at_step = F.col("place")[F.col("axis")]
    tied = (
        rows.where("span > 1")
        .join(F.broadcast(median), "shard")
        .where(at_step == F.col("step"))
        .groupBy("shard", "step", "axis", "wanted", "before", "order")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("upto", F.col("before") + F.sum("bytes").over(node.orderBy("order")))
    )
    # Rows up to the last order whose middle lies within the wanted bytes go left.
    cuts = tied.groupBy("shard", "step", "axis").agg(
        F.coalesce(F.max(F.expr("if(upto - bytes / 2 <= wanted, order, null)")), F.lit(-1)).alias("last")
    )
    left = (at_step < F.col("step")) | ((at_step == F.col("step")) & (F.col("order") <= F.col("last")))
    half = F.floor(F.col("span") / 2).cast("int")
    moved = rows.join(F.broadcast(cuts), "shard", "left").withColumn("half", half)
    return moved.select(
        "doc_id",
        "size",
        "text_crc32",
        "place",
        "order",
        F.when(F.col("step").isNull() | left, F.col("shard")).otherwise(F.col("shard") + F.col("half")).alias("shard"),
        F.when(F.col("step").isNull(), F.col("span"))
        .when(left, F.col("half"))
        .otherwise(F.col("span") - F.col("half"))
        .alias("span"),
    )


def shards_for(docs: DataFrame, target_bytes: int) -> int:
    """How many shards of about ``target_bytes`` the documents fill."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return max(1, math.ceil((docs.agg(F.sum(text_bytes)).first()[0] or 0) / target_bytes))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``documents`` in 40 shards of nearly equal bytes, each row with
    a slot numbered without gaps within its shard."""
    placed = kd_shards(table(spark, folder, "documents"), DIMENSIONS, SHARDS)
    return number_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
