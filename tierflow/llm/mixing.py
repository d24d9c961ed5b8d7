"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a budget of words.  A budget of 2.4 times the source's size
means: take every document twice, and 40 % of the words once more.  Which
documents belong to that rest is decided by a hash of the doc_id: words are
summed by source and hash bucket, the bucket in which the budget runs out is
found, and only this bucket is split into finer ones.  Documents are then
filtered by comparing their hash with the threshold; nothing is sorted, and a
source of any size is summed by all tasks.  Raising a budget only adds
documents, since thresholds are nested.

Words are runs of characters other than space, tab and line breaks.  A null
text has none; null is a source of its own.  Rows that repeat a doc_id are
taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import stored, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_BUCKETS = 1 << 12


def share_out(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get the weights in turn.  Together
    they get as many words as all sources have; no source gets over
    ``max_repeats`` times its size, and what it would have had beyond that is
    shared by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > max_repeats * sizes[s]}
        if not full:
            targets |= {s: weight[s] * unit for s in open_}
            break
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ -= full
    return targets


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and
    ``copies``, how often the mix takes it."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    spot = F.xxhash64("doc_id", F.lit("mix"))
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(words, F.lit(0)).cast("long").alias("size"),
            F.pmod(spot, F.lit(_BUCKETS)).alias("bucket"),
            F.pmod(F.shiftright(spot, 20), F.lit(_BUCKETS)).alias("part"),
        ),
        "mix-sizes",
    )
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    # One row per source reaches the driver, never one per document.
    totals = {r["source"]: r["words"] for r in buckets.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    budgets = []
    for source, target in share_out(totals, weights, max_repeats).items():
        whole = int(target // totals[source]) if totals[source] else 0
        budgets.append((source, totals[source], target, whole, target - whole * totals[source]))
    budget = docs.sparkSession.createDataFrame(
        budgets, "b_source string, source_size long, target double, whole int, rest double"
    )
    same = F.col("source").eqNullSafe(F.col("b_source"))

    # A bucket or part is taken if the budget reaches past its middle.
    def run_out(sums: DataFrame, step: str, start: str) -> DataFrame:
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(step))
        return sums.withColumn("upto", F.col(start) + upto).withColumn("before", F.col("upto") - F.col("words"))

    edge = (
        run_out(buckets.withColumn("zero", F.lit(0)), "bucket", "zero")
        .join(F.broadcast(budget), same)
        .where("upto > rest and before <= rest")
        .groupBy("source")
        .agg(F.min(F.struct("bucket", "before")).alias("edge"))
        .select(F.col("source").alias("e_source"), "edge.*")
        .withColumnRenamed("bucket", "edge_bucket")
    )
    in_edge = F.col("source").eqNullSafe(F.col("e_source")) & (F.col("bucket") == F.col("edge_bucket"))
    parts = (
        sized.join(F.broadcast(edge.withColumnRenamed("before", "start")), in_edge)
        .groupBy("source", "part")
        .agg(F.sum("size").alias("words"), F.min("start").alias("start"))
    )
    last_part = (
        run_out(parts, "part", "start")
        .join(F.broadcast(budget), same)
        .where("before + words / 2 <= rest")
        .groupBy("source")
        .agg(F.max("part").alias("last_part"))
        .withColumnRenamed("source", "p_source")
    )
    cuts = (
        budget.join(F.broadcast(edge), F.col("b_source").eqNullSafe(F.col("e_source")), "left")
        .join(F.broadcast(last_part), F.col("b_source").eqNullSafe(F.col("p_source")), "left")
        .select("b_source", "source_size", "target", "whole", "edge_bucket", "last_part")
    )
    below = (F.col("bucket") < F.col("edge_bucket")) | (
        (F.col("bucket") == F.col("edge_bucket")) & (F.col("part") <= F.col("last_part"))
    )
    extra = F.when(F.coalesce(below, F.lit(False)) & (F.col("whole") < max_repeats), 1).otherwise(0)
    return sized.join(F.broadcast(cuts), same).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + extra).alias("copies")
    )


def take_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as the mix takes it."""
    copies = plan_mix(docs, weights, max_repeats).where("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(
        F.max("copies").alias("_copies")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        docs.join(copies, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the training mix takes."""
    return plan_mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
