"""Exact de-duplication by a tree merge of sorted digest runs.

Each input partition becomes a run: its texts' SHA-256 digests in order, each
with the best row that has it and a count.  In every round, ``fan_in``
neighbouring runs are merged into one, so a text that fills a third of the
table is reduced inside every run before anything meets in one place.  Rows
agree only if digest, byte length and a second hash agree.  After the last
round the winners travel back down the same tree, level by level, so that no
task ever joins all copies of one text.

A null text counts as empty.  Of equal texts the row with the largest doc_id
stays (or the smallest, on request); a null doc_id loses to any other, and of
rows that repeat the same doc_id one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import stored, table

_SAME = ["digest", "bytes", "check"]


def copy_groups(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id (doc_id of the row that stays),
    group_size, kept and text_sha256."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("bytes"),
            F.xxhash64(text).alias("check"),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("run0", F.shiftright("row", 33))
        .sortWithinPartitions("digest"),
        "digest-runs",
    )
    has_id = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    pick = F.max if keep == "largest" else F.min
    runs = rows.groupBy("run0", *_SAME).agg(
        pick(F.struct(has_id.alias("known"), "doc_id", "row")).alias("best"),
        F.count(F.lit(1)).alias("copies"),
    )
    levels = [runs]
    left = (rows.agg(F.max("run0")).first()[0] or 0) + 1
    while left > 1:
        level = len(levels)
        upper = F.floor(F.col(f"run{level - 1}") / fan_in).alias(f"run{level}")
        merged = levels[-1].groupBy(upper, *_SAME).agg(
            pick("best").alias("best"), F.sum("copies").alias("copies")
        )
        levels.append(stored(merged, "digest-runs"))
        left = -(-left // fan_in)
    winners = levels.pop()
    while levels:
        level = len(levels) - 1
        lower = levels.pop().select(f"run{level}", *_SAME)
        lower = lower.withColumn(f"run{level + 1}", F.floor(F.col(f"run{level}") / fan_in))
        winners = lower.join(winners, [f"run{level + 1}", *_SAME]).drop(f"run{level + 1}")
    return rows.join(winners, ["run0", *_SAME]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of ``documents`` repeat another row's text, and which one stays."""
    return copy_groups(table(spark, folder, "documents"))
