"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph (record -- key), so a key shared by
many records is one node with many edges, never a set of all pairs.  Each
record starts labelled with itself; every round a key takes the least label
of its records, a record the least label of its keys, and then each label is
replaced by its own label (pointer jumping), which shortens long chains.
Labels are checkpointed every round so the lineage stays short, and the loop
stops when no label changes.  Keys with many records are reduced map-side by
the min aggregates; the edge joins rely on adaptive skew handling.  All joins sort
and merge, since labels and edges grow with the records and a broadcast of them would
fill the driver.  A small graph is kept in one partition, where no round has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many edges make a small graph.
SMALL_GRAPH = 50_000


def connected_components(
    edges: DataFrame, node: str = "node", key: str = "key", max_rounds: int = 100
) -> DataFrame:
    """``edges`` holds (node, key) pairs; returns (node, component) where the
    component is the least node of the component (by code point for text)."""
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(
        F.col("n").isNotNull() & F.col("k").isNotNull()
    ).distinct().checkpoint(eager=True)
    small = e.count() <= SMALL_GRAPH

    def kept(df: DataFrame) -> DataFrame:
        df = df.checkpoint(eager=True)
        return df.coalesce(1) if small else df

    e = e.coalesce(1) if small else e
    labels = kept(e.select("n").distinct().withColumn("c", F.col("n")))
    for _ in range(max_rounds):
        key_min = e.join(labels.hint("merge"), "n").groupBy("k").agg(F.min("c").alias("kc"))
        via_keys = e.join(key_min.hint("merge"), "k").groupBy("n").agg(F.min("kc").alias("nc"))
        step = labels.join(via_keys.hint("merge"), "n", "left").select(
            "n", F.least("c", F.coalesce("nc", "c")).alias("c")
        )
        parent = step.select(F.col("n").alias("c"), F.col("c").alias("pc"))
        jumped = kept(step.join(parent.hint("merge"), "c", "left").select(
            "n", F.least("c", F.coalesce("pc", "c")).alias("c")
        ))
        changed = jumped.join(labels.withColumnRenamed("c", "old").hint("merge"), "n").where(
            F.col("c") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
