"""Classes of similar items from the buckets that a locality-sensitive hash gives.

Items that share a bucket are candidates.  They are not paired with each other:
in each bucket one leader, the item with the most candidates overall, is
compared with the others, and whatever is similar joins its class.  Only buckets
that still hold several classes go on, with more leaders each time, until every
two candidates are in one class or have been compared.  So thousands of copies
of one text cost one comparison each, and no link is given up.

Items that only share a long passage can be candidates by the million, and in a large
collection very different items share buckets by chance.  A small outline of each item
tells most such pairs apart.  Those around one text can be nearly similar, and there are
many of them in a large group, so a sketch of all parts follows before any content moves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import stored
from tierflow.operators.components import connected_components

SKETCH_FIELDS = ["parts", "odd"]
SKETCH_TYPE = "struct<parts int, odd array<long>>"
_MAP_BITS = 26
#: How many times more leaders each round has than all before it, about.  Few new ones
#: at a time join the classes of a large group before most of its pairs are met.
_MORE_LEADERS = 4


def candidate_buckets(
    buckets: DataFrame,
    outlines: DataFrame,
    may_be_alike: Callable[[Column, Column], Column],
) -> DataFrame:
    """``buckets`` (bucket, item) without those of a single item, each item with its
    ``outline`` and ranked in its bucket by how many candidates it has in all.

    Rows may repeat.  ``outlines`` has one row (item, outline) per item.  Outlines join
    the rows of shared buckets only.  Two items alone in a bucket stay if their outlines
    pass ``may_be_alike``.
    """
    inside = Window.partitionBy("bucket")
    once = buckets.repartition("bucket").dropDuplicates(["bucket", "item"])  # one shuffle for both steps
    shared = stored(once.withColumn("size", F.count(F.lit(1)).over(inside)).where("size > 1"), "buckets")
    reach = shared.groupBy("item").agg(F.sum("size").alias("reach")).join(outlines, "item")
    ranked = shared.join(reach, "item").select(
        "bucket", "item", "outline", "size",
        (F.row_number().over(inside.orderBy(F.desc("reach"), "item")) - 1).alias("rank"),
        F.min_by("outline", "item").over(inside).alias("one"),
        F.max_by("outline", "item").over(inside).alias("other"),
    )
    open_ = ranked.where((F.col("size") > 2) | may_be_alike(F.col("one"), F.col("other")))
    return stored(open_.select("bucket", "item", "outline", "rank"), "buckets")


def key_map(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for each remainder of the keys modulo 2^26: 8 MB for any number of
    keys.  A key whose bit is off is surely not among them."""
    at = F.pmod(F.col(column), F.lit(1 << _MAP_BITS))
    rows = (
        keys.select(F.floor(at / 32768).cast("int").alias("part"), (at % 32768).alias("bit"))
        .groupBy("part")
        .agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))
        .collect()
    )
    found = np.zeros((1 << _MAP_BITS) // 8, np.uint8)
    for row in rows:
        found[row["part"] * 4096 : (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return found


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.astype(np.int64) & ((1 << _MAP_BITS) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def part_sketches(owner: np.ndarray, hashes: np.ndarray, owners: int, bits: int) -> pa.StructArray:
    """Per owner, how many parts it has, and for each remainder of their hashes modulo
    ``bits`` whether an odd number of them has it.  An owner's parts must differ."""
    odd = np.zeros(owners * bits, np.uint8)
    np.add.at(odd, owner * bits + (hashes & np.uint64(bits - 1)).astype(np.int64), np.uint8(1))
    odd = np.packbits((odd & 1).reshape(owners, bits), axis=1).view(np.int64).ravel()
    ends = np.arange(owners + 1, dtype=np.int32) * (bits // 64)
    parts = np.bincount(owner, minlength=owners).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(parts), pa.ListArray.from_arrays(pa.array(ends), pa.array(odd))], SKETCH_FIELDS)


def may_share_parts(least: float, bits: int) -> Callable[[Column, Column], Column]:
    """False only for sketches of items that do not share ``least`` of all their parts.

    A part that only one of two items has turns one bit, so at least as many parts
    as bits differ.
    """

    def may_be_alike(ours: Column, theirs: Column) -> Column:
        n, m = ours["parts"], theirs["parts"]
        turned = [F.bit_count(ours["odd"][k].bitwiseXOR(theirs["odd"][k])) for k in range(bits // 64)]
        differ = F.greatest(F.abs(n - m), reduce(Column.__add__, turned))
        return differ * (1 + least) <= (n + m) * (1 - least) + 1e-6

    return may_be_alike


def share_parts(least: float) -> Callable[[Column, Column], Column]:
    """Arrays without repeats are similar if they share ``least`` of all their parts."""

    def alike(ours: Column, theirs: Column) -> Column:
        n, m, shared = F.size(ours), F.size(theirs), F.size(F.array_intersect(ours, theirs))
        return (F.least(n, m) >= least * F.greatest(n, m)) & (shared >= least * (n + m - shared))

    return alike


def _linked(links: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component) for everything that stands in ``one`` or ``other``."""
    edges = links.select(F.col(one).alias("node"), F.col(other).alias("key"))
    return connected_components(edges.union(links.select(other, other)))


def similar_classes(
    candidates: DataFrame,
    items: DataFrame,
    alike: Callable[[Column, Column], Column],
    may_be_alike: Callable[[Column, Column], Column],
    sketches_allow: Callable[[Column, Column], Column],
) -> DataFrame:
    """(item, class) for every item that is similar to another one; the class is
    its least item.

    ``candidates`` comes from :func:`candidate_buckets`; ``items`` holds for each
    candidate the ``content`` by which ``alike`` compares two of them, and a ``sketch``
    of it.  Only pairs whose outlines pass ``may_be_alike`` and whose sketches pass
    ``sketches_allow`` are compared.
    """
    links = None
    first, last = 0, 1
    open_ = stored(candidates.join(items.select("item", "sketch"), "item").withColumn("class", F.col("item")), "buckets")
    while True:
        leaders = open_.where(F.col("rank").between(first, last - 1)).select(
            "bucket", F.col("item").alias("leader"), F.col("rank").alias("above"), F.col("class").alias("its"),
            F.col("outline").alias("its_outline"), F.col("sketch").alias("its_sketch"),
        )
        unlinked = (F.col("rank") > F.col("above")) & (F.col("class") != F.col("its"))
        unlinked = unlinked & may_be_alike(F.col("outline"), F.col("its_outline"))
        unlinked = unlinked & sketches_allow(F.col("sketch"), F.col("its_sketch"))
        pairs = (
            open_.join(leaders, "bucket")
            .where(unlinked)
            .select("leader", "item", "its", "class")
            .distinct()
        )
        # Stored first, so that the few pairs of later rounds are known to be few.
        pairs = stored(pairs, "pairs")
        ours = items.select("item", F.col("content").alias("ours"))
        theirs = items.select(F.col("item").alias("leader"), F.col("content").alias("theirs"))
        # Leaders are few, so the content of all other items stays where it is.
        theirs = theirs.join(pairs.select("leader").distinct(), "leader", "left_semi")
        found = stored(
            pairs.join(ours, "item")
            .join(theirs, "leader")
            .where(alike(F.col("ours"), F.col("theirs")))
            .select("leader", "item", "its", "class"),
            "links",
        )
        links = found if links is None else links.unionByName(found)
        # Few classes join in a later round, so only these are followed until the end.
        joined = stored(_linked(found, "class", "its").select(F.col("node").alias("class"), "component"), "joined")
        # Buckets with several classes and with items that have not led yet.  Others stay settled.
        inside = Window.partitionBy("bucket")
        open_ = stored(
            open_.join(joined, "class", "left")
            .withColumn("class", F.coalesce("component", "class"))
            .withColumn("several", F.min("class").over(inside) != F.max("class").over(inside))
            .withColumn("most", F.max("rank").over(inside))
            .where(F.col("several") & (F.col("most") > last))
            .select(*open_.columns),
            "buckets",
        )
        if open_.isEmpty():
            return _linked(links, "item", "leader").select(F.col("node").alias("item"), F.col("component").alias("class"))
        first, last = last, _MORE_LEADERS * last
