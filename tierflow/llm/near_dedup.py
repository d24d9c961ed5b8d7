"""Near-duplicate documents by BagMinHash.

A text is the bag of its five-word shingles, each as often as it occurs.  Two
texts are near duplicates if the bags' weighted Jaccard similarity is 0.8 or
more: the sum of the smaller counts over the sum of the larger ones.

Signatures follow BagMinHash.  Every shingle owns a Poisson process over time
and weight, cut into strips of doubling weight, so a count of n takes about
log2(n) of them.  Points whose weight is within the count fall into one of 256
registers, and each register keeps its earliest point.  Points are drawn in
order of time and only while they can still be the earliest, so the usual
shingle needs one or two.  The chance that two texts agree in a register is
their weighted similarity.

Equal bags are one item from the start.  Other candidates share four registers
in one of 16 bands (99.98 % of pairs at similarity 0.8 do).  Texts around one long
passage do so too, so a pair must also agree in about as many of all registers as
similar texts would (99.99 % of pairs at 0.8 do), judged by four bits of each.
What is left is compared by whole bags.  A text of fewer than five words has all its words as its
one shingle; all texts without a word, nulls included, are equal.

Documents are told apart by doc_id and text together, so a doc_id may repeat or
be null.  The least doc_id of a class stays; null loses to any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.similar import (
    SKETCH_TYPE,
    candidate_buckets,
    key_map,
    may_hold,
    may_share_parts,
    part_sketches,
    share_parts,
    similar_classes,
)
from tierflow.llm.tables import document_key, map_batches, stored, table
from tierflow.llm.textblocks import Block, blocks, mix64, repeated

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 16, 4
REGISTERS = 256
OUTLINE_BITS = 4
SKETCH_BITS = 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_bag(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every distinct shingle."""
    rows, hashes = block.shingles(SHINGLE_WORDS)
    words = block.per_row(block.word_rows)
    short = np.flatnonzero((words > 0) & (words < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(block.word_rows, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            there = k < words[short]
            whole[there] = mix64(whole[there] + block.words[2][first[there] + k] + np.uint64(k + 1))
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, whole])
    counts = np.ones(len(rows), np.int64)
    keys = hashes ^ mix64(rows.astype(np.uint64) + np.uint64(1))
    again = repeated(keys)
    if again.any():
        _, at, number = np.unique(keys[again], return_index=True, return_counts=True)
        several = np.flatnonzero(again)[at]
        counts[several] = number
        keep = ~again
        keep[several] = True
        rows, hashes, counts = rows[keep], hashes[keep], counts[keep]
    return rows, hashes, counts


def bag_signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """Registers [text, register] with the time of the earliest point, as bits."""
    # Strip k covers weights above 2^(k-1) up to 2^k; strip 0 covers weight 1.
    strips = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))), 0).astype(np.int64) + 1
    at = np.repeat(np.arange(len(rows)), strips)
    strip = np.arange(len(at)) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.where(strip > 0, 1 << np.maximum(strip - 1, 0), 1)
    row, count = rows[at], counts[at]
    state = mix64(hashes[at] + strip.astype(np.uint64) * _STEP)
    time = np.zeros(len(at))
    earliest = np.full(texts * REGISTERS, np.inf)
    drawn = 0
    while len(row):
        drawn += 1
        state = mix64(state + _STEP)
        time = time - np.log1p(-((state >> np.uint64(11)) * 2.0**-53)) / width
        place = mix64(state ^ _STEP)
        register = (place & np.uint64(REGISTERS - 1)).astype(np.int64)
        level = np.where(width > 1, width, 0) + 1 + ((place >> np.uint64(8)) % width.astype(np.uint64)).astype(np.int64)
        within = level <= count
        np.minimum.at(earliest, (row * REGISTERS + register)[within], time[within])
        if drawn > 16 and drawn % 16:  # a few late points do no harm, and only short texts need so many
            continue
        latest = earliest.reshape(texts, REGISTERS).max(axis=1)
        go_on = time < latest[row]
        row, count, state, time, width = (x[go_on] for x in (row, count, state, time, width))
    return earliest.reshape(texts, REGISTERS).view(np.uint64)


def _bands(signature: np.ndarray) -> np.ndarray:
    signature = signature[:, : BANDS * BAND_SIZE]
    keys = np.zeros((len(signature), BANDS), np.uint64)
    for k in range(BAND_SIZE):
        keys = mix64(keys + signature[:, k::BAND_SIZE] + np.uint64(k + 1))
    return mix64(keys + np.arange(BANDS, dtype=np.uint64) * _STEP).view(np.int64)


def outlines(signature: np.ndarray) -> np.ndarray:
    """Some bits of every register: for each bit, 64 registers to a number."""
    mixed = mix64(signature.ravel()).reshape(signature.shape)
    bits = [(mixed >> np.uint64(k)) & np.uint64(1) for k in range(OUTLINE_BITS)]
    return np.packbits(np.stack(bits, axis=1).astype(np.uint8), axis=2).reshape(len(signature), -1).view(np.int64)


def agree_in_outline(least: float) -> Callable[[Column, Column], Column]:
    """Whether no more registers differ than do between texts of similarity
    ``least``, plus four standard deviations."""
    differ = (1 - least) * (1 - 0.5**OUTLINE_BITS)
    most = REGISTERS * differ + 4 * math.sqrt(REGISTERS * differ * (1 - differ))
    words = REGISTERS // 64

    def may_be_alike(ours: Column, theirs: Column) -> Column:
        differing = [
            F.bit_count(reduce(Column.bitwiseOR, [ours[k].bitwiseXOR(theirs[k]) for k in range(word, words * OUTLINE_BITS, words)]))
            for word in range(words)
        ]
        return reduce(Column.__add__, differing) <= most

    return may_be_alike


def _sum_by_row(rows: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    total = np.zeros(texts, np.uint64)
    np.add.at(total, rows, values)
    return total.view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, key, two hashes of its bag, its band keys and its outline."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        one, two, bands, outline = [], [], [], []
        for _, block in blocks(batch.column("text")):
            rows, hashes, counts = shingle_bag(block)
            signature = bag_signatures(rows, hashes, counts, block.rows)
            each = mix64(hashes + counts.astype(np.uint64))
            one.append(_sum_by_row(rows, each, block.rows))
            two.append(_sum_by_row(rows, mix64(each ^ _STEP), block.rows))
            bands.append(_bands(signature).ravel())
            outline.append(outlines(signature).ravel())
        ends = np.arange(len(batch) + 1, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("document"),
                pa.array(np.concatenate(one)),
                pa.array(np.concatenate(two)),
                pa.ListArray.from_arrays(pa.array(ends * BANDS), pa.array(np.concatenate(bands))),
                pa.ListArray.from_arrays(pa.array(ends * (REGISTERS * OUTLINE_BITS // 64)), pa.array(np.concatenate(outline))),
            ],
            names=["doc_id", "document", "bag", "check", "bands", "outline"],
        )

    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("document"), "text"),
        work,
        "doc_id long, document long, bag long, check long, bands array<long>, outline array<long>",
    )


def bags_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(item, content, sketch) for the documents in ``wanted`` (item): each occurrence of a
    shingle is a part of its own, so that shared parts are the bags' overlap."""
    bits = key_map(wanted, "item")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(may_hold(bits, batch.column("document").to_numpy())))
        # Perhaps no document of the batch is wanted.
        items, parts = [pa.array([], pa.int64())], [pa.array([], pa.list_(pa.int64()))]
        sketches = [part_sketches(np.zeros(0, np.int64), np.zeros(0, np.uint64), 0, SKETCH_BITS)]
        for first, block in blocks(batch.column("text")):
            rows, hashes, counts = shingle_bag(block)
            at = np.repeat(np.arange(len(rows)), counts)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            every = mix64(hashes[at] + nth.astype(np.uint64) * _STEP)
            sketches.append(part_sketches(rows[at], every, block.rows, SKETCH_BITS))
            order = np.argsort(rows[at], kind="stable")
            ends = np.cumsum(np.bincount(rows[at], minlength=block.rows))
            items.append(batch.column("document").slice(first, block.rows))
            parts.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(every[order].view(np.int64))))
        columns = [pa.concat_arrays(column) for column in (items, parts, sketches)]
        return pa.RecordBatch.from_arrays(columns, names=["item", "content", "sketch"])

    schema = f"item long, content array<long>, sketch {SKETCH_TYPE}"
    found = map_batches(docs.select(document_key().alias("document"), "text"), work, schema)
    return found.join(wanted, "item", "left_semi").dropDuplicates(["item"])


def _who_stays(docs: DataFrame, least: float) -> DataFrame:
    """One row per document: doc_id, key, and ``stays`` (doc_id and document) for
    the one that stays of its class."""
    sketches = stored(sketch_documents(docs), "sketches")
    spot = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document")
    items = stored(
        sketches.groupBy("bag", "check")
        .agg(F.min(spot).alias("first"), F.any_value("bands").alias("bands"), F.any_value("outline").alias("outline"))
        .withColumn("item", F.col("first.document")),
        "bags",
    )
    may_be_alike = agree_in_outline(least)
    buckets = items.select("item", F.explode("bands").alias("bucket"))
    candidates = candidate_buckets(buckets, items.select("item", "outline"), may_be_alike)
    bags = stored(bags_of(docs, candidates.select("item").distinct()), "bags")
    classes = similar_classes(candidates, bags, share_parts(least), may_be_alike, may_share_parts(least, SKETCH_BITS))
    linked = items.select("item", "first").join(classes, "item")
    stays = linked.groupBy("class").agg(F.min("first").alias("stays"))
    linked = linked.join(stays, "class").select("item", "stays")
    named = items.select("bag", "check", "item", "first").join(linked, "item", "left")
    return sketches.join(named, ["bag", "check"]).select("doc_id", "document", F.coalesce("stays", "first").alias("stays"))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id of its class.
    A document without near duplicates is a class of its own."""
    return _who_stays(docs, least).select("doc_id", F.col("stays.doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class."""
    kept = _who_stays(docs, least).where("document = stays.document").groupBy(F.col("document").alias("_kept"))
    kept = stored(kept.agg((F.count(F.lit(1)) > 1).alias("_repeats")), "kept")
    # Only rows that repeat both doc_id and text have to meet.
    once = docs.join(kept.where("not _repeats"), document_key() == F.col("_kept"), "left_semi")
    repeats = docs.join(kept.where("_repeats"), document_key() == F.col("_kept")).dropDuplicates(["_kept"])
    return once.unionByName(repeats.select(*docs.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(table(spark, folder, "documents"))
