"""Ranked search of documents for many queries at once, with joint bounds of term pairs.

The documents are indexed in blocks: for each query term the documents that hold
it and what it adds to their scores (its impact).  The terms of a query are paired,
rarest first, and for each pair the index also keeps the highest impact that the
two reach together in one document of the block.  A block's best possible score for
a query is the sum of its pairs' bounds, which is lower than the sum of the terms'
own maxima wherever two terms rarely meet at their best.

Pairs that meet also give each query a score that ``limit`` documents surely reach.
Blocks whose bound lies below it are skipped, and in the others only documents are
scored that hold a term of a pair that can lift them to it (MaxScore).  No document
that belongs into a result is left out.

Term weights and lengths are counted over all documents.  Queries are held in
memory, so they are answered in rounds of about ``ROUND_TERMS`` terms.  Null texts
have no terms; rows of one item_id make one query; rows that repeat a doc_id are
documents of their own, and a null doc_id comes last among equal scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import map_batches, stored, table
from tierflow.llm.wordruns import byte_set, word_runs

SEPARATORS = ~byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
ROUND_TERMS = 1_000_000
#: Score levels per doubling, for counting how many documents reach a score.
LEVELS = 8

#: One row per block of documents; binary columns hold 64-bit numbers.  ``docs`` and
#: ``values`` list the block's documents and term counts (later impacts), term by term.
INDEX = "doc_ids array<long>, lengths binary, terms binary, ends binary, docs binary, values binary"
BOUNDS = ", pairs binary, floors array<struct<query: int, level: int, docs: long, score: long>>"


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int64)


def _bytes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, np.int64).tobytes()


def _batch(rows: list[dict], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in kinds.items()], list(kinds))


_INDEX_KINDS = {"doc_ids": pa.list_(pa.int64())} | {c: pa.binary() for c in ("lengths", "terms", "ends", "docs", "values")}
_LEVEL = pa.struct([("query", pa.int32()), ("level", pa.int32()), ("docs", pa.int64()), ("score", pa.int64())])
_BOUND_KINDS = _INDEX_KINDS | {"pairs": pa.binary(), "floors": pa.list_(_LEVEL)}


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item: item_id, term."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, terms = [], []
        for runs in word_runs(batch["text"], SEPARATORS):
            ids.append(batch["item_id"].take(pa.array(runs.text_of + runs.first)))
            terms.append(runs.words.cast(pa.string()))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(terms)], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return map_batches(items.select("item_id", "text"), split, f"item_id {kind}, term string").distinct()


def _index(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    rows = []
    for runs in word_runs(batch["text"], SEPARATORS):
        found = pc.index_in(runs.words, vocabulary)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        term = found.drop_null().to_numpy().astype(np.int64)
        keys, counts = np.unique(term * runs.texts + runs.text_of[known], return_counts=True)
        terms, sizes = np.unique(keys // runs.texts, return_counts=True)
        rows.append({
            "doc_ids": batch["doc_id"].slice(runs.first, runs.texts).to_pylist(),
            "lengths": _bytes(np.bincount(runs.text_of, minlength=runs.texts)),
            "terms": _bytes(terms), "ends": _bytes(np.cumsum(sizes)),
            "docs": _bytes(keys % runs.texts), "values": _bytes(counts),
        })
    return _batch(rows, _INDEX_KINDS)


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per term, how many documents of the batch hold it; -1: documents with any
    term; -2: the terms of all documents."""
    found = []
    for i in range(batch.num_rows):
        lengths = _numbers(batch["lengths"][i])
        sizes = np.diff(_numbers(batch["ends"][i]), prepend=0)
        found.append((np.append(_numbers(batch["terms"][i]), [-1, -2]), np.append(sizes, [(lengths > 0).sum(), lengths.sum()])))
    terms, at = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
    sums = np.zeros(len(terms), np.int64)
    np.add.at(sums, at, np.concatenate([n for _, n in found]))
    return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(sums)], ["term", "docs"])


@dataclass
class Queries:
    """Queries as numbers of terms in the vocabulary, and their terms' weights."""

    ids: list
    terms: list[np.ndarray]  #: per query, rarest term first
    weights: np.ndarray
    documents: int
    length: int  #: terms of all documents together

    def pairs(self) -> list[np.ndarray]:
        """Per query its pairs of terms; an odd one is paired with itself."""
        return [np.stack([t[0::2], np.append(t[1::2], t[-1:] if len(t) % 2 else [])], 1).astype(np.int64) for t in self.terms]

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that comes ``count`` times adds to a document's score."""
        norm = 100 - 50 + (50 * length * self.documents) // max(self.length, 1)
        return self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm))


class _Block:
    """The postings of one block of documents."""

    def __init__(self, batch: pa.RecordBatch, i: int, vocabulary: int):
        terms, ends = _numbers(batch["terms"][i]), _numbers(batch["ends"][i])
        self.begin, self.end = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
        self.end[terms] = ends
        self.begin[terms] = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        self.terms, self.sizes = terms, np.diff(ends, prepend=0)
        self.docs, self.values = _numbers(batch["docs"][i]), _numbers(batch["values"][i])
        self.size = len(batch["doc_ids"][i])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        here = slice(self.begin[term], self.end[term])
        return self.docs[here], self.values[here]

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Per document the impacts of ``terms``; exact, as they stay below 2^53."""
        parts = [self.postings(t) for t in terms]
        docs = np.concatenate([d for d, _ in parts]) if parts else np.zeros(0, np.int64)
        values = np.concatenate([v for _, v in parts]) if parts else docs
        return np.bincount(docs, values, self.size).astype(np.int64)


def _add_bounds(batch: pa.RecordBatch, queries: Queries, limit: int) -> pa.RecordBatch:
    """The index with impacts, the joint bound of each pair, and how many documents
    surely reach which score."""
    rows = []
    for i in range(batch.num_rows):
        block = _Block(batch, i, len(queries.weights))
        lengths = _numbers(batch["lengths"][i])
        block.values = queries.impacts(np.repeat(block.terms, block.sizes), block.values, lengths[block.docs])
        bounds, floors = [], []
        for number, pairs in enumerate(queries.pairs()):
            together = np.zeros(block.size, np.int64)
            for a, b in pairs:
                docs, values = block.postings(a)
                alone = values.max(initial=0)
                if a != b:
                    others, more = block.postings(b)
                    alone = max(alone, more.max(initial=0))
                    docs, left, right = np.intersect1d(docs, others, assume_unique=True, return_indices=True)
                    values = values[left] + more[right]
                together[docs] += values
                bounds.append(max(alone, values.max(initial=0)))
            best = np.sort(together[together > 0])[-limit:]
            level, first, docs = np.unique((np.log2(np.maximum(best, 1)) * LEVELS).astype(np.int64), return_index=True, return_counts=True)
            floors += [dict(zip(("query", "level", "docs", "score"), map(int, x), strict=True))
                       for x in zip([number] * len(level), level, docs, best[first], strict=True)]
        kept = {c: batch[c][i].as_py() for c in ("doc_ids", "lengths", "terms", "ends", "docs")}
        rows.append(kept | {"values": _bytes(block.values), "pairs": _bytes(np.array(bounds)), "floors": floors})
    return _batch(rows, _BOUND_KINDS)


def _search_block(block: _Block, pairs: np.ndarray, bounds: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block that score ``floor`` or more, and their scores."""
    order = np.argsort(bounds, kind="stable")
    upto = np.cumsum(bounds[order])
    none = np.zeros(0, np.int64)
    if not len(upto) or upto[-1] < floor:
        return none, none
    weak = int(np.searchsorted(upto, floor, side="left"))  # these pairs alone can't reach the floor
    rest = int(upto[weak - 1]) if weak else 0
    scores = block.sums(np.unique(pairs[order[weak:]]))
    docs = np.flatnonzero((scores > 0) & (scores + rest >= floor))
    scores = scores[docs]
    for term in np.unique(pairs[order[:weak]]) if len(docs) else ():
        holders, values = block.postings(term)
        if len(holders):
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += np.where(holders[at] == docs, values[at], 0)
    good = scores >= floor
    return docs[good], scores[good]


def _search(batch: pa.RecordBatch, queries: Queries, floors: np.ndarray, limit: int) -> pa.RecordBatch:
    found: list[tuple] = []
    pairs = queries.pairs()
    edges = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int64)
    for i in range(batch.num_rows):
        block, bounds = _Block(batch, i, len(queries.weights)), _numbers(batch["pairs"][i])
        ids = batch["doc_ids"][i].values
        known, names = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        for number, own in enumerate(pairs):
            docs, scores = _search_block(block, own, bounds[edges[number] : edges[number + 1]], max(int(floors[number]), 1))
            best = np.lexsort((names[docs], ~known[docs], -scores))[:limit]
            found.append((np.full(len(best), number), docs[best], ids.take(pa.array(docs[best])), scores[best]))
    numbers, _, ids, scores = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [], [pa.array([], pa.int64())], [np.zeros(0, np.int64)])
    columns = [pa.array(np.concatenate(numbers).astype(np.int32)), pa.concat_arrays(ids), pa.array(np.concatenate(scores))]
    return pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])


def _read_queries(terms: DataFrame) -> tuple[list, pa.Array, list[np.ndarray]]:
    rows = terms.orderBy("item_id", "term").toArrow()
    vocabulary = pc.unique(rows["term"])
    number = pc.index_in(rows["term"], vocabulary).to_numpy()
    items = rows["item_id"].to_pylist()
    starts = [i for i in range(len(items)) if i == 0 or items[i] != items[i - 1]]
    return [items[i] for i in starts], vocabulary, np.split(number.astype(np.int64), starts[1:]) if starts else []


def _answer(docs: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    spark = docs.sparkSession
    ids, vocabulary, queries = _read_queries(terms)
    words = spark.sparkContext.broadcast(vocabulary.cast(pa.large_string()))
    index = stored(map_batches(docs.select("doc_id", "text"), lambda b: _index(b, words.value), INDEX), "search-index")
    counts = map_batches(index.select("lengths", "terms", "ends"), _statistics, "term long, docs long").groupBy("term").agg(F.sum("docs"))
    held = dict(counts.toPandas().itertuples(index=False))
    total, length = held.get(-1, 0), held.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    ordered = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
    shared = spark.sparkContext.broadcast(Queries(ids, ordered, weights, total, length))
    bounded = stored(map_batches(index, lambda b: _add_bounds(b, shared.value, limit), INDEX + BOUNDS), "search-bounds")
    levels = bounded.select(F.inline("floors")).groupBy("query", "level").agg(F.sum("docs").alias("docs"), F.min("score").alias("score"))
    above = F.sum("docs").over(Window.partitionBy("query").orderBy(F.desc("level")))
    reached = levels.withColumn("above", above).where(F.col("above") >= limit).groupBy("query").agg(F.max("score")).toPandas()
    floors = np.zeros(len(ids), np.int64)
    floors[reached.iloc[:, 0]] = reached.iloc[:, 1]
    hits = map_batches(bounded.drop("floors", "lengths"), lambda b: _search(b, shared.value, floors, limit), "query int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    kind = terms.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {kind}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, limit: int = 50, round_terms: int = ROUND_TERMS) -> DataFrame:
    """The ``limit`` best documents for each item: item_id, rank, doc_id, score."""
    terms = stored(item_terms(items), "query-terms")
    rounds = terms.count() // round_terms + 1
    turn = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    return reduce(DataFrame.unionByName, [_answer(docs, terms.where(turn == r), limit) for r in range(rounds)])


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each item of ``benchmark``."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
