"""A quality classifier: logistic regression on hashed word n-grams.

A text's features are its words, pairs of neighbouring words, and pairs of word
shapes (capitals, symbols, digits, length, same as the word before), each hashed
to one of 2^20 weights and weighed by its share of the text.  The weights are
learned by follow-the-regularised-leader updates (FTRL-proximal), one labelled
document at a time; a score is the logistic function of a sparse dot product.

Learning takes at most ``sample_rows`` labelled documents, picked by hash, and
never those held out.  Scoring covers all rows and whole texts and uses nothing
but the text.  An empty or null text scores by the bias alone.  Without labelled
rows every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import map_batches, table
from tierflow.llm.textblocks import Block, blocks, mix64

BITS = 20
SAMPLE_ROWS = 6_000
EPOCHS = 3
GOOD_SCORE = 0.7

_CLASS = np.zeros(256, np.int64)
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[list(b"#*$%&|<>")] = 1 << 16
_CLASS[list(b"!?")] = 1 << 32
_CLASS[ord("0") : ord("9") + 1] = 1 << 48


def _shapes(block: Block) -> np.ndarray:
    """A small number per word for its capitals, symbols, marks, digits, length
    and whether it repeats the word before."""
    starts, lengths, hashes = block.words
    edges = np.stack([starts, np.minimum(starts + lengths, len(block.data) - 1)], axis=1).ravel()
    sums = np.add.reduceat(np.append(_CLASS[block.data], 0), np.append(edges[::2], len(block.data)))[:-1]
    capitals, symbols, marks, digits = (np.minimum((sums >> k) & 0xFFFF, 2) for k in (0, 16, 32, 48))
    same = np.zeros(len(hashes), np.int64)
    same[1:] = hashes[1:] == hashes[:-1]
    size = np.minimum(lengths // 6, 3)
    return capitals + 3 * (symbols + 3 * (marks + 3 * (digits + 3 * (size + 4 * same))))


def hashed_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash bucket of every feature that occurs, repeats included."""
    hashes, rows = block.words[2], block.word_rows
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pair_rows, pairs = block.shingles(2)
    shapes = mix64(_shapes(block).astype(np.uint64) + np.uint64(1))
    joined = rows[:-1] == rows[1:]
    shape_pairs = mix64(shapes[:-1] * np.uint64(3) + shapes[1:])[joined]
    found = np.concatenate([hashes, pairs, shape_pairs])
    return np.concatenate([rows, pair_rows, rows[:-1][joined]]), (found >> np.uint64(64 - BITS)).astype(np.int64)


class FtrlModel:
    """Logistic regression with per-weight FTRL-proximal state; the last weight
    is the bias."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros((1 << BITS) + 1)
        self.squares = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, rate = self.pull[at], (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / rate)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        slope = (_logistic(weights @ values) - label) * values
        squares = self.squares[at]
        step = (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.alpha
        self.pull[at] += slope - step * weights
        self.squares[at] = squares + slope**2


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def held_out() -> Column:
    """A quarter of all documents, by doc_id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from labelled documents that are not held out."""
    picked = (
        labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, shares = [], []
        for _, block in blocks(batch.column("text")):
            rows, found = hashed_features(block)
            keys, counts = np.unique((rows << BITS) | found, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, block.rows) << BITS)
            for k, n in zip(np.split(keys, cuts), np.split(counts, cuts), strict=True):
                buckets.append((k & ((1 << BITS) - 1)).astype(np.int32))
                shares.append((n / max(n.sum(), 1)).astype(np.float32))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("_quality"), pa.array(buckets), pa.array(shares)],
            names=["doc_id", "_quality", "buckets", "shares"],
        )

    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = map_batches(known, work, "doc_id long, _quality int, buckets array<int>, shares array<float>").toArrow()
    rows = rows.combine_chunks().sort_by("doc_id")
    labels_, buckets, shares = (rows[n].to_pylist() if n == "_quality" else rows[n] for n in ("_quality", "buckets", "shares"))
    examples = [
        (np.append(b.values.to_numpy(), 1 << BITS), np.append(s.values.to_numpy() * SCALE, 1.0), float(y))
        for b, s, y in zip(buckets, shares, labels_, strict=True)
    ]
    model = FtrlModel()
    rng = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            model.learn(*examples[i])
    return model.weights().astype(np.float32)


#: Shares are small numbers; this puts a feature that fills a text at 10.
SCALE = 10.0


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: doc_id and score, the likelihood that its quality is good."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = []
        for _, block in blocks(batch.column("text")):
            rows, found = hashed_features(block)
            total = np.bincount(rows, weights[found], minlength=block.rows)
            count = np.maximum(np.bincount(rows, minlength=block.rows), 1)
            scores.append(_logistic(SCALE * total / count + weights[-1]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"]
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of ``documents``."""
    docs = table(spark, folder, "documents")
    scored = score_documents(docs, train(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
