"""Quality rules with an isolation forest on rule statistics.

Every text is measured by plain rules (words, symbols, repeated lines and
passages, capitals, ...).  Two fixed limits reject a document outright: fewer
than 20 words, or over 30 % of its words in 8-word windows that occur twice.
An isolation forest then judges what the limits let through.  Its trees split
the space of rule statistics at random around documents labelled good; a
document that random splits isolate early, on a short path, is unlike them.  The path length below
which a document is rejected is calibrated on labelled rows: as high as
possible while at most ``good_loss`` of the good ones fall below it.

The forest is fitted on at most ``sample_rows`` labelled documents, picked by
hash.  Everything else covers all rows and whole texts.  A null or empty text
has no words and is rejected.  Without labelled rows only the limits decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import map_batches, table
from tierflow.llm.textblocks import Block, blocks, mix64, repeated

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 20_000
GOOD_LOSS = 0.005
DEPTH = 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA = ("chars", "capitals", "n_lines", "distinct_words")


def _byte_set(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters.encode())] = True
    return found


_SYMBOLS = _byte_set("#*$%&|<>")
_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeated_words(block: Block) -> np.ndarray:
    """Per row, the words that lie in a window found twice or more in the text."""
    rows, windows = block.shingles(WINDOW_WORDS)
    covered = np.zeros(len(block.words[0]) + 1, np.int64)
    if len(windows):
        twice = repeated(windows ^ mix64(rows.astype(np.uint64) + np.uint64(1)))
        word_rows = block.word_rows
        count = len(word_rows) - WINDOW_WORDS + 1
        at = np.flatnonzero(word_rows[:count] == word_rows[WINDOW_WORDS - 1 :])[twice]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW_WORDS, -1)
    inside = np.cumsum(covered)[:-1] > 0
    return block.per_row(block.word_rows[inside])


def _repeated_lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the lines that have a word, and those equal to an earlier one."""
    starts, lengths, hashes = block.lines
    has_word = np.zeros(len(starts), bool)
    has_word[np.searchsorted(starts, block.words[0], side="right") - 1] = True
    rows, hashes = block.row_of(starts[has_word]), hashes[has_word]
    first = np.unique(hashes ^ mix64(rows.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    lines = block.per_row(rows)
    return lines, lines - block.per_row(rows[first])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule statistics of a text column, by name."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in (*COUNTS, *_EXTRA)}
    for _, block in blocks(texts):
        character = (block.data & 0xC0) != 0x80
        lines, dup_lines = _repeated_lines(block) if len(block.words[0]) else (np.zeros(block.rows, np.int64),) * 2
        word_rows = block.word_rows
        pairs = np.unique(block.words[2] ^ mix64(word_rows.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        found = {
            "n_words": block.per_row(word_rows),
            "word_chars": block.count(character & ~block.white),
            "n_symbols": block.count(_SYMBOLS[block.data]),
            "n_dup_lines": dup_lines,
            "n_repeat_words": _repeated_words(block),
            "chars": block.count(character),
            "capitals": block.count(_CAPITALS[block.data]),
            "n_lines": lines,
            "distinct_words": block.per_row(word_rows[pairs]),
        }
        for name, values in found.items():
            parts[name].append(values)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in parts.items()}


def fails_limits(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < MIN_WORDS) | (
        100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
    )


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    """Rates that do not depend on a text's length, one row per document."""
    words = np.maximum(found["n_words"], 1)
    chars = np.maximum(found["chars"], 1)
    rates = np.stack(
        [
            found["word_chars"] / words,
            found["n_symbols"] / words,
            found["n_dup_lines"] / np.maximum(found["n_lines"], 1),
            found["n_repeat_words"] / words,
            found["capitals"] / chars,
            found["distinct_words"] / words**0.9,
        ],
        axis=1,
    )
    return np.sqrt(rates)


@dataclass
class IsolationForest:
    """Trees as flat arrays: the split feature (-1 at a leaf), its threshold, the
    left child (the right one follows it) and the path length at a leaf."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    least_path: float = 0.0

    @classmethod
    def fit(
        cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
        trees: int = 200, sample: int = 256, depth: int = DEPTH, seed: int = 7,
    ) -> IsolationForest:
        """Trees over samples of ``rows``.  Splits are drawn anywhere between
        ``low`` and ``high``, so regions that no row reaches are cut off early."""
        rng = np.random.default_rng(seed)
        grown = []
        for _ in range(trees):
            nodes: list[tuple[int, float, int, float]] = [(-1, 0.0, 0, 0.0)]
            members = rng.choice(len(rows), min(sample, len(rows)), replace=False)
            todo = [(0, members, low, high, 0)]
            while todo:
                node, members, least, most, level = todo.pop()
                if level == depth or len(members) < 2:
                    nodes[node] = (-1, 0.0, 0, level + _expected_path(len(members)))
                    continue
                pick = int(rng.integers(len(least)))
                cut = rng.uniform(least[pick], most[pick])
                below = rows[members, pick] <= cut
                nodes[node] = (pick, cut, len(nodes), 0.0)
                inner_most, inner_least = most.copy(), least.copy()
                inner_most[pick] = inner_least[pick] = cut
                todo.append((len(nodes), members[below], least, inner_most, level + 1))
                todo.append((len(nodes) + 1, members[~below], inner_least, most, level + 1))
                nodes += [(-1, 0.0, 0, 0.0)] * 2
            feature, threshold, child, path = zip(*nodes, strict=True)
            grown.append((np.array(feature), np.array(threshold), np.array(child), np.array(path)))
        return cls(grown)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """The mean path length over all trees; short means anomalous."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, threshold, child, path in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                split = feature[node]
                step = child[node] + (rows[every, np.maximum(split, 0)] > threshold[node])
                node = np.where(split < 0, node, step)
            total += path[node]
        return total / len(self.trees)

    def keeps(self, rows: np.ndarray) -> np.ndarray:
        return self.path_lengths(rows) >= self.least_path


def _expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of n rows."""
    return 0.0 if n < 2 else 2.0 * (np.log(n - 1) + np.euler_gamma) - 2.0 * (n - 1) / n


def fit_forest(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, good_loss: float = GOOD_LOSS
) -> IsolationForest | None:
    """A forest grown on documents labelled good, with its calibrated path length.

    Half of the sampled good rows grow the trees, the other half calibrate.
    Returns None when fewer than 20 usable good rows are labelled.
    """
    picked = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    names = (*COUNTS, *_EXTRA)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("_quality"), *[pa.array(found[n]) for n in names]],
            names=["doc_id", "_quality", *names],
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, _quality {picked.schema['_quality'].dataType.simpleString()}, "
    rows = map_batches(known, work, schema + ", ".join(f"{n} long" for n in names)).toPandas()
    rows = rows.sort_values(["doc_id", *names], ignore_index=True)
    found = {n: rows[n].to_numpy(np.int64) for n in names}
    judged = ~fails_limits(found)
    rates = features(found)[judged]
    good = rates[rows["_quality"].to_numpy()[judged] == 1]
    if len(good) < 20:
        return None
    forest = IsolationForest.fit(good[::2], rates.min(0), rates.max(0))
    forest.least_path = float(np.quantile(forest.path_lengths(good[1::2]), good_loss, method="lower"))
    return forest


def rate_documents(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch.column("text"))
        failed = fails_limits(found)
        kept = ~failed if forest is None else ~failed & forest.keeps(features(found))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(found[n]) for n in COUNTS], pa.array(failed), pa.array(kept)],
            names=["doc_id", *COUNTS, "base_failed", "kept"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in COUNTS) + ", base_failed boolean, kept boolean"
    return map_batches(docs.select("doc_id", "text"), work, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep."""
    forest = fit_forest(docs, labels)
    place = docs.columns.index("text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch.column(place))
        kept = ~fails_limits(found)
        if forest is not None:
            kept &= forest.keeps(features(found))
        return batch.filter(pa.array(kept))

    return map_batches(docs, work, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict for every row of ``documents``."""
    docs = table(spark, folder, "documents")
    return rate_documents(docs, fit_forest(docs, table(spark, folder, "labels")))
