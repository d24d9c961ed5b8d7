"""Phrase mining over relations of word occurrences, one phrase length at a time.

The first relation holds where each word occurs: for a block of texts in one
language its distinct words, and the word that starts at each place, in order of
place, with a gap where a piece ends.  It is stored.  Each further relation comes
from the one before: two frequent phrases that start at adjacent places make one
that is a word longer (a merge join of the relation with itself).  What this gives
is first counted over all texts, by hash, and only occurrences of phrases found often
enough are stored (a semi-join) and extended further.  Blocks are joined where they
lie, since no piece spans two of them; only counts are shuffled.

The semi-join uses a bitmap of hashes, whose size is bounded (``MOST_BITS``).  A rare
phrase that passes by chance is dropped when the stored phrases are counted by their
text, so results are exact at any size.

Null texts count as empty and a null language as ``und``.  Repeated rows count as
often as they come.  A text's words are held in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import stored, table
from tierflow.llm.textblocks import mix64
from tierflow.llm.wordruns import byte_set, word_runs
from tierflow.session import ship_by_value

BREAKS = byte_set(b".,;:!?\n\v\f\r")
SEPARATORS = BREAKS | byte_set(b" \t")

#: lang; the block's distinct phrases, their hashes and how often each occurs; and
#: which phrase starts at each place, -1 for none, as 32-bit numbers.
RELATION = "lang string, phrases array<string>, keys array<long>, times array<long>, starting binary"
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28
BITS_PER_PHRASE = 16


class _Block(NamedTuple):
    lang: str
    phrases: pa.Array
    keys: np.ndarray
    starting: np.ndarray


def _map_blocks(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` on every Arrow batch of ``df``; only one block's result is held at a time."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(batch)

    return df.mapInArrow(run, schema)


@contextmanager
def _one_block_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Queries run inside read and pass on single rows.  A block takes megabytes, and by
    default a task would hold thousands of rows at once."""
    settings = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, "1")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _relation(block: _Block) -> pa.RecordBatch:
    times = np.bincount(block.starting[block.starting >= 0], minlength=len(block.phrases))
    columns = {
        "lang": pa.array([block.lang], pa.string()),
        "phrases": _list(block.phrases.cast(pa.string())),
        "keys": _list(pa.array(block.keys.view(np.int64))),
        "times": _list(pa.array(times)),
        "starting": pa.array([block.starting.tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _words(batch: pa.RecordBatch) -> Iterator[_Block]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        for runs in word_runs(texts, SEPARATORS, BREAKS):
            if len(runs.words):
                words = runs.words.dictionary_encode()
                names = words.dictionary.to_numpy(zero_copy_only=False)
                keys = pd.util.hash_array(names, categorize=False) + pd.util.hash_array(np.array([lang], object))
                starting = np.full(int(runs.place[-1]) + 1, -1, np.int32)
                starting[runs.place] = words.indices.to_numpy()
                yield _Block(lang, words.dictionary, mix64(keys), starting)


def word_occurrences(docs: DataFrame) -> DataFrame:
    """The relation of single words in ``docs`` (text, lang)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return _map_blocks(texts, lambda batch: map(_relation, _words(batch)), RELATION)


def _marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((len(bitmap) << 6) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


class _Joined(NamedTuple):
    """Phrases made of two that start at adjacent places."""

    row: int  #: of the batch
    first: np.ndarray  #: which part each phrase starts with
    second: np.ndarray  #: and which one starts a word later
    keys: np.ndarray
    places: np.ndarray
    made: np.ndarray  #: the phrase that starts at each of the places
    size: int


def _join_adjacent(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[_Joined]:
    for i in range(batch.num_rows):
        keys = batch["keys"][i].values.to_numpy().view(np.uint64)
        starting = np.frombuffer(batch["starting"][i].as_py(), np.int32)
        stays = np.append(_marked(keys, frequent), False)[starting]
        places = np.flatnonzero(stays[:-1] & stays[1:])
        pairs = starting[places].astype(np.int64) << 32 | starting[places + 1]
        pairs, made = np.unique(pairs, return_inverse=True)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        joined = mix64(keys[first] * np.uint64(3) + keys[second])
        yield _Joined(i, first, second, joined, places, made, len(starting))


def _key_counts(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for j in _join_adjacent(batch, frequent):
        counts = np.bincount(j.made, minlength=len(j.keys))
        yield pa.RecordBatch.from_arrays([pa.array(j.keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def _longer(batch: pa.RecordBatch, frequent: np.ndarray, often: np.ndarray) -> Iterator[_Block]:
    for j in _join_adjacent(batch, frequent):
        kept = _marked(j.keys, often)
        if not kept.any():
            continue
        parts = batch["phrases"][j.row].values
        last_words = pc.replace_substring_regex(parts.take(pa.array(j.second[kept])), r"(?s)^.* ", "")
        phrases = pc.binary_join_element_wise(parts.take(pa.array(j.first[kept])), last_words, " ")
        starting = np.full(j.size, -1, np.int32)
        starting[j.places] = np.where(kept, np.cumsum(kept) - 1, -1)[j.made]
        yield _Block(batch["lang"][j.row].as_py(), phrases, j.keys[kept], starting)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Marks of the hashes in ``keys``, as 64-bit words."""
    wanted = max(keys.count() * BITS_PER_PHRASE, LEAST_BITS)
    bits = min(1 << (wanted - 1).bit_length(), MOST_BITS)
    slot = F.col("key").bitwiseAND(F.lit(bits - 1))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(mark).alias("marks")).toArrow()
    bitmap = np.zeros(bits >> 6, np.uint64)
    bitmap[words["word"].to_numpy()] = words["marks"].to_numpy().view(np.uint64)
    return bitmap


def phrase_counts(relation: DataFrame, least: int) -> DataFrame:
    """Phrases that occur ``least`` times or more in all blocks: lang, phrase, key, count."""
    each = relation.select("lang", "keys", "times", F.posexplode("phrases").alias("i", "phrase"))
    each = each.select("lang", "phrase", F.get("keys", "i").alias("key"), F.get("times", "i").alias("times"))
    counts = each.groupBy("lang", "phrase").agg(F.max("key").alias("key"), F.sum("times").alias("count"))
    return counts.where(F.col("count") >= least)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in a
    language, as lang, phrase, key, count and words; and each language's word count."""
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    relation = stored(word_occurrences(docs), "word-places")
    totals = relation.groupBy("lang").agg(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    with _one_block_at_a_time(spark):
        totals = stored(totals, "word-totals")
        found = [stored(phrase_counts(relation, least).withColumn("words", F.lit(1)), "frequent-phrases")]
    frequent = share(_bitmap(found[0]))
    for words in range(2, longest + 1):
        pairs = _map_blocks(
            relation.select("keys", "starting"), lambda batch, f=frequent: _key_counts(batch, f.value), "key long, count long")
        # Blocks have summed their own pairs, and few pairs recur within a task.
        often = pairs.repartition("key").groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
        with _one_block_at_a_time(spark):
            often = stored(often, "frequent-keys")
        marks = share(_bitmap(often))
        longer = _map_blocks(
            relation.drop("times"), lambda batch, f=frequent, m=marks: map(_relation, _longer(batch, f.value, m.value)), RELATION)
        with _one_block_at_a_time(spark):
            relation, frequent = stored(longer, "phrase-places"), marks
            found.append(stored(phrase_counts(relation, least).withColumn("words", F.lit(words)), "frequent-phrases"))
    return reduce(DataFrame.unionByName, found), totals


def _cut(phrase: str, first: int, rest: int) -> tuple[Column, Column]:
    return F.substring_index(phrase, " ", first), F.substring_index(phrase, " ", -rest)


def scored(frequent: DataFrame, longest: int = 4) -> DataFrame:
    """Phrases of two words or more with their weakest cut: a, l, r and score, the
    share of the parts' occurrences that are in the phrase, in millionths."""
    candidates = frequent.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    cuts = []
    for words in range(2, longest + 1):
        for first in range(1, words):
            left, right = _cut("phrase", first, words - first)
            cuts.append(candidates.where(F.col("words") == words).withColumns(
                {"cut": F.lit(first), "left": left, "right": right}))
    parts = reduce(DataFrame.unionByName, cuts)
    for side, name in (("left", "l"), ("right", "r")):
        counts = frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        parts = parts.join(counts, ["lang", side])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = parts.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score")


def without_fragments(phrases: DataFrame, share: int = 80, longest: int = 4) -> DataFrame:
    """Drops phrases that lie inside a longer one of ``phrases`` in at least
    ``share`` percent of their occurrences."""
    inner = []
    for words in range(3, longest + 1):
        longer = phrases.where(F.col("words") == words)
        for size in range(2, words):
            for start in range(words - size + 1):
                part = F.substring_index(F.substring_index("phrase", " ", start + size), " ", -size)
                inner.append(longer.select("lang", part.alias("phrase"), F.col("a").alias("longer_a")))
    if not inner:
        return phrases
    most = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("longer_a").alias("longer_a"))
    inside = F.coalesce(F.col("longer_a").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * share, F.lit(False))
    return phrases.join(most, ["lang", "phrase"], "left").where(~inside).drop("longer_a")


def strongest(phrases: DataFrame, limit: int, slices: int = 64) -> DataFrame:
    """The first ``limit`` phrases of each language by score, count and phrase, with
    their rank.  A language is ranked in ``slices`` first, so that no task sorts all
    phrases of a common one."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = phrases.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(slices)))
    kept = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order)))
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return kept.where(F.col("rank") <= limit).withColumn("rank", ranked).where(F.col("rank") <= limit).drop("slice")


def collocations(docs: DataFrame, least: int = 30, limit: int = 2000, longest: int = 4) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each language: lang, rank,
    phrase, a (its count), l and r (counts of the parts of its weakest cut), n (words
    in the language) and score."""
    frequent, totals = frequent_phrases(docs, longest, least)
    best = strongest(without_fragments(stored(scored(frequent, longest), "phrase-scores"), longest=longest), limit)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(table(spark, folder, "documents").select("lang", "text"))
