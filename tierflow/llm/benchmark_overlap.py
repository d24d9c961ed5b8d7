"""Finding and removing benchmark passages in documents.

Every run of ten words of a benchmark item is a window; an item of fewer words is
one window as a whole.  The distinct windows are hashed and broadcast, each
document's words are scanned against them in place, and a hash that agrees is
verified word by word.  Only what is found is shuffled, as a few numbers per
document.  Beyond ``MOST_BROADCAST`` windows the table of windows is shuffled instead.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z equal a-z.
Null and empty texts have no words, hold nothing and match nothing.  Repeated rows
are judged each for itself.  Windows of items without an item_id are found like all
others, but such items are neither counted nor named.  A text's words are held in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import stored, table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
#: Windows of about 100 bytes each.
MOST_BROADCAST = 2_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def word_array(text: str = "text") -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))


def _hash(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(size)])


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The distinct windows of ``items`` (item_id, text): their hash, words, length in
    words, and the items that hold them."""
    words = items.select("item_id", word_array().alias("words")).withColumn("length", F.least(F.size("words"), F.lit(size)))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    each = words.where("length > 0").select("item_id", "length", "words", starts.alias("start"))
    each = each.select("item_id", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
    found = each.groupBy("window", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    return found.withColumn("hash", _hash(F.col("window"), F.lit(0), size))


def _merged(hits: Column) -> Column:
    """Runs of words covered by ``hits`` (structs of start and end), in order."""
    kind = "array<struct<start:int,end:int>>"

    def add(runs: Column, hit: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        earlier = F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0)))
        joined = F.when(hit["start"] <= last["end"], F.concat(earlier, F.array(longer)))
        return joined.otherwise(F.concat(runs, F.array(hit))).cast(kind)

    return F.aggregate(F.array_sort(hits), F.array().cast(kind), add)


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """One row per document: doc_id, text_sha256, n_words, the runs of words that
    belong to windows (``runs``: start and end, counted in words) and the items whose
    windows occur (``items``)."""
    known = stored(windows(items, size), "benchmark-windows")
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    few = known.count() <= most_broadcast
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"), word_array().alias("words")
    ).withColumn("n_words", F.size("words"))
    places = words.select("*", F.posexplode_outer("words").alias("start", "word")).drop("word")
    hashes = [_hash(F.col("words"), F.col("start"), n) for n in lengths] or [F.lit(None).cast("long")]
    places = places.withColumn("at", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0])
    here = F.slice("words", F.col("start") + 1, size)
    if not few:
        places = places.withColumn("here", here).drop("words")
        here = F.col("here")
    scanned = places.join(F.broadcast(known) if few else known, F.col("at") == F.col("hash"), "left")
    verified = F.coalesce(F.slice(here, 1, F.coalesce("length", F.lit(0))) == F.col("window"), F.lit(False))
    hit = F.when(verified, F.struct("start", (F.col("start") + F.col("length")).alias("end"), "items"))
    # The first place of each document stays, so that documents without a hit do too.
    # Words are dropped before grouping, which holds a task's rows in memory.
    hits = scanned.where(verified | F.coalesce(F.col("start") == 0, F.lit(True))).select(
        "row", "doc_id", "text_sha256", "n_words", hit.alias("hit"))
    span = F.when(F.col("hit").isNotNull(), F.struct("hit.start", "hit.end"))
    found = hits.groupBy("row", "doc_id", "text_sha256", "n_words").agg(
        F.collect_set(span).alias("hits"), F.collect_set("hit.items").alias("items"))
    return found.select(
        "doc_id", "text_sha256", "n_words", _merged(F.col("hits")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


def _without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the words of ``runs`` and what stands between them."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    between = F.split(text, WORD, -1)

    def part(gap: Column, i: Column) -> Column:
        inside = F.exists(runs, lambda r: (i > r["start"]) & (i < r["end"]))
        word = F.when(F.exists(runs, lambda r: (i >= r["start"]) & (i < r["end"])), "").otherwise(F.get(words, i))
        return F.concat(F.when(inside, "").otherwise(gap), F.coalesce(word, F.lit("")))

    return F.array_join(F.transform(between, part), "")


def without_passages(docs: DataFrame, items: DataFrame, remove: str = "documents", size: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows, or with
    ``remove="spans"`` all of them without the words of those windows.  Columns and
    all other texts stay as they are."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    found = find_passages(docs, items, size).where(F.size("runs") > 0)
    dirty = found.groupBy(F.col("text_sha256").alias("sha256")).agg(F.first("runs").alias("runs"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.sha2("doc.text", 256) == F.col("sha256")
    if remove == "documents":
        return whole.join(dirty, same, "left_anti").select("doc.*")
    text = F.when(F.col("sha256").isNull(), F.col("doc.text")).otherwise(_without_runs(F.col("doc.text"), F.col("runs")))
    return whole.join(dirty, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``, how many words of theirs,
    and of how many items."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    covered = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )
