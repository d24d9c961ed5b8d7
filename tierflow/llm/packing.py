"""Packing token sequences by bulk-synchronous best fit.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut.  Pieces are then matched with the gaps of open sequences in rounds,
from the longest length to the shortest.  In a round all pieces of one length
take the smallest gaps that hold them, in order of their rank; the gaps shrink,
and pieces that found none open new sequences.

Pieces of one length are interchangeable, and so are gaps of one size.  So all
tasks together sort and rank the pieces by length, a round is settled for whole
runs of equal pieces and gaps at once, and every piece then looks up its place
by length and rank.  The runs take memory by ``capacity``, not by the number of
documents; a length that a third of all documents share is ranked by many tasks.

A null or empty text has one piece, the end token.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import number_within, stored, table
from tierflow.llm.tokens import WordEncoder, encode_column
from tierflow.session import ship_by_value

CAPACITY = 4096
TOKENIZER = "word_bpe_49k.json"

#: length, first and last + 1 rank, first sequence, pieces for each, offset there
Place = tuple[int, int, int, int, int, int]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 and,
    on request, the ids."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_file)
        for batch in batches:
            row = 0
            for stream, begins in encode_column(batch.column("text"), encode):
                rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
                for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
                    for piece, start in enumerate(range(begin, end, capacity)):
                        part = stream[start : min(start + capacity, end)]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start - begin)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part))
                        if with_ids:
                            ids.append(part.astype("int32"))
                    row += 1
                columns = [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    *[pa.array(x, pa.int64()) for x in (starts, lengths, sums)],
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def match_runs(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Where the pieces of each length go, given how many there are.

    ``open_`` holds the sequences of each gap size as (first, number) runs.
    """
    places: list[Place] = []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    sequences = 0

    def put(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not open_[gap]:
                bisect.insort(sizes, gap)
            open_[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, last = 0, counts[length]
        while rank < last:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):  # no gap is large enough
                number = -(-(last - rank) // (capacity // length))
                put(capacity, sequences, number)
                sequences += number
                continue
            gap = sizes[at]
            first, number = open_[gap].pop()
            if not open_[gap]:
                del sizes[at]
            each = min(gap // length, last - rank)
            used = min(number, (last - rank) // each)
            places.append((length, rank, rank + used * each, first, each, capacity - gap))
            rank += used * each
            put(gap - each * length, first, used)
            put(gap, first + used, number - used)
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset.  They are read several times, so
    pass a stored table."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        match_runs(counts, capacity),
        "p_length long, first_rank long, end_rank long, first long, each long, used long",
    )
    ranked = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    here = (F.col("length") == F.col("p_length")) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns,
        (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("used") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def token_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: sequence_id and token ids, at most
    ``capacity`` each."""
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, with_ids=True), "token-pieces")
    return pack(pieces, capacity).groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies.  The tokenizer is that of the
    folder in TOKENIZER_DIR unless a file is given; executors read it too."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(stored(token_pieces(docs, file), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``documents`` packed into sequences of at most 4,096 tokens."""
    return pack_documents(table(spark, folder, "documents"))
