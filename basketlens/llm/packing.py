"""Packing documents into training sequences of a fixed length.

Partitions of documents are packed side by side with best-fit decreasing. A
lower bound from dual feasible functions tells how many sequences each
partition needs at least. Where more were used, the emptiest sequences are
taken apart, at most half of them, and their documents meet those of other
partitions and are packed again, until every partition reaches its bound or one
holds all that is left. Pieces are dealt out by length, so partitions are alike.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.encoding import encoder, tokenizer_path
from basketlens.llm.storage import stored
from basketlens.plans.io import table_path

#: Pieces that one task packs.
PARTITION_PIECES = 40_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, special_as_text: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` ids.

    A null or empty text gives one piece that holds only ``end_id``.
    """
    def cut(batches):
        for batch in batches:
            for first, counts, tokens in encoder(tokenizer, special_as_text).encode(batch["text"]):
                tokens = np.insert(tokens, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
                start = number * capacity
                length = np.minimum(counts[row] - start, capacity)
                at = (np.cumsum(counts) - counts)[row] + start
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(counts)).take(pa.array(row)), "piece": pa.array(number, pa.int32()), "start": start, "length": length,
                    "ids_crc32": pa.array([zlib.crc32(tokens[i : i + n]) for i, n in zip(at, length)], pa.int64()),
                })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def sequences_needed(lengths: np.ndarray, capacity: int) -> float:
    """A lower bound, not rounded up, on the sequences that ``lengths`` fill.

    The maximum over dual feasible functions: the plain sum; for a threshold
    t, lengths over capacity - t count as whole and those under t not at all;
    and for k, multiples of 1/(k+1) stay and the rest is rounded to 1/k below.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = float((count * size).sum()) / capacity
    for t in range(1, capacity // 2 + 1, max(1, capacity // 128)):
        value = np.where(size > capacity - t, capacity, np.where(size < t, 0, size))
        best = max(best, float((count * value).sum()) / capacity)
    for k in range(1, 33):
        whole = (size * (k + 1)) % capacity == 0
        value = np.where(whole, size / capacity, (size * (k + 1)) // capacity / k)
        best = max(best, float((count * value).sum()))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, longest first, each into the fullest
    sequence that has room; and what each sequence has left."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room - need
        if left[at]:
            by_room[left[at]].append(at)
            rooms |= 1 << left[at]
    return sequence, offset, np.array(left, np.int64)


def _packer(capacity: int, turn: int, last: bool):
    def run(pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_numpy()
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        over = len(left) - sequences_needed(lengths, capacity)
        again = np.zeros(len(left), bool)
        if over > 1e-6 and not last:
            again[np.argsort(-left, kind="stable")[: min(4 * int(np.ceil(over)), len(left) // 2)]] = True
        group = pieces["part"][0].as_py()
        found = {"sequence_id": (turn << 56) + (group << 24) + sequence, "offset": offset, "again": again[sequence]}
        return pa.table({name: pieces[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")} | found)
    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has the columns of :func:`document_pieces`, with lengths from 1
    to ``capacity``. Sequences have no gaps before their end. Repeated pieces
    are packed like others; an empty table gives an empty result.
    """
    pieces, done, turn = stored(pieces, "pieces"), [], 0
    while True:
        parts = -(-pieces.count() // PARTITION_PIECES)
        last = parts <= 1
        place = F.monotonically_increasing_id() + F.spark_partition_id()  # counts up through the sorted rows
        packed = pieces.sortWithinPartitions("length", "doc_id", "piece", "ids_crc32").withColumn("part", F.pmod(place, F.lit(max(parts, 1)))).groupBy("part").applyInArrow(
            _packer(capacity, turn, last), f"{PIECES}, sequence_id long, offset long, again boolean")
        packed = stored(packed, "packed")
        done.append(packed.where("not again").drop("again"))
        if last:
            return functools.reduce(DataFrame.union, done)
        pieces, turn = packed.where("again").drop("again", "sequence_id", "offset"), turn + 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, special_as_text: bool = False) -> DataFrame:
    """Encode documents and pack them into sequences of ``capacity`` ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is a document of ``end_id`` alone. Rows without an id and rows that
    share one are documents like others. An empty table gives an empty result.
    """
    return pack_pieces(document_pieces(docs, tokenizer, end_id, capacity, special_as_text), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 ids."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_path("word_bpe_49k.json"))
