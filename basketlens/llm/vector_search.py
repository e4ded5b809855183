"""Exact top-k search by inner product over a bit-sliced index.

Components are whole numbers. The index keeps, for a block of vectors, one
bitmap per component and binary digit. A query's scores for the whole block
come from adding those bitmaps with bitwise operations, so they are bit-sliced
too, and the best rows are picked from the most significant slice downward.
Rows that tie at the last place are resolved by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import parallelism, stored
from basketlens.llm.vectors import matrix, usable
from basketlens.plans.io import table_path

#: Vectors in a block of the index, and the fewest queries worth another copy of a block.
BLOCK_VECTORS, SHARE_QUERIES = 65_536, 512


class BitSlicedIndex:
    """Bitmaps of whole-numbered vectors (one to a row), in order of ``ids``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = int(values.min())
        self.digits = int(values.max() - self.low).bit_length()
        words = -(-len(ids) // 64)
        raised = np.zeros((values.shape[1], words * 64), np.int64)
        raised[:, : len(ids)] = values.T - self.low
        pack = lambda bits: np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)
        self.slices = [[pack((row >> j & 1).astype(np.uint8)) for j in range(self.digits)] for row in raised]
        self.inverse = [[~x for x in row] for row in self.slices]
        self.rows = pack((np.arange(words * 64) < len(ids)).astype(np.uint8))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit slices of all scores, least significant first, and what to add to them.

        A negative factor is applied to the inverted digits, which differ from
        the negated number by a constant, so that every addend is positive.
        """
        columns: list[list[np.ndarray]] = []
        add = self.low * int(query.sum()) + (2**self.digits - 1) * int(query[query < 0].sum())
        for factor, plain, inverse in zip(query.tolist(), self.slices, self.inverse):
            size, digits = abs(factor), inverse if factor < 0 else plain
            for place in range(size.bit_length()):
                if size >> place & 1:
                    while len(columns) < place + self.digits:
                        columns.append([])
                    for j, bits in enumerate(digits):
                        columns[place + j].append(bits)
        sums, i = [], 0
        while i < len(columns):
            column = columns[i]
            while len(column) > 1:  # full and half adders
                if i + 1 == len(columns):
                    columns.append([])
                a, b = column.pop(), column.pop()
                both = a ^ b
                if column:
                    c = column.pop()
                    columns[i + 1].append((a & b) | (both & c))
                    both = both ^ c
                else:
                    columns[i + 1].append(a & b)
                column.insert(0, both)
            sums.append(column[0] if column else np.zeros_like(self.rows))
            i += 1
        return sums, add

    def top(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best rows, except those with id ``without``."""
        slices, add = self.scores(query)
        tied = self.rows.copy()
        for row in range(np.searchsorted(self.ids, without), np.searchsorted(self.ids, without, side="right")):
            tied[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        sure, found = np.zeros_like(tied), 0
        for bits in reversed(slices):
            high = tied & bits
            more = int(np.bitwise_count(high).sum())
            if found + more > k:
                tied = high
            else:
                sure, found, tied = sure | high, found + more, tied & ~bits
                if found == k:
                    break
        rows = np.concatenate([_members(sure), _members(tied)[: k - found]])  # ties go to smaller ids
        score = np.full(len(rows), (add + 2**63) % 2**64 - 2**63, np.int64)  # parts may pass 64 bits, the sum doesn't
        for j, bits in enumerate(slices):
            score += (bits[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << j
        return self.ids[rows], score


def _members(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    word, bit = np.nonzero(np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return words[word] * 64 + bit


def _search(k: int):
    """Index the candidates at the head of a partition, then answer its queries as they stream in."""
    def run(batches):
        size, parts, index = None, [], None
        for batch in batches:
            kind = np.stack([batch["size"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
            ends = [*(np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip([0, *ends], ends):
                rows = batch.slice(start, end - start)
                if not len(rows):
                    continue
                if kind[0, start] != size:
                    size, parts, index = kind[0, start], [], None
                if not kind[1, start]:
                    parts.append(rows)
                    continue
                if parts:
                    held, parts = pa.Table.from_batches(parts), []
                    index = BitSlicedIndex(held["vec_id"].to_numpy(), matrix(held["vector"]).astype(np.int64))
                if index:
                    yield _answers(index, rows, k)
    return run


def _answers(index: BitSlicedIndex, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    asked = queries["vec_id"].to_numpy()
    found = [index.top(query, k, name) for name, query in zip(asked, matrix(queries["vector"]).astype(np.int64))]
    ids, scores = [np.concatenate(x) for x in zip(*found)]
    return pa.record_batch({"query_id": np.repeat(asked, [len(x) for x, _ in found]), "vec_id": ids, "score": scores})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query row.

    Takes ``vec_id`` and ``embedding``; a component x counts as
    floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores rank by smaller ``vec_id``, and a query never
    finds its own id. Rows without an id and vectors that are null, empty or hold
    null or non-finite components take no part. Vectors are only compared with
    others of their length. Raises ValueError if components are so large that
    scores might not fit in 64 bits.
    A row that repeats another counts once.

    Candidates are dealt into blocks, and each block is indexed in one task that
    reads all queries as a stream. So queries are sent once per block. Candidates
    are sent once. Only if there are fewer blocks than the session has shuffle
    partitions, several tasks get the same block and share the queries.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding").cast("array<double>"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = stored(rows.dropDuplicates(["vec_id", "vector"]).withColumn("size", F.size("vector")), "search-vectors")
    largest = F.array_max(F.transform("vector", F.abs))
    bounds = rows.groupBy("size").agg(F.max(F.when(F.col("asks"), largest)).alias("asked"), F.max(largest).alias("any"))
    bound = bounds.where("asked IS NOT NULL").agg(F.max(F.col("size") * F.greatest("asked", F.lit(2.0)) * F.col("any"))).first()[0]
    if bound is not None and bound >= 2**63:
        raise ValueError(f"scores of up to {bound:.3g} don't fit in 64 bits; use a smaller scale or smaller components")
    held, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(1, -(-held // BLOCK_VECTORS))
    shares = max(1, min(parallelism(vectors.sparkSession) // blocks, asking // SHARE_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    tasks = lambda n, task: F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), task)).alias("task")
    columns = ["size", "vec_id", "vector"]
    candidates = rows.select(*columns, F.lit(False).alias("asks"), tasks(shares, lambda share: deal(blocks) * shares + share))
    asked = rows.where("asks").select(*columns, "asks", tasks(blocks, lambda block: block * shares + deal(shares)))
    dealt = candidates.union(asked).repartitionById(blocks * shares, "task").sortWithinPartitions("size", "asks")
    found = dealt.drop("task").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all embeddings."""
    return top_inner_products(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
