"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector with its own random hyperplanes, orders all
vectors by the joined hash bits and compares each with the neighbours in a
window of that order. Similar vectors agree on most bits; the number of passes
is such that a pair at the threshold agrees on the first bits in at least one of
them but once in ``1 / MISSED`` times. Vectors that agree on these bits form a
run. Where many vectors lie close together, runs are longer than the window, and
their vectors are all compared with each other, so that the chance holds however
the vectors are spread. What is linked is joined into groups, and inside a group
all links are counted exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import parallelism, stored
from basketlens.llm.vectors import matrix, usable
from basketlens.plans.io import table_path

#: Sorted vectors before each one that it is compared with.
WINDOW = 256
#: Chance that a pair at the threshold shares no run in any pass.
MISSED = 1e-4
#: Vectors of one group compared with each other or another block at a time.
BLOCK_VECTORS = 1000
#: Vectors of one long run compared with each other or another block at a time.
RUN_VECTORS = 4000
#: Rows of a comparison whose cosines are held at a time.
SLICE = 500


def run_bits(vectors: int) -> int:
    """Leading hash bits that make a run; evenly spread vectors then fit in the window."""
    return max(1, math.ceil(math.log2(max(vectors, 1) / WINDOW) + 1))


def passes_needed(vectors: int, cosine: float) -> int:
    """Passes after which a pair at ``cosine`` has shared no run with chance MISSED."""
    agree = 1 - math.acos(cosine) / math.pi
    return math.ceil(math.log(MISSED) / math.log(1 - agree ** run_bits(vectors)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps squares of huge or tiny components finite
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _hash_passes(passes: int):
    """Each vector once per pass, with the signs of 62 random projections."""
    def run(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((passes, size, 62))
                unit = _unit(matrix(part["vector"]))
                for turn in range(passes):
                    bits = (unit @ planes[size][turn] > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                    yield pa.record_batch({"turn": np.full(len(part), turn), "size": part["size"], "bits": bits, "class": part["class"], "vector": part["vector"]})
    return run


def _links(unit: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, cosine: float) -> pa.RecordBatch:
    """Links that join what any pair of a row and another at ``cosine`` joins."""
    near = np.concatenate([unit[k : k + SLICE] @ others.T >= cosine for k in range(0, len(unit), SLICE)])
    near &= ids[:, None] != other_ids
    rows, columns = near.any(1), near.any(0)
    near, both = near[rows][:, columns], np.concatenate([ids[rows], other_ids[columns]])
    label = np.arange(len(both), dtype=np.int32)
    first, last = label[: len(near)], label[len(near) :]
    while len(both):  # the smallest row that links reach
        before = label.copy()
        np.minimum(first, np.where(near, last, np.int32(len(both))).min(1), out=first)
        np.minimum(last, np.where(near, first[:, None], np.int32(len(both))).min(0), out=last)
        if (label == before).all():
            break
    joined = label != np.arange(len(both))
    return pa.record_batch({"a": both[label[joined]], "b": both[joined]})


def _neighbours(cosine: float):
    """Compares each of the sorted vectors with at least WINDOW before it."""
    def run(batches):
        held, held_ids, key = None, None, None
        for batch in batches:
            turn, size, ids = (batch[x].to_numpy() for x in ("turn", "size", "class"))
            start = np.flatnonzero(np.r_[True, (turn[1:] != turn[:-1]) | (size[1:] != size[:-1])]) if len(batch) else []
            for i, j in zip(start, [*start[1:], len(batch)]):
                if key != (turn[i], size[i]):
                    held, held_ids, key = np.zeros((0, size[i])), ids[:0], (turn[i], size[i])
                for k in range(i, j, WINDOW):
                    end = min(k + WINDOW, j)
                    unit = _unit(matrix(batch["vector"].slice(k, end - k)))
                    held, held_ids = np.concatenate([held, unit]), np.concatenate([held_ids, ids[k:end]])
                    yield _links(unit, ids[k:end], held, held_ids, cosine)
                    held, held_ids = held[-WINDOW:], held_ids[-WINDOW:]
    return run


def _long_runs(batches, bits: int, found: list[pa.RecordBatch]):
    """Passes sorted batches on and adds to ``found`` the members of long runs.

    These are runs longer than the window and those that a partition's ends may cut.
    """
    key, waiting, length, cut = None, [], 0, False
    def note() -> None:
        ids = np.concatenate(waiting)
        found.append(pa.record_batch({x: np.full(len(ids), y) for x, y in zip(("turn", "size", "run"), key)} | {"class": ids}))
        waiting.clear()

    for batch in batches:
        turn, size, ids = (batch[x].to_numpy() for x in ("turn", "size", "class"))
        prefix = batch["bits"].to_numpy() >> (62 - bits)
        start = np.flatnonzero(np.r_[True, (turn[1:] != turn[:-1]) | (size[1:] != size[:-1]) | (prefix[1:] != prefix[:-1])]) if len(batch) else []
        for i, j in zip(start, [*start[1:], len(batch)]):
            if key != (turn[i], size[i], prefix[i]):
                cut = key is None
                key, length = (turn[i], size[i], prefix[i]), 0
                waiting.clear()
            waiting.append(ids[i:j])
            length += j - i
            if cut or length > WINDOW:
                note()
        yield batch
    if waiting:
        note()


def _compared(cosine: float, bits: int):
    """Links in the window (a, b) and members of long runs, in one reading."""
    neighbours = _neighbours(cosine)

    def filled(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({x: rows[x] if x in rows.schema.names else pa.nulls(len(rows), pa.int64()) for x in ("turn", "size", "run", "class", "a", "b")})

    def run(batches):
        found: list[pa.RecordBatch] = []
        for links in neighbours(_long_runs(batches, bits, found)):
            yield filled(links)
            while found:
                yield filled(found.pop())
        yield from map(filled, found)
    return run


def _links_in_runs(cosine: float):
    """Links within a block of a run or between two."""
    def run(table: pa.Table) -> pa.Table:
        unit, ids, side = _unit(matrix(table["vector"])), table["class"].to_numpy(), table["side"].to_numpy()
        one, other = side == side.min(), side == side.max()
        return pa.Table.from_batches([_links(unit[one], ids[one], unit[other], ids[other], cosine)])
    return run


def _links_of_long_runs(classes: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """Links between all vectors that share a long run.

    Where the runs of all passes together hold more pairs than their vectors
    have at all, these are compared once instead of once per run.
    """
    key = ["turn", "size", "run"]
    nought = F.lit(0).cast("long")
    once = members.select(nought.alias("turn"), "size", nought.alias("run"), "class").distinct()
    sizes, sizes_once = (x.groupBy(*key).agg(F.count("*").alias("n")) for x in (members, once))
    pairs, pairs_once = (x.agg(F.sum(F.col("n").cast("double") ** 2)).first()[0] or 0 for x in (sizes, sizes_once))
    if pairs_once < pairs:
        members, sizes = once, sizes_once
    blocks = sizes.where(F.col("n") > RUN_VECTORS).select(*key, F.ceil(F.col("n") / RUN_VECTORS).alias("blocks"))
    return (
        members.join(F.broadcast(blocks), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("side", F.pmod(F.xxhash64("class"), "blocks"))
        .withColumn("other", F.explode(F.sequence(nought, F.col("blocks") - 1)))
        .select(*key, "class", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
        .join(classes.select("class", "vector"), "class")
        .groupBy(*key, "i", "j").applyInArrow(_links_in_runs(cosine), "a long, b long")
    )


def _count_links(cosine: float):
    """Per vector, how many vectors of the other block (or its own) it links with."""
    def run(table: pa.Table) -> pa.Table:
        unit, copies = _unit(matrix(table["vector"])), table["copies"].to_numpy()
        ids, side = table["class"].to_numpy(), table["side"].to_numpy()
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if side.min() != side.max():
            near &= side[:, None] != side[None, :]
        return pa.table({"class": ids, "links": near @ copies})
    return run


def vector_components(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    Takes ``vec_id`` and ``embedding`` and returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable by links) and ``kept`` (true for that smallest one).
    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths. Further columns
    are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    classes = stored(
        rows.where(sound).groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumns({"class": F.monotonically_increasing_id(), "size": F.size("vector").cast("long")}), "vector-classes")
    count = classes.count()
    passes = passes_needed(count, cosine)
    parts = parallelism(vectors.sparkSession)
    sorted_passes = (
        classes.select("class", "size", "vector")
        .mapInArrow(_hash_passes(passes), "turn long, size long, bits long, class long, vector array<double>")
        .withColumn("tie", F.xxhash64("class", "turn"))
        .repartitionByRange(parts, "turn", "size", "bits", "tie").sortWithinPartitions("turn", "size", "bits", "tie")
    )
    compared = stored(sorted_passes.mapInArrow(_compared(cosine, run_bits(count)), "turn long, size long, run long, class long, a long, b long"), "vector-links")
    in_runs = _links_of_long_runs(classes, compared.where("class IS NOT NULL").select("turn", "size", "run", "class"), cosine)
    groups = connected_components(compared.where("class IS NULL").select("a", "b").union(in_runs))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    placed = (
        classes.join(groups.withColumnRenamed("node", "class"), "class").join(blocks, "component")
        .withColumn("side", F.pmod(F.xxhash64("class"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("class", "copies", "vector", "side", "component", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    )
    links = (
        placed.groupBy("component", "i", "j").applyInArrow(_count_links(cosine), "class long, links long")
        .groupBy("class").agg(F.sum("links").alias("links"))
    )
    labelled = classes.select("class", "vector", "copies", "first").join(groups.withColumnRenamed("node", "class"), "class", "left").join(links, "class", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "class"))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    found = labelled.join(lowest, "component").select("vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    joined = rows.withColumn("vector", F.when(sound, F.col("vector"))).join(found, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return vector_components(spark.read.parquet(table_path(tables_dir, "embeddings")), 0.95)
