"""Exact k-means over whole-numbered vectors with dictionaries of subvectors.

Vectors are encoded once: in each slice of rows, every block of dimensions keeps
its distinct subvectors in a dictionary and each row a code per block. A round
then computes the squared distance of each distinct subvector to each centroid
once, and a row's distance is the sum of the entries that its codes name.
Nothing is rounded: distances, sums and means are whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.vectors import matrix, usable
from basketlens.plans.io import table_path

#: Two neighbouring blocks of dimensions become one while it has at least this
#: many rows for each of its distinct subvectors.
ROWS_PER_ENTRY = 8

_SLICE_SCHEMA = "ids array<long>, largest double, blocks array<struct<width int, entries binary, codes binary>>"


def encode_blocks(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(distinct subvectors, code of each row) per block of dimensions.

    Starts with single dimensions and joins neighbours that repeat together.
    The blocks, side by side, give back every row exactly.
    """
    blocks = []
    for column in values.T:
        entries, codes = np.unique(column, return_inverse=True)
        blocks.append((entries[:, None], codes))
    joined = True
    while joined:
        joined, rest, blocks = False, blocks, []
        while rest:
            (entries, codes), rest = rest[0], rest[1:]
            if rest:
                more, more_codes = rest[0]
                pairs, pair_codes = np.unique(codes * len(more) + more_codes, return_inverse=True)
                if len(pairs) * ROWS_PER_ENTRY <= len(values):
                    entries, codes = np.hstack([entries[pairs // len(more)], more[pairs % len(more)]]), pair_codes
                    joined, rest = True, rest[1:]
            blocks.append((entries, codes))
    return blocks


def _code_type(entries: np.ndarray) -> np.dtype:
    return np.min_scalar_type(max(len(entries) - 1, 0))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("largest", pa.float64()), ("blocks", pa.list_(pa.struct(
        [("width", pa.int32()), ("entries", pa.binary()), ("codes", pa.binary())])))])
    for batch in batches:
        if len(batch):
            values = matrix(batch["vector"])
            blocks = [{"width": entries.shape[1], "entries": entries.tobytes(), "codes": codes.astype(_code_type(entries)).tobytes()}
                      for entries, codes in encode_blocks(values.astype(np.int64))]
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["vec_id"])
            yield pa.record_batch([ids, pa.array([np.abs(values).max()]), pa.array([blocks], schema.field("blocks").type)], schema)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    for batch in batches:
        for i in range(len(batch)):
            blocks = []
            for block in batch["blocks"][i].as_py():
                entries = np.frombuffer(block["entries"], np.int64).reshape(-1, block["width"])
                blocks.append((entries, np.frombuffer(block["codes"], _code_type(entries))))
            yield batch["ids"][i].values, blocks


def _nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each row."""
    total, first = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for entries, codes in blocks:
        part = centroids[:, first : first + entries.shape[1]]
        total += ((entries[:, None, :] - part[None]) ** 2).sum(2)[codes]
        first += entries.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _sum_clusters(centroids: np.ndarray):
    """Per cluster and dimension, the sum over this task's rows; dimension -1 counts them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, blocks in _slices(batches):
            cluster, first = _nearest(blocks, centroids)[0], 0
            sums[:, -1] += np.bincount(cluster, minlength=len(centroids))
            for entries, codes in blocks:
                seen = np.bincount(cluster * len(entries) + codes, minlength=len(centroids) * len(entries))
                sums[:, first : first + entries.shape[1]] += seen.reshape(len(centroids), -1) @ entries
                first += entries.shape[1]
        number, dimension = np.divmod(np.arange(sums.size), sums.shape[1])
        dimension = np.where(dimension == centroids.shape[1], -1, dimension)
        yield pa.record_batch({"cluster": number.astype(np.int32), "dimension": dimension.astype(np.int32), "total": sums.ravel()})
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _slices(batches):
            cluster, distance = _nearest(blocks, centroids)
            yield pa.record_batch({"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance})
    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster vectors around ``k`` centroids by exact squared distance.

    Takes ``vec_id`` and ``embedding``; a component x counts as
    floor(``scale`` * x). The first centroids are the vectors whose ids give the
    smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each round assigns
    every vector to the nearest centroid, the smaller number among equals, and
    moves each centroid to the floor of its vectors' mean; one without vectors
    stays. Returns per vector, after a last assignment, ``vec_id``, ``cluster``
    (from 0), ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (sums
    of the distances) and ``centroid_sha256`` (of the centroid's components,
    joined by commas).

    Vectors that are null, of another length than ``dimensions`` or hold null or
    non-finite components are left out. Rows may repeat; rows without an id are
    clustered but start no centroid. With fewer than ``k`` vectors there are
    fewer clusters; an empty table gives an empty result. Raises ValueError if
    components are so large that distances might not fit in 64 bits.

    Each round gathers one number per cluster and dimension.
    """
    spark = vectors.sparkSession
    given = F.col("embedding").cast("array<double>")
    rows = vectors.where(usable(given) & (F.size(given) == dimensions)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(given, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id IS NOT NULL").orderBy(key, "vector").limit(k).collect()
    encoded = stored(rows.mapInArrow(_encode, _SLICE_SCHEMA), "subvectors")
    largest = encoded.agg(F.max("largest")).first()[0] or 0.0
    if dimensions * (2 * largest + 1) ** 2 >= 2**63:
        raise ValueError(f"components of up to {largest:.3g} give distances that don't fit in 64 bits; use a smaller scale")

    centroids = np.array([row["vector"] for row in first], np.float64).astype(np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        parts = encoded.select("ids", "blocks").mapInArrow(_sum_clusters(centroids), "cluster int, dimension int, total long")
        sums = {(row["cluster"], row["dimension"]): int(row["total"])
                for row in parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()}
        before, centroids = centroids, centroids.copy()
        for cluster in range(len(centroids)):
            if sums.get((cluster, -1)):
                centroids[cluster] = [sums[cluster, i] // sums[cluster, -1] for i in range(dimensions)]
        if (before == centroids).all():  # every later round would repeat this one
            break

    encoded = encoded if first else encoded.where("false")
    assigned = stored(encoded.select("ids", "blocks").mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "assigned")
    inertia = {row["cluster"]: int(row["total"])
               for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    ends = [(i, inertia.get(i, 0), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    table = spark.createDataFrame(ends, "cluster int, cluster_inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
