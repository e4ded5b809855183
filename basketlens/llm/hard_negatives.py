"""Mining hard negatives: rows of another label that score almost like a positive.

Scores are inner products of whole-numbered vectors. Several candidates are
packed into one number before they are multiplied: their components, raised to
be non-negative, take fields of one wide integer that are far enough apart for
whole scores. One multiplication per component of the anchor then serves all
packed candidates, and their exact scores are cut out of the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import parallelism, stored
from basketlens.llm.vectors import matrix, usable

#: Candidates and anchors that meet in one task.
BLOCK_ROWS = 32_768
#: Anchors multiplied at a time, which bounds the scores held in memory.
ANCHORS_AT_ONCE = 64


class PackedVectors:
    """Whole-numbered vectors, packed for products with ``anchors``."""

    def __init__(self, values: np.ndarray, anchors: np.ndarray):
        self.count, self.low, self.anchor_low = len(values), int(values.min()), int(anchors.min())
        raised = values - self.low
        self.sums = raised.sum(1)
        top = values.shape[1] * int(raised.max()) * int(anchors.max() - self.anchor_low)
        self.width = max(top.bit_length(), 1)
        # doubles hold whole numbers up to 53 bits exactly and multiply fastest; wider ones are Python's integers
        self.kind = np.float64 if self.width <= 53 else object
        self.fields = 53 // self.width if self.width <= 53 else 8
        parts = np.zeros((self.fields, -(-self.count // self.fields), values.shape[1]), np.int64)
        parts.reshape(-1, values.shape[1])[: self.count] = raised
        self.packed = sum(part.astype(self.kind) * 2 ** (self.width * i) for i, part in enumerate(parts))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, one row per anchor."""
        product = (anchors - self.anchor_low).astype(self.kind) @ self.packed.T
        product = product.astype(np.int64) if self.kind is np.float64 else product
        fields = [(product >> self.width * i & 2**self.width - 1).astype(np.int64) for i in range(self.fields)]
        raised = np.concatenate(fields, axis=1)[:, : self.count]
        return raised + self.anchor_low * self.sums + self.low * anchors.sum(1)[:, None]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the earlier place first among equals."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _in_id_order(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    rows = rows.sort_by("vec_id")
    return rows, matrix(rows["vector"]).astype(np.int64)


def _scored(candidates: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(anchor, its scores with all candidates) for every anchor."""
    packed = PackedVectors(candidates, anchors)
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        yield from enumerate(packed.scores(anchors[first : first + ANCHORS_AT_ONCE]), first)


def _table(names: tuple[str, ...], rows: list[tuple]) -> pa.Table:
    """Rows whose values are numbers or arrays of one length, as one table."""
    whole = [np.broadcast_arrays(*row) for row in rows]
    return pa.table({name: np.concatenate([row[i] for row in whole]) if whole else np.zeros(0, np.int64) for i, name in enumerate(names)})


def _find_positives(k: int):
    def run(key, candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(anchors):
            (candidates, vectors), (anchors, asked) = _in_id_order(candidates), _in_id_order(anchors)
            ids, names = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            labels, wanted = candidates["label"].to_numpy(), anchors["label"].to_numpy()
            for label in np.intersect1d(labels, wanted):
                same, asking = np.flatnonzero(labels == label), np.flatnonzero(wanted == label)
                for i, scores in _scored(vectors[same], asked[asking]):
                    others = ids[same] != names[asking[i]]
                    best = _best(scores[others], k)
                    found.append((names[asking[i]], ids[same][others][best], scores[others][best]))
        return _table(("vec_id", "positive_id", "positive_score"), found)
    return run


def _find_negatives(k: int, least_percent: int):
    def run(key, candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(anchors):
            (candidates, vectors), (anchors, asked) = _in_id_order(candidates), _in_id_order(anchors)
            ids, labels, wanted = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), anchors["label"].to_numpy()
            names, positives = anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist()
            least = lambda limit: -(-least_percent * limit // 100)
            for i, scores in _scored(vectors, asked):
                limits = [positive["positive_score"] for positive in positives[i]]
                near = np.flatnonzero((labels != wanted[i]) & (scores >= least(min(limits))) & (scores <= max(limits)))
                for positive, limit in zip(positives[i], limits):
                    fit = near[(scores[near] >= least(limit)) & (scores[near] <= limit)]
                    best = fit[_best(scores[fit], k)]
                    found.append((names[i], positive["positive_id"], ids[best], limit, scores[best]))
        return _table(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), found)
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    Takes ``vec_id``, ``embedding`` and ``label``; a component x counts as
    floor(``scale`` * x) and a score is an inner product with the anchor. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each, the ``negatives`` highest rows of other labels
    that score from ``least_percent`` of the positive's score up to that score
    are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. Equal scores go by
    smaller ``vec_id``.

    Rows without an id or label take no part, nor do vectors that are null,
    empty or hold null or non-finite components; vectors meet only those of
    their length. Of rows that share an id, the one with the smallest label and
    vector counts. An empty table gives an empty result. Raises ValueError if
    components are so large that scores might not fit in 64 bits.

    Every anchor meets every candidate, in blocks of ``BLOCK_ROWS``: each row is
    sent once per block of anchors.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding").cast("array<double>")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       whole.alias("vector"), is_anchor.alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows.withColumn("size", F.size("vector")), "mined-vectors")
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))
    count, asking, longest, top = rows.agg(F.count("*"), F.count_if("asks"), F.max("size"), largest).first()
    if count and 4 * longest * (top + 1) ** 2 >= 2**63:
        raise ValueError(f"components of up to {top:.3g} give scores that don't fit in 64 bits; use a smaller scale")

    blocks, anchor_blocks = max(-(-count // BLOCK_ROWS), parallelism(spark)), max(1, -(-asking // BLOCK_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "block", "anchor_block"]
    candidates = rows.drop("asks").withColumn("block", deal(blocks)).withColumn("anchor_block", each(anchor_blocks)).groupBy(*keys)
    spread = lambda anchors: anchors.withColumn("anchor_block", deal(anchor_blocks)).withColumn("block", each(blocks)).groupBy(*keys)
    anchors = rows.where("asks").select(*[F.col(name).alias(name) for name in ("vec_id", "label", "vector", "size")])

    found = candidates.cogroup(spread(anchors)).applyInArrow(_find_positives(positives), "vec_id long, positive_id long, positive_score long")
    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    found = stored(found.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    found = candidates.cogroup(spread(anchors.join(found, "vec_id"))).applyInArrow(
        _find_negatives(negatives, least_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
