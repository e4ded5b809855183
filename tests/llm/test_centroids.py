"""Exact clusters against a plain calculation."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from basketlens.llm.centroids import cluster_vectors, encode_blocks

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def cluster_plainly(rows: list[tuple], k: int, rounds: int, dimensions: int) -> dict:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    sound = lambda v: v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)
    kept = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v, _ in rows if sound(v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha(f"3:{i}"))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, j in found.values() if j == c) for c in range(len(centroids))]
    return {i: (j, d, inertia[j], sum(inertia), sha(",".join(map(str, centroids[j])))) for i, (d, j) in found.items()}


def invented_vectors() -> list[tuple]:
    rng = np.random.default_rng(6)
    rows = [(i, (rng.integers(5) + rng.standard_normal(8)).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, rows[0][1], "x") for i in range(200)]  # a large group of copies
    odd = [None, [], [1.0] * 7, [1.0] * 9, [None] * 8, [float("nan")] * 8, [float("-inf")] * 8]
    return rows + [(5000 + i, v, None) for i, v in enumerate(odd)]


def clustered(spark, rows, **options) -> dict:
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=8, **options).collect()
    assert len({x.vec_id for x in found}) == len(found)
    return {x.vec_id: (x.cluster, x.distance, x.cluster_inertia, x.inertia, x.centroid_sha256) for x in found}


@pytest.mark.parametrize("k,rounds", [(8, 10), (3, 2), (8, 0)])
def test_clusters_match_a_plain_calculation(spark, k, rounds):
    rows = invented_vectors()
    assert clustered(spark, rows, k=k, rounds=rounds) == cluster_plainly(rows, k, rounds, 8)


def test_equal_and_few_vectors(spark):
    same = [(i, [0.5] * 8, "x") for i in range(20)]  # all but one centroid stay empty
    assert clustered(spark, same) == cluster_plainly(same, 8, 10, 8)
    assert clustered(spark, invented_vectors()[:3]) == cluster_plainly(invented_vectors()[:3], 8, 10, 8)
    assert clustered(spark, []) == {}


def test_repeated_and_missing_ids_and_large_components(spark):
    rows = [(1, [0.5] * 8, "x"), (1, [0.5] * 8, "x"), (None, [0.25] * 8, "x")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=8).collect()
    # both centroids start equal; all rows go to the first, which then moves towards the row without an id
    assert sorted((x.vec_id or 0, x.cluster, x.distance) for x in found) == [(0, 0, 0), (1, 1, 0), (1, 1, 0)]
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 8, "x")], SCHEMA), dimensions=8)


def test_dictionaries_give_back_every_row():
    rng = np.random.default_rng(8)
    values = np.hstack([rng.integers(-3, 3, (1000, 5)), rng.integers(-10**9, 10**9, (1000, 2))])
    blocks = encode_blocks(values)
    assert (np.hstack([entries[codes] for entries, codes in blocks]) == values).all()
    assert 3 <= len(blocks) < 7 and len(encode_blocks(np.repeat(values[:1], 100, 0))) == 1
