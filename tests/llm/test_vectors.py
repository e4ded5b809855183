"""Groups of similar vectors and top-k search against plain comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm.vector_groups import WINDOW, _neighbours, vector_components
from basketlens.llm.vector_search import top_inner_products
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, copies int, vector string"


def sound(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def compare_all(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    kept = [(i, v) for i, v, *_ in rows if sound(v) and any(v)]
    ids = np.array([i for i, _ in kept])
    unit = np.array([np.float32(v) for _, v in kept], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    label = ids.copy()
    while True:
        low = np.minimum(label, np.where(near, label, ids.max()).min(1))
        if (low == label).all():
            break
        label = low
    found = {i: (0, i) for i, *_ in rows}
    return found | {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), label)}


def best_products(rows: list[tuple], k: int) -> set[tuple]:
    kept = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v, *_ in rows if sound(v)}
    found = set()
    for q in kept:
        if q % 20 == 0:
            scores = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)
            found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def invented_vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = []
    for size in (1, 1, 1, 2, 5, 40, 150):
        for centre in rng.standard_normal((6, 16)):
            rows += [centre + rng.standard_normal(16) * rng.choice([0, 0.02, 0.2]) for _ in range(size)]
    rows = [(3 * i, v.astype(np.float32).tolist(), 1, "x") for i, v in enumerate(rows)]
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(10_001 + i, v, None, None) for i, v in enumerate(odd)]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = invented_vectors()
    found = vector_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == compare_all(rows, 0.95)
    assert all(x.kept == (x.vec_id == x.component_id) for x in found)


def test_neighbours_reach_across_batches():
    vectors = np.tile(np.random.default_rng(5).standard_normal((WINDOW, 32)), (2, 1))
    n = len(vectors)
    rows = pa.record_batch({"turn": np.zeros(n, int), "size": np.full(n, 32), "class": np.arange(n), "vector": pa.array(vectors.tolist())})
    for length in (n, 100, WINDOW + 16):
        found = [x for y in _neighbours(0.95)(rows.slice(i, length) for i in range(0, n, length)) for x in y.to_pylist()]
        assert {tuple(sorted(x.values())) for x in found if x["a"] != x["b"]} == {(i, i + WINDOW) for i in range(WINDOW)}, length


def test_pairs_among_many_close_vectors_are_found(spark):
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    beside = lambda x, cosine: cosine * x + (1 - cosine**2) ** 0.5 * unit((y := rng.standard_normal(x.shape)) - (y * x).sum(-1, keepdims=True) * x)
    centre = np.tile(unit(rng.standard_normal(64)), (8000, 1))
    close = beside(centre, 0.88**0.5)  # at about 0.88 to each other
    vectors = np.concatenate([close, beside(close[:2000], 0.952)])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = {x.vec_id: (x.n_links, x.component_id) for x in vector_components(rows).collect()}
    lost = [i for i in range(2000) if found[i][1] != found[8000 + i][1] or not found[i][0]]
    assert not lost, len(lost)


def test_search_matches_a_comparison_of_all_pairs(spark):
    rows = invented_vectors()
    asks = F.col("vec_id") % 20 == 0
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), asks).collect()
    assert {(x.query_id, x["rank"], x.vec_id, x.score) for x in found} == best_products(rows, 20)
    few = top_inner_products(spark.createDataFrame(rows[:5], SCHEMA), asks).collect()
    assert [(x.query_id, x["rank"]) for x in few] == [(0, 1), (0, 2), (0, 3), (0, 4)]


@pytest.mark.parametrize("block", [37, 65_536])
def test_search_in_blocks_and_shares(spark, monkeypatch, block):
    monkeypatch.setattr("basketlens.llm.vector_search.BLOCK_VECTORS", block)
    monkeypatch.setattr("basketlens.llm.vector_search.SHARE_QUERIES", 3)
    rows = invented_vectors()
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert {(x.query_id, x["rank"], x.vec_id, x.score) for x in found} == best_products(rows, 20)


def test_search_keeps_large_components(spark):
    rows = [(i, v, 1, "x") for i, v, *_ in invented_vectors()[:60]]
    rows += [(20_000 + i, [(-1.0) ** i * x] + [1.0] * 15, 1, "x") for i, x in enumerate([262_145.0, 3e5, 5e6, 1.1e7])]
    asks = F.col("vec_id") % 20 == 0
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), asks).collect()
    assert {(x.query_id, x["rank"], x.vec_id, x.score) for x in found} == best_products(rows, 20)
    for large in (1e9, 1e38):
        with pytest.raises(ValueError, match="64 bits"):
            top_inner_products(spark.createDataFrame([*rows, (20_020, [large] * 16, 1, "x")], SCHEMA), asks)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_components(none).count() == 0
    assert top_inner_products(none, F.col("vec_id") % 20 == 0).count() == 0
