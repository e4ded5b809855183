"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import hard_negatives
from basketlens.llm.hard_negatives import PackedVectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def compare_all(rows: list[tuple]) -> set[tuple]:
    sound = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v)
    kept = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows if i is not None and label is not None and sound(v)}
    found = set()
    for anchor, (vector, label) in kept.items():
        if anchor % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in kept.items() if i != anchor and len(v) == len(vector))
            for low, positive in [x for x in scores if kept[x[1]][1] == label][:5]:
                fit = [(s, i) for s, i in scores if kept[i][1] != label and 80 * -low <= 100 * -s <= 100 * -low]
                found |= {(anchor, positive, rank, i, -low, -s) for rank, (s, i) in enumerate(fit[:5], 1)}
    return found


def invented_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 12))
    rows = [(i, (centres[i % 5] + 0.4 * rng.standard_normal(12)).round(1).tolist(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 2, "x") for i in range(20)]  # ties
    odd = [(400, None, 1), (410, [], 1), (420, [None] * 12, 1), (430, [float("nan")] * 12, 1), (440, rows[3][1], None),
           (450, [1.0] * 5, 1), (451, [1.0] * 5, 1), (452, [0.9] * 5, 2), (None, rows[3][1], 1), (460, [float("inf")] * 12, 0)]
    return rows + [(*x, None) for x in odd]


def mined(spark, rows) -> list[tuple]:
    return [tuple(x) for x in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()]


def test_negatives_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = invented_vectors()
    expected = compare_all(rows)
    found = mined(spark, rows)
    assert len(found) == len(expected) > 200 and set(found) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 10)  # many blocks of anchors
    assert set(mined(spark, rows)) == expected


def test_packed_products_are_exact_at_every_width():
    rng = np.random.default_rng(1)
    for size in (1, 100, 500, 10**5, 10**8):
        candidates, anchors = (rng.integers(-size, size + 1, (n, 7)) for n in (23, 5))
        packed = PackedVectors(candidates, anchors)
        assert packed.fields > 1 or size > 500
        assert (packed.scores(anchors) == anchors @ candidates.T).all(), size


def test_large_components_and_empty_table(spark):
    rows = [(i, [1e6 + i, float(-i)], i % 2, "x") for i in range(40)]
    assert set(mined(spark, rows)) == compare_all(rows)
    with pytest.raises(ValueError, match="64 bits"):
        mined(spark, [*rows, (50, [1e30, 1.0], 1, "x")])
    assert mined(spark, []) == []


def test_the_smallest_row_of_an_id_counts(spark):
    rows = invented_vectors()[:100]
    assert set(mined(spark, rows + rows + [(5, [9.0] * 12, 7, "y")])) == compare_all(rows)
