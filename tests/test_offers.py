"""Product offers with several slices and panels against the reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from basketlens.operators.offers import BATCH_CELLS, CUSTOMER_PRODUCT_OFFERS_SQL, _best, _bought_together, customer_product_offers
from basketlens.sources.lines import LINE_SCHEMA


def test_offers_match_the_sql_in_slices_and_panels(spark, tmp_path):
    rng, at = random.Random(6), dt.datetime(2025, 3, 1)
    code = lambda: f"{10000 + min(int(rng.expovariate(0.08)), 60)}{rng.choice(['', '', 'A', 'b'])}"
    rows = [(str(i), code(), "MUG", rng.choice([1, 2, -1]), at, 1.0, rng.randrange(80), "France", at) for i in range(900)]
    rows += [("x", f"{10000 + i}", "MUG", 1, at, 1.0, 100, "France", at) for i in range(61)]  # bought nearly everything
    rows += [("x", "99999", "MUG", 1, at, 1.0, 101, "France", at), ("x", "POST", "POST", 1, at, 1.0, 102, "France", at)]
    # invented for the test: lines sent twice and lines that don't count
    rows += rows[:40] + [("y", None, "MUG", 1, at, 1.0, 1, "France", at), ("y", "10001", "MUG", 1, at, 1.0, None, "France", at),
                         ("y", "10050", "MUG", 1, at, float("nan"), 2, "France", at), ("C1", "10051", "MUG", 1, at, 1.0, 3, "France", at), ("y", "", "", 1, at, 1.0, 4, "", at)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    lines.write.parquet(str(tmp_path / "lines"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{tmp_path}/lines/*.parquet')")
    expected = {x[:3]: x[3] for x in con.execute(CUSTOMER_PRODUCT_OFFERS_SQL).fetchall()}
    for sizes in ({}, {"slice_purchases": 100, "panel_products": 16}):
        found = {tuple(x)[:3]: x.score for x in customer_product_offers(lines, **sizes).collect()}
        assert found == pytest.approx(expected, abs=2e-9)
    assert not {101, 102} & {customer for customer, *_ in expected}


def test_no_lines(spark):
    assert customer_product_offers(spark.createDataFrame([], LINE_SCHEMA)).count() == 0


@pytest.mark.parametrize("width", [700, 300])
def test_each_pair_of_products_leaves_a_task_once_in_small_batches(width):
    rng, products = np.random.default_rng(3), 700
    baskets = [np.flatnonzero(rng.random(products) < 0.4).astype(np.int32) for _ in range(50)]
    bought = np.array([np.isin(np.arange(products), basket) for basket in baskets]).astype(int)
    rows = pa.record_batch({"customer_id": np.arange(50), "items": pa.array(baskets, pa.list_(pa.int32()))})
    counts = np.zeros((products, products), int)
    for panel in range(-(-products // width)):
        batches = list(_bought_together(products, width)((pa.scalar(0), pa.scalar(panel)), iter([rows])))
        assert max(batch.num_rows for batch in batches) <= BATCH_CELLS
        for item, other, together in (x for batch in batches for x in zip(*(column.to_pylist() for column in batch.columns))):
            assert item <= other and not counts[item, other]
            counts[item, other] = together
    assert (counts == np.triu(bought.T @ bought)).all()


def test_the_best_scores_with_ties():
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 4, (50, 12)).astype(float)
    scores[0] = 0
    for k in (1, 5, 12, 20):
        expected = [(i, j) for i, row in enumerate(scores) for j in sorted(range(12), key=lambda j: (-row[j], j))[:k] if row[j] > 0]
        assert list(zip(*(x.tolist() for x in _best(scores, k)))) == expected
