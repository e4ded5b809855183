"""Product sets against a plain count, and control groups."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from basketlens.operators.campaigns import _one_larger, campaign_control_groups, products_bought_together
from basketlens.sources.lines import LINE_SCHEMA


def test_product_sets_match_a_plain_count(spark):
    rng, at = random.Random(2), dt.datetime(2025, 3, 1)
    baskets = []
    for _ in range(700):  # 0.01 * 700 is just above 7 in floating point
        baskets.append({f"{10000 + min(int(rng.expovariate(0.25)), 25)}" for _ in range(rng.randrange(1, 7))})
    rows = [(str(i), code, "MUG", 1, at, 1.0, 1, "France", at) for i, basket in enumerate(baskets) for code in [*basket, *basket, "POST"]]
    rows += [("C1", code, "MUG", 1, at, 1.0, 1, "France", at) for code in ("10000", "10001")] + [("x", "POST", "POST", 1, at, 1.0, 1, "France", at)]
    counts = Counter(products for basket in baskets for k in range(1, 7) for products in itertools.combinations(sorted(basket), k))
    share = lambda products: counts[products] / len(baskets)
    found = {tuple(x.products): x for x in products_bought_together(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert {products: x.invoices for products, x in found.items()} == {p: n for p, n in counts.items() if len(p) > 1 and n >= 7}
    assert 7 in {x.invoices for x in found.values()} and max(map(len, found)) > 2
    for products, x in found.items():
        chance = 1.0
        for product in products:
            chance *= share((product,))
        assert (x.share, x.lift) == pytest.approx((share(products), share(products) / chance))
    assert products_bought_together(spark.createDataFrame([], LINE_SCHEMA)).count() == 0


def test_control_groups_have_exact_sizes_and_follow_the_seed(spark):
    sizes = {"champions": 1005, "promising": 15, "at_Risk": 4, "hibernating": 2000}
    rows = [(i, segment) for i, segment in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)

    def control(rows, **options):
        groups = campaign_control_groups(spark.createDataFrame(rows, "customer_id long, segment string"), **options).collect()
        assert sorted((x.customer_id, x.segment) for x in groups) == sorted(rows)
        return {(x.customer_id, x.segment) for x in groups if x.campaign_group == "control"}

    first = control(rows)
    assert Counter(segment for _, segment in first) == {"champions": 101, "promising": 2, "hibernating": 200}
    assert control(sorted(rows), block_rows=100) == first
    other = control(rows, seed=43)
    assert len(other) == len(first) and 10 < len(other & first) < 70  # about a tenth by chance
    assert control([]) == set()


def test_only_sets_of_common_sets_are_counted():
    pairs = np.array([(0, 1), (0, 2), (1, 2), (1, 3), (2, 4)])
    assert _one_larger(pairs).tolist() == [[0, 1, 2]]
    assert _one_larger(np.arange(3)[:, None]).tolist() == [[0, 1], [0, 2], [1, 2]]
    assert _one_larger(pairs[:0]).shape == (0, 3)
