"""Customer clusters against many plain k-means runs."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.operators.clusters import customer_clusters

SCHEMA = "customer_id long, recency long, frequency long, monetary double"


def scaled(rows):
    values = np.array([(x[1], np.log(x[2]), np.log(x[3])) for x in rows], float)
    width = np.ptp(values, axis=0)
    return (values - values.min(0)) / np.where(width, width, 1)


def least_cost(points, k, runs=60):
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
        costs.append(((points[:, None] - centres) ** 2).sum(-1).min(1).sum())
    return min(costs)


def test_clusters_are_near_the_best_division(spark):
    rng = np.random.default_rng(3)
    n = 1500
    rows = list(zip(range(n), rng.integers(0, 700, n).tolist(), (1 + rng.poisson(rng.gamma(0.7, 6, n))).tolist(), np.exp(rng.normal(5, 1.5, n)).tolist()))
    odd = [(n, 5, 0, 10.0), (n + 1, 5, 2, 0.0), (n + 2, 5, 2, float("inf")), (n + 3, 5, 2, float("nan")), (n + 4, 5, 2, -1.0)]
    found = sorted(customer_clusters(spark.createDataFrame(rows + odd, SCHEMA)).collect())
    assert [tuple(x)[:4] for x in found] == rows
    points, cluster = scaled(rows), np.array([x.cluster for x in found])
    assert set(cluster) == {1, 2, 3, 4, 5}
    centres = np.array([points[cluster == i].mean(0) for i in range(1, 6)])
    distance = np.sqrt(((points[:, None] - centres) ** 2).sum(-1))
    own = distance[np.arange(n), cluster - 1]
    assert (own**2).sum() <= 1.05 * least_cost(points, 5)
    assert (own - distance.min(1)).max() <= 0.01
    spend = [np.mean([x.monetary for x in found if x.cluster == i]) for i in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_few_distinct_customers(spark, distinct):
    rows = [(i, i % distinct, 2, 10.0 + i % distinct) for i in range(20 * distinct)]
    found = customer_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    groups = {x.recency: x.cluster for x in found}
    assert all(groups[x.recency] == x.cluster for x in found)
    assert set(groups.values()) == set(range(1, min(distinct, 5) + 1))
