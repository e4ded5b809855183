"""Exact global positions, rank buckets and quantiles at any block count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import quantile_bucket
from basketlens.operators.ranking import column_histogram, exact_quantiles, histogram_quantiles, rank_bucket, with_row_number


def brute_bucket(k, n, q):
    return 1 if n <= 1 else max(1, (q * (k - 1) + n - 2) // (n - 1))


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_row_number_with_heavy_ties(spark, block_rows):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 1, 1, 1, 2, 3, 50])) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id bigint, frequency bigint").repartition(5)
    got = {r["customer_id"]: r["pos"] for r in
           with_row_number(df, ["frequency", "customer_id"], "pos", block_rows=block_rows).collect()}
    expected = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == expected


@pytest.mark.parametrize("block_rows", [5, 1000])
def test_rank_bucket_matches_formula(spark, block_rows):
    rnd = random.Random(11)
    values = [rnd.choice([0.0, 1.5, 1.5, 2.0, 7.25, -3.0]) + rnd.randint(0, 3) for _ in range(123)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v double")
    got = {r["id"]: r["b"] for r in rank_bucket(df, "v", 5, "b", block_rows=block_rows).collect()}
    n = len(values)
    for i, v in enumerate(values):
        k = 1 + sum(1 for w in values if w < v)
        assert got[i] == brute_bucket(k, n, 5)


def test_bucket_small_cases(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "v bigint")
    got = [r["b"] for r in rank_bucket(df, "v", 5, "b").orderBy("v").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    one = spark.createDataFrame([(4,)], "v bigint")
    assert rank_bucket(one, "v", 5, "b").collect()[0]["b"] == 1
    same = spark.createDataFrame([(2,)] * 6, "v bigint")
    assert {r["b"] for r in rank_bucket(same, "v", 5, "b").collect()} == {1}
    nulls = spark.createDataFrame([(None,), (1,)], "v bigint")
    assert sorted((r["v"], r["b"]) for r in rank_bucket(nulls, "v", 5, "b").collect()
                  if r["v"] is not None) == [(1, 1)]


def test_quantile_bucket_column(spark):
    df = spark.range(1, 11).withColumn("b", quantile_bucket(F.col("id"), 10, 4))
    assert [r["b"] for r in df.orderBy("id").collect()] == [brute_bucket(k, 10, 4) for k in range(1, 11)]


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_exact_quantiles(spark, block_rows):
    values = list(range(1, 100)) + [-1000, 10000]
    rows = [(float(v), -v, None) for v in values] + [(float("nan"), None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "v double, minus long, none double")
    found = exact_quantiles(df, ["minus", "none", "v"], [0.01, 0.99, 0.5], block_rows)
    p1, p99, med = found["v"]
    assert found["minus"] == pytest.approx([-p99, -p1, -med]) and found["none"] == [None] * 3
    s = sorted(values)

    def interp(f):
        pos = (len(s) - 1) * f
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert (p1, p99, med) == pytest.approx((interp(0.01), interp(0.99), interp(0.5)))
    d = p99 - p1
    assert (p1 - 1.5 * d, p99 + 1.5 * d) == pytest.approx((-146.0, 246.0))


def test_all_columns_are_read_in_one_scan(spark, tmp_path):
    spark.range(100).selectExpr("id AS a", "id * 2 AS b").write.parquet(str(tmp_path / "t"))
    hist = column_histogram(spark.read.parquet(str(tmp_path / "t")), ["a", "b"])
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert histogram_quantiles(hist, ["a", "b"], [0.5]) == {"a": [49.5], "b": [99.0]}
