"""Model scoring against values checked by numerical integration, and fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions.special import digamma, hypergeometric, log_gamma, trigamma
from basketlens.operators import models
from basketlens.operators.lifetime import repeat_customers
from basketlens.sources.lines import read_lifetime_summary

R, ALPHA, A, B = 6.65, 128.0, 0.344, 3.76
P, Q, V = 3.65, 0.286, 3.58

CASES = [  # x, tx, T, horizon, expected purchases
    (2, 10.0, 30.0, 12.0, 0.5223341181),
    (5, 80.0, 100.0, 1.0, 0.0452036091),
    (200, 52.0, 53.0, 13.035, 14.6226321141),
    (3000, 52.0, 52.0, 52.0, 830.0846013882),
    (0, 0.0, 20.0, 12.0, 0.5259754875),
    (2, 0.0, 0.0, 520.0, 21.0511801480),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "frequency bigint, recency double, T double, monetary double")


def test_expected_purchases_known_values(spark):
    for x, tx, T, t, expected in CASES:
        df = _frame(spark, [(x, tx, T, 1.0)])
        got = models.with_expected_purchases(df, {"e": t}, R, ALPHA, A, B).collect()[0]["e"]
        assert got == pytest.approx(expected, rel=1e-8), (x, tx, T, t)


def test_expected_purchases_zero_horizon_and_monotone(spark):
    df = _frame(spark, [(3, 10.0, 40.0, 1.0)])
    out = models.with_expected_purchases(df, {"e0": 0.0, "e1": 1.0, "e4": 4.0, "e12": 12.0},
                                         R, ALPHA, A, B).collect()[0]
    assert out["e0"] == 0.0
    assert out["e1"] < out["e4"] < out["e12"]


def test_unit_a_is_the_limit(spark):
    df = _frame(spark, [(4, 20.0, 50.0, 1.0), (2, 0.0, 10.0, 1.0)])
    at_one = models.with_expected_purchases(df, {"e": 12.0}, 2.0, 30.0, 1.0, 1.7).collect()
    near = models.with_expected_purchases(df, {"e": 12.0}, 2.0, 30.0, 1.0 + 1e-6, 1.7).collect()
    for a_row, n_row in zip(at_one, near):
        assert a_row["e"] == pytest.approx(n_row["e"], rel=1e-5)


def test_purchase_count_probabilities(spark):
    df = spark.createDataFrame([(52.0,)], "T double")
    probs = models.purchase_count_probabilities(2, R, ALPHA, A, B)
    row = df.select(*[p.alias(f"p{i}") for i, p in enumerate(probs)]).collect()[0]
    assert [row["p0"], row["p1"], row["p2"]] == pytest.approx(
        [0.1036058169, 0.2574911194, 0.2309820232], rel=1e-8
    )


def test_order_value_and_clv(spark):
    df = _frame(spark, [(2, 10.0, 30.0, 500.0)])
    df = df.withColumn("expected_average_profit", models.expected_order_value(P, Q, V))
    out = models.with_discounted_clv(df, 3, 0.01, R, ALPHA, A, B).collect()[0]
    assert out["expected_average_profit"] == pytest.approx(556.1899483753, rel=1e-9)
    assert out["clv"] == pytest.approx(308.8873872866, rel=1e-8)


def test_order_value_undefined_when_mean_does_not_exist(spark):
    df = _frame(spark, [(1, 0.0, 1.0, 10.0)])
    assert df.select(models.expected_order_value(0.1, 0.5, 1.0).alias("m")).collect()[0]["m"] is None


def test_special_functions():
    z = np.array([0.03, 0.05, 0.5, 1.0, 2.5, 7.3, 40.0, 1234.5])
    assert log_gamma(z) == pytest.approx([math.lgamma(x) for x in z], rel=1e-12, abs=1e-12)
    # digamma(1) is minus the Euler-Mascheroni constant, trigamma(1) = pi^2 / 6, trigamma(1/2) = pi^2 / 2
    assert digamma(1.0) == pytest.approx(-0.5772156649015329, rel=1e-13)
    assert [trigamma(1.0), trigamma(0.5)] == pytest.approx([math.pi**2 / 6, math.pi**2 / 2], rel=1e-13)
    h = 1e-5 * z
    assert digamma(z) == pytest.approx((log_gamma(z + h) - log_gamma(z - h)) / (2 * h), rel=1e-7, abs=1e-9)
    assert trigamma(z) == pytest.approx((digamma(z + h) - digamma(z - h)) / (2 * h), rel=1e-7)


def test_hypergeometric_function_up_to_one():
    z = np.array([0.0, 0.3, 0.89, 0.95, 0.99, 0.9999, 1 - 2.0**-30])  # the last one magnifies rounding a billion times
    ones = np.ones(len(z))
    value, integral = hypergeometric(ones, ones, ones, z)  # 1 / (1 - z)
    assert value == pytest.approx(1 / (1 - z), rel=1e-7) and integral == pytest.approx(-np.log1p(-z), rel=1e-7)
    assert value[:-1] == pytest.approx(1 / (1 - z[:-1]), rel=1e-12)
    assert hypergeometric(0.7 * ones, 1.3 * ones, 1.3 * ones, z)[0] == pytest.approx((1 - z) ** -0.7, rel=1e-7)

    def series(a, b, c, z):
        terms, parts = [1.0], []
        for j in range(6000):
            terms.append(terms[-1] * (a + j) * (b + j) / ((c + j) * (j + 1)) * z)
            parts.append(terms[-1] / (j + 1))
        return math.fsum(terms), math.fsum(parts)

    for case in ((2.3, -0.4, 5.5, 0.99), (-3.2, 0.8, 1.5, 0.995), (4.5, 2.5, 30.0, 0.995), (-1.5, -0.9, 4000.0, 0.98), (12.0, 0.5, 49.0, 0.97)):
        found = [x[0] for x in hypergeometric(*[[x] for x in case])]
        assert found == pytest.approx(series(*case), rel=1e-12), case
    assert np.isnan(hypergeometric([np.nan], [1.0], [1.0], [0.5])[0]).all()


def test_forecast_with_tiny_alpha(spark):
    """The series at 0 would need about ten million terms."""
    row = _frame(spark, [(2, 0.0, 0.0, 1.0)]).transform(lambda df: models.with_expected_purchases(df, {"e": 10.0}, 0.5, 1e-5, 1.5, 2.5)).first()
    assert math.isfinite(row["e"]) and row["e"] > 0


def _rosenbrock(points):
    out = []
    for u, v in points:
        f = (1 - u) ** 2 + 100 * (v - u * u) ** 2
        g = [-2 * (1 - u) - 400 * u * (v - u * u), 200 * (v - u * u)]
        h = [[2 - 400 * (v - u * u) + 800 * u * u, -400 * u], [-400 * u, 200.0]]
        out.append((f, g, h))
    return out


def test_newton_search_handles_negative_curvature():
    # The start lies where the Hessian is indefinite, so the step must be
    # shifted to a descent direction before it can converge.
    phi, f, _ = models._minimise(_rosenbrock, [-1.2, 1.0], 1e-10, 300, "test")
    assert phi == pytest.approx([1.0, 1.0], abs=1e-8)
    assert f == pytest.approx(0.0, abs=1e-15)


def test_newton_search_reports_divergence():
    def unbounded(points):
        return [(-p[0], [-1.0], [[0.0]]) for p in points]

    with pytest.raises(models.ModelFitError):
        models._minimise(unbounded, [0.0], 1e-10, 300, "test")


def _numeric_objective(rows, theta, penalty):
    r, al, a, b = theta
    s = max(T for _, _, T in rows)
    total = 0.0
    for x, tx, T in rows:
        tx, T = tx / s, T / s
        l1 = -(r + x) * math.log(al + T)
        terms = [l1]
        if x > 0:
            terms.append(math.log(a) - math.log(b + x - 1) - (r + x) * math.log(al + tx))
        top = max(terms)
        lse = top + math.log(sum(math.exp(t - top) for t in terms))
        total += (math.lgamma(r + x) - math.lgamma(r) + r * math.log(al) + math.lgamma(a + b)
                  + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x) + lse)
    return -total / len(rows) + penalty * sum(t * t for t in theta)


def test_purchase_fit_is_a_minimum(spark, small_tables):
    summary = repeat_customers(read_lifetime_summary(spark, f"{small_tables}/lifetime_summary.parquet"))
    fit = models.fit_purchase_model(summary)
    rows = [(r["frequency"], r["recency"], r["T"]) for r in summary.collect()]
    s = max(T for _, _, T in rows)
    best = (fit.r, fit.alpha / s, fit.a, fit.b)
    f0 = _numeric_objective(rows, best, 0.001)
    for i in range(4):
        for step in (1.001, 0.999):
            moved = list(best)
            moved[i] *= step
            assert _numeric_objective(rows, moved, 0.001) >= f0 - 1e-12
    assert fit.customers == len(rows)
    # Newton steps with exact second derivatives converge in a few passes; a
    # wrong Hessian would still end here, but only after many more.
    assert fit.iterations <= 15


def test_spend_fit_recovers_known_parameters(spark):
    rng = np.random.default_rng(5)
    p, q, v = 6.0, 4.0, 15.0
    rows = []
    for cid in range(4000):
        x = int(rng.integers(2, 30))
        nu = rng.gamma(q, 1.0 / v)
        m = rng.gamma(p * x, 1.0 / (nu * x))
        rows.append((cid, 1.0, 2.0, x, float(m)))
    df = spark.createDataFrame(rows, "customer_id bigint, recency double, T double, frequency bigint, monetary double")
    fit = models.fit_spend_model(df, penalty=0.0)
    assert fit.iterations <= 15
    assert fit.p == pytest.approx(p, rel=0.15)
    assert fit.q == pytest.approx(q, rel=0.25)
    assert fit.v == pytest.approx(v, rel=0.3)


def test_fits_reject_bad_input(spark):
    empty = _frame(spark, []).limit(0)
    with pytest.raises(models.ModelFitError):
        models.fit_purchase_model(empty)
    with pytest.raises(models.ModelFitError):
        models.fit_purchase_model(_frame(spark, [(2, 5.0, 3.0, 1.0)]))
    with pytest.raises(models.ModelFitError):
        models.fit_spend_model(_frame(spark, [(2, 5.0, 6.0, 0.0)]))
