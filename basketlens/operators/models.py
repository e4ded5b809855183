"""Purchase (BG/NBD) and spend (gamma-gamma) models on Spark.

Scoring is column arithmetic. Fitting is a Newton search over the logarithms
of the parameters in which every step is **one** Spark job: the objective, its
gradient and its Hessian are summed over customers for a handful of trial step
lengths at once, in Arrow batches as Spark SQL has no log-gamma function, and
only those few sums reach the driver. Customer rows never leave the executors.

The models follow Fader, Hardie and Lee: "Counting Your Customers the Easy
Way" (Marketing Science 24(2), 2005) for purchases and "RFM and CLV: Using
Iso-Value Curves for Customer Base Analysis" (Journal of Marketing Research
42(4), 2005) for spend.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from basketlens.functions.columns import WEEKS_PER_MONTH
from basketlens.functions.special import digamma, hypergeometric, log_gamma, trigamma

class ModelFitError(RuntimeError):
    """Raised when a model cannot be fitted to the given customers."""


def _col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


@pandas_udf(T.StructType([T.StructField("value", T.DoubleType()), T.StructField("integral", T.DoubleType())]))
def _hypergeometric(a: pd.Series, b: pd.Series, c: pd.Series, z: pd.Series) -> pd.DataFrame:
    value, integral = hypergeometric(a, b, c, z)
    return pd.DataFrame({"value": value, "integral": integral})


# --------------------------------------------------------------------------
# Purchase model scoring


def with_expected_purchases(
    df: DataFrame,
    horizons: dict[str, float],
    r,
    alpha,
    a,
    b,
    x: str = "frequency",
    tx: str = "recency",
    T: str = "T",
) -> DataFrame:
    """Add one column per horizon: expected purchases in the next ``t`` weeks.

    Uses the conditional expectation with the Gauss hypergeometric function
    after Euler's transformation, ``2F1(a+b-1-r, a-1; a+b+x-1; z)``, which
    keeps ``x`` out of the numerator parameters so heavy buyers cannot
    overflow it. At ``a = 1`` the removable singularity is replaced by its
    limit, ``c (-ln(1-z) - sum_(j>=1) (b-r)_j z^j / ((b+x)_j j))``, whose sum is
    an integral of ``2F1(b-r, 1; b+x; z)``.
    """
    r, alpha, a, b = _col(r), _col(alpha), _col(a), _col(b)
    xc, txc, Tc = F.col(x).cast("double"), F.col(tx), F.col(T)
    log_odds = F.log(a) - F.log(b + xc - 1.0) + (xc + r) * (F.log(alpha + Tc) - F.log(alpha + txc))
    denom = 1.0 + F.when(xc > 0, F.exp(log_odds)).otherwise(F.lit(0.0))
    unit_a = F.abs(a - 1.0) < 1e-10
    first, second, c = F.when(unit_a, b - r).otherwise(a + b - 1.0 - r), F.when(unit_a, 1.0).otherwise(a - 1.0), a + b + xc - 1.0
    columns = {}
    for name, t in horizons.items():
        t = float(t)
        if t <= 0.0:
            columns[name] = F.lit(0.0)
            continue
        z = F.lit(t) / (alpha + Tc + t)
        log_rest = F.log((alpha + Tc) / (alpha + Tc + t))
        h = _hypergeometric(first, second, c, z)
        general = c / (a - 1.0) * (1.0 - F.exp((a - 1.0) * log_rest) * h["value"])
        limit = c * (-log_rest - h["integral"])
        columns[name] = F.when(c.isNull() | z.isNull(), None).otherwise(F.when(unit_a, limit).otherwise(general) / denom)
    return df.withColumns(columns)


def expected_order_value(p, q, v, x: str = "frequency", m: str = "monetary") -> Column:
    """Gamma-gamma conditional expected spend per order; null when
    ``p x + q <= 1``, where the posterior mean does not exist."""
    p, q, v = _col(p), _col(q), _col(v)
    xc = F.col(x).cast("double")
    den = p * xc + q - 1.0
    return F.when(den > 0, p * (v + xc * F.col(m)) / den)


def with_discounted_clv(
    df: DataFrame,
    months: int,
    discount_rate: float,
    r,
    alpha,
    a,
    b,
    value: str = "expected_average_profit",
    out: str = "clv",
    x: str = "frequency",
) -> DataFrame:
    """Add ``out``: sum over months i of value * (E(w i) - E(w (i-1))) / (1+d)^i,
    with ``w`` weeks per month; null where ``value`` is null."""
    horizons = {f"_clv_e{i}": WEEKS_PER_MONTH * i for i in range(1, months + 1)}
    df = with_expected_purchases(df, horizons, r, alpha, a, b, x=x)
    total = F.lit(0.0)
    for i in range(1, months + 1):
        prev = F.col(f"_clv_e{i - 1}") if i > 1 else F.lit(0.0)
        total = total + (F.col(f"_clv_e{i}") - prev) / (1.0 + discount_rate) ** i
    df = df.withColumn(out, F.col(value) * total)
    return df.drop(*horizons)


def purchase_count_probabilities(max_k: int, r, alpha, a, b, T: str = "T") -> list[Column]:
    """P(X = k) for k = 0..max_k: the model's probability that a customer of
    age ``T`` made ``k`` repeat purchases."""
    r, alpha, a, b = _col(r), _col(alpha), _col(a), _col(b)
    Tc = F.col(T)
    share = Tc / (alpha + Tc)
    nb = [F.exp(r * F.log(alpha / (alpha + Tc)))]
    for j in range(max_k):
        nb.append(nb[-1] * (r + j) / (j + 1.0) * share)
    beta_ratio = [F.lit(1.0)]
    for k in range(max_k):
        beta_ratio.append(beta_ratio[-1] * (b + k) / (a + b + k))
    probs = []
    cum = F.lit(0.0)
    for k in range(max_k + 1):
        p_k = beta_ratio[k] * nb[k]
        if k > 0:
            p_k = p_k + a / (a + b + k - 1.0) * beta_ratio[k - 1] * (1.0 - cum)
        probs.append(p_k)
        cum = cum + nb[k]
    return probs


# --------------------------------------------------------------------------
# Fitting


@dataclass(frozen=True)
class PurchaseModel:
    r: float
    alpha: float
    a: float
    b: float
    customers: int
    iterations: int


@dataclass(frozen=True)
class SpendModel:
    p: float
    q: float
    v: float
    customers: int
    iterations: int


# Fractions of the Newton step that are tried, those of one group in one pass.
# The full step is nearly always right, so it is tried alone.
STEP_FRACTIONS = ((1.0,), (0.5, 0.25, 0.1, 0.03, 0.01), (1e-3, 1e-4, 1e-5), (1e-6, 1e-7, 1e-8))


#: Sums of the log-likelihood, its gradient and its Hessian over some customers.
LikelihoodSums = Callable[..., tuple[float, list[float], list[list[float]]]]


def _likelihood(customers: DataFrame, thetas: list[np.ndarray], sums: LikelihoodSums) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Log-likelihood, gradient and Hessian over all customers at each of
    ``thetas``, in one job. A task sends one sum per entry."""
    size = len(thetas[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(thetas), 1 + size + size * size))
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for row, theta in zip(total, thetas):
                with np.errstate(all="ignore"):  # a trial step may leave the range of doubles, which the search then sees
                    value, slope, curve = sums(theta, *columns)
                row += np.concatenate([[value], slope, np.ravel(curve)])
        yield pa.record_batch({"entry": np.arange(total.size), "total": total.ravel()})

    rows = customers.mapInArrow(run, "entry long, total double").groupBy("entry").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(rows)]).reshape(len(thetas), -1)
    return [(row[0], row[1 : 1 + size], row[1 + size :].reshape(size, size)) for row in total]


def _fit(customers: DataFrame, n: int, sums: LikelihoodSums, parameters: int, penalty: float, gtol: float, max_iter: int, what: str):
    """Parameters that minimise ``-mean(ll) + penalty * sum(theta^2)``, and the
    number of steps. The search runs over their logarithms."""
    customers = _spread(customers)

    def evaluate(points):
        thetas = [np.exp(point) for point in points]
        for theta, (value, slope, curve) in zip(thetas, _likelihood(customers, thetas, sums)):
            slope = theta * (2.0 * penalty * theta - slope / n)
            curve = np.outer(theta, theta) * (2.0 * penalty * np.eye(len(theta)) - curve / n) + np.diag(slope)
            yield penalty * float(theta @ theta) - value / n, slope.tolist(), curve.tolist()

    try:
        phi, _, steps = _minimise(lambda points: list(evaluate(points)), [0.1] * parameters, gtol, max_iter, what)
    finally:
        customers.unpersist()
    return [math.exp(p) for p in phi], steps


# Largest |log parameter| a fit may reach before it is declared divergent.
MAX_LOG_PARAM = 25.0
ARMIJO_C1 = 1e-4
# Longest Newton step in log-parameter space; longer steps keep their direction.
MAX_STEP = 4.0


def _cholesky(m: list[list[float]]):
    """Lower-triangular factor of a small symmetric matrix, or None when it is
    not positive definite."""
    n = len(m)
    low = [[0.0] * n for _ in range(n)]
    for i in range(n):
        for j in range(i + 1):
            acc = m[i][j] - sum(low[i][k] * low[j][k] for k in range(j))
            if i == j:
                if not acc > 0:
                    return None
                low[i][i] = math.sqrt(acc)
            else:
                low[i][j] = acc / low[j][j]
    return low


def _newton_direction(g: list[float], hess: list[list[float]]) -> list[float]:
    """Solve ``(H + tau I) d = -g`` with the smallest ``tau >= 0`` from a
    doubling sequence that makes the matrix positive definite."""
    n = len(g)
    if not all(math.isfinite(v) for row in hess for v in row):
        return [-gi for gi in g]
    diag_min = min(hess[i][i] for i in range(n))
    tau = 0.0 if diag_min > 0 else -diag_min + 1e-3
    scale = max(1e-3, max(abs(hess[i][i]) for i in range(n)))
    for _ in range(80):
        low = _cholesky([[hess[i][j] + (tau if i == j else 0.0) for j in range(n)] for i in range(n)])
        if low is not None:
            y = [0.0] * n
            for i in range(n):
                y[i] = (-g[i] - sum(low[i][k] * y[k] for k in range(i))) / low[i][i]
            d = [0.0] * n
            for i in reversed(range(n)):
                d[i] = (y[i] - sum(low[k][i] * d[k] for k in range(i + 1, n))) / low[i][i]
            return d
        tau = max(2.0 * tau, 1e-3 * scale)
    return [-gi for gi in g]


def _minimise(evaluate, phi0: list[float], gtol: float, max_iter: int, what: str):
    """Newton's method over ``phi`` where ``evaluate(points)`` returns
    ``[(f, grad, hessian)]`` for several points in one distributed pass.

    Keeps the longest tried fraction of the (modified) Newton step that
    decreases the objective enough (Armijo); the Hessian at the kept point comes
    with it, so an iteration with a full step costs one pass. Near the
    minimum the full step is taken and convergence is quadratic.
    """
    n = len(phi0)
    phi = list(phi0)
    (f, g, hess), = evaluate([phi])
    if not math.isfinite(f):
        raise ModelFitError(f"{what}: objective is not finite at the start")
    for it in range(1, max_iter + 1):
        if max(abs(x) for x in g) < gtol:
            return phi, f, it
        d = _newton_direction(g, hess)
        slope = sum(gi * di for gi, di in zip(g, d))
        if not slope < 0:
            d = [-gi for gi in g]
            slope = -sum(gi * gi for gi in g)
        longest = max(abs(di) for di in d)
        if longest > MAX_STEP:
            d = [di * MAX_STEP / longest for di in d]
            slope *= MAX_STEP / longest
        accepted = None
        for steps in STEP_FRACTIONS:
            points = [[p + st * di for p, di in zip(phi, d)] for st in steps]
            for st, pt, (fs, gs, hs) in zip(steps, points, evaluate(points)):
                if not (math.isfinite(fs) and all(math.isfinite(x) for x in gs)):
                    continue
                if fs <= f + ARMIJO_C1 * st * slope:
                    accepted = (pt, fs, gs, hs)
                    break
            if accepted is not None:
                break
        if accepted is None:
            if max(abs(x) for x in g) < max(gtol, 1e-6):
                return phi, f, it
            raise ModelFitError(f"{what}: line search failed with gradient {g}")
        new_phi, f, g, hess = accepted
        if max(abs(p) for p in new_phi) > MAX_LOG_PARAM:
            raise ModelFitError(
                f"{what}: the likelihood has no interior maximum on this data; parameters "
                f"diverge to {[math.exp(p) for p in new_phi]}"
            )
        phi = new_phi
    raise ModelFitError(f"{what} fit did not converge in {max_iter} steps; gradient {g}")


def _spread(frame: DataFrame) -> DataFrame:
    """The fit table over at least as many partitions as the cluster has
    cores, since every pass of a fit reads all of it."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < cores:
        frame = frame.repartition(cores)
    return frame.persist()


def _purchase_sums(theta, x, tx, T):
    """BG/NBD likelihood of customers with ``x`` purchases, the last at ``tx``,
    by age ``T``. Terms in ``x`` alone are computed once per distinct count."""
    r, alpha, a, b = theta
    count, n = np.unique(x, return_counts=True)
    repeats = x > 0
    dead = np.where(repeats, 1.0 / (b + x - 1.0), 0.0)
    # the customer is still active, or left after the last purchase
    active = -(x + r) * np.log(alpha + T)
    left = np.where(repeats, np.log(a * dead) - (x + r) * np.log(alpha + tx), -np.inf)
    either = np.logaddexp(active, left)
    w1, w2 = np.exp(active - either), np.exp(left - either)
    zero = np.zeros(len(x))
    slope1 = np.stack([-np.log(alpha + T), -(x + r) / (alpha + T), zero, zero])
    slope2 = np.stack([-np.log(alpha + tx), -(x + r) / (alpha + tx), zero + 1.0 / a, -dead])
    slope = slope1 @ w1 + slope2 @ w2
    apart = slope1 - slope2
    curve = (w1 * w2 * apart) @ apart.T
    curve[0, 1] -= (w1 / (alpha + T) + w2 / (alpha + tx)).sum()
    curve[1, 1] += ((x + r) * (w1 / (alpha + T) ** 2 + w2 / (alpha + tx) ** 2)).sum()
    curve[2, 2] -= w2.sum() / a**2
    curve[3, 3] += w2 @ dead**2

    sums = lambda f: n @ f(count + r) - len(x) * f(r), lambda f: n @ f(count + b) - len(x) * f(b), lambda f: len(x) * f(a + b) - n @ f(count + a + b)
    of_r, of_b, of_ab = sums
    value = either.sum() + len(x) * r * np.log(alpha) + of_r(log_gamma) + of_b(log_gamma) + of_ab(log_gamma)
    slope += [of_r(digamma) + len(x) * np.log(alpha), len(x) * r / alpha, of_ab(digamma), of_b(digamma) + of_ab(digamma)]
    curve[0, 0] += of_r(trigamma)
    curve[0, 1] += len(x) / alpha
    curve[1, 1] -= len(x) * r / alpha**2
    curve[2:, 2:] += of_ab(trigamma)
    curve[3, 3] += of_b(trigamma)
    curve[1, 0] = curve[0, 1]
    return value, slope, curve


def _spend_sums(theta, x, m):
    """Gamma-gamma likelihood of customers with ``x`` orders of mean value ``m``."""
    p, q, v = theta
    count, at, n = np.unique(x, return_inverse=True, return_counts=True)
    scale, shape = x * m + v, p * x + q
    log_gammas, digammas, trigammas = (f(p * count + q) - f(p * count) for f in (log_gamma, digamma, trigamma))
    value = n @ log_gammas - len(x) * (log_gamma(q) - q * np.log(v)) + ((p * x - 1.0) * np.log(m) + p * x * np.log(x) - shape * np.log(scale)).sum()
    slope = [
        n @ (count * digammas) + x @ (np.log(m) + np.log(x) - np.log(scale)),
        n @ digamma(p * count + q) - len(x) * (digamma(q) - np.log(v)) - np.log(scale).sum(),
        len(x) * q / v - (shape / scale).sum(),
    ]
    pq, pv, qv = n @ (count * trigamma(p * count + q)), -(x / scale).sum(), len(x) / v - (1.0 / scale).sum()
    return value, slope, [
        [n @ (count**2 * trigammas), pq, pv],
        [pq, n @ trigamma(p * count + q) - len(x) * trigamma(q), qv],
        [pv, qv, (shape / scale**2).sum() - len(x) * q / v**2],
    ]


def fit_purchase_model(
    summary: DataFrame, penalty: float = 0.001, gtol: float = 1e-9, max_iter: int = 300
) -> PurchaseModel:
    """Fit BG/NBD ``(r, alpha, a, b)`` to ``(frequency, recency, T)`` in weeks.

    Minimises ``-mean(ll) + penalty * (r^2 + alpha^2 + a^2 + b^2)`` with times
    divided by the largest ``T`` during the fit; ``alpha`` is scaled back.
    Raises :class:`ModelFitError` on no rows, invalid rows or no convergence.
    """
    missing = F.col("frequency").isNull() | F.col("recency").isNull() | F.col("T").isNull() | F.isnan("recency") | F.isnan("T")
    outside = (F.col("frequency") < 0) | (F.col("recency") < 0) | (F.col("recency") > F.col("T"))
    n, bad, scale = summary.agg(F.count("*"), F.count_if(missing | outside), F.max("T")).first()
    if not n:
        raise ModelFitError("purchase model: no customers to fit")
    if bad:
        raise ModelFitError(f"purchase model: {bad} rows with missing values or recency outside [0, T]")
    if scale <= 0:
        raise ModelFitError("purchase model: every customer has age 0")
    customers = summary.select(F.col("frequency").cast("double").alias("x"), (F.col("recency") / scale).alias("tx"), (F.col("T") / scale).alias("T"))
    (r, alpha, a, b), steps = _fit(customers, n, _purchase_sums, 4, penalty, gtol, max_iter, "purchase model")
    return PurchaseModel(r=r, alpha=alpha * scale, a=a, b=b, customers=n, iterations=steps)


def fit_spend_model(
    summary: DataFrame, penalty: float = 0.01, gtol: float = 1e-9, max_iter: int = 300
) -> SpendModel:
    """Fit gamma-gamma ``(p, q, v)`` to ``(frequency, monetary)``, money
    unscaled, minimising ``-mean(ll) + penalty * (p^2 + q^2 + v^2)``.
    Raises :class:`ModelFitError` on no rows, ``monetary <= 0`` or no
    convergence."""
    missing = F.col("frequency").isNull() | F.col("monetary").isNull() | F.isnan("monetary")
    n, bad = summary.agg(F.count("*"), F.count_if(missing | (F.col("monetary") <= 0) | (F.col("frequency") <= 0))).first()
    if not n:
        raise ModelFitError("spend model: no customers to fit")
    if bad:
        raise ModelFitError(f"spend model: {bad} rows with missing, zero or negative spend or frequency")
    customers = summary.select(F.col("frequency").cast("double").alias("x"), F.col("monetary").cast("double").alias("m"))
    (p, q, v), steps = _fit(customers, n, _spend_sums, 3, penalty, gtol, max_iter, "spend model")
    return SpendModel(p=p, q=q, v=v, customers=n, iterations=steps)
