"""Special functions over NumPy arrays, for the purchase and spend models.

Log-gamma and its derivatives shift their argument up by ten and use the
asymptotic Stirling series there, which is accurate to about 1e-14.
"""

from __future__ import annotations

import math

import numpy as np

_SHIFT = 10
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
# Stirling series coefficients of 1/w, 1/w^3, ..., 1/w^11 for log-gamma.
_LGAMMA_COEFS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360)
# Asymptotic series coefficients of 1/w^2, 1/w^4, ..., 1/w^12 for digamma.
_DIGAMMA_COEFS = (-1 / 12, 1 / 120, -1 / 252, 1 / 240, -1 / 132, 691 / 32760)
# Bernoulli numbers B2, B4, ..., B14: trigamma's series coefficients of
# 1/w^3, 1/w^5, ..., 1/w^15.
_TRIGAMMA_COEFS = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)


def log_gamma(z):
    """ln Γ(z) for z > 0."""
    w = z + _SHIFT
    series = np.polyval(_LGAMMA_COEFS[::-1], 1 / w**2) / w
    return (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + series - sum(np.log(z + k) for k in range(_SHIFT))


def digamma(z):
    """ψ(z), the derivative of ln Γ(z), for z > 0."""
    w = z + _SHIFT
    series = np.polyval(_DIGAMMA_COEFS[::-1], 1 / w**2) / w**2
    return np.log(w) - 0.5 / w + series - sum(1 / (z + k) for k in range(_SHIFT))


def trigamma(z):
    """ψ'(z), the derivative of digamma, for z > 0."""
    w = z + _SHIFT
    series = np.polyval(_TRIGAMMA_COEFS[::-1], 1 / w**2) / w**3
    return 1 / w + 0.5 / w**2 + series + sum(1 / (z + k) ** 2 for k in range(_SHIFT))


#: The hypergeometric series is summed up to here; beyond, the function is
#: continued, except with a ``c`` so large that the series is short everywhere.
SERIES_END, LARGE_C = 0.9, 50
_NEGLIGIBLE = 1e-17


def hypergeometric(a, b, c, z) -> tuple[np.ndarray, np.ndarray]:
    """F(z) = 2F1(a, b; c; z) for 0 <= z < 1 and c > 0, and the integral of
    (F(t) - 1) / t from 0 to z. Takes arrays of one length; NaN gives NaN.

    The power series at 0 needs ever more terms as z nears 1. From
    ``SERIES_END`` on, the function is continued by Taylor series at points that
    halve the distance to 1 each time, whose coefficients follow from its
    differential equation. So a z with k leading nines costs about 3 k short series.
    """
    a, b, c, z = (np.array(x, float) for x in (a, b, c, z))
    z = np.minimum(z, np.nextafter(1.0, 0.0))
    at = np.where(c > LARGE_C, z, np.minimum(z, SERIES_END))
    value, slope, integral, term, j = np.ones(len(z)), np.zeros(len(z)), np.zeros(len(z)), np.ones(len(z)), 0
    active = np.flatnonzero(~np.isnan(a + b + c + z))
    value[np.isnan(a + b + c + z)] = np.nan
    while len(active):
        term[active] *= (a[active] + j) * (b[active] + j) / ((c[active] + j) * (j + 1)) * at[active]
        j += 1
        new = term[active]
        value[active] += new
        slope[active] += j * new
        integral[active] += new / j
        active = active[np.abs(new) * j > _NEGLIGIBLE * np.abs(value[active])]
    slope = np.divide(slope, at, out=a * b / c, where=at > 0)

    while len(active := np.flatnonzero(at < z)):
        p, q, r, x = a[active], b[active], c[active], at[active]
        step = np.minimum(z[active] - x, (1 - x) / 2)
        # terms of F and of (F - 1) / t, each times the power of the step
        one, two = value[active], slope[active] * step
        total, change = one + two, two.copy()
        rest = (one - 1) / x
        area, n = rest.copy(), 0
        rest = (two - rest * step) / x
        area += rest / 2
        while True:
            one, two = two, ((n + p) * (n + q) * one * step - (n + 1) * ((1 - 2 * x) * n + r - (p + q + 1) * x) * two) * step / (
                x * (1 - x) * (n + 2) * (n + 1))
            n += 1
            rest = (two - rest * step) / x
            total += two
            change += (n + 1) * two
            area += rest / (n + 2)
            if not (np.abs(two) * n > _NEGLIGIBLE * np.abs(total)).any() and not (np.abs(one) * n > _NEGLIGIBLE * np.abs(total)).any():
                break
        value[active], slope[active] = total, change / step
        integral[active] += area * step
        at[active] = np.where(step < (1 - x) / 2, z[active], np.minimum(x + step, z[active]))
    return value, integral
