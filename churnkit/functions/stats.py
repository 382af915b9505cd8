"""Chi-square tail probabilities.

Spark has no built-in chi-square distribution function, and the statistic is
only needed once per feature slot, so the p-value is computed on the per-slot
table (one row per slot) after the aggregation.  The upper tail is the regularized
incomplete gamma function Q(dof/2, stat/2): below a + 1 one minus the power series
of P, above it the continued fraction of Q itself, so that small p-values keep
their precision until they underflow.
"""

from __future__ import annotations

import math

_EPS = 2e-15
_TINY = 1e-300
_MAX_ITER = 10_000_000


def _log_prefactor(a: float, x: float) -> float:
    return -x + a * math.log(x) - math.lgamma(a)


def _lower_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    for n in range(1, _MAX_ITER):
        term *= x / (a + n)
        total += term
        if abs(term) <= _EPS * abs(total):
            return math.exp(_log_prefactor(a, x)) * total
    raise ArithmeticError(f"the series of P({a}, {x}) did not converge")


def _upper_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b if b != 0 else 1.0 / _TINY
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) <= _EPS:
            return math.exp(_log_prefactor(a, x)) * h
    raise ArithmeticError(f"the fraction of Q({a}, {x}) did not converge")


def chi2_upper_tail(statistic: float | None, dof: float | None) -> float | None:
    """Upper tail of a chi-square distribution with ``dof`` degrees of freedom; 1 when dof is 0."""
    if statistic is None or dof is None or math.isnan(statistic):
        return None
    if dof <= 0 or statistic <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    return _upper_fraction(a, x) if x >= a + 1.0 else max(0.0, 1.0 - _lower_series(a, x))
