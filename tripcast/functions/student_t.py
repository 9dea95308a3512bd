"""Student's t distribution tails and quantiles.

Test statistics are aggregated by Spark; these helpers then turn each small
result row into a p-value or a critical value.  They are exposed as
Arrow-batched pandas UDFs, applied only to aggregated rows (one per test or
model term), never per input row.

The tail probability uses the regularised incomplete beta function,
evaluated by its continued fraction (modified Lentz method):
P(|T| > t) = I_x(df / 2, 1 / 2) with x = df / (df + t^2).  With very many degrees of
freedom its terms cancel, and the normal distribution takes over.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
NORMAL_FROM = 1e6   # degrees of freedom from which a corrected normal tail is more exact


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    if df >= NORMAL_FROM:
        return math.erfc(abs(t) * (1 - 1 / (4 * df)) / math.sqrt(2 + t * t / df))
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def critical_value(df: float, confidence: float = 0.95) -> float | None:
    """q > 0 with P(|T| >= q) = 1 - confidence, found by bisection."""
    if df is None or math.isnan(df) or df <= 0:
        return None
    alpha = 1.0 - confidence
    lo, hi = 0.0, 1.0
    while two_sided_p(hi, df) > alpha:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if two_sided_p(mid, df) > alpha:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def _opt(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@F.pandas_udf(T.DoubleType())
def two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised two-sided p-value column: p(t, df)."""
    return pd.Series([two_sided_p(_opt(a), _opt(b)) for a, b in zip(t, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def critical_value_95_udf(df: pd.Series) -> pd.Series:
    """Vectorised 97.5% quantile of Student's t (for 95% two-sided intervals)."""
    return pd.Series([critical_value(_opt(v)) for v in df], dtype="float64")
