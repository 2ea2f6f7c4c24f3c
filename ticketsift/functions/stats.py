"""Numeric helpers Spark SQL lacks: the chi-square upper tail.

Spark SQL has no gamma function, so the p-value of a chi-square statistic is computed
by a small Arrow-batched helper. It only ever runs on aggregated rows (one per tested
feature), never on data rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _upper_gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) = Gamma(a, x) / Gamma(a).

    Series expansion of P below x = a + 1, Lentz's continued fraction for Q above.
    """
    if x <= 0.0:
        return 1.0
    log_pref = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(1_000_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        else:
            raise ArithmeticError(f"the chi-square tail did not converge for {2 * a:g} degrees of freedom")
        return max(0.0, 1.0 - total * math.exp(log_pref))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1_000_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    else:
        raise ArithmeticError(f"the chi-square tail did not converge for {2 * a:g} degrees of freedom")
    return min(1.0, math.exp(log_pref) * h)


def chi2_sf(stat: float, dof: int) -> float:
    """Upper tail P(X >= stat) of the chi-square distribution; 1.0 when dof is 0."""
    if dof is None or stat is None or (isinstance(stat, float) and np.isnan(stat)):
        return None
    if dof <= 0:
        return 1.0
    return _upper_gamma_q(dof / 2.0, max(stat, 0.0) / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_pvalue(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Column function: chi-square upper tail of (statistic, degrees of freedom)."""
    return pd.Series([chi2_sf(float(s), int(d)) if pd.notna(s) and pd.notna(d) else None
                      for s, d in zip(stat, dof)], dtype="float64")
