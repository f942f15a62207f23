"""Tail probabilities for test statistics.

Neither Spark SQL nor the JVM math library offers erfc or the chi-square
distribution, so these run as Arrow-batched pandas UDFs.  They are applied to
already aggregated rows (one per test), never to raw data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_two_sided(z: float | None) -> float | None:
    """Two-sided p-value of a standard normal statistic, clipped to [0, 1]."""
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return min(1.0, math.erfc(abs(z) / math.sqrt(2.0)))


def chi2_upper_tail(x: float | None, df: int | None) -> float | None:
    """P(X >= x) for a chi-square variable with integer ``df`` >= 1 (closed forms)."""
    if x is None or df is None or df < 1 or (isinstance(x, float) and math.isnan(x)):
        return None
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, df // 2):
            term *= h / k
            total += term
        return min(1.0, math.exp(-h) * total)
    p = math.erfc(math.sqrt(h))
    # odd df: add e^-h * sum_{k=1}^{(df-1)/2} h^(k-1/2) / Gamma(k+1/2)
    term = math.sqrt(h) / math.gamma(1.5)
    total = 0.0
    for k in range(1, (df - 1) // 2 + 1):
        if k > 1:
            term *= h / (k - 0.5)
        total += term
    return min(1.0, p + math.exp(-h) * total)


@F.pandas_udf(T.DoubleType())
def _normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(None if pd.isna(v) else float(v)) for v in z], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi2_upper_tail_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    for xv, dv in zip(x, df):
        out.append(chi2_upper_tail(None if pd.isna(xv) else float(xv), None if pd.isna(dv) else int(dv)))
    return pd.Series(out, dtype="float64")


def normal_two_sided_p(z: Column) -> Column:
    return _normal_two_sided_udf(z)


def chi2_p(x: Column, df: Column) -> Column:
    return _chi2_upper_tail_udf(x, df)
