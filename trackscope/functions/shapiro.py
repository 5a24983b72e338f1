"""Shapiro-Wilk normality test (Royston 1995, algorithm AS R94) for one sample.

Runs inside ``applyInPandas`` on groups of at most a few thousand values;
the coefficients below are those published with the algorithm.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

_N = NormalDist()

# Polynomial coefficients of AS R94 (Royston 1995), lowest power first.
_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
_C6 = (-0.4803, -0.082676, 0.0030302)
_G = (-2.273, 0.459)


def _poly(c, x: float) -> float:
    return sum(ci * x**i for i, ci in enumerate(c))


def shapiro_wilk(values) -> tuple[float, float]:
    """(W, p) of a sample of 3 to 5000 values; (nan, nan) when undefined."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3 or x[-1] - x[0] == 0:
        return math.nan, math.nan
    m = np.array([_N.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    a = np.zeros(n)
    if n == 3:
        a[-1] = math.sqrt(0.5)
    else:
        mm = float(np.sum(m * m))
        u = 1.0 / math.sqrt(n)
        an = m[-1] / math.sqrt(mm) + _poly(_C1, u)
        if n > 5:
            an1 = m[-2] / math.sqrt(mm) + _poly(_C2, u)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
            a[-1], a[-2] = an, an1
            a[2 : n - 2] = m[2 : n - 2] / math.sqrt(phi)
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
            a[-1] = an
            a[1 : n - 1] = m[1 : n - 1] / math.sqrt(phi)
    a[: n // 2] = -a[::-1][: n // 2]
    if n % 2 == 1:
        a[n // 2] = 0.0
    ss = float(np.sum((x - x.mean()) ** 2))
    w = min(1.0, float(np.dot(a, x)) ** 2 / ss)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    y = math.log1p(-w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(_G, n)
        if y >= gamma:
            return w, 1e-99
        mu, sigma = _poly(_C3, n), math.exp(_poly(_C4, n))
        z = (-math.log(gamma - y) - mu) / sigma
    else:
        ln = math.log(n)
        mu, sigma = _poly(_C5, ln), math.exp(_poly(_C6, ln))
        z = (y - mu) / sigma if y != -math.inf else -math.inf
    return w, math.erfc(z / math.sqrt(2.0)) / 2.0


def shapiro_p_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas kernel: one (feature, era, m, p) row per sample group."""
    _, p = shapiro_wilk(pdf["value"].to_numpy())
    return pd.DataFrame(
        {
            "feature": [pdf["feature"].iloc[0]],
            "era": [pdf["era"].iloc[0]],
            "m": [int(pdf["m"].iloc[0])],
            "p": [None if math.isnan(p) else p],
        }
    )
