"""Distribution functions as Spark column expressions.

Spark ships Apache Commons Math, so regularized incomplete beta and erfc
are reached through ``try_reflect`` on aggregated rows. Only a handful of
result rows ever evaluate them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c) -> Column:
    return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b), null when undefined."""
    r = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")
    return F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)


def erfc(x) -> Column:
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), _d(x)).cast("double")


def t_two_sided_p(t, df) -> Column:
    """Two-sided p of Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when((df > 0) & t.isNotNull() & ~F.isnan(t), p)


def f_upper_p(w, d1, d2) -> Column:
    """Upper-tail p of an F statistic with (d1, d2) degrees of freedom."""
    w, d1, d2 = _d(w), _d(d1), _d(d2)
    p = regularized_beta(d2 / (d2 + d1 * w), d2 / 2.0, d1 / 2.0)
    return F.when((d1 > 0) & (d2 > 0) & w.isNotNull() & ~F.isnan(w), p)


def normal_two_sided_p(z) -> Column:
    """2 (1 - Phi(z)) for z >= 0, capped at 1."""
    z = _d(z)
    return F.least(F.lit(1.0), erfc(z / math.sqrt(2.0)))
