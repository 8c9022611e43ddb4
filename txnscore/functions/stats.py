"""Statistics as aggregate expressions, with the corrections the reports need.

Spark's ``skewness`` and ``kurtosis`` are the population ratios g1 and g2; reports use
the bias-corrected G1 and excess G2. ``corr`` raises on a constant column under ANSI
mode, so correlations are built from ``regr_*`` sums with a guarded division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscore.functions.parsing import col_of


def corrected_skewness(x: str | Column) -> Column:
    """Bias-corrected sample skewness G1; null when n < 3 or the values are constant."""
    x = col_of(x)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.stddev_pop(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurtosis(x: str | Column) -> Column:
    """Bias-corrected excess kurtosis G2; null when n < 4 or the values are constant."""
    x = col_of(x)
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return F.when((n >= 4) & (F.stddev_pop(x) > 0),
                  ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson r over rows where both are non-null; null if either side is constant."""
    y, x = col_of(y), col_of(x)
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when((F.regr_count(y, x) >= 2) & (den > 0), F.regr_sxy(y, x) / den)


def ols_line(y: str | Column, x: str | Column) -> tuple[Column, Column, Column]:
    """(slope, intercept, r2) of y on x; null when x is constant or fewer than 2 points;
    r2 also null when y is constant."""
    y, x = col_of(y), col_of(x)
    ok = (F.regr_count(y, x) >= 2) & (F.regr_sxx(y, x) > 0)
    slope = F.when(ok, F.regr_sxy(y, x) / F.regr_sxx(y, x))
    intercept = F.when(ok, F.regr_avgy(y, x) - F.regr_sxy(y, x) / F.regr_sxx(y, x) * F.regr_avgx(y, x))
    r2 = F.when(ok & (F.regr_syy(y, x) > 0),
                F.pow(F.regr_sxy(y, x), 2) / (F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return slope, intercept, r2
