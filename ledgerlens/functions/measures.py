"""Aggregate expressions used by the feature blocks.

All of them are built-in aggregates, so Spark computes them with partial
(map-side) aggregation: a hot account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dbl(x) -> Column:
    return _c(x).cast("double")


def total(x, cond: Column | None = None) -> Column:
    """Exact decimal sum, returned as double; 0 when nothing matches."""
    v = _c(x) if cond is None else F.when(cond, _c(x))
    return F.coalesce(F.sum(v).cast("double"), F.lit(0.0))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def sample_sd(x, cond: Column | None = None, default: float = -1.0) -> Column:
    """Sample standard deviation, ``default`` when under two values."""
    v = dbl(x) if cond is None else F.when(cond, dbl(x))
    return F.coalesce(F.stddev_samp(v), F.lit(default))


def shifted_geomean(x, cond: Column | None = None, default: float = 0.0) -> Column:
    """exp(mean(ln(|x| + 1))); the 1 is not subtracted back."""
    v = F.log1p(F.abs(dbl(x)))
    if cond is not None:
        v = F.when(cond, v)
    return F.coalesce(F.exp(F.avg(v)), F.lit(default))


def smoothed_cv(x, cond: Column | None = None, default: float = -1.0) -> Column:
    """Sample sd / (|mean| + 1); ``default`` when under two values."""
    v = dbl(x) if cond is None else F.when(cond, dbl(x))
    return F.coalesce(F.stddev_samp(v) / (F.abs(F.avg(v)) + 1.0), F.lit(default))


def maximum(x, cond: Column | None = None, default: float | None = None) -> Column:
    v = dbl(x) if cond is None else F.when(cond, dbl(x))
    m = F.max(v)
    return m if default is None else F.coalesce(m, F.lit(default))


def d(x) -> Column:
    """Smoothing denominator |x| + 1."""
    return F.abs(_c(x)) + 1.0
