"""Small dense solves on reduced per-group matrices (numpy, on the driver)."""

from __future__ import annotations

import math

import numpy as np


def correlation_from_cross(c: np.ndarray, n: int, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(correlation matrix with NaN for zero-variance columns, sample variances)."""
    var = np.diag(c) / max(n - 1, 1) if n > 1 else np.full(len(c), np.nan)
    zero = ~(var > 1e-12 * (1.0 + means ** 2))
    sd = np.sqrt(np.where(zero, 1.0, np.diag(c)))
    r = c / np.outer(sd, sd)
    r[zero, :] = np.nan
    r[:, zero] = np.nan
    np.fill_diagonal(r, np.where(zero, np.nan, 1.0))
    return r, var


def ordered_pivots(a: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices kept by an in-order Cholesky that skips (near) zero pivots:
    a column that is a linear combination of earlier kept ones is dropped."""
    kept: list[int] = []
    for j in range(len(a)):
        trial = kept + [j]
        sub = a[np.ix_(trial, trial)]
        try:
            l = np.linalg.cholesky(sub)
            if l[-1, -1] ** 2 > tol * max(a[j, j], 1e-300):
                kept.append(j)
        except np.linalg.LinAlgError:
            continue
    return kept


def ols_from_moments(n: int, means: np.ndarray, c: np.ndarray) -> dict:
    """Least squares of the last column on the others, from centered moments.

    Returns intercept, coefficients (NaN for dependent columns), rss, the
    kept column indices and the coefficient standard errors.
    """
    p = len(c) - 1
    cxx, cxy, cyy = c[:p, :p], c[:p, p], c[p, p]
    kept = [j for j in ordered_pivots(cxx) if cxx[j, j] > 0]
    coef = np.full(p, np.nan)
    se = np.full(p, np.nan)
    if kept:
        sub = cxx[np.ix_(kept, kept)]
        b = np.linalg.solve(sub, cxy[kept])
        coef[kept] = b
        rss = float(cyy - b @ cxy[kept])
    else:
        rss = float(cyy)
    rss = max(rss, 0.0)
    dof = n - len(kept) - 1
    if kept and dof > 0:
        sigma2 = rss / dof
        inv = np.linalg.inv(cxx[np.ix_(kept, kept)])
        se[kept] = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    b0 = float(means[p] - np.nansum(np.where(np.isnan(coef), 0.0, coef) * means[:p]))
    return {"intercept": b0, "coef": coef, "rss": rss, "kept": kept, "se": se, "dof": dof}


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(120)


def t_two_sided_p(t: float, dof: int) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    With t = sqrt(dof) * tan(u), the density becomes a power of cos(u), which is
    integrated from |t| on, as far as it matters.
    """
    if dof <= 0 or not math.isfinite(t):
        return float("nan") if dof <= 0 else 0.0
    start = math.atan(abs(t) / math.sqrt(dof))
    half = (min(math.pi / 2, start + 12 / math.sqrt(dof)) - start) / 2
    area = half * float(_WEIGHTS @ (np.cos(start + half * (1 + _NODES)) ** (dof - 1)))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return min(1.0, 2 * scale * area)


def solve_psd(a: np.ndarray, c: np.ndarray, ridge: float = 1e-10) -> np.ndarray:
    scale = max(float(np.trace(a)) / max(len(a), 1), 1e-300)
    return np.linalg.solve(a + ridge * scale * np.eye(len(a)), c)
