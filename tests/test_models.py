"""Grouped fits against independent numpy solutions on small built data."""

import itertools

import numpy as np
import pytest

from ledgerlens.operators.linalg import ols_from_moments, t_two_sided_p
from ledgerlens.plans.modeling import fit_quantile, pca_from_moments, screen, screened_ols


def frame(spark, rows):
    return spark.createDataFrame(rows, ["segment", "a", "b", "c", "y"])


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    rows = []
    for seg, n in (("big", 400), ("small", 40)):
        a = rng.normal(5, 2, n)
        b = rng.exponential(3, n)
        c = 2 * a + 1  # exact linear combination of the intercept and a
        y = 3 + 1.5 * a - 0.7 * b + rng.standard_t(3, n)
        rows += [(seg, *map(float, t)) for t in zip(a, b, c, y)]
    rows.append(("single", 1.0, 2.0, 3.0, 4.0))
    return frame(spark, rows), rows


def test_ols_drops_dependent_column_and_matches_lstsq(data):
    df, rows = data
    fits = screened_ols(df, ["a", "b", "c"], "y", limit=1.1)
    names, fit, n = fits["big"]
    assert names == ["a", "b", "c"]
    assert np.isnan(fit["coef"][2])
    x = np.array([[1.0, r[1], r[2]] for r in rows if r[0] == "big"])
    y = np.array([r[4] for r in rows if r[0] == "big"])
    beta, res, *_ = np.linalg.lstsq(x, y, rcond=None)
    np.testing.assert_allclose([fit["intercept"], *fit["coef"][:2]], beta, rtol=1e-8)
    np.testing.assert_allclose(fit["rss"], float(res[0]), rtol=1e-8)


def test_screening_rules():
    # Made-up correlation structure: a and b nearly equal, c constant.
    n = 50
    rng = np.random.default_rng(1)
    a = rng.normal(size=n)
    x = np.column_stack([a, a + 1e-3 * rng.normal(size=n), np.full(n, 2.0), rng.normal(size=n)])
    d = x - x.mean(0)
    res = screen({"s": (n, x.mean(0), d.T @ d)}, ["a", "b", "c", "d"], 0.9)["s"]
    assert res == [("a", False, "correlated"), ("b", True, "kept"), ("c", False, "constant"),
                   ("d", True, "kept")]


def test_pca_variance_shares():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0, 0.2]])
    d = x - x.mean(0)
    used, vals, vecs, pct, cum = pca_from_moments(200, x.mean(0), d.T @ d, ["a", "b", "c"])
    want = np.sort(np.linalg.eigvalsh(np.corrcoef(x.T)))[::-1]
    np.testing.assert_allclose(vals, want, rtol=1e-9)
    assert abs(cum[-1] - 100.0) < 1e-9
    assert all(vecs[np.argmax(np.abs(vecs[:, k])), k] > 0 for k in range(3))


def test_t_pvalue():
    assert abs(t_two_sided_p(2.0, 10) - 0.0733880) < 1e-6
    assert abs(t_two_sided_p(0.0, 5) - 1.0) < 1e-12


def check_loss(x, y, b, tau=0.5):
    r = y - (b[0] + x @ b[1:])
    return float(np.sum(np.where(r >= 0, tau * r, (tau - 1) * r)))


@pytest.mark.parametrize("tau", [0.5, 0.8])
def test_quantile_fit_reaches_brute_force_optimum(spark, tau):
    rng = np.random.default_rng(11)
    n = 24
    a = rng.normal(0, 1, n)
    y = 1 + 2 * a + rng.standard_t(2, n) * 0.5
    y[3] = 40.0  # an outlier the median fit must ignore
    df = spark.createDataFrame([("s", float(u), float(v)) for u, v in zip(a, y)],
                               ["segment", "a", "y"])
    fitted = fit_quantile(df, ["a"], {"s": (["a"], np.array([0.0, 0.0]))}, "y", tau=tau)
    _, loss, converged = fitted["s"]
    assert converged
    # An optimum of the linear program passes through two data points.
    best = min(check_loss(a[:, None], y, np.array([y[i] - (y[j] - y[i]) / (a[j] - a[i]) * a[i],
                                                    (y[j] - y[i]) / (a[j] - a[i])]), tau)
               for i, j in itertools.combinations(range(n), 2) if a[i] != a[j])
    assert loss <= best * (1 + 1e-4) + 1e-9
