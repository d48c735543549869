"""Model stages on small built frames against independent numpy fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.pipeline import (churn_table, fit_churn, fit_components, model_root,
                                       pca_table, predict_churn_frame, prepare_target_column,
                                       project_frame)


def _newton_logit(x, y, iters=50):
    d = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(d.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-d @ b))
        w = p * (1 - p)
        b = b + np.linalg.solve(d.T @ (d * w[:, None]), d.T @ (y - p))
    return 1 / (1 + np.exp(-d @ b))


@pytest.fixture(scope="module")
def churn_rows(spark):
    rng = np.random.default_rng(11)
    n = 1500
    a = rng.normal(0, 1, n)
    b = rng.normal(2, 3, n)
    p = 1 / (1 + np.exp(-(-0.3 + 0.8 * a - 0.2 * b)))
    y = (rng.uniform(size=n) < p).astype(int)
    rows = [("s1", i, float(u), float(v), int(t)) for i, (u, v, t) in enumerate(zip(a, b, y))]
    return spark.createDataFrame(rows, "segment string, account_id long, a double, b double, "
                                       "churn_90 int"), a, b, y


def test_churn_logit_matches_newton(churn_rows):
    df, a, b, y = churn_rows
    fits = fit_churn(df, ["a", "b"])
    assert fits["s1"]["mode"] == "logit"
    table = churn_table(df.sparkSession, fits)
    got = predict_churn_frame(df, table, ["a", "b"]).orderBy("account_id").select(
        "churn_probability").toPandas()["churn_probability"].to_numpy()
    want = _newton_logit(np.column_stack([a, b]), y)
    np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-8)


def test_separable_churn_falls_back_to_rate(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(0, 1, 600)
    y = (a > 0).astype(int)  # perfectly separable: the logit diverges
    rows = [("s1", i, float(u), int(t)) for i, (u, t) in enumerate(zip(a, y))]
    df = spark.createDataFrame(rows, "segment string, account_id long, a double, churn_90 int")
    fits = fit_churn(df, ["a"])
    assert fits["s1"]["mode"] == "rate"
    table = churn_table(spark, fits)
    probs = {r[0] for r in predict_churn_frame(df, table, ["a"]).select(
        F.round("churn_probability", 9)).collect()}
    assert probs == {round(float(y.mean()), 9)}


def test_projection_matches_numpy_pca(spark):
    rng = np.random.default_rng(5)
    n = 500
    base = rng.normal(0, 1, (n, 2))
    x = np.column_stack([base[:, 0], base[:, 0] * 0.9 + rng.normal(0, 0.3, n),
                         base[:, 1], rng.normal(0, 1, n)])
    names = ["f1", "f2", "f3", "f4"]
    rows = [("s1", i, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, ["segment", "account_id"] + names)
    fits = fit_components(df, names)
    out = project_frame(df, pca_table(spark, fits), names).orderBy("account_id").toPandas()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(x.T))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    kept = int(np.sum(np.cumsum(100 * vals / len(names)) <= 80))
    assert len(fits["s1"]["loadings"]) == kept
    for k in range(kept):
        ref = z @ vecs[:, k]
        got = out[f"pc{k + 1}"].to_numpy()
        sign = np.sign(np.dot(got, ref))
        np.testing.assert_allclose(got, sign * ref, rtol=1e-6, atol=1e-8)
    # No more and no fewer columns than the variance rule keeps.
    assert [c for c in out.columns if c.startswith("pc")] == [f"pc{k + 1}" for k in range(kept)]


def test_prepare_target_rules(spark):
    ys = [-5.0, 0.0, 0.0, 0.05, 0.1, 0.2, 40.0, None]
    df = spark.createDataFrame([(i, y) for i, y in enumerate(ys)], "account_id long, y double")
    got = df.select("account_id", "y", prepare_target_column(
        "y", F.col("account_id").cast("string"), 7).alias("y_fit")).orderBy("account_id")
    first = [r["y_fit"] for r in got.collect()]
    again = [r["y_fit"] for r in got.collect()]
    assert first == again  # seeded: the same noise on every run
    for y, v in zip(ys[:-1], first[:-1]):
        if y is not None and y > 0.1:
            assert v == y
        else:
            base = max(y, 0.0)
            assert base < v <= base + 0.01 + 0.00111111
    assert first[1] != first[2]  # equal zeros are split apart


def test_model_folder_is_stable(spark):
    a = model_root(spark, "/data/x/", "2024-01-01", 2000)
    assert a == model_root(spark, "/data/x", "2024-01-01", 2000)
    assert a != model_root(spark, "/data/x", "2024-02-01", 2000)
    assert model_root(spark, "/data/x", "2024-01-01", 2000, "/given") == "/given"
