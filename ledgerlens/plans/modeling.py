"""Per-segment model fitting: screening, correlation, scaling, PCA, OLS,
median regression and the churn logit.

All segments are fitted in the same Spark passes: a pass reduces the rows to
per-segment matrices (``operators.moments``) and numpy solves the small
systems.  Iterative fits (logit, median regression) run one pass per
iteration, shared by every segment still iterating.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.linalg import (correlation_from_cross, ols_from_moments, solve_psd,
                                         t_two_sided_p)
from ledgerlens.operators.moments import centered_moments, weighted_normal_equations
from ledgerlens.operators.ordered import checkpointed
from ledgerlens.plans.loads import active_load_frame, churn_label_frame, lifetime_load_frame
from ledgerlens.plans.population import TRAIN_CUT
from ledgerlens.plans.revenue import ltv_label_frame, trailing_revenue_frame
from ledgerlens.plans.segments import MIN_SEGMENT_ROWS, assign_segments_frame
from ledgerlens.sources.tables import Sources

SCREEN_FEATURES = ["load_count", "load_sum", "load_geomean", "load_cv", "hours_since_last",
                   "lt_count", "lt_sum", "lt_max", "trailing_revenue"]
CORRELATION_LIMIT = 0.9


def training_frame(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Active accounts at the training cut with segment, y, churn and the features."""
    seg = assign_segments_frame(src, cut, min_rows).select("account_id", "segment")
    act = active_load_frame(src, cut).select("account_id", "load_count", "load_sum",
                                             "load_geomean", "load_cv", "hours_since_last")
    lt = lifetime_load_frame(src, cut).select("account_id", "lt_count", "lt_sum", "lt_max")
    out = (seg.join(act, "account_id").join(lt, "account_id")
              .join(trailing_revenue_frame(src, cut), "account_id")
              .join(ltv_label_frame(src, cut), "account_id")
              .join(churn_label_frame(src, cut), "account_id"))
    return checkpointed(out)


# ------------------------------------------------------------- screening
def screen(moments: dict, features: list[str], limit: float = CORRELATION_LIMIT) -> dict:
    """{segment: [(feature, kept, reason)]} from centered moments."""
    out = {}
    for seg, (n, means, c) in moments.items():
        r, var = correlation_from_cross(c, n, means)
        constant = [not (n > 1 and round(float(var[i]), 4) != 0) for i in range(len(features))]
        live = [i for i in range(len(features)) if not constant[i]]
        rows = []
        for i in range(len(features)):
            if constant[i]:
                rows.append((features[i], False, "constant"))
                continue
            later = [j for j in live if j > i]
            hit = any(abs(r[i, j]) > limit for j in later if not math.isnan(r[i, j]))
            rows.append((features[i], not hit, "correlated" if hit else "kept"))
        out[seg] = rows
    return out


_SCREEN_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("kept", T.BooleanType()), T.StructField("reason", T.StringType())])


def feature_screening(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                      limit=CORRELATION_LIMIT) -> DataFrame:
    """Per segment: drop near-constant features, then those a later feature
    correlates with above the limit."""
    rows = training_frame(Sources(spark, data_dir), cut, min_rows)
    res = screen(centered_moments(rows, "segment", SCREEN_FEATURES), SCREEN_FEATURES, limit)
    data = [(s, f, k, why) for s, items in res.items() for f, k, why in items]
    return spark.createDataFrame(data, _SCREEN_SCHEMA)


def correlation_matrix(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Pearson correlation of each ordered feature pair within each segment."""
    rows = training_frame(Sources(spark, data_dir), cut, min_rows)
    mom = centered_moments(rows, "segment", SCREEN_FEATURES)
    data = []
    for seg, (n, means, c) in mom.items():
        r, _ = correlation_from_cross(c, n, means)
        for i, a in enumerate(SCREEN_FEATURES):
            for j in range(i, len(SCREEN_FEATURES)):
                v = r[i, j]
                data.append((seg, a, SCREEN_FEATURES[j],
                             None if (n < 2 or math.isnan(v)) else float(v)))
    schema = T.StructType([T.StructField("segment", T.StringType()),
                           T.StructField("feature_a", T.StringType()),
                           T.StructField("feature_b", T.StringType()),
                           T.StructField("r", T.DoubleType())])
    return spark.createDataFrame(data, schema)


def standardize_frame(rows: DataFrame, features: list[str]) -> DataFrame:
    long = rows.select("segment", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
        for f in features])).alias("s")).select("segment", "s.feature", "s.x")
    return long.groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))


def standardize_features(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS):
    """Centre (mean) and scale (sample sd) of each training feature per segment."""
    rows = training_frame(Sources(spark, data_dir), cut, min_rows)
    return standardize_frame(rows, SCREEN_FEATURES)


# -------------------------------------------------------------------- PCA
def pca_from_moments(n, means, c, features, max_variance=80.0):
    """Eigen-decomposition of the correlation matrix of non-constant features.

    Returns (features used, eigenvalues desc, loadings with the largest
    absolute entry of each component made positive, variance pct, cum pct).
    """
    _, var = correlation_from_cross(c, n, means)
    live = [i for i in range(len(features)) if n > 1 and round(float(var[i]), 4) != 0]
    if not live:
        return [], np.array([]), np.zeros((0, 0)), np.array([]), np.array([])
    sub = c[np.ix_(live, live)]
    sd = np.sqrt(np.diag(sub))
    corr = sub / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.maximum(vals[order], 0.0), vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    pct = 100.0 * vals / len(live)
    return [features[i] for i in live], vals, vecs, pct, np.cumsum(pct)


def fit_pca(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS, max_variance=80.0):
    """Principal components of standardized features per segment, with the
    components kept while cumulative variance stays at or below the limit."""
    rows = training_frame(Sources(spark, data_dir), cut, min_rows)
    mom = centered_moments(rows, "segment", SCREEN_FEATURES)
    data = []
    for seg, (n, means, c) in mom.items():
        used, vals, _, pct, cum = pca_from_moments(n, means, c, SCREEN_FEATURES, max_variance)
        for k in range(len(vals)):
            data.append((seg, k + 1, float(vals[k]), float(pct[k]), float(cum[k]),
                         bool(cum[k] <= max_variance + 1e-9)))
    schema = T.StructType([T.StructField("segment", T.StringType()),
                           T.StructField("component", T.IntegerType()),
                           T.StructField("eigenvalue", T.DoubleType()),
                           T.StructField("variance_pct", T.DoubleType()),
                           T.StructField("cumulative_pct", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])
    return spark.createDataFrame(data, schema)


# -------------------------------------------------------------------- OLS
def screened_ols(rows: DataFrame, features: list[str], target: str = "y",
                 limit: float = CORRELATION_LIMIT) -> dict:
    """{segment: (kept feature names, ols dict)} after screening each segment."""
    mom = centered_moments(rows, "segment", features + [target])
    out = {}
    p = len(features)
    for seg, (n, means, c) in mom.items():
        scr = screen({seg: (n, means[:p], c[:p, :p])}, features, limit)[seg]
        kept = [i for i, (_, k, _) in enumerate(scr) if k]
        idx = kept + [p]
        fit = ols_from_moments(n, means[idx], c[np.ix_(idx, idx)])
        out[seg] = ([features[i] for i in kept], fit, n)
    return out


def fit_ols(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Least squares of next-year revenue on the screened features per segment."""
    rows = training_frame(Sources(spark, data_dir), cut, min_rows)
    data = []
    for seg, (names, fit, _) in screened_ols(rows, SCREEN_FEATURES).items():
        data.append((seg, "intercept", fit["intercept"], fit["rss"]))
        for name, b in zip(names, fit["coef"]):
            data.append((seg, name, None if math.isnan(b) else float(b), fit["rss"]))
    schema = T.StructType([T.StructField("segment", T.StringType()),
                           T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("rss", T.DoubleType())])
    return spark.createDataFrame(data, schema)


# ------------------------------------------------------- median regression
# A fit has converged once a pass lowers its loss by no more than this share.
SETTLED = 1e-3


def fit_quantile(rows: DataFrame, features: list[str], start: dict, target: str = "y",
                 tau: float = 0.5, max_iter: int = 80, tol: float = 1e-10) -> dict:
    """Iteratively reweighted check-loss fit for every segment at once.

    ``start`` maps segment -> (feature subset, initial coefficients incl.
    intercept).  Each pass majorizes the check loss with weights
    1 / (|r| + eps) and solves the weighted normal equations.  Returns
    {segment: (coefficients, best loss, converged)}; a system without a solution
    ends the fit of its own segment only.
    """
    p = len(features) + 1
    idx = {s: [0] + [1 + features.index(f) for f in sub] for s, (sub, _) in start.items()}
    coef = {}
    for s, (sub, b) in start.items():
        full = np.zeros(p)
        full[idx[s]] = b
        coef[s] = full
    best = {s: (coef[s].copy(), math.inf) for s in coef}
    settled = {s: False for s in coef}
    active = set(coef)
    stall = {s: 0 for s in coef}
    for _ in range(max_iter):
        if not active:
            break
        cur = {s: coef[s] for s in active}
        sub_rows = rows.where(F.col("segment").isin(sorted(active)))
        # One pass for every segment still iterating.
        res = weighted_normal_equations(sub_rows, "segment", features, target, cur, "quantile",
                                        tau, eps=1e-6)
        for s, (a, c, obj) in res.items():
            settled[s] = math.isfinite(obj) and obj >= best[s][1] * (1 - SETTLED)
            if obj < best[s][1] * (1 - tol):
                stall[s] = 0
            else:
                stall[s] += 1
            if obj < best[s][1]:
                best[s] = (coef[s].copy(), obj)
            if stall[s] >= 4:
                active.discard(s)
                continue
            k = idx[s]
            new = np.zeros(p)
            try:
                new[k] = solve_psd(a[np.ix_(k, k)], c[k])
            except np.linalg.LinAlgError:
                settled[s] = False
                active.discard(s)
                continue
            coef[s] = new
    return {s: (*best[s], settled[s]) for s in best}


def median_regression(rows: DataFrame, features: list[str], tau: float = 0.5,
                      max_iter: int = 80) -> dict:
    """Screened OLS start, then the check-loss fit; {segment: (names, coef, loss, n)}."""
    ols = screened_ols(rows, features)
    start = {}
    for s, (names, fit, n) in ols.items():
        good = [(nm, b) for nm, b in zip(names, fit["coef"]) if not math.isnan(b)]
        start[s] = ([nm for nm, _ in good], np.array([fit["intercept"]] + [b for _, b in good]))
    fitted = fit_quantile(rows, features, start, tau=tau, max_iter=max_iter)
    return {s: (start[s][0], fitted[s][0], fitted[s][1], ols[s][2]) for s in fitted}


def fit_median_regression(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                          tau=0.5) -> DataFrame:
    """Median regression of next-year revenue per segment: rows and minimal check loss."""
    rows = training_frame(Sources(spark, data_dir), cut, min_rows)
    res = median_regression(rows, SCREEN_FEATURES, tau)
    data = [(s, int(n), float(loss)) for s, (_, _, loss, n) in res.items()]
    schema = T.StructType([T.StructField("segment", T.StringType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("min_loss", T.DoubleType())])
    return spark.createDataFrame(data, schema)
