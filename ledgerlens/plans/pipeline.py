"""Train, score and publish the per-segment lifetime-value models.

Models are fitted by `segment_models` on all features of the panels at past cuts,
and saved in versions, so scoring only sees complete ones. The single steps that
the jobs in `stages` show one by one are here too: churn logit with retries,
components, significance screening and median regression with fallbacks.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.time import as_datetime, ts_lit
from ledgerlens.operators.linalg import ols_from_moments, solve_psd, t_two_sided_p
from ledgerlens.operators.moments import centered_moments, weighted_normal_equations
from ledgerlens.operators.ordered import checkpointed
from ledgerlens.plans import segment_models
from ledgerlens.plans.evaluation import evaluation_report_frame
from ledgerlens.plans.modeling import fit_quantile, pca_from_moments, screen
from ledgerlens.plans.panel import TRAINING_CUTS, build_panel_frame, training_panel_frame
from ledgerlens.plans.population import DEFAULT_CUT
from ledgerlens.plans.profile import band_expr
from ledgerlens.plans.scores import new_account_frame
from ledgerlens.plans.segments import MIN_SEGMENT_ROWS, OTHER, uniform_hash
from ledgerlens.session import lasting_table, work_path
from ledgerlens.sources.sinks import append_run, append_table, committed_runs, read_committed
from ledgerlens.sources.tables import Sources

# Largest standardized logit coefficient taken as converged.
DIVERGED = 50.0


# ---------------------------------------------------------------- inputs


def prepare_target_column(y, key, seed: int = 7):
    """y floored at 0; zeros gain U(0, 0.01); values <= 0.1 then gain U(0, w)
    for w = 1e-3 ... 1e-7 in turn.  Noise is hashed from the row key."""
    v = F.greatest(F.col(y).cast("double"), F.lit(0.0))
    v = F.when(v == 0, v + 0.01 * uniform_hash(key, seed)).otherwise(v)
    for i, w in enumerate((1e-3, 1e-4, 1e-5, 1e-6, 1e-7)):
        v = F.when(v <= 0.1, v + w * uniform_hash(key, seed + 1 + i)).otherwise(v)
    return v


# ------------------------------------------------------------ small helpers
def _wide_params(spark, group_rows: dict, names: list[str], prefix: str) -> DataFrame:
    """(segment, <prefix>_<name>...) with 0 for names a segment does not use."""
    data = [(s, *[float(vals.get(n, 0.0)) for n in names]) for s, vals in group_rows.items()]
    schema = T.StructType([T.StructField("segment", T.StringType())] +
                          [T.StructField(f"{prefix}_{n}", T.DoubleType()) for n in names])
    df = spark.createDataFrame(data, schema)
    return F.broadcast(df) if len(data) * max(len(names), 1) <= 200_000 else df


def _dot(names: list[str], prefix: str, cols: dict | None = None):
    expr = F.lit(0.0)
    for n in names:
        x = F.coalesce(F.col((cols or {}).get(n, n)).cast("double"), F.lit(0.0))
        expr = expr + F.col(f"{prefix}_{n}") * x
    return expr


# ------------------------------------------------------------------ churn
def fit_churn(rows: DataFrame, features: list[str], limits=(0.9, 0.85, 0.5),
              max_iters=(25, 25, 100), min_churners: int = 100) -> dict:
    """{segment: dict(mode, features, means, sds, beta, rate)} from IRLS logits."""
    mom = centered_moments(rows, "segment", features)
    counts = {r["segment"]: (r["n"], r["c"]) for r in rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum("churn_90").alias("c")).collect()}
    out = {}
    pending = {}
    for s, (n, c) in counts.items():
        rate = float(c) / n if n else 0.0
        if c is None or c <= min_churners or c >= n:
            out[s] = {"mode": "rate", "rate": rate, "features": [], "means": [], "sds": [],
                      "beta": [math.log(max(rate, 1e-9) / max(1 - rate, 1e-9))]}
        else:
            pending[s] = rate
    for limit, iters in zip(limits, max_iters):
        if not pending:
            break
        spec = {}
        for s in pending:
            n, means, c = mom[s]
            keep = [features[i] for i, (_, k, _) in
                    enumerate(screen({s: (n, means, c)}, features, limit)[s]) if k]
            idx = [features.index(f) for f in keep]
            sds = np.sqrt(np.maximum(np.diag(c)[idx] / max(n - 1, 1), 1e-24))
            spec[s] = (keep, means[idx], sds)
        converged = _irls_logit(rows.where(F.col("segment").isin(sorted(pending))), features,
                                spec, iters)
        for s, (beta, ok) in converged.items():
            if ok:
                keep, means, sds = spec[s]
                out[s] = {"mode": "logit", "rate": pending[s], "features": keep,
                          "means": list(means), "sds": list(sds), "beta": list(beta)}
        pending = {s: r for s, r in pending.items() if s not in out}
    for s, rate in pending.items():
        out[s] = {"mode": "rate", "rate": rate, "features": [], "means": [], "sds": [],
                  "beta": [math.log(max(rate, 1e-9) / max(1 - rate, 1e-9))]}
    return out


def _irls_logit(rows: DataFrame, features: list[str], spec: dict, max_iter: int) -> dict:
    """Newton/IRLS logistic fit on standardized features for all segments."""
    z = rows.select("segment", "churn_90", *features)
    mean_p = _wide_params(rows.sparkSession, {s: dict(zip(k, m)) for s, (k, m, _) in spec.items()},
                          features, "mu")
    sd_p = _wide_params(rows.sparkSession, {s: dict(zip(k, d)) for s, (k, _, d) in spec.items()},
                        features, "sg")
    std = z.join(mean_p, "segment").join(sd_p, "segment").select(
        "segment", "churn_90", *[((F.coalesce(F.col(f).cast("double"), F.lit(0.0))
                                   - F.col(f"mu_{f}")) / F.when(F.col(f"sg_{f}") == 0, 1.0)
                                  .otherwise(F.col(f"sg_{f}"))).alias(f) for f in features])
    std = checkpointed(std)
    p = len(features) + 1
    idx = {s: [0] + [1 + features.index(f) for f in keep] for s, (keep, _, _) in spec.items()}
    beta = {s: np.zeros(p) for s in spec}
    last = {s: math.inf for s in spec}
    done = {s: False for s in spec}
    failed: set = set()
    for _ in range(max_iter):
        live = [s for s in spec if not done[s]]
        if not live:
            break
        res = weighted_normal_equations(std.where(F.col("segment").isin(live)), "segment",
                                        features, "churn_90", {s: beta[s] for s in live},
                                        "logistic")
        for s, (a, c, obj) in res.items():
            k = idx[s]
            new = np.zeros(p)
            try:
                new[k] = solve_psd(a[np.ix_(k, k)], c[k])
            except np.linalg.LinAlgError:
                done[s] = True
                continue
            if abs(last[s] - obj) <= 1e-8 * (abs(obj) + 1e-8):
                done[s] = True
            if not np.all(np.isfinite(new)) or np.max(np.abs(new)) >= DIVERGED:
                # Separable or near-separable data: stop now, the fit is retried
                # on a smaller feature set or falls back to the churn rate.
                done[s] = True
                failed.add(s)
            last[s] = obj
            beta[s] = new
    out = {}
    for s in spec:
        k = idx[s]
        ok = done[s] and s not in failed and bool(np.all(np.isfinite(beta[s]))) \
            and np.max(np.abs(beta[s])) < DIVERGED
        out[s] = (beta[s][k], ok)
    return out


def churn_table(spark, fits: dict) -> DataFrame:
    rows = []
    for s, f in fits.items():
        rows.append((s, f["mode"], "(intercept)", 0.0, 1.0, float(f["beta"][0]), f["rate"]))
        for name, m, sd, b in zip(f["features"], f["means"], f["sds"], f["beta"][1:]):
            rows.append((s, f["mode"], name, float(m), float(sd), float(b), f["rate"]))
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("segment", T.StringType()), ("mode", T.StringType()), ("feature", T.StringType()),
        ("mean", T.DoubleType()), ("sd", T.DoubleType()), ("coef", T.DoubleType()),
        ("rate", T.DoubleType()))])
    return spark.createDataFrame(rows, schema)


def predict_churn_frame(rows: DataFrame, table: DataFrame, features: list[str]) -> DataFrame:
    """Add churn_probability = sigmoid(b0 + sum b_j (x_j - mean_j) / sd_j)."""
    spark = rows.sparkSession
    t = table.collect()
    coef, mean, sd, icpt = {}, {}, {}, {}
    for r in t:
        if r["feature"] == "(intercept)":
            icpt[r["segment"]] = {"b0": r["coef"]}
        else:
            coef.setdefault(r["segment"], {})[r["feature"]] = r["coef"] / (r["sd"] or 1.0)
            mean.setdefault(r["segment"], {})[r["feature"]] = r["mean"]
    for s in icpt:
        shift = sum(coef.get(s, {}).get(f, 0.0) * mean.get(s, {}).get(f, 0.0)
                    for f in features)
        icpt[s]["b0"] -= shift
    w = _wide_params(spark, {s: coef.get(s, {}) for s in icpt}, features, "cw")
    b0 = _wide_params(spark, icpt, ["b0"], "ci")
    eta = F.col("ci_b0") + _dot(features, "cw")
    out = rows.join(w, "segment", "left").join(b0, "segment", "left")
    out = out.withColumn("churn_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))
    return out.drop(*[f"cw_{f}" for f in features], "ci_b0")


# --------------------------------------------------------------------- PCA
def fit_components(rows: DataFrame, features: list[str], max_variance=80.0) -> dict:
    mom = centered_moments(rows, "segment", features)
    out = {}
    for s, (n, means, c) in mom.items():
        used, vals, vecs, pct, cum = pca_from_moments(n, means, c, features, max_variance)
        kept = [k for k in range(len(vals)) if cum[k] <= max_variance + 1e-9]
        idx = [features.index(u) for u in used]
        sds = np.sqrt(np.maximum(np.diag(c)[idx] / max(n - 1, 1), 1e-24)) if idx else []
        out[s] = {"used": used, "means": [means[i] for i in idx], "sds": list(sds),
                  "loadings": [[float(vecs[j, k]) for j in range(len(used))] for k in kept]}
    return out


def pca_table(spark, fits: dict) -> DataFrame:
    rows = []
    for s, f in fits.items():
        for k, load in enumerate(f["loadings"]):
            for name, m, sd, w in zip(f["used"], f["means"], f["sds"], load):
                rows.append((s, k + 1, name, float(m), float(sd), float(w)))
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("segment", T.StringType()), ("component", T.IntegerType()),
        ("feature", T.StringType()), ("mean", T.DoubleType()), ("sd", T.DoubleType()),
        ("loading", T.DoubleType()))])
    return spark.createDataFrame(rows, schema)


def component_names(rows: DataFrame) -> list[str]:
    """The columns that projection added."""
    return [c for c in rows.columns if c.startswith("pc") and c[2:].isdigit()]


def project_frame(rows: DataFrame, table: DataFrame, features: list[str]) -> DataFrame:
    """Add pc1..pcK: standardized features times the saved loadings (0 if absent)."""
    spark = rows.sparkSession
    per: dict = {}
    shift: dict = {}
    for r in table.collect():
        key = f"pc{r['component']}"
        w = r["loading"] / (r["sd"] or 1.0)
        per.setdefault(key, {}).setdefault(r["segment"], {})[r["feature"]] = w
        shift.setdefault(key, {}).setdefault(r["segment"], 0.0)
        shift[key][r["segment"]] += w * r["mean"]
    out = rows
    for k in range(1, max([1, *(int(name[2:]) for name in per)]) + 1):
        key = f"pc{k}"
        if key not in per:
            out = out.withColumn(key, F.lit(0.0))
            continue
        w = _wide_params(spark, per[key], features, "pw")
        b = _wide_params(spark, {s: {"b": -v} for s, v in shift[key].items()}, ["b"], "pb")
        out = out.join(w, "segment", "left").join(b, "segment", "left").withColumn(
            key, F.coalesce(F.col("pb_b") + _dot(features, "pw"), F.lit(0.0))).drop(
            *[f"pw_{f}" for f in features], "pb_b")
    return out


# --------------------------------------------------------- significance
def select_significant(rows: DataFrame, candidates: list[str], y: str = "y_fit",
                       limit: float = 0.85, alpha: float = 0.1) -> dict:
    """{segment: encoded features with OLS p-value <= alpha after pruning}."""
    mom = centered_moments(rows, "segment", candidates + [y])
    p = len(candidates)
    out = {}
    for s, (n, means, c) in mom.items():
        scr = screen({s: (n, means[:p], c[:p, :p])}, candidates, limit)[s]
        kept = [i for i, (_, k, _) in enumerate(scr) if k]
        idx = kept + [p]
        fit = ols_from_moments(n, means[idx], c[np.ix_(idx, idx)])
        sig = []
        for j, i in enumerate(kept):
            b, se = fit["coef"][j], fit["se"][j]
            if not (math.isnan(b) or math.isnan(se)) and se > 0:
                if t_two_sided_p(b / se, fit["dof"]) <= alpha:
                    sig.append(candidates[i])
        out[s] = sig
    return out


# -------------------------------------------------------------- the fit
def fit_ltv(rows: DataFrame, per_segment: dict[str, list[str]], y: str = "y_fit",
            tau: float = 0.5) -> dict:
    """Median regression per segment with fallbacks.  Returns {segment: dict}."""
    features = sorted({f for fs in per_segment.values() for f in fs})
    mom = centered_moments(rows, "segment", features + [y]) if features else {}
    start, ols = {}, {}
    for s, fs in per_segment.items():
        if s not in mom:
            continue
        n, means, c = mom[s]
        idx = [features.index(f) for f in fs] + [len(features)]
        fit = ols_from_moments(n, means[idx], c[np.ix_(idx, idx)])
        good = [(f, b) for f, b in zip(fs, fit["coef"]) if not math.isnan(b)]
        start[s] = ([f for f, _ in good], np.array([fit["intercept"]] + [b for _, b in good]))
        ols[s] = {"intercept": fit["intercept"], "coef": dict(good)}
    fitted = fit_quantile(rows, features, start, y, tau) if start else {}
    out = {}
    for s, (names, b0) in start.items():
        coef, loss, converged = fitted[s]
        ok = converged and np.all(np.isfinite(coef)) and math.isfinite(loss)
        full = {f: float(coef[1 + features.index(f)]) for f in names}
        out[s] = {"ok": bool(ok), "intercept": float(coef[0]), "coef": full, "loss": loss,
                  "ols": ols[s]}
    return out


def coefficient_table(spark, fits: dict, fallback: dict) -> DataFrame:
    rows = []
    for s, f in fits.items():
        a = int(f.get("attempt", 1))
        rows.append((s, "median", "(intercept)", float(f["intercept"]), a))
        rows += [(s, "median", k, float(v), a) for k, v in f["coef"].items()]
        rows.append((s, "ols", "(intercept)", float(f["ols"]["intercept"]), a))
        rows += [(s, "ols", k, float(v), a) for k, v in f["ols"]["coef"].items()]
    for s, med in fallback.items():
        rows.append((s, "median", "(intercept)", float(med), 3))
        rows.append((s, "ols", "(intercept)", float(med), 3))
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("segment", T.StringType()), ("model", T.StringType()), ("term", T.StringType()),
        ("coef", T.DoubleType()), ("attempt", T.IntegerType()))])
    return spark.createDataFrame(rows, schema)


def predict_ltv_frame(rows: DataFrame, table: DataFrame) -> DataFrame:
    """prediction = max(1, x.b) rounded to cents; ols_prediction = max(0, x.b_ols)."""
    spark = rows.sparkSession
    t = table.collect()
    feats = sorted({r["term"] for r in t if r["term"] != "(intercept)"})
    out = rows
    for model, name in (("median", "prediction"), ("ols", "ols_prediction")):
        vals: dict = {}
        for r in t:
            if r["model"] == model:
                vals.setdefault(r["segment"], {})[
                    "_b0" if r["term"] == "(intercept)" else r["term"]] = r["coef"]
        w = _wide_params(spark, vals, feats + ["_b0"], "lw")
        lin = F.col("lw__b0") + _dot(feats, "lw")
        out = out.join(w, "segment", "left")
        if model == "median":
            out = out.withColumn(name, F.bround(F.greatest(lin, F.lit(1.0)), 2))
        else:
            out = out.withColumn(name, F.greatest(lin, F.lit(0.0)))
        out = out.drop(*[f"lw_{f}" for f in feats + ["_b0"]])
    return out


def log_run(spark, table: str, pipeline: str, model: str, step: str, ok: bool, message: str,
            run_at) -> None:
    row = spark.createDataFrame(
        [(pipeline, model, step, message, ok, as_datetime(run_at))],
        "pipeline string, model string, step string, description string, "
        "is_success boolean, run_at timestamp_ntz")
    append_run(row, table)


@contextmanager
def logged(spark, root: str, step: str, run_at) -> Iterator[dict]:
    """Logs how a job ended, failures too; the job may set the 'model' it made or used."""
    about = {"model": None}
    try:
        yield about
    except Exception as failure:
        log_run(spark, f"{root}/_run_log", "ltv", about["model"], step, False, str(failure), run_at)
        raise
    log_run(spark, f"{root}/_run_log", "ltv", about["model"], step, True, "done", run_at)


# ---------------------------------------------------------------- jobs


def publish(spark, records: DataFrame, table: str, run_id: str | None = None) -> DataFrame:
    """Append a run of score records; readers see it only once it is committed."""
    run = append_run(records, table, run_id)
    return spark.read.parquet(f"{table.rstrip('/')}/run_id={run}")


def publish_scores(spark, data_dir, history_table: str | None = None,
                   run_at=DEFAULT_CUT) -> DataFrame:
    """Format the latest stored score of every account as a new history run and
    publish it atomically (a re-publication of current scores)."""
    from ledgerlens.streaming.merge import SCORE_ORDER
    from ledgerlens.operators.asof import latest_per_key
    hist = Sources(spark, data_dir).score_history
    latest = latest_per_key(hist, ["account_id"], SCORE_ORDER,
                            [c for c in hist.columns if c != "account_id"])
    run = as_datetime(run_at)
    records = latest.select(
        "account_id", "tenure_years", "tenure_days", "model_label", "vertical", "ltv",
        F.col("ltv").alias("ltv_2"), F.lit(1).alias("local_rank"), F.lit(1).alias("global_rank"),
        "churn", "churn_category", ts_lit(run).alias("scored_at"), ts_lit(run).alias("updated_at"),
        ts_lit(run + dt.timedelta(days=365)).alias("horizon_at"), "model_created_at")
    return publish(spark, records, history_table or lasting_table(spark, "score_history", data_dir))


def holdout_split_frame(parties: DataFrame, share: float = 0.7, seed: int = 17) -> DataFrame:
    return parties.select("account_id",
                          (uniform_hash("account_id", seed) < share).alias("is_train"))


def holdout_split(spark, data_dir, share=0.7, seed=17) -> DataFrame:
    """Train/holdout side of each account from a seeded hash of its id (about 70/30)."""
    return holdout_split_frame(Sources(spark, data_dir).parties, share, seed)


def model_root(spark, data_dir, cuts, min_rows, given: str | None = None) -> str:
    """Folder of the versioned models trained on one source folder and cuts.

    It is the same in every session, so scoring jobs load the latest committed
    version instead of retraining.
    """
    cuts = [cuts] if isinstance(cuts, str) else cuts
    return given or lasting_table(spark, "segment_models", data_dir, *[as_datetime(c).isoformat() for c in cuts], min_rows)


def model_rows(panel: DataFrame) -> DataFrame:
    """A panel under the names that segment models use; outcomes are null where the panel has none."""
    def known(c):
        return F.when(F.col(c) != "None", F.col(c)).otherwise("Unknown")

    outcomes = {"next_year_revenue": "y", "churn_90": "churn_90"}
    return panel.withColumns(
        {"panel_row_id": F.col("account_id"), "vertical": known("signup_vertical"), "country": known("country"),
         "tenure_days": F.col("tenure")}
        | {new: F.col(c) if c in panel.columns else F.lit(None).cast("double") for new, c in outcomes.items()}
    ).drop("signup_vertical", "tenure", "y", "season", "cut")


def stored_panel(spark, panel: DataFrame) -> DataFrame:
    """The panel written out and read back: models take many passes over it."""
    path = work_path(spark, "panel")
    panel.write.parquet(path)
    return spark.read.parquet(path)


def score_records(panel: DataFrame, models: str, run_at) -> DataFrame:
    """One score history row for each account of a panel, by the newest models of a store."""
    rows, run = model_rows(panel), as_datetime(run_at)
    about = rows.select(F.col("account_id").alias("row_id"), "vertical", "country", "tenure_days")
    label = F.when(F.col("segment") == OTHER, OTHER).otherwise(F.concat_ws(" ", "country", band_expr("tenure_days")))
    return segment_models.score(rows, models).join(about, "row_id").select(
        F.col("row_id").alias("account_id"), (F.col("tenure_days") / 365).alias("tenure_years"),
        F.col("tenure_days").cast("int").alias("tenure_days"), label.alias("model_label"), "vertical", "ltv",
        F.col("ltv").alias("ltv_2"), F.lit(1).alias("local_rank"), F.lit(1).alias("global_rank"), "churn",
        F.lit("churn_90").alias("churn_category"), ts_lit(run).alias("scored_at"), ts_lit(run).alias("updated_at"),
        ts_lit(run + dt.timedelta(days=365)).alias("horizon_at"),
        ts_lit(segment_models.created_at(panel.sparkSession, models)).alias("model_created_at"))


def _train(src, cuts, min_rows, root, created_at) -> int:
    panel = stored_panel(src.spark, training_panel_frame(src, cuts))
    return segment_models.train(model_rows(panel), root, min_rows, created_at)


def _newest_model(src, cuts, min_rows, root, created_at) -> str:
    """Version of the newest models, trained first where there are none."""
    if not committed_runs(src.spark, root):
        _train(src, cuts, min_rows, root, created_at)
    return committed_runs(src.spark, root)[-1]


def train_ltv_models(spark, data_dir, cuts=TRAINING_CUTS, min_rows=MIN_SEGMENT_ROWS,
                     model_dir: str | None = None, run_at=DEFAULT_CUT) -> DataFrame:
    """Fits every segment on all features of the panels at past cuts, saves the models
    as a new version and logs the run; returns a summary of that version."""
    root = model_root(spark, data_dir, cuts, min_rows, model_dir)
    with logged(spark, root, "train_ltv_models", run_at) as about:
        version = _train(Sources(spark, data_dir, memoize=True), cuts, min_rows, root, run_at)
        about["model"] = str(version)
    return segment_models.summary(spark, root).where(F.col("model_version") == version)


def score_accounts(spark, data_dir, train_cuts=TRAINING_CUTS, cut=DEFAULT_CUT,
                   min_rows=MIN_SEGMENT_ROWS, model_dir: str | None = None,
                   history_table: str | None = None, run_at=DEFAULT_CUT) -> DataFrame:
    """Score every account active at the cut and append the records to the score
    history as one atomic run; returns the published run."""
    root = model_root(spark, data_dir, train_cuts, min_rows, model_dir)
    with logged(spark, root, "score_accounts", run_at) as about:
        src = Sources(spark, data_dir, memoize=True)
        about["model"] = _newest_model(src, train_cuts, min_rows, root, run_at)
        panel = stored_panel(spark, build_panel_frame(src, cut, with_labels=False))
        return publish(spark, score_records(panel, root, run_at),
                       history_table or lasting_table(spark, "score_history", data_dir))


def score_new_accounts(spark, data_dir, train_cuts=TRAINING_CUTS, cut=DEFAULT_CUT,
                       min_rows=MIN_SEGMENT_ROWS, model_dir: str | None = None,
                       history_table: str | None = None, run_at=DEFAULT_CUT) -> DataFrame:
    """Score accounts with tenure up to 90 days never scored before (in the source
    history or in earlier published runs) and append them; a rerun adds nothing."""
    table = history_table or lasting_table(spark, "score_history", data_dir)
    root = model_root(spark, data_dir, train_cuts, min_rows, model_dir)
    with logged(spark, root, "score_new_accounts", run_at) as about:
        src = Sources(spark, data_dir, memoize=True)
        published = read_committed(spark, table)
        seen = src.score_history.select("account_id")
        if published is not None:
            seen = seen.unionByName(published.select("account_id"))
        spine = new_account_frame(src, cut, seen).select("account_id")
        about["model"] = _newest_model(src, train_cuts, min_rows, root, run_at)
        panel = stored_panel(spark, build_panel_frame(src, cut, with_labels=False, spine=spine))
        return publish(spark, score_records(panel, root, run_at), table)


def holdout_check(spark, data_dir, cuts=TRAINING_CUTS, min_rows=MIN_SEGMENT_ROWS,
                  metrics_table: str | None = None, run_at=DEFAULT_CUT) -> DataFrame:
    """Train on hashed 70 percent of the accounts, score the others at the last cut
    and append a per-vertical metric report."""
    src = Sources(spark, data_dir, memoize=True)
    panel = stored_panel(spark, training_panel_frame(src, cuts).join(holdout_split_frame(src.parties), "account_id"))
    models = work_path(spark, "holdout_models")
    segment_models.train(model_rows(panel.where("is_train").drop("is_train")), models, min_rows)
    latest = panel.where(~F.col("is_train") & (F.col("cut") == ts_lit(max(map(as_datetime, cuts))))).drop("is_train")
    # The report takes many ordered passes over the pairs, so they are written first.
    pairs = stored_panel(spark, score_records(latest, models, run_at).join(latest.select("account_id", "y"), "account_id")
                         .select("account_id", "vertical", F.col("ltv").alias("predicted"), F.col("y").alias("actual")))
    return append_table(evaluation_report_frame(pairs, run_at),
                        metrics_table or lasting_table(spark, "holdout_metrics", data_dir))
