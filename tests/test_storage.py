"""Lasting tables, run logs, segment folders and fits that fail in one segment only."""

import numpy as np
import pytest

from ledgerlens.plans import modeling
from ledgerlens.plans.pipeline import fit_ltv, logged
from ledgerlens.session import lasting_dir, lasting_table, shared_dir
from ledgerlens.sources.sinks import read_committed, write_by_segment
from ledgerlens.plans.segments import read_segment


def test_lasting_tables_stay_where_they_are_in_the_next_session(spark):
    before = lasting_table(spark, "models", "/data/x")
    folder = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(lasting_dir(spark))  # as a new session would
    assert shared_dir(spark) != folder
    assert lasting_table(spark, "models", "/data/x/") == before
    assert lasting_table(spark, "models", "/data/y") != before


def test_failures_are_logged_and_raised(spark, tmp_path):
    with logged(spark, str(tmp_path), "score", "2025-01-01") as about:
        about["model"] = "m1"
    with pytest.raises(ValueError):
        with logged(spark, str(tmp_path), "score", "2025-01-01"):
            raise ValueError("no rows")
    rows = read_committed(spark, f"{tmp_path}/_run_log").select("model", "description", "is_success").collect()
    assert {tuple(r) for r in rows} == {("m1", "done", True), (None, "no rows", False)}


def test_one_segment_is_read_alone(spark, tmp_path):
    rows = [(i, "small" if i % 10 == 0 else "large") for i in range(1000)]
    write_by_segment(spark.createDataFrame(rows, "account_id long, segment string"), str(tmp_path / "out"))
    small = read_segment(spark, str(tmp_path / "out"), "small")
    assert sorted(r["account_id"] for r in small.collect()) == list(range(0, 1000, 10))


def test_a_failed_fit_leaves_other_segments_alone(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 2))
    y = 3 + 2 * x[:, 0] + rng.normal(scale=0.1, size=400)
    rows = spark.createDataFrame([("good" if i % 2 else "bad", float(a), float(b), float(c))
                                  for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "segment string, a double, b double, y_fit double")
    solve = modeling.solve_psd

    def fails_on_two_terms(a, c):
        if len(a) == 2:
            raise np.linalg.LinAlgError("singular")
        return solve(a, c)

    monkeypatch.setattr(modeling, "solve_psd", fails_on_two_terms)
    fits = fit_ltv(rows, {"good": ["a", "b"], "bad": ["a"]})
    assert fits["good"]["ok"] and not fits["bad"]["ok"]
    assert abs(fits["good"]["coef"]["a"] - 2) < 0.05
