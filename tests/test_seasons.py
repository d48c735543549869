"""The stored panel: outcomes come when they are known, and a run counts whole or not at all."""

import datetime as dt

import pytest

from ledgerlens.plans import seasons
from ledgerlens.sources.tables import Sources


def test_runs_on_one_store(spark, data_root, tmp_path, monkeypatch):
    store, columns = str(tmp_path / "panel"), ["cut_at", "account_id", "load_sum", "next_year_revenue", "churn_90"]

    def run(cut):
        seasons.add_season(Sources(spark, f"{data_root}/sf0.001", memoize=True), store, cut)

    def stored():
        return sorted(map(tuple, seasons.read_seasons(spark, store).select(columns).collect()), key=str)

    with pytest.raises(FileNotFoundError):
        seasons.read_seasons(spark, store)
    run("2024-01-01 00:00:00")
    first = stored()
    assert first and all(r[3] is None and r[4] is None for r in first)

    run("2024-07-01 00:00:00")  # 182 days on: churn of the first season is known, its revenue isn't
    second, old = stored(), dt.datetime(2024, 1, 1)
    assert [r[:3] for r in second if r[0] == old] == [r[:3] for r in first]
    assert all(r[3] is None and (r[4] is None) == (r[0] != old) for r in second)

    run("2024-07-01 00:00:00")
    assert stored() == second

    # A run that breaks after writing its features leaves the panel as it was.
    monkeypatch.setattr(seasons, "ltv_label_frame", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run("2025-01-01 00:00:00")
    assert stored() == second and len(seasons.read_seasons(spark, store).columns) > 200
