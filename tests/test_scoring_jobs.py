"""Training and scoring over the whole panel, with models and scores kept between jobs."""

from ledgerlens.plans import pipeline
from ledgerlens.plans.population import active_ids
from ledgerlens.sources.tables import Sources


def test_models_and_scores_are_kept(spark, data_root, tmp_path):
    folder, models, history = f"{data_root}/sf0.01", str(tmp_path / "models"), str(tmp_path / "history")
    trained = pipeline.train_ltv_models(spark, folder, model_dir=models, run_at="2025-01-01").collect()
    assert [r.segment for r in trained] == ["Other"] and trained[0].churn_mode == "logit"

    def score(job):
        return job(spark, folder, model_dir=models, history_table=history, run_at="2025-01-02").collect()

    new = {r.account_id for r in score(pipeline.score_new_accounts)}
    scores = score(pipeline.score_accounts)
    active = {r.account_id for r in active_ids(Sources(spark, folder), "2025-01-01").collect()}
    assert {r.account_id for r in scores} == active and len(scores) == len(active) and new <= active
    assert score(pipeline.score_new_accounts) == []
    assert all(r.ltv >= 0 and 0 < r.churn < 1 and r.model_created_at.day == 1 and r.scored_at.day == 2 for r in scores)
    assert len({r.ltv for r in scores}) > len(scores) / 4
    assert len(pipeline.committed_runs(spark, models)) == 1
