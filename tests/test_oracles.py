"""Spark plans against independent DuckDB statements, on real tables and the
small table copy with nulls, repeated rows and repeated keys."""

import duckdb
import pytest

from ledgerlens.plans import (categories, cohorts, drift, engagement, late_data, loads,
                              payers, profile, readiness, revenue, seasons, segments, survival,
                              usage)
from ledgerlens.sources.tables import SOURCE_TABLES
from ledgerlens.streaming import ledger, merge
from tests.compare import assert_same

QUERIES = {
    "active_load_features": (loads.active_load_features, loads.ACTIVE_LOAD_FEATURES_SQL),
    "value_tier": (loads.value_tier, loads.VALUE_TIER_SQL),
    "trailing_revenue": (revenue.trailing_revenue, revenue.TRAILING_REVENUE_SQL),
    "ltv_label": (revenue.ltv_label, revenue.LTV_LABEL_SQL),
    "churn_label": (loads.churn_label, loads.CHURN_LABEL_SQL),
    "volume_and_next_year_revenue": (segments.volume_and_next_year_revenue,
                                     segments.VOLUME_AND_NEXT_YEAR_REVENUE_SQL),
    "store_features": (engagement.store_features, engagement.STORE_FEATURES_SQL),
    "conversion_features": (engagement.conversion_features, engagement.CONVERSION_FEATURES_SQL),
    "age_years": (profile.age_years, profile.AGE_YEARS_SQL),
    "upsert_latest_scores": (merge.upsert_latest_scores, merge.UPSERT_LATEST_SCORES_SQL),
    "floored_geomean_spend": (usage.floored_geomean_spend, usage.FLOORED_GEOMEAN_SPEND_SQL),
    "smoothed_daily_revenue": (revenue.smoothed_daily_revenue,
                               revenue.SMOOTHED_DAILY_REVENUE_SQL),
    "email_parts": (profile.email_parts_query, profile.EMAIL_PARTS_SQL),
    "clean_labels": (profile.clean_labels, profile.CLEAN_LABELS_SQL),
    "first_day_loads": (loads.first_day_loads, loads.FIRST_DAY_LOADS_SQL),
    "lifetime_load_features": (loads.lifetime_load_features, loads.LIFETIME_LOAD_FEATURES_SQL),
    "email_features": (engagement.email_features, engagement.EMAIL_FEATURES_SQL),
    "transfer_features": (engagement.transfer_features, engagement.TRANSFER_FEATURES_SQL),
    "incident_features": (engagement.incident_features, engagement.INCIDENT_FEATURES_SQL),
    "tenure_band": (profile.tenure_band, profile.TENURE_BAND_SQL),
    "monthly_load_features": (loads.monthly_load_features, loads.MONTHLY_LOAD_FEATURES_SQL),
    "assign_segments": (segments.assign_segments, segments.ASSIGN_SEGMENTS_SQL),
    "registration_calendar": (profile.registration_calendar, profile.REGISTRATION_CALENDAR_SQL),
    "lifetime_usage_features": (usage.lifetime_usage_features, usage.LIFETIME_USAGE_FEATURES_SQL),
    "usage_history": (usage.usage_history, usage.USAGE_HISTORY_SQL),
    "login_features": (engagement.login_features, engagement.LOGIN_FEATURES_SQL),
    "route_segments": (segments.route_segments, segments.ROUTE_SEGMENTS_SQL),
    "opportunity_features": (engagement.opportunity_features,
                             engagement.OPPORTUNITY_FEATURES_SQL),
    "trainable_segments": (segments.trainable_segments, segments.TRAINABLE_SEGMENTS_SQL),
    "late_data_rescore": (late_data.late_data_rescore, late_data.LATE_DATA_RESCORE_SQL),
    "cohort_revenue_curves": (cohorts.cohort_revenue_curves, cohorts.COHORT_REVENUE_CURVES_SQL),
    "score_drift": (drift.score_drift, drift.SCORE_DRIFT_SQL),
    "category_detail_features": (categories.category_detail_features, categories.CATEGORY_DETAIL_FEATURES_SQL),
    "account_day_ledger": (ledger.account_day_ledger, ledger.ACCOUNT_DAY_LEDGER_SQL),
    "source_readiness": (readiness.source_readiness, readiness.SOURCE_READINESS_SQL),
    "churn_survival": (survival.churn_survival, survival.CHURN_SURVIVAL_SQL),
    "payer_value": (payers.payer_value, payers.PAYER_VALUE_SQL),
    "panel_seasons": (seasons.panel_seasons, seasons.PANEL_SEASONS_SQL),
    "quantile_bins": (segments.quantile_bins, segments.QUANTILE_BINS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    query, sql = QUERIES[name]
    df = query(spark, path)
    cols = df.columns
    got = df.collect()
    con = duck(path)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    assert_same([r.asDict() for r in got], want, cols)
