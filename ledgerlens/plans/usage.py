"""Spending (usage) feature blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import measures as M
from ledgerlens.functions.time import age_window, days_between, ts_lit
from ledgerlens.operators.distinct import distinct_counts
from ledgerlens.operators.dominant import dominant_category
from ledgerlens.plans.population import (ACTIVITY_DAYS, DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY,
                                         active_accounts, active_ids, active_population_sql)
from ledgerlens.sources.tables import Sources, distinct_events, events

RECENT_USAGE_DAYS = 180


def qualifying_spends(src, cut=DEFAULT_CUT, window: tuple[int, int] | None = None) -> DataFrame:
    qualifies = (F.col("party_type") == 1) & (F.col("status_category") == 2) & (F.col("ts") <= ts_lit(cut))
    if window is not None:
        qualifies = qualifies & age_window("ts", cut, window[0], window[1])
    return events(src, "spends", qualifies)


def merchant_label():
    return (F.when(F.col("merchant_code") == -1, F.lit("No Merchant"))
             .when(F.col("merchant").isNull(), F.lit("Unlisted Merchant"))
             .otherwise(F.col("merchant")))


def usage_history_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    pop = active_ids(src, cut)
    spends = qualifying_spends(src, cut).join(pop, "account_id", "left_semi")
    return spends.select(
        "spend_id", "account_id", "ts", "amount", "usage_type", "usage_category", "currency",
        merchant_label().alias("merchant_label"),
        F.when(F.coalesce(F.col("is_card_not_present"), F.lit(True)), F.lit(1))
         .otherwise(F.lit(0)).cast("int").alias("card_not_present"),
        "is_fx")


def usage_history(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Qualifying spends of active accounts with merchant labels and flag defaults."""
    return usage_history_frame(Sources(spark, data_dir), cut)


def lifetime_usage_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    agg = qualifying_spends(src, cut).groupBy("account_id").agg(
        M.total("amount").alias("usage_sum"),
        F.count(F.lit(1)).alias("usage_count"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    pop = active_accounts(src, cut).select("account_id", "last_load_at")
    c = ts_lit(cut)
    return pop.join(agg, "account_id").select(
        "account_id", "usage_sum", "usage_count",
        days_between(F.col("_first"), c).alias("days_since_first_usage"),
        days_between(F.col("_last"), c).alias("days_since_last_usage"),
        F.abs(days_between(F.col("_last"), F.col("last_load_at"))).alias("load_usage_gap_days"),
        F.when(F.col("last_load_at") >= F.col("_last"), F.lit(1)).otherwise(F.lit(0))
        .cast("int").alias("load_after_usage"))


def lifetime_usage_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Lifetime spending of each active account and its timing against its last load."""
    return lifetime_usage_frame(Sources(spark, data_dir), cut)


def recent_usage_rows(src, cut=DEFAULT_CUT) -> DataFrame:
    """Qualifying spends within 180 calendar days before each account's last spend."""
    spends = qualifying_spends(src, cut)
    last = spends.groupBy("account_id").agg(F.max("ts").alias("_last_usage"))
    gap = days_between(F.col("ts"), F.col("_last_usage"))
    return spends.join(last, "account_id").where((gap >= 0) & (gap <= RECENT_USAGE_DAYS))


USAGE_CATEGORIES = ("Card", "Withdrawal", "Transfer")


def recent_usage_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    rows = recent_usage_rows(src, cut)
    cnp = F.coalesce(F.col("is_card_not_present"), F.lit(True))
    flags = {"card_not_present": cnp, "fx": F.col("is_fx"),
             "cross_country": F.col("is_cross_country"), "auto_withdrawal": F.col("is_auto_withdrawal")}
    aggs = [F.count(F.lit(1)).alias("ru_count")]
    aggs += [M.count_where(c).alias(f"ru_{k}_count") for k, c in flags.items()]
    aggs += [M.total("amount", F.coalesce(c, F.lit(False))).alias(f"ru_{k}_sum")
             for k, c in flags.items()]
    aggs += [M.count_where(F.col("amount") >= 0).alias("ru_nonnegative_count"),
             M.total("amount").alias("ru_sum"),
             F.avg(M.dbl("amount")).alias("ru_mean"),
             M.sample_sd("amount").alias("ru_sd"),
             M.maximum("amount").alias("ru_max"),
             M.shifted_geomean("amount").alias("ru_geomean")]
    for cat in USAGE_CATEGORIES:
        inc = F.col("usage_category") == cat
        k = cat.lower()
        aggs += [M.total("amount", inc).alias(f"ru_{k}_sum"),
                 F.coalesce(F.avg(F.when(inc, M.dbl("amount"))), F.lit(0.0)).alias(f"ru_{k}_mean"),
                 M.maximum("amount", inc, 0.0).alias(f"ru_{k}_max")]
    agg = rows.groupBy("account_id").agg(*aggs)
    counted = {"ru_type_count": "usage_type", "ru_merchant_count": "merchant", "ru_currency_count": "currency",
               "ru_country_count": "end_country"}
    different = distinct_counts(rows, "account_id", counted)
    out = active_ids(src, cut).join(agg, "account_id").join(different, "account_id", "left")
    found = {name: F.coalesce(name, F.lit(0)).alias(name) for name in counted}
    found["ru_diversity"] = (100.0 * found["ru_merchant_count"] / F.col("ru_count")).alias("ru_diversity")
    at = agg.columns.index("ru_nonnegative_count")
    return out.select(*agg.columns[:at], *found.values(), *agg.columns[at:])


def recent_usage_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Spending measures within 180 days of each active account's last spend."""
    return recent_usage_frame(Sources(spark, data_dir), cut)


def primary_usage_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    spends = qualifying_spends(src, cut, (0, ACTIVITY_DAYS)).where(F.col("amount") > 0)
    pop = active_ids(src, cut)
    dom = dominant_category(
        spends, ["account_id"],
        {"type": "usage_type", "category": "usage_category", "currency": "currency",
         "merchant": "merchant"},
        "amount", {"type": 50, "category": 50, "currency": 50, "merchant": 50}, "None")
    return pop.join(dom, "account_id").select(
        "account_id", *[f"{d}_{f}" for d in ("type", "category", "currency", "merchant")
                        for f in ("label", "share", "count")])


def primary_usage_categories(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Dominant usage type, category, currency and merchant over recent positive spends."""
    return primary_usage_frame(Sources(spark, data_dir), cut)


def floored_geomean_frame(src) -> DataFrame:
    spends = distinct_events(src.spends.where(
        (F.col("status_category") == 2) & F.col("amount").isNotNull()), "spend_id")
    g = F.exp(F.avg(F.log(F.greatest(M.dbl("amount"), F.lit(1.0)))))
    return spends.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.isnan(g) | (g == float("inf")), F.avg(M.dbl("amount"))).otherwise(g)
        .alias("geomean"))


def floored_geomean_spend(spark, data_dir) -> DataFrame:
    """Geometric mean of each account's completed spend amounts, floored at one."""
    return floored_geomean_frame(Sources(spark, data_dir))


FLOORED_GEOMEAN_SPEND_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY spend_id) AS rn FROM spends
                 WHERE status_category = 2 AND amount IS NOT NULL)
  WHERE rn = 1)
SELECT account_id, count(*) AS n,
  exp(avg(ln(greatest(CAST(amount AS DOUBLE), 1.0)))) AS geomean
FROM s
GROUP BY account_id
"""


LIFETIME_USAGE_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
ll AS (SELECT account_id, max(ts) AS last_load_at FROM r GROUP BY account_id),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY spend_id) AS rn FROM spends
                 WHERE party_type = 1 AND status_category = 2 AND ts <= {SQL_CUT})
  WHERE rn = 1 AND account_id IN (SELECT account_id FROM act)),
u AS (
  SELECT account_id, CAST(sum(amount) AS DOUBLE) AS usage_sum, count(*) AS usage_count,
    date_diff('day', min(ts), {SQL_CUT}) AS days_since_first_usage,
    date_diff('day', max(ts), {SQL_CUT}) AS days_since_last_usage, max(ts) AS last_usage
  FROM s GROUP BY account_id)
SELECT u.account_id, u.usage_sum, u.usage_count, u.days_since_first_usage,
  u.days_since_last_usage,
  abs(date_diff('day', ll.last_load_at, u.last_usage)) AS load_usage_gap_days,
  CAST(CASE WHEN ll.last_load_at >= u.last_usage THEN 1 ELSE 0 END AS INTEGER) AS load_after_usage
FROM u JOIN ll ON ll.account_id = u.account_id
"""


USAGE_HISTORY_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY spend_id) AS rn FROM spends
                 WHERE party_type = 1 AND status_category = 2 AND ts <= {SQL_CUT})
  WHERE rn = 1 AND account_id IN (SELECT account_id FROM act))
SELECT spend_id, account_id, ts, amount, usage_type, usage_category, currency,
  CASE WHEN merchant_code = -1 THEN 'No Merchant'
       WHEN merchant IS NULL THEN 'Unlisted Merchant'
       ELSE merchant END AS merchant_label,
  CAST(CASE WHEN is_card_not_present IS NULL OR is_card_not_present THEN 1 ELSE 0 END AS INTEGER)
    AS card_not_present,
  is_fx
FROM s
"""
