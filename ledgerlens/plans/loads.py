"""Feature blocks over incoming payments (loads).

Every block is one pass of built-in aggregates per account, joined to the
active population *after* aggregating, so the hot account is reduced by
map-side combine before any shuffle on the account key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import measures as M
from ledgerlens.functions.time import (age_window, day_number, days_between,
                                       hours_between, ts_lit)
from ledgerlens.operators.dominant import dominant_category
from ledgerlens.plans.population import (ACTIVITY_DAYS, DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY,
                                         active_accounts, active_population_sql, eligible_parties,
                                         qualifying_loads)
from ledgerlens.sources.tables import Sources

def _cross():
    """Payer and payee country both known and different."""
    return (F.col("payer_country").isNotNull() & F.col("payee_country").isNotNull()
            & (F.col("payer_country") != F.col("payee_country")))


def _month():
    return F.trunc(F.col("ts").cast("date"), "month")


def active_load_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    recent = qualifying_loads(src, cut, (0, ACTIVITY_DAYS))
    req = F.col("request_id").isNotNull()
    agg = recent.groupBy("account_id").agg(
        F.max("ts").alias("last_load_at"),
        F.min("ts").alias("_first_ts"),
        F.count(F.lit(1)).alias("load_count"),
        M.total("amount").alias("load_sum"),
        M.sample_sd("amount").alias("load_sd"),
        M.shifted_geomean("amount").alias("load_geomean"),
        M.smoothed_cv("amount").alias("load_cv"),
        M.maximum("amount").alias("load_max"),
        M.count_where(_cross()).alias("cross_country_count"),
        F.count_distinct(_month()).alias("active_months"),
        M.count_where(req).alias("request_count"),
        M.total("amount", req).alias("request_sum"))
    pop = eligible_parties(src, cut).select("account_id")
    c = ts_lit(cut)
    return agg.join(pop, "account_id").select(
        "account_id", "last_load_at",
        hours_between(F.col("_first_ts"), c).alias("hours_since_first"),
        hours_between(F.col("last_load_at"), c).alias("hours_since_last"),
        "load_count", "load_sum", "load_sd", "load_geomean", "load_cv", "load_max",
        "cross_country_count", F.col("active_months").cast("long").alias("active_months"),
        "request_count", "request_sum")


def active_load_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Active accounts at the cut with a summary of their last 210 days of loads."""
    return active_load_frame(Sources(spark, data_dir), cut)


def value_tier_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    recent = qualifying_loads(src, cut, (0, ACTIVITY_DAYS))
    # The greatest (ts, value) struct holds the max value among rows tied on ts;
    # nulls sort lowest, so a null only remains when all tied rows are null.
    agg = recent.groupBy("account_id").agg(
        F.max(F.struct("ts", "value_segment")).alias("vs"),
        F.max(F.struct("ts", "tier")).alias("tr"))
    pop = eligible_parties(src, cut).select("account_id")
    return agg.join(pop, "account_id").select(
        "account_id",
        F.coalesce(F.col("vs.value_segment"), F.lit(-1)).cast("int").alias("value_segment"),
        F.coalesce(F.col("tr.tier"), F.lit(-1)).cast("int").alias("tier"))


def value_tier(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Value segment and tier from each active account's latest qualifying load."""
    return value_tier_frame(Sources(spark, data_dir), cut)


def vertical_rule(vertical_col: str = "payer_vertical", country_col: str = "country"):
    """Payer vertical after the regional recoding (first matching rule)."""
    v = F.trim(F.col(vertical_col))
    country = F.col(country_col)
    return (F.when((v == "VIP") & country.isNotNull(), F.concat(F.lit("VIP "), country))
             .when((v == "Marketplace Sellers") & country.isNotNull(),
                   F.concat(F.lit("Sellers "), country))
             .when(v.isin("Affiliates", "Advertising"), F.lit("Affiliates"))
             .otherwise(F.coalesce(v, F.lit("Unknown"))))


def load_history_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    """Qualifying loads of active accounts up to the cut, with the recoded vertical."""
    pop = active_accounts(src, cut, extra=["country"]).select("account_id", "country")
    loads = qualifying_loads(src, cut)
    return loads.join(pop, "account_id").select(
        "load_id", "account_id", "ts", "amount", vertical_rule().alias("vertical"))


def load_vertical(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Each qualifying load of active accounts labelled with its recoded payer vertical."""
    return load_history_frame(Sources(spark, data_dir), cut)


def first_day_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    pop = active_accounts(src, cut)
    loads = qualifying_loads(src, cut).select("account_id", "ts", "amount")
    joined = loads.join(pop.select("account_id", "first_load_at"), "account_id").where(
        (F.col("ts") >= F.col("first_load_at"))
        & (hours_between(F.col("first_load_at"), F.col("ts")) <= 24))
    agg = joined.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("first_day_count"), M.total("amount").alias("first_day_sum"))
    return pop.select("account_id").join(agg, "account_id", "left").select(
        "account_id", F.coalesce("first_day_count", F.lit(0)).cast("long").alias("first_day_count"),
        F.coalesce("first_day_sum", F.lit(0.0)).alias("first_day_sum"))


def first_day_loads(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Count and sum of qualifying loads within 24 hour boundaries of the first load."""
    return first_day_frame(Sources(spark, data_dir), cut)


def lifetime_load_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    loads = qualifying_loads(src, cut)
    agg = loads.groupBy("account_id").agg(
        F.min("ts").alias("_first_ts"),
        F.count(F.lit(1)).alias("lt_count"),
        M.total("amount").alias("lt_sum"),
        M.sample_sd("amount").alias("lt_sd"),
        M.shifted_geomean("amount").alias("lt_geomean"),
        M.smoothed_cv("amount").alias("lt_cv"),
        M.maximum("amount").alias("lt_max"),
        M.count_where(_cross()).alias("lt_cross_country_count"),
        F.count_distinct(_month()).cast("long").alias("lt_active_months"),
        M.count_where(F.col("is_in_network")).alias("lt_in_network_count"))
    pop = active_accounts(src, cut).select("account_id")
    return agg.join(pop, "account_id").select(
        "account_id", days_between(F.col("_first_ts"), ts_lit(cut)).alias("days_since_first"),
        "lt_count", "lt_sum", "lt_sd", "lt_geomean", "lt_cv", "lt_max",
        "lt_cross_country_count", "lt_active_months", "lt_in_network_count")


def lifetime_load_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Lifetime summary of each active account's qualifying loads up to the cut."""
    return lifetime_load_frame(Sources(spark, data_dir), cut)


MONTH_BUCKETS = ((1, 0, 30), (2, 31, 60), (3, 61, 90), (4, 91, 120), (5, 121, 150),
                 (6, 151, 180))


def monthly_load_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    loads = qualifying_loads(src, cut, (0, 180))
    age = day_number(ts_lit(cut)) - day_number("ts")
    loads = loads.withColumn("_age", age)
    aggs = []
    for b, lo, hi in MONTH_BUCKETS:
        inb = (F.col("_age") >= lo) & (F.col("_age") <= hi)
        if b <= 3:
            aggs += [M.count_where(inb).alias(f"b{b}_count"),
                     M.total("amount", inb).alias(f"b{b}_sum"),
                     M.sample_sd("amount", inb).alias(f"b{b}_sd"),
                     M.maximum("amount", inb, 0.0).alias(f"b{b}_max"),
                     M.shifted_geomean("amount", inb).alias(f"b{b}_geomean"),
                     M.count_where(inb & F.col("is_in_network")).alias(f"b{b}_in_network_count")]
        else:
            aggs.append(M.total("amount", inb).alias(f"b{b}_sum"))
    agg = loads.groupBy("account_id").agg(*aggs)
    pop = active_accounts(src, cut).select("account_id")
    out = pop.join(agg, "account_id", "left")
    filled = []
    for f in agg.columns:
        if f == "account_id":
            continue
        if f.endswith("_sd"):
            filled.append(F.coalesce(F.col(f), F.lit(-1.0)).alias(f))
        elif f.endswith("_count"):
            filled.append(F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f))
        else:
            filled.append(F.coalesce(F.col(f), F.lit(0.0)).alias(f))
    return out.select("account_id", *filled)


def monthly_load_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Load measures in 30-day age buckets before the cut."""
    return monthly_load_frame(Sources(spark, data_dir), cut)


def primary_load_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    pop = active_accounts(src, cut)
    loads = qualifying_loads(src, cut).select(
        "account_id", "ts", "amount", "payer_vertical", "payer_name", "load_type")
    anchored = loads.join(pop.select("account_id", "last_load_at"), "account_id").where(
        (days_between(F.col("ts"), F.col("last_load_at")) >= 0)
        & (days_between(F.col("ts"), F.col("last_load_at")) <= ACTIVITY_DAYS))
    dom = dominant_category(
        anchored, ["account_id"],
        {"vertical": "payer_vertical", "payer": "payer_name", "load_type": "load_type"},
        "amount", {"vertical": 75, "payer": 50, "load_type": 0}, "Other")
    return dom.select("account_id",
                      "vertical_label", "vertical_share", "vertical_count",
                      "payer_label", "payer_share", "payer_count",
                      "load_type_label", "load_type_share", "load_type_count")


def primary_load_categories(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Dominant payer vertical, payer and load type in the 210 days before the last load."""
    return primary_load_frame(Sources(spark, data_dir), cut)


def category_profile_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    pop = active_accounts(src, cut).select("account_id")
    loads = qualifying_loads(src, cut, (0, ACTIVITY_DAYS)).join(pop, "account_id")
    cat = F.coalesce(F.col("load_category"), F.lit("None"))
    per = loads.groupBy(cat.alias("load_category")).agg(
        F.count_distinct("account_id").alias("accounts"),
        F.sum("amount").alias("amount"))
    # The totals are one row (a distributed aggregate), used as literals.
    all_accounts, all_amount = loads.agg(
        F.count_distinct("account_id"), F.sum("amount").cast("double")).first()
    acc_total = F.lit(all_accounts).cast("double")
    amt_total = F.lit(all_amount).cast("double")
    return per.select(
        "load_category", F.col("accounts").cast("long").alias("accounts"),
        F.try_divide(100.0 * F.col("accounts"), acc_total).alias("pct_accounts"),
        F.col("amount").cast("double").alias("amount"),
        F.try_divide(100.0 * F.col("amount").cast("double"), amt_total).alias("pct_amount"))


def category_profile(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Share of active accounts and of recent volume per load category."""
    return category_profile_frame(Sources(spark, data_dir), cut)


def churn_label_frame(src, cut=DEFAULT_CUT, days: int = 90, accounts: DataFrame | None = None) -> DataFrame:
    """(account_id, churn_<days>) of the accounts given, by default those active at the cut."""
    from ledgerlens.functions.time import days_after_window
    pop = accounts if accounts is not None else active_accounts(src, cut).select("account_id")
    later = src.loads.where((F.col("party_type") == 1) & (F.col("status_category") == 2)
                            & (F.col("amount") > 1) & days_after_window("ts", cut, 1, days))
    kept = later.select("account_id").distinct().withColumn("_loaded", F.lit(1))
    return pop.join(kept, "account_id", "left").select(
        "account_id", F.when(F.col("_loaded").isNull(), F.lit(1)).otherwise(F.lit(0))
        .cast("int").alias(f"churn_{days}"))


def churn_label(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """1 for active accounts without a qualifying load on days 1..90 after the cut."""
    return churn_label_frame(Sources(spark, data_dir), cut)


# ------------------------------------------------ DuckDB statements
# What the queries above return, stated over the source tables registered
# as views under their own names, at the default parameters.  Tests compare
# the Spark plans with them.
ACTIVE_LOAD_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)}
SELECT r.account_id, max(ts) AS last_load_at,
  date_diff('hour', min(ts), {SQL_CUT}) AS hours_since_first,
  date_diff('hour', max(ts), {SQL_CUT}) AS hours_since_last,
  count(*) AS load_count, CAST(sum(amount) AS DOUBLE) AS load_sum,
  coalesce(stddev_samp(CAST(amount AS DOUBLE)), -1) AS load_sd,
  exp(avg(ln(abs(CAST(amount AS DOUBLE)) + 1))) AS load_geomean,
  coalesce(stddev_samp(CAST(amount AS DOUBLE)) / (abs(avg(CAST(amount AS DOUBLE))) + 1), -1)
    AS load_cv,
  CAST(max(amount) AS DOUBLE) AS load_max,
  count(*) FILTER (WHERE payer_country IS NOT NULL AND payee_country IS NOT NULL
                   AND payer_country <> payee_country) AS cross_country_count,
  count(DISTINCT date_trunc('month', ts)) AS active_months,
  count(*) FILTER (WHERE request_id IS NOT NULL) AS request_count,
  coalesce(CAST(sum(amount) FILTER (WHERE request_id IS NOT NULL) AS DOUBLE), 0) AS request_sum
FROM r JOIN act USING (account_id)
GROUP BY r.account_id
"""

VALUE_TIER_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
last AS (SELECT account_id, max(ts) AS m FROM r GROUP BY account_id)
SELECT a.account_id,
  CAST(coalesce(max(r.value_segment), -1) AS INTEGER) AS value_segment,
  CAST(coalesce(max(r.tier), -1) AS INTEGER) AS tier
FROM act a JOIN last l USING (account_id)
JOIN r ON r.account_id = a.account_id AND r.ts = l.m
GROUP BY a.account_id
"""

CHURN_LABEL_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)}
SELECT a.account_id,
  CASE WHEN EXISTS (SELECT 1 FROM loads l WHERE l.account_id = a.account_id
                    AND l.party_type = 1 AND l.status_category = 2 AND l.amount > 1
                    AND date_diff('day', {SQL_CUT_DAY}, CAST(l.ts AS DATE)) BETWEEN 1 AND 90)
       THEN 0 ELSE 1 END AS churn_90
FROM act a
"""


FIRST_DAY_LOADS_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
fd AS (
  SELECT q.account_id, count(*) AS c, sum(q.amount) AS s
  FROM q JOIN act a ON q.account_id = a.account_id
  WHERE q.ts >= a.first_load_at AND date_diff('hour', a.first_load_at, q.ts) <= 24
  GROUP BY q.account_id)
SELECT a.account_id, coalesce(fd.c, 0) AS first_day_count,
  coalesce(CAST(fd.s AS DOUBLE), 0) AS first_day_sum
FROM act a LEFT JOIN fd ON fd.account_id = a.account_id
"""

LIFETIME_LOAD_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)}
SELECT a.account_id,
  date_diff('day', min(q.ts), {SQL_CUT}) AS days_since_first,
  count(*) AS lt_count, CAST(sum(q.amount) AS DOUBLE) AS lt_sum,
  coalesce(stddev_samp(CAST(q.amount AS DOUBLE)), -1) AS lt_sd,
  exp(avg(ln(abs(CAST(q.amount AS DOUBLE)) + 1))) AS lt_geomean,
  coalesce(stddev_samp(CAST(q.amount AS DOUBLE)) / (abs(avg(CAST(q.amount AS DOUBLE))) + 1), -1)
    AS lt_cv,
  CAST(max(q.amount) AS DOUBLE) AS lt_max,
  count(*) FILTER (WHERE q.payer_country IS NOT NULL AND q.payee_country IS NOT NULL
                   AND q.payer_country <> q.payee_country) AS lt_cross_country_count,
  count(DISTINCT date_trunc('month', q.ts)) AS lt_active_months,
  count(*) FILTER (WHERE q.is_in_network) AS lt_in_network_count
FROM act a JOIN q ON q.account_id = a.account_id
GROUP BY a.account_id
"""



def _bucket_sql(name: str, lo: int, hi: int, full: bool) -> str:
    """Aggregates of one age bucket for the monthly statement."""
    w = f"FILTER (WHERE age BETWEEN {lo} AND {hi})"
    if not full:
        return f"coalesce(sum(v) {w}, 0) AS {name}_sum"
    return (f"count(*) {w} AS {name}_count, coalesce(sum(v) {w}, 0) AS {name}_sum, "
            f"coalesce(stddev_samp(v) {w}, -1) AS {name}_sd, "
            f"coalesce(max(v) {w}, 0) AS {name}_max, "
            f"coalesce(exp(avg(ln(abs(v) + 1)) {w}), 0) AS {name}_geomean, "
            f"count(*) FILTER (WHERE age BETWEEN {lo} AND {hi} AND is_in_network) "
            f"AS {name}_in_network_count")


MONTHLY_LOAD_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
x AS (
  SELECT account_id, is_in_network, CAST(amount AS DOUBLE) AS v,
    date_diff('day', CAST(ts AS DATE), {SQL_CUT_DAY}) AS age
  FROM q)
SELECT a.account_id,
  {_bucket_sql("b1", 0, 30, True)},
  {_bucket_sql("b2", 31, 60, True)},
  {_bucket_sql("b3", 61, 90, True)},
  {_bucket_sql("b4", 91, 120, False)},
  {_bucket_sql("b5", 121, 150, False)},
  {_bucket_sql("b6", 151, 180, False)}
FROM act a LEFT JOIN x ON x.account_id = a.account_id
GROUP BY a.account_id
"""
