"""Engagement feature blocks: email, logins, support incidents, storefronts,
sales opportunities and internal movements.

Each block aggregates its events per account with built-in aggregates and
joins the small per-account result to the active population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import measures as M
from ledgerlens.functions.time import age_window, days_between, hours_between, ts_lit
from ledgerlens.operators.asof import latest_per_key
from ledgerlens.operators.dominant import most_frequent
from ledgerlens.plans.population import (ACTIVITY_DAYS, DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY,
                                         active_accounts, active_ids, active_population_sql)
from ledgerlens.sources.tables import Sources, events


def email_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    mails = events(src, "emails", (F.col("party_type") == 1) & F.coalesce(F.col("is_sent"), F.lit(False))
                   & (F.col("ts") <= ts_lit(cut)))
    opened = F.coalesce(F.col("is_opened"), F.lit(False))
    agg = mails.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("sent_count"),
        M.count_where(opened).alias("opened_count"),
        M.count_where(F.col("is_clicked")).alias("clicked_count"),
        F.stddev_pop(opened.cast("double")).alias("opened_sd"),
        F.max("ts").alias("_last"))
    pop = active_ids(src, cut)
    return pop.join(agg, "account_id", "left").select(
        "account_id",
        F.coalesce("sent_count", F.lit(0)).cast("long").alias("sent_count"),
        F.coalesce("opened_count", F.lit(0)).cast("long").alias("opened_count"),
        F.coalesce("clicked_count", F.lit(0)).cast("long").alias("clicked_count"),
        F.coalesce("opened_sd", F.lit(0.0)).alias("opened_sd"),
        F.coalesce(days_between(F.col("_last"), ts_lit(cut)), F.lit(-1))
        .cast("long").alias("days_since_last_email"))


def email_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Email engagement (sent, opened, clicked, recency) of each active account."""
    return email_frame(Sources(spark, data_dir), cut)


def login_events(src, cut=DEFAULT_CUT) -> DataFrame:
    logins = events(src, "logins", (F.col("party_type") == 1) & (F.col("ts") <= ts_lit(cut)))
    return logins.where(F.col("browser").isNotNull() & F.col("device").isNotNull()
                        & F.col("platform").isNotNull()).select(
        "account_id", "login_id", "ts",
        F.lower(F.trim("browser")).alias("browser"), F.lower(F.trim("device")).alias("device"),
        "platform")


def login_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    logins = login_events(src, cut)
    base = logins.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("login_count"),
        (hours_between(F.min("ts"), F.max("ts")) / 24.0).alias("span_days"),
        days_between(F.max("ts"), ts_lit(cut)).alias("days_since_last"),
        F.min_by(F.struct("browser", "device"), F.struct("ts", "login_id")).alias("_first"))
    modes = most_frequent(logins, ["account_id"], {"browser": "browser", "device": "device"})
    pop = active_ids(src, cut)
    return pop.join(base, "account_id").join(modes, "account_id").select(
        "account_id", "login_count", "span_days", "days_since_last",
        F.col("_first.browser").alias("first_browser"),
        F.col("_first.device").alias("first_device"),
        F.col("browser_mode").alias("modal_browser"), F.col("device_mode").alias("modal_device"),
        F.col("browser_distinct").alias("browser_count"),
        F.col("device_distinct").alias("device_count"))


def login_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """First and most frequent browser and device, login counts and recency."""
    return login_frame(Sources(spark, data_dir), cut)


def incident_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    inc = events(src, "incidents", (F.col("initiator") == 1) & (F.col("is_internal") == F.lit(False))
                 & F.col("resolution_flag").isin(0, 1) & age_window("ts", cut, 0, ACTIVITY_DAYS))
    base = inc.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        days_between(F.max("ts"), ts_lit(cut)).alias("days_since_last"),
        F.count_distinct("channel").cast("long").alias("channel_count"),
        F.count_distinct("subject").cast("long").alias("subject_count"),
        F.count_distinct("sub_subject").cast("long").alias("sub_subject_count"),
        F.count_distinct("department").cast("long").alias("department_count"))
    modes = most_frequent(inc, ["account_id"], {"channel": "channel"}, null_label="None")
    pop = active_ids(src, cut)
    return pop.join(base, "account_id").join(modes, "account_id").select(
        "account_id", "incident_count", "days_since_last", "channel_count", "subject_count",
        "sub_subject_count", "department_count",
        F.col("channel_mode").alias("modal_channel"),
        F.col("channel_freq").alias("modal_channel_count"))


def incident_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Customer-initiated support incidents in the 210 days before the cut."""
    return incident_frame(Sources(spark, data_dir), cut)


def store_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    stores = events(src, "storefronts", F.col("created_at") <= ts_lit(cut))
    recent = age_window("created_at", cut, 0, 30)
    agg = stores.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("store_count"),
        M.count_where(recent).alias("recent_store_count"),
        days_between(F.max("created_at"), ts_lit(cut)).alias("days_since_newest"),
        days_between(F.min("created_at"), ts_lit(cut)).alias("days_since_oldest"))
    pop = active_ids(src, cut)
    return pop.join(agg, "account_id", "left").select(
        "account_id",
        F.coalesce("store_count", F.lit(0)).cast("long").alias("store_count"),
        F.coalesce("recent_store_count", F.lit(0)).cast("long").alias("recent_store_count"),
        F.coalesce("days_since_newest", F.lit(-1)).cast("long").alias("days_since_newest"),
        F.coalesce("days_since_oldest", F.lit(-1)).cast("long").alias("days_since_oldest"))


def store_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Storefronts created by the cut, recent ones, and recency of newest and oldest."""
    return store_frame(Sources(spark, data_dir), cut)


OPPORTUNITY_DAYS = 420


def recent_opportunities(src, cut=DEFAULT_CUT) -> DataFrame:
    """The latest version of each opportunity, if it was changed lately."""
    opps = src.opportunities.where(F.col("modified_at") <= ts_lit(cut))
    latest = latest_per_key(opps, ["opportunity_id"], ["modified_at", "probability"])
    return latest.where(age_window("modified_at", cut, 0, OPPORTUNITY_DAYS))


def opportunity_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    recent = recent_opportunities(src, cut)
    base = recent.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("opp_count"),
        F.coalesce(F.avg("probability"), F.lit(0.0)).alias("mean_probability"),
        M.total("monthly_commitment_amount").alias("commitment_sum"),
        M.total("expected_volume_amount").alias("volume_sum"),
        M.total("expected_revenue_amount").alias("expected_revenue_sum"),
        M.total("forecast_revenue_amount").alias("forecast_revenue_sum"))
    stage = most_frequent(recent, ["parent_id"], {"stage": "stage"}, null_label="None")
    per_parent = base.join(stage.select("parent_id", F.col("stage_mode").alias("modal_stage")),
                           "parent_id")
    pop = active_accounts(src, cut, extra=["parent_id"]).select("account_id", "parent_id")
    out = pop.join(per_parent, "parent_id", "left")
    return out.select(
        "account_id",
        F.coalesce("opp_count", F.lit(-1)).cast("long").alias("opp_count"),
        *[F.coalesce(c, F.lit(-1.0)).alias(c) for c in
          ("mean_probability", "commitment_sum", "volume_sum", "expected_revenue_sum",
           "forecast_revenue_sum")],
        F.coalesce("modal_stage", F.lit("None")).alias("modal_stage"))


def opportunity_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Sales-opportunity measures of each active account's parent, inherited by the child."""
    return opportunity_frame(Sources(spark, data_dir), cut)


def transfer_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    pop = active_ids(src, cut)
    moves = events(src, "movements", (F.col("kind") == "consolidation") & (F.col("payer_type") == 1)
                   & age_window("ts", cut, 0, ACTIVITY_DAYS))
    # Membership is tested on the payer for both roles.
    moves = moves.join(pop.withColumnRenamed("account_id", "payer_id"), "payer_id", "left_semi")
    sent = moves.groupBy(F.col("payer_id").alias("account_id")).agg(
        M.total("amount").alias("sent_sum"), F.count(F.lit(1)).alias("sent_count"))
    received = moves.where(F.col("payee_id").isNotNull()).groupBy(
        F.col("payee_id").alias("account_id")).agg(
        M.total("amount").alias("received_sum"), F.count(F.lit(1)).alias("received_count"))
    out = pop.join(sent, "account_id", "left").join(received, "account_id", "left")
    return out.select(
        "account_id",
        F.coalesce("sent_sum", F.lit(0.0)).alias("sent_sum"),
        F.coalesce("sent_count", F.lit(0)).cast("long").alias("sent_count"),
        F.coalesce("received_sum", F.lit(0.0)).alias("received_sum"),
        F.coalesce("received_count", F.lit(0)).cast("long").alias("received_count"))


def transfer_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Consolidation transfers sent and received in the 210 days before the cut."""
    return transfer_frame(Sources(spark, data_dir), cut)


def conversion_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    moves = events(src, "movements", (F.col("kind") == "conversion") & F.col("amount").isNotNull()
                   & age_window("ts", cut, 0, ACTIVITY_DAYS))
    agg = moves.groupBy(F.col("payer_id").alias("account_id")).agg(
        M.total("amount").alias("conversion_sum"),
        F.count(F.lit(1)).alias("conversion_count"),
        M.shifted_geomean("amount").alias("conversion_geomean"))
    pop = active_ids(src, cut)
    return pop.join(agg, "account_id", "left").select(
        "account_id",
        F.coalesce("conversion_sum", F.lit(0.0)).alias("conversion_sum"),
        F.coalesce("conversion_count", F.lit(0)).cast("long").alias("conversion_count"),
        F.coalesce("conversion_geomean", F.lit(0.0)).alias("conversion_geomean"))


def conversion_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Currency conversions of each active account in the 210 days before the cut."""
    return conversion_frame(Sources(spark, data_dir), cut)


# ------------------------------------------------ DuckDB statements
# What the queries above return, stated over the source tables registered
# as views under their own names, at the default parameters.  Tests compare
# the Spark plans with them.
STORE_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
s AS (SELECT * FROM storefronts WHERE created_at <= {SQL_CUT})
SELECT a.account_id, count(s.store_id) AS store_count,
  count(s.store_id) FILTER (WHERE date_diff('day', CAST(s.created_at AS DATE), {SQL_CUT_DAY})
                            BETWEEN 0 AND 30) AS recent_store_count,
  coalesce(date_diff('day', CAST(max(s.created_at) AS DATE), {SQL_CUT_DAY}), -1) AS days_since_newest,
  coalesce(date_diff('day', CAST(min(s.created_at) AS DATE), {SQL_CUT_DAY}), -1) AS days_since_oldest
FROM act a LEFT JOIN s USING (account_id)
GROUP BY a.account_id
"""

CONVERSION_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
m AS (SELECT DISTINCT movement_id, payer_id, amount FROM movements
      WHERE kind = 'conversion' AND ts <= {SQL_CUT} AND amount IS NOT NULL
        AND date_diff('day', CAST(ts AS DATE), {SQL_CUT_DAY}) BETWEEN 0 AND 210)
SELECT a.account_id, coalesce(CAST(sum(m.amount) AS DOUBLE), 0) AS conversion_sum,
  count(m.movement_id) AS conversion_count,
  coalesce(exp(avg(ln(abs(CAST(m.amount AS DOUBLE)) + 1))), 0) AS conversion_geomean
FROM act a LEFT JOIN m ON m.payer_id = a.account_id
GROUP BY a.account_id
"""


EMAIL_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email_event_id) AS rn FROM emails
                 WHERE party_type = 1 AND is_sent AND ts <= {SQL_CUT})
  WHERE rn = 1),
agg AS (
  SELECT account_id, count(*) AS sent_count,
    count(*) FILTER (WHERE coalesce(is_opened, false)) AS opened_count,
    count(*) FILTER (WHERE coalesce(is_clicked, false)) AS clicked_count,
    stddev_pop(CASE WHEN coalesce(is_opened, false) THEN 1.0 ELSE 0.0 END) AS opened_sd,
    date_diff('day', max(ts), {SQL_CUT}) AS days_since_last_email
  FROM e GROUP BY account_id)
SELECT a.account_id, coalesce(g.sent_count, 0) AS sent_count,
  coalesce(g.opened_count, 0) AS opened_count, coalesce(g.clicked_count, 0) AS clicked_count,
  coalesce(g.opened_sd, 0) AS opened_sd,
  coalesce(g.days_since_last_email, -1) AS days_since_last_email
FROM act a LEFT JOIN agg g ON g.account_id = a.account_id
"""

TRANSFER_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movement_id) AS rn FROM movements
                 WHERE kind = 'consolidation' AND payer_type = 1 AND ts <= {SQL_CUT}
                   AND date_diff('day', CAST(ts AS DATE), {SQL_CUT_DAY}) BETWEEN 0 AND 210)
  WHERE rn = 1 AND payer_id IN (SELECT account_id FROM act)),
sx AS (SELECT payer_id AS account_id, sum(amount) AS ss, count(*) AS sc FROM m GROUP BY 1),
rx AS (SELECT payee_id AS account_id, sum(amount) AS rs, count(*) AS rc FROM m
       WHERE payee_id IS NOT NULL GROUP BY 1)
SELECT a.account_id, coalesce(CAST(sx.ss AS DOUBLE), 0) AS sent_sum,
  coalesce(sx.sc, 0) AS sent_count, coalesce(CAST(rx.rs AS DOUBLE), 0) AS received_sum,
  coalesce(rx.rc, 0) AS received_count
FROM act a LEFT JOIN sx ON sx.account_id = a.account_id
LEFT JOIN rx ON rx.account_id = a.account_id
"""


INCIDENT_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
i AS (
  SELECT * FROM incidents
  WHERE initiator = 1 AND is_internal = false AND resolution_flag IN (0, 1) AND ts <= {SQL_CUT}
    AND date_diff('day', CAST(ts AS DATE), {SQL_CUT_DAY}) BETWEEN 0 AND 210
    AND account_id IN (SELECT account_id FROM act)),
agg AS (
  SELECT account_id, count(*) AS incident_count,
    date_diff('day', max(ts), {SQL_CUT}) AS days_since_last,
    count(DISTINCT channel) AS channel_count, count(DISTINCT subject) AS subject_count,
    count(DISTINCT sub_subject) AS sub_subject_count,
    count(DISTINCT department) AS department_count
  FROM i GROUP BY account_id),
ch AS (SELECT account_id, channel, count(*) AS k FROM i WHERE channel IS NOT NULL
       GROUP BY account_id, channel),
top AS (
  SELECT account_id, channel, k FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY k DESC, channel) AS rn FROM ch)
  WHERE rn = 1)
SELECT g.*, coalesce(t.channel, 'None') AS modal_channel, coalesce(t.k, 0) AS modal_channel_count
FROM agg g LEFT JOIN top t ON t.account_id = g.account_id
"""


LOGIN_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
g AS (
  SELECT * FROM (
    SELECT login_id, account_id, ts, lower(trim(browser)) AS browser,
      lower(trim(device)) AS device, platform,
      row_number() OVER (PARTITION BY login_id) AS rn
    FROM logins WHERE party_type = 1 AND ts <= {SQL_CUT})
  WHERE rn = 1 AND browser IS NOT NULL AND device IS NOT NULL AND platform IS NOT NULL
    AND account_id IN (SELECT account_id FROM act)),
fst AS (
  SELECT account_id, browser AS first_browser, device AS first_device FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, login_id) AS k FROM g)
  WHERE k = 1),
mb AS (
  SELECT account_id, browser AS modal_browser FROM (
    SELECT account_id, browser,
      row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, browser) AS k
    FROM g GROUP BY account_id, browser)
  WHERE k = 1),
md AS (
  SELECT account_id, device AS modal_device FROM (
    SELECT account_id, device,
      row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, device) AS k
    FROM g GROUP BY account_id, device)
  WHERE k = 1),
agg AS (
  SELECT account_id, count(*) AS login_count,
    date_diff('hour', min(ts), max(ts)) / 24.0 AS span_days,
    date_diff('day', max(ts), {SQL_CUT}) AS days_since_last,
    count(DISTINCT browser) AS browser_count, count(DISTINCT device) AS device_count
  FROM g GROUP BY account_id)
SELECT agg.account_id, login_count, span_days, days_since_last, first_browser, first_device,
  modal_browser, modal_device, browser_count, device_count
FROM agg JOIN fst ON fst.account_id = agg.account_id
JOIN mb ON mb.account_id = agg.account_id
JOIN md ON md.account_id = agg.account_id
"""


OPPORTUNITY_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id
                                 ORDER BY modified_at DESC, probability DESC NULLS LAST) AS rn
    FROM opportunities WHERE modified_at <= {SQL_CUT})
  WHERE rn = 1 AND date_diff('day', CAST(modified_at AS DATE), {SQL_CUT_DAY}) BETWEEN 0 AND 420),
pp AS (
  SELECT parent_id, count(*) AS opp_count, coalesce(avg(probability), 0) AS mean_probability,
    coalesce(CAST(sum(monthly_commitment_amount) AS DOUBLE), 0) AS commitment_sum,
    coalesce(CAST(sum(expected_volume_amount) AS DOUBLE), 0) AS volume_sum,
    coalesce(CAST(sum(expected_revenue_amount) AS DOUBLE), 0) AS expected_revenue_sum,
    coalesce(CAST(sum(forecast_revenue_amount) AS DOUBLE), 0) AS forecast_revenue_sum
  FROM o GROUP BY parent_id),
st AS (
  SELECT parent_id, stage FROM (
    SELECT parent_id, stage,
      row_number() OVER (PARTITION BY parent_id ORDER BY count(*) DESC, stage) AS k
    FROM o WHERE stage IS NOT NULL GROUP BY parent_id, stage)
  WHERE k = 1),
pa AS (SELECT account_id, parent_id FROM parties
       WHERE account_id IN (SELECT account_id FROM act))
SELECT pa.account_id, coalesce(pp.opp_count, -1) AS opp_count,
  coalesce(pp.mean_probability, -1) AS mean_probability,
  coalesce(pp.commitment_sum, -1) AS commitment_sum, coalesce(pp.volume_sum, -1) AS volume_sum,
  coalesce(pp.expected_revenue_sum, -1) AS expected_revenue_sum,
  coalesce(pp.forecast_revenue_sum, -1) AS forecast_revenue_sum,
  coalesce(st.stage, 'None') AS modal_stage
FROM pa LEFT JOIN pp ON pp.parent_id = pa.parent_id
LEFT JOIN st ON st.parent_id = pa.parent_id
"""
