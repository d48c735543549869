"""Category features of active accounts: kinds of loads, subcategories, login platforms, sales opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import age_window
from ledgerlens.operators.dominant import dominant_category, most_frequent
from ledgerlens.plans.engagement import login_events, recent_opportunities
from ledgerlens.plans.population import (ACTIVITY_DAYS, DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY, active_accounts,
                                         active_population_sql, qualifying_loads)
from ledgerlens.plans.usage import qualifying_spends
from ledgerlens.sources.tables import Sources, distinct_events

LOAD_CATEGORIES = {"payout": "Payout", "billing": "Billing", "transfer": "Transfer", "top_up": "Top-up", "refund": "Refund"}


def category_detail_frame(src: Sources, cut: str = DEFAULT_CUT) -> DataFrame:
    kind = F.coalesce("load_category", F.lit(""))
    counts = [F.count(F.when(kind == value, 1)).alias(f"{name}_count") for name, value in LOAD_CATEGORIES.items()]
    other = F.count(F.when(~kind.isin(*LOAD_CATEGORIES.values()), 1)).alias("other_count")
    loads = qualifying_loads(src, cut, (0, ACTIVITY_DAYS)).groupBy("account_id").agg(*counts, other)

    spends = qualifying_spends(src, cut, (0, ACTIVITY_DAYS)).where(F.col("amount") > 0)
    usage = dominant_category(spends, ["account_id"], {"usage_subcategory": "usage_subcategory"}, "amount",
                              {"usage_subcategory": 50}, "None")
    fees = distinct_events(src.fees.where((F.col("party_type") == 1) & (F.col("amount") > 0)
                                          & age_window("ts", cut, 0, ACTIVITY_DAYS)), "fee_id")
    revenue = dominant_category(fees, ["account_id"], {"revenue_subcategory": "subcategory"}, "amount",
                                {"revenue_subcategory": 50}, "None or Other")

    logins = login_events(src, cut).withColumn("platform", F.lower(F.trim("platform")))
    first = logins.groupBy("account_id").agg(F.min_by("platform", F.struct("ts", "login_id")).alias("first_platform"))
    platforms = first.join(most_frequent(logins, ["account_id"], {"platform": "platform"}), "account_id")

    sales = most_frequent(recent_opportunities(src, cut), ["parent_id"],
                          {"type": "opportunity_type", "status": "diligence_status"}, null_label="None")
    out = active_accounts(src, cut, extra=["parent_id"]).select("account_id", "parent_id").join(loads, "account_id")
    for part in (usage, revenue, platforms):
        out = out.join(part, "account_id", "left")
    out = out.join(sales, "parent_id", "left")

    def found(column: str, default: object, name: str | None = None):
        return F.coalesce(column, F.lit(default)).alias(name or column)

    dominant = [found(f"{d}_{c}", v) for d, none in (("usage_subcategory", "None"), ("revenue_subcategory", "None or Other"))
                for c, v in (("label", none), ("share", 0.0), ("count", 0))]
    return out.select(
        "account_id", *[f"{name}_count" for name in LOAD_CATEGORIES], "other_count", *dominant,
        found("first_platform", "None"), found("platform_mode", "None", "modal_platform"),
        found("platform_distinct", -1, "platform_count"), found("type_mode", "None", "modal_opportunity_type"),
        found("status_mode", "None", "modal_diligence_status"))


def category_detail_features(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load counts by category, main subcategories, login platforms and the parent's opportunities, per active account."""
    return category_detail_frame(Sources(spark, data_dir), cut)


def _dominant_sql(name: str, source: str, column: str, none: str) -> str:
    return f"""
{name}_s AS (SELECT account_id, {column} AS v, sum(amount) AS s FROM {source} GROUP BY 1, 2),
{name} AS (SELECT account_id, 100.0 * max(s)::DOUBLE / sum(s)::DOUBLE AS share, count(*) AS n,
  coalesce(first(v ORDER BY s DESC, v NULLS LAST), '{none}') AS top FROM {name}_s GROUP BY 1)"""


CATEGORY_DETAIL_FEATURES_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
s AS (SELECT DISTINCT spend_id, account_id, usage_subcategory, amount FROM spends
      WHERE party_type = 1 AND status_category = 2 AND amount > 0 AND ts <= {SQL_CUT}
        AND date_diff('day', ts::DATE, {SQL_CUT_DAY}) <= 210),
f AS (SELECT DISTINCT fee_id, account_id, subcategory, amount FROM fees
      WHERE party_type = 1 AND amount > 0 AND ts <= {SQL_CUT} AND date_diff('day', ts::DATE, {SQL_CUT_DAY}) <= 210),
{_dominant_sql("us", "s", "usage_subcategory", "None")},
{_dominant_sql("rs", "f", "subcategory", "None or Other")},
lc AS (SELECT account_id, count(*) FILTER (load_category = 'Payout') AS payout_count,
         count(*) FILTER (load_category = 'Billing') AS billing_count,
         count(*) FILTER (load_category = 'Transfer') AS transfer_count,
         count(*) FILTER (load_category = 'Top-up') AS top_up_count,
         count(*) FILTER (load_category = 'Refund') AS refund_count, count(*) AS n FROM r GROUP BY 1),
g AS (SELECT DISTINCT login_id, account_id, ts, lower(trim(platform)) AS platform FROM logins
      WHERE party_type = 1 AND ts <= {SQL_CUT} AND browser IS NOT NULL AND device IS NOT NULL AND platform IS NOT NULL),
g1 AS (SELECT account_id, first(platform ORDER BY ts, login_id) AS first_platform,
         count(DISTINCT platform) AS platform_count FROM g GROUP BY 1),
g2 AS (SELECT account_id, platform AS modal_platform FROM g GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, platform) = 1),
o AS (SELECT * FROM (SELECT * FROM opportunities WHERE modified_at <= {SQL_CUT}
        QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modified_at DESC, probability DESC NULLS LAST) = 1)
      WHERE date_diff('day', modified_at::DATE, {SQL_CUT_DAY}) <= 420),
o1 AS (SELECT parent_id, opportunity_type AS v FROM o GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY count(opportunity_type) DESC, v NULLS LAST) = 1),
o2 AS (SELECT parent_id, diligence_status AS v FROM o GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY count(diligence_status) DESC, v NULLS LAST) = 1)
SELECT a.account_id, payout_count, billing_count, transfer_count, top_up_count, refund_count,
  lc.n - payout_count - billing_count - transfer_count - top_up_count - refund_count AS other_count,
  CASE WHEN us.n IS NULL THEN 'None' WHEN us.share <= 50 THEN 'Multi' ELSE us.top END AS usage_subcategory_label,
  coalesce(us.share, 0) AS usage_subcategory_share, coalesce(us.n, 0) AS usage_subcategory_count,
  CASE WHEN rs.n IS NULL THEN 'None or Other' WHEN rs.share <= 50 THEN 'Multi' ELSE rs.top END AS revenue_subcategory_label,
  coalesce(rs.share, 0) AS revenue_subcategory_share, coalesce(rs.n, 0) AS revenue_subcategory_count,
  coalesce(first_platform, 'None') AS first_platform, coalesce(modal_platform, 'None') AS modal_platform,
  coalesce(platform_count, -1) AS platform_count, coalesce(o1.v, 'None') AS modal_opportunity_type,
  coalesce(o2.v, 'None') AS modal_diligence_status
FROM act a JOIN parties p USING (account_id) JOIN lc USING (account_id) LEFT JOIN us USING (account_id)
LEFT JOIN rs USING (account_id) LEFT JOIN g1 USING (account_id) LEFT JOIN g2 USING (account_id)
LEFT JOIN o1 ON o1.parent_id = p.parent_id LEFT JOIN o2 ON o2.parent_id = p.parent_id
"""
