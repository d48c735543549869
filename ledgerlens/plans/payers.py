"""What each payer brings, and what would be lost without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import age_window
from ledgerlens.operators.asof import latest_per_key
from ledgerlens.plans.population import (ACTIVITY_DAYS, DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY, active_ids,
                                         active_population_sql, qualifying_loads)
from ledgerlens.plans.profile import CLEAN_LABELS_SQL, clean_labels_frame
from ledgerlens.sources.tables import Sources, distinct_events


def dependence_frame(paid: DataFrame) -> DataFrame:
    """(account_id, payer_id) where one payer brings more than half of an account's volume.

    `paid` holds the volume of each account and payer. Only the largest payer can
    bring more than half, so no account's payers need to stand in one group.
    """
    named = F.when(F.col("payer_id").isNotNull(), F.struct("volume", "payer_id"))
    top = paid.groupBy("account_id").agg(F.sum("volume").alias("total"), F.max(named).alias("top"))
    return top.where(F.col("top.volume") * 2 > F.col("total")).select("account_id", "top.payer_id")


def payer_value_frame(src: Sources, cut: str = DEFAULT_CUT) -> DataFrame:
    active = active_ids(src, cut)
    paid = qualifying_loads(src, cut, (0, ACTIVITY_DAYS)).groupBy("account_id", "payer_id").agg(
        F.sum("amount").alias("volume")).join(active, "account_id")
    volume = paid.where(F.col("payer_id").isNotNull()).groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("volume").alias("volume"))
    fees = distinct_events(src.fees.where((F.col("party_type") == 1) & F.col("loader_id").isNotNull()
                                          & age_window("ts", cut, 0, ACTIVITY_DAYS)), "fee_id")
    revenue = fees.groupBy("account_id", F.col("loader_id").alias("payer_id")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")).join(active, "account_id").groupBy("payer_id").agg(
        F.sum("revenue").alias("fee_revenue"))

    scores = latest_per_key(src.score_history.where(age_window("scored_at", cut, 0, ACTIVITY_DAYS)), ["account_id"],
                            ["scored_at", "updated_at", "ltv"], ["ltv"])
    value = F.when(F.col("ltv") != -1, F.col("ltv")).otherwise(0.0)  # -1 stands for no score
    at_risk = dependence_frame(paid).join(scores, "account_id", "left").groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("dependent_accounts"), F.sum(value).alias("value_at_risk"))
    names = clean_labels_frame(src).select("payer_id", F.col("clean_name").alias("payer_name"))
    found = volume.join(revenue, "payer_id", "full").join(at_risk, "payer_id", "left").join(names, "payer_id", "left")
    return found.select(
        "payer_id", F.coalesce("payer_name", F.lit("")).alias("payer_name"),
        *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in (
            ("accounts", "long"), ("volume", "double"), ("fee_revenue", "double"), ("dependent_accounts", "long"),
            ("value_at_risk", "double"))])


def payer_value(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Accounts, volume, fee revenue and dependent value of each payer in the 210 days before the cut."""
    return payer_value_frame(Sources(spark, data_dir), cut)


PAYER_VALUE_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
l AS (SELECT account_id, payer_id, amount FROM r WHERE account_id IN (SELECT account_id FROM act)),
f AS (SELECT DISTINCT fee_id, account_id, loader_id, coalesce(amount, 0) AS amount FROM fees
      WHERE party_type = 1 AND ts <= {SQL_CUT} AND date_diff('day', ts::DATE, {SQL_CUT_DAY}) BETWEEN 0 AND 210
        AND account_id IN (SELECT account_id FROM act)),
h AS (SELECT account_id, ltv FROM score_history
      WHERE scored_at <= {SQL_CUT} AND date_diff('day', scored_at::DATE, {SQL_CUT_DAY}) BETWEEN 0 AND 210
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY scored_at DESC, updated_at DESC, ltv DESC NULLS LAST) = 1),
d AS (SELECT account_id, payer_id FROM l JOIN (SELECT account_id, sum(amount) AS total FROM l GROUP BY 1) USING (account_id)
      GROUP BY account_id, payer_id, total HAVING sum(amount) * 2 > total),
n AS ({CLEAN_LABELS_SQL}),
p AS (SELECT payer_id FROM l WHERE payer_id IS NOT NULL UNION SELECT loader_id FROM f WHERE loader_id IS NOT NULL)
SELECT payer_id, coalesce((SELECT clean_name FROM n WHERE n.payer_id = p.payer_id), '') AS payer_name,
  (SELECT count(DISTINCT account_id) FROM l WHERE l.payer_id = p.payer_id) AS accounts,
  coalesce((SELECT sum(amount) FROM l WHERE l.payer_id = p.payer_id), 0)::DOUBLE AS volume,
  coalesce((SELECT sum(amount) FROM f WHERE f.loader_id = p.payer_id), 0)::DOUBLE AS fee_revenue,
  (SELECT count(*) FROM d WHERE d.payer_id = p.payer_id) AS dependent_accounts,
  coalesce((SELECT sum(CASE WHEN ltv = -1 THEN 0 ELSE ltv END) FROM d JOIN h USING (account_id)
            WHERE d.payer_id = p.payer_id), 0)::DOUBLE AS value_at_risk
FROM p
"""
