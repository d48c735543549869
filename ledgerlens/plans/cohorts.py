"""Realised lifetime value by cohort of first funding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import ts_lit
from ledgerlens.plans.population import DEFAULT_NOW
from ledgerlens.sources.tables import Sources, distinct_events


def cohort_revenue_frame(src: Sources, end: str = DEFAULT_NOW) -> DataFrame:
    def months(start, stop):
        return (F.year(stop) - F.year(start)) * 12 + F.month(stop) - F.month(start)

    n = ts_lit(end)
    cohort = F.trunc(F.col("first_load_at").cast("date"), "month").alias("cohort_month")
    accounts = src.parties.where((F.col("party_type") == 1) & (F.col("first_load_at") < n)).select("account_id", cohort)
    fees = distinct_events(src.fees.where((F.col("party_type") == 1) & (F.col("ts") < n)), "fee_id")
    # One row for each account and month before the join: an account with many fees is no hot key there.
    monthly = fees.groupBy("account_id", F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
    since = months(F.col("cohort_month"), F.col("month"))
    earned = monthly.join(accounts, "account_id").select("cohort_month", since.alias("months_since"), "revenue").where(
        F.col("months_since") >= 0).groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("paying_accounts"), F.sum("revenue").alias("revenue"))
    # Every month of the calendar, also those without fees; a window holds one cohort's months.
    grid = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts")).select(
        "cohort_month", "accounts", F.explode(F.sequence(F.lit(0), months(F.col("cohort_month"), n) - 1))
        .alias("months_since"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    total = F.sum("revenue").over(so_far).cast("double")
    return grid.join(earned, ["cohort_month", "months_since"], "left").withColumn("revenue", revenue).select(
        "cohort_month", "months_since", "accounts", F.coalesce("paying_accounts", F.lit(0)).alias("paying_accounts"),
        F.col("revenue").cast("double").alias("revenue"), total.alias("cumulative_revenue"),
        (total / F.col("accounts")).alias("revenue_per_account"))


def cohort_revenue_curves(spark: SparkSession, data_dir: str, end: str = DEFAULT_NOW) -> DataFrame:
    """Cumulative fee revenue per account of each cohort, for every month since its first load."""
    return cohort_revenue_frame(Sources(spark, data_dir), end)


COHORT_REVENUE_CURVES_SQL = """
WITH a AS (SELECT account_id, date_trunc('month', first_load_at)::DATE AS cohort_month FROM parties
           WHERE party_type = 1 AND first_load_at < TIMESTAMP '2026-01-01'),
g AS (SELECT cohort_month, count(*) AS accounts,
        unnest(range(date_diff('month', cohort_month, DATE '2026-01-01'))) AS months_since FROM a GROUP BY 1),
f AS (SELECT DISTINCT fee_id, account_id, ts, coalesce(amount, 0) AS amount FROM fees
      WHERE party_type = 1 AND ts < TIMESTAMP '2026-01-01'),
m AS (SELECT cohort_month, date_diff('month', cohort_month, ts::DATE) AS months_since,
        count(DISTINCT account_id) AS paying, sum(amount) AS revenue FROM f JOIN a USING (account_id) GROUP BY 1, 2)
SELECT cohort_month, months_since::INTEGER AS months_since, accounts, coalesce(paying, 0) AS paying_accounts,
  coalesce(revenue, 0)::DOUBLE AS revenue, (sum(coalesce(revenue, 0)) OVER w)::DOUBLE AS cumulative_revenue,
  (sum(coalesce(revenue, 0)) OVER w)::DOUBLE / accounts AS revenue_per_account
FROM g LEFT JOIN m USING (cohort_month, months_since)
WINDOW w AS (PARTITION BY cohort_month ORDER BY months_since)
"""
