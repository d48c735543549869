"""Fee revenue blocks and the revenue labels.

Trailing revenue looks back over calendar days 1..365 before the cut and the
target y forward over days 1..365 after it; the cut day is in neither.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import measures as M
from ledgerlens.functions.time import age_window, days_after_window, days_between, ts_lit
from ledgerlens.operators.distinct import distinct_counts
from ledgerlens.operators.dominant import dominant_category
from ledgerlens.plans.population import (ACTIVITY_DAYS, DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY,
                                         active_ids, active_population_sql)
from ledgerlens.sources.tables import Sources, distinct_events, events


def trailing_revenue_frame(src, cut=DEFAULT_CUT, days: int = 365) -> DataFrame:
    fees = events(src, "fees", (F.col("party_type") == 1) & age_window("ts", cut, 1, days, inclusive_cut=False))
    agg = fees.groupBy("account_id").agg(F.sum("amount").alias("_s"))
    pop = active_ids(src, cut)
    return pop.join(agg, "account_id", "left").select(
        "account_id",
        F.greatest(F.coalesce(F.col("_s").cast("double"), F.lit(0.0)), F.lit(0.0))
        .alias("trailing_revenue"))


def trailing_revenue(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Net fee revenue of each active account over the year before the cut, floored at 0."""
    return trailing_revenue_frame(Sources(spark, data_dir), cut)


def ltv_label_frame(src, cut=DEFAULT_CUT, days: int = 365, accounts: DataFrame | None = None) -> DataFrame:
    """(account_id, y) of the accounts given, by default those active at the cut."""
    fees = events(src, "fees", (F.col("party_type") == 1) & days_after_window("ts", cut, 1, days))
    agg = fees.groupBy("account_id").agg(F.sum("amount").alias("_s"))
    pop = accounts if accounts is not None else active_ids(src, cut)
    return pop.join(agg, "account_id", "left").select(
        "account_id",
        F.greatest(F.coalesce(F.col("_s").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("y"))


def ltv_label(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Next-year net fee revenue of each active account: the model target y."""
    return ltv_label_frame(Sources(spark, data_dir), cut)


ACTIVITIES = ("Volume", "Usage", "FX", "Account", "Other")


def revenue_features_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    c = ts_lit(cut)
    fees = events(src, "fees", (F.col("party_type") == 1) & (F.col("ts") <= c))
    recent, amount = days_between(F.col("ts"), c) <= 90, M.dbl("amount")
    rows = fees.select(
        "account_id", "ts", "activity", F.lit(1).alias("one"), amount.alias("amt"), F.abs(amount).alias("size"),
        F.log1p(F.abs(amount)).alias("log_size"), recent.alias("recent"), (F.col("amount") < 0).alias("refund"),
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in (
            ("fx", "is_fx"), ("cross", "is_cross_country"), ("offline", "is_charged_offline"))])

    def block(prefix, cond):
        def x(value, flag=None):
            both = [f for f in (cond, flag) if f is not None]
            return F.when(functools.reduce(Column.__and__, both), F.col(value)) if both else F.col(value)

        def total(value, flag=None):
            return F.coalesce(F.sum(x(value, flag)), F.lit(0.0))

        def geomean(flag=None):
            return F.coalesce(F.exp(F.avg(x("log_size", flag))), F.lit(0.0))

        fx, cross = F.col("fx"), F.col("cross")
        aggs = {
            "count": F.count(x("one")),
            "days_since_last": F.coalesce(days_between(F.max(x("ts")), c), F.lit(-1)),
            "days_since_first": F.coalesce(days_between(F.min(x("ts")), c), F.lit(-1)),
            "fx_share": 100.0 * (total("size", fx) + 1.0) / (total("size") + 1.0),
            "cross_share": 100.0 * (total("size", cross) + 1.0) / (total("size") + 1.0),
            "fx_count": F.count(x("one", fx)), "cross_count": F.count(x("one", cross)),
            "sum": total("amt"), "mean": F.coalesce(F.avg(x("amt")), F.lit(0.0)),
            "sd": F.coalesce(F.stddev_samp(x("amt")), F.lit(-1.0)),
            "max": F.coalesce(F.max(x("amt")), F.lit(0.0)), "geomean": geomean()}
        aggs |= {f"{flag}_sum": total("amt", F.col(flag)) for flag in ("fx", "cross", "offline", "refund")}
        for act in ACTIVITIES:
            a = F.col("activity") == act
            aggs |= {f"act_{act.lower()}_sum": total("amt", a), f"act_{act.lower()}_geomean": geomean(a)}
        aggs |= {"fx_geomean": geomean(fx), "cross_geomean": geomean(cross)}
        return {f"{prefix}_{name}": agg for name, agg in aggs.items()}

    blocks = block("rev_lt", None), block("rev_90d", F.col("recent"))
    counted = {"item_count": "item", "type_count": "fee_type", "loader_count": "loader_id"}
    different = distinct_counts(fees, "account_id", counted, {"rev_lt_": F.lit(True), "rev_90d_": recent})
    # One aggregation of both would be generated as a method too long for the JVM to compile.
    lifetime, last = (rows.groupBy("account_id").agg(*[a.alias(name) for name, a in aggs.items()]) for aggs in blocks)
    names = []
    for name in blocks[0] | blocks[1]:
        names.append(name)
        if name.endswith("days_since_first"):
            names += [name.replace("days_since_first", c) for c in counted]
    pop = active_ids(src, cut)
    out = pop.join(lifetime, "account_id", "left").join(last, "account_id", "left").join(different, "account_id", "left")
    filled = []
    for f in names:
        default = -1 if ("days_since" in f or f.endswith("_sd")) else 0
        filled.append(F.coalesce(F.col(f), F.lit(default)).alias(f))
    return out.select("account_id", *filled)


def revenue_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Lifetime and 90-day fee revenue measures per active account."""
    return revenue_features_frame(Sources(spark, data_dir), cut)


def primary_revenue_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    fees = events(src, "fees", (F.col("party_type") == 1) & (F.col("amount") > 0)
                  & age_window("ts", cut, 0, ACTIVITY_DAYS))
    dims = {"activity": "activity", "category": "category", "type": "fee_type", "item": "item"}
    thr = {k: 50 for k in dims}
    dom = dominant_category(fees, ["account_id"], dims, "amount", thr, "None")
    loader = dominant_category(fees.where(F.col("loader_id").isNotNull()), ["account_id"],
                               {"loader": "loader_id"}, "amount", {"loader": 50}, "None")
    pop = active_ids(src, cut)
    out = pop.join(dom, "account_id").join(loader, "account_id", "left")
    return out.select("account_id", *[f"{d}_{f}" for d in ("loader", "activity", "category",
                                                          "type", "item")
                                      for f in ("label", "share", "count")])


def primary_revenue_categories(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Dominant loader, activity, category, type and item by recent positive fee revenue."""
    return primary_revenue_frame(Sources(spark, data_dir), cut)


def smoothed_daily_frame(src) -> DataFrame:
    fees = distinct_events(src.fees, "fee_id")
    daily = fees.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("amount").cast("double").alias("revenue"))
    # One row per calendar day: the window input is bounded by the calendar,
    # not by the number of fees.
    w = Window.orderBy("day").rowsBetween(-1, 1)
    return daily.select("day", "revenue", F.avg("revenue").over(w).alias("smoothed"))


def smoothed_daily_revenue(spark, data_dir) -> DataFrame:
    """Daily net fee revenue with a centred three-row moving average."""
    return smoothed_daily_frame(Sources(spark, data_dir))


# ------------------------------------------------ DuckDB statements
# What the queries above return, stated over the source tables registered
# as views under their own names, at the default parameters.  Tests compare
# the Spark plans with them.
TRAILING_REVENUE_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
f AS (SELECT DISTINCT fee_id, account_id, amount FROM fees
      WHERE party_type = 1 AND date_diff('day', CAST(ts AS DATE), {SQL_CUT_DAY}) BETWEEN 1 AND 365)
SELECT a.account_id,
  greatest(coalesce(CAST((SELECT sum(amount) FROM f WHERE f.account_id = a.account_id)
                         AS DOUBLE), 0), 0) AS trailing_revenue
FROM act a
"""

LTV_LABEL_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
f AS (SELECT DISTINCT fee_id, account_id, amount FROM fees
      WHERE party_type = 1 AND date_diff('day', {SQL_CUT_DAY}, CAST(ts AS DATE)) BETWEEN 1 AND 365)
SELECT a.account_id,
  greatest(coalesce(CAST((SELECT sum(amount) FROM f WHERE f.account_id = a.account_id)
                         AS DOUBLE), 0), 0) AS y
FROM act a
"""


SMOOTHED_DAILY_REVENUE_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fee_id) AS rn FROM fees) WHERE rn = 1),
d AS (SELECT CAST(ts AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS revenue FROM f GROUP BY 1)
SELECT day, revenue,
  avg(revenue) OVER (ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed
FROM d
"""
