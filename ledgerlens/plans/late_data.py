"""Accounts whose inputs at a cut changed because rows arrived after it.

A row has two times: when it happened and when it arrived. One scan gives both
views of each account: `known` from what had arrived by the cut, `final` from
everything that had happened by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import age_window, ts_lit
from ledgerlens.plans.population import ACTIVITY_DAYS, DEFAULT_CUT, eligible_parties, qualifying_loads
from ledgerlens.sources.tables import Sources, distinct_events


def late_data_frame(src: Sources, cut: str = DEFAULT_CUT) -> DataFrame:
    known = F.col("recorded_at") <= ts_lit(cut)
    money = "decimal(28,2)"

    def both(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("account_id").agg(
            F.count(F.when(known, 1)).alias(f"known_{name}_count"), F.count(F.lit(1)).alias(f"final_{name}_count"),
            F.coalesce(F.sum(F.when(known, F.col("amount"))), F.lit(0)).cast(money).alias(f"known_{name}_sum"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(money).alias(f"final_{name}_sum"))

    loads = both(qualifying_loads(src, cut, (0, ACTIVITY_DAYS)), "load")
    fees = both(distinct_events(src.fees.where(
        (F.col("party_type") == 1) & age_window("ts", cut, 1, 365, inclusive_cut=False)), "fee_id"), "fee")
    views = ("known", "final")
    paid = [F.greatest(F.coalesce(f"{v}_fee_sum", F.lit(0)), F.lit(0)).cast(money).alias(f"{v}_trailing_revenue")
            for v in views]
    out = (loads.join(eligible_parties(src, cut).select("account_id"), "account_id").join(fees, "account_id", "left")
           .select("account_id", *[f"{v}_load_{m}" for m in ("count", "sum") for v in views], *paid))
    measures = ("load_count", "load_sum", "trailing_revenue")
    changed = F.lit(False)
    for m in measures:
        changed = changed | (F.col(f"known_{m}") != F.col(f"final_{m}"))
    as_double = [F.col(f"{v}_{m}").cast("double").alias(f"{v}_{m}") for m in measures[1:] for v in views]
    return out.where(changed).select("account_id", "known_load_count", "final_load_count", *as_double,
                                     (F.col("known_load_count") == 0).alias("newly_active"))


def late_data_rescore(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Accounts to score again: volume or revenue as known at the cut, and as it turned out to be."""
    return late_data_frame(Sources(spark, data_dir), cut)


LATE_DATA_RESCORE_SQL = """
WITH c AS (SELECT TIMESTAMP '2025-01-01' AS cut),
l AS (SELECT DISTINCT load_id, account_id, amount, recorded_at FROM loads, c
      WHERE party_type = 1 AND status_category = 2 AND amount > 1 AND ts <= cut
        AND date_diff('day', CAST(ts AS DATE), DATE '2025-01-01') <= 210),
f AS (SELECT DISTINCT fee_id, account_id, amount, recorded_at FROM fees
      WHERE party_type = 1 AND date_diff('day', CAST(ts AS DATE), DATE '2025-01-01') BETWEEN 1 AND 365),
a AS (SELECT account_id, count(*) FILTER (recorded_at <= cut) AS kn, count(*) AS fn,
        coalesce(sum(amount) FILTER (recorded_at <= cut), 0) AS ks, sum(amount) AS fs FROM l, c GROUP BY 1),
r AS (SELECT account_id, greatest(coalesce(sum(amount) FILTER (recorded_at <= cut), 0), 0) AS kr,
        greatest(coalesce(sum(amount), 0), 0) AS fr FROM f, c GROUP BY 1)
SELECT a.account_id, kn AS known_load_count, fn AS final_load_count, ks::DOUBLE AS known_load_sum,
  fs::DOUBLE AS final_load_sum, coalesce(kr, 0)::DOUBLE AS known_trailing_revenue,
  coalesce(fr, 0)::DOUBLE AS final_trailing_revenue, kn = 0 AS newly_active
FROM a JOIN parties p USING (account_id) LEFT JOIN r USING (account_id), c
WHERE p.party_type = 1 AND p.is_receiver AND p.registered_at <= cut AND p.first_load_at <= cut
  AND (kn <> fn OR ks <> fs OR coalesce(kr, 0) <> coalesce(fr, 0))
"""
