"""Who is active at a cut, and the qualifying events everything else reads.

A load qualifies when it is completed (status category 2), made to an account
holder (party type 1), worth more than 1 and not later than the cut; copies
of a load count once.  An account is *active* at cut C when it is an
account holder and receiver, registered and first funded by C, and has a
qualifying load in the 210 calendar days up to C.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import age_window, ts_lit
from ledgerlens.sources.tables import events, memoized

DEFAULT_CUT = "2025-01-01 00:00:00"
TRAIN_CUT = "2024-01-01 00:00:00"
DEFAULT_NOW = "2026-01-01 00:00:00"
ACTIVITY_DAYS = 210


def eligible_parties(src, cut) -> DataFrame:
    p = src.parties
    return p.where((F.col("party_type") == 1)
                   & F.coalesce(F.col("is_receiver"), F.lit(False))
                   & (F.col("registered_at") <= ts_lit(cut))
                   & (F.col("first_load_at") <= ts_lit(cut)))


def qualifying_loads(src, cut, window: tuple[int, int] | None = None,
                     up_to_cut: bool = True) -> DataFrame:
    qualifies = (F.col("party_type") == 1) & (F.col("status_category") == 2) & (F.col("amount") > 1)
    if up_to_cut:
        qualifies = qualifies & (F.col("ts") <= ts_lit(cut))
    if window is not None:
        qualifies = qualifies & age_window("ts", cut, window[0], window[1])
    return events(src, "loads", qualifies)


def active_accounts(src, cut, extra: list[str] | None = None) -> DataFrame:
    """(account_id, last_load_at, first_load_at, extra party columns...)."""
    cols = ["account_id", "first_load_at"] + [c for c in (extra or []) if c != "first_load_at"]

    def build(party_cols):
        recent = qualifying_loads(src, cut, (0, ACTIVITY_DAYS))
        last = recent.groupBy("account_id").agg(F.max("ts").alias("last_load_at"))
        return last.join(eligible_parties(src, cut).select(*party_cols), "account_id")

    if getattr(src, "memo", None) is not None:
        shared = memoized(src, ("active_accounts", str(cut)),
                          lambda: build(src.parties.columns))
        return shared.select("account_id", "last_load_at", *cols[1:])
    return build(cols)


def active_ids(src, cut) -> DataFrame:
    return active_accounts(src, cut).select("account_id")

# ------------------------------------------------ DuckDB statements
# Plain relational statements of what the population-based queries return,
# over the source tables registered as views under their own names, at the
# default cuts.  Tests compare the Spark plans with them.
SQL_CUT = "TIMESTAMP '2025-01-01 00:00:00'"
SQL_CUT_DAY = "DATE '2025-01-01'"
SQL_TRAIN_CUT = "TIMESTAMP '2024-01-01 00:00:00'"
SQL_TRAIN_DAY = "DATE '2024-01-01'"
SQL_NOW_DAY = "DATE '2026-01-01'"


def active_population_sql(cut: str, day: str) -> str:
    """CTEs: q = qualifying loads to the cut, r = last 210 days, act = active accounts."""
    return f"""
q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id) AS rn FROM loads
                 WHERE party_type = 1 AND status_category = 2 AND amount > 1 AND ts <= {cut})
  WHERE rn = 1),
r AS (SELECT * FROM q WHERE date_diff('day', CAST(ts AS DATE), {day}) BETWEEN 0 AND 210),
act AS (
  SELECT p.account_id, p.first_load_at, p.country, p.signup_vertical
  FROM parties p
  WHERE p.party_type = 1 AND p.is_receiver AND p.registered_at <= {cut}
    AND p.first_load_at <= {cut}
    AND p.account_id IN (SELECT account_id FROM r))"""
