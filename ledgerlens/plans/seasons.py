"""The panel as a stored table that grows by one season a run.

Features and outcomes of a season lie in folders of their own, and a small table
names the folders that make up the panel. Each run writes new folders first and
that table last, so readers see a run whole or not at all, seasons that don't
change aren't written again, and earlier states stay readable. Runs on one store
must follow each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import as_datetime, ts_lit
from ledgerlens.plans.loads import churn_label_frame
from ledgerlens.plans.panel import build_panel_frame
from ledgerlens.plans.population import active_population_sql
from ledgerlens.plans.revenue import ltv_label_frame
from ledgerlens.session import work_path
from ledgerlens.sources.sinks import append_run, committed_runs
from ledgerlens.sources.tables import Sources

RUNS = ("2023-07-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00", "2025-01-01 00:00:00",
        "2025-07-01 00:00:00")
#: Outcome, days until it is known, type, and how it is found for given accounts.
OUTCOMES = (("next_year_revenue", 365, "double", lambda src, cut, accounts: ltv_label_frame(
                src, cut, 365, accounts).withColumnRenamed("y", "next_year_revenue")),
            ("churn_90", 90, "int", lambda src, cut, accounts: churn_label_frame(src, cut, 90, accounts)))
PARTS = ("features", *[name for name, *_ in OUTCOMES])


def season_parts(spark: SparkSession, store: str) -> dict:
    """For each season of the stored panel, the folders of its features and outcomes (null while unknown)."""
    runs = committed_runs(spark, f"{store}/seasons")
    if not runs:
        return {}
    rows = spark.read.parquet(f"{store}/seasons/run_id={runs[-1]}").collect()
    return {r.cut_at: {p: r[p] for p in PARTS} for r in rows}


def _store(frame: DataFrame, store: str, part: str, cut) -> str:
    name = f"{part}/{cut:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    frame.withColumn("cut_at", ts_lit(cut)).write.parquet(f"{store}/{name}")
    return name


def add_season(src: Sources, store: str, cut) -> None:
    """Adds or replaces the season of a cut, then fills every outcome known by the newest season's cut."""
    spark, cut = src.spark, as_datetime(cut)
    seasons = season_parts(spark, store)
    panel = build_panel_frame(src, cut, with_labels=False).drop("season", "cut")
    seasons[cut] = dict.fromkeys(PARTS) | {"features": _store(panel, store, "features", cut)}
    today = max(seasons).date()
    for at, parts in seasons.items():
        accounts = spark.read.parquet(f"{store}/{parts['features']}").select("account_id")
        for name, days, _, find in OUTCOMES:
            if parts[name] is None and (today - at.date()).days > days:
                parts[name] = _store(find(src, at, accounts), store, name, at)
    rows = [(at, *[parts[p] for p in PARTS]) for at, parts in sorted(seasons.items())]
    schema = "cut_at timestamp_ntz, " + ", ".join(f"{p} string" for p in PARTS)
    append_run(spark.createDataFrame(rows, schema).coalesce(1), f"{store}/seasons")


def read_seasons(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel: one row for each season (cut_at) and account, outcomes null until they are known."""
    seasons = season_parts(spark, store)
    if not seasons:
        raise FileNotFoundError(f"no finished season in {store}")

    def read(part: str) -> DataFrame | None:
        folders = [f"{store}/{parts[part]}" for parts in seasons.values() if parts[part]]
        return spark.read.option("mergeSchema", True).parquet(*folders) if folders else None

    panel = read("features")
    for name, _, kind, _ in OUTCOMES:
        known = read(name)
        panel = panel.join(known, ["cut_at", "account_id"], "left") if known else panel.withColumn(
            name, F.lit(None).cast(kind))
    return panel


def panel_seasons(spark: SparkSession, data_dir: str, runs: Iterable[str] = RUNS, store: str | None = None) -> DataFrame:
    """Volume, revenue and outcomes of each account and season after the given runs, in a new store by default."""
    store, src = store or work_path(spark, "panel_seasons"), Sources(spark, data_dir, memoize=True)
    for cut in sorted(map(as_datetime, runs)):
        add_season(src, store, cut)
    return read_seasons(spark, store).select("cut_at", "account_id", "load_count", "load_sum", "trailing_revenue",
                                             "next_year_revenue", "churn_90")


def _season_sql(cut: str, known: str) -> str:
    """One season, with the outcomes known by the day of the last run."""
    at, day = f"TIMESTAMP '{cut}'", f"DATE '{cut[:10]}'"
    return f"""SELECT * FROM (
WITH {active_population_sql(at, day)},
f AS (SELECT account_id, sum(amount) FILTER (WHERE age BETWEEN 1 AND 365) AS past,
        sum(amount) FILTER (WHERE age BETWEEN -365 AND -1) AS next
      FROM (SELECT DISTINCT fee_id, account_id, amount, date_diff('day', ts::DATE, {day}) AS age
            FROM fees WHERE party_type = 1) GROUP BY account_id),
k AS (SELECT DISTINCT account_id, 0 AS churned FROM loads WHERE party_type = 1 AND status_category = 2 AND amount > 1
        AND date_diff('day', {day}, ts::DATE) BETWEEN 1 AND 90),
v AS (SELECT account_id, count(*) AS load_count, sum(amount)::DOUBLE AS load_sum FROM r GROUP BY account_id)
SELECT {at} AS cut_at, account_id, load_count, load_sum,
  greatest(coalesce(past, 0), 0)::DOUBLE AS trailing_revenue,
  CASE WHEN {known} - {day} > 365 THEN greatest(coalesce(next, 0), 0)::DOUBLE END AS next_year_revenue,
  CASE WHEN {known} - {day} > 90 THEN coalesce(churned, 1) END AS churn_90
FROM act JOIN v USING (account_id) LEFT JOIN f USING (account_id) LEFT JOIN k USING (account_id))"""


PANEL_SEASONS_SQL = "\nUNION ALL ".join(_season_sql(cut, f"DATE '{RUNS[-1][:10]}'") for cut in RUNS)
